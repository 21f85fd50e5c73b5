"""Split clean deliveries into an accepted table and a quarantine that says what is wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscore.operators.quality import HOURS_MAX, HOURS_MIN, RATING_MAX, RATING_MIN

# The audit's checks on single rows, in its order; a null fails none but the rating's.
CLEAN_CHECKS = {
    "actual_hours_out_of_range": lambda: ~F.col("delivery_time_hours").between(HOURS_MIN, HOURS_MAX),
    "expected_hours_out_of_range": lambda: ~F.col("expected_time_hours").between(HOURS_MIN, HOURS_MAX),
    "cost_non_positive": lambda: F.col("delivery_cost") <= 0,
    "distance_non_positive": lambda: F.col("distance_km") <= 0,
    "weight_non_positive": lambda: F.col("package_weight_kg") <= 0,
    "rating_out_of_range": lambda: ~F.coalesce(F.col("delivery_rating").between(RATING_MIN, RATING_MAX), F.lit(False)),
}


def failed_checks() -> Column:
    return F.array_compact(F.array(*[F.when(failed(), F.lit(name)) for name, failed in CLEAN_CHECKS.items()]))


def write_split(clean: DataFrame, folder: str) -> dict[str, int]:
    """Write both tables under ``folder`` in one pass; returns how many rows each got, as the written files tell.

    Every task keeps a file open for each table, so it need not sort its rows by table first.
    """
    rows = clean.withColumn("failed_checks", failed_checks()).withColumn("quarantined", F.size("failed_checks") > 0)
    spark, key = clean.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
    usual = spark.conf.get(key)
    spark.conf.set(key, 2)
    try:
        rows.write.partitionBy("quarantined").parquet(folder)
    finally:
        spark.conf.set(key, usual)
    written = spark.read.schema("delivery_id double, quarantined boolean").parquet(folder)
    return written.agg(F.count_if(~F.col("quarantined")).alias("accepted"), F.count_if("quarantined").alias("quarantined")).first().asDict()


def read_split(spark: SparkSession, folder: str, like: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined); ``like`` has the columns that were written. Only the second has ``failed_checks``."""
    kinds = like.withColumn("failed_checks", F.array().cast("array<string>")).withColumn("quarantined", F.lit(True)).schema
    both = spark.read.schema(kinds).parquet(folder)
    return both.where("not quarantined").select(*like.columns), both.where("quarantined").select(*like.columns, "failed_checks")
