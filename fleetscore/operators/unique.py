"""The clean delivery table with re-sent and repeated rows merged into one.

The table is kept by the day on which a delivery was recorded. That day belongs to a row's
identity, so a new landing file can only meet copies of its rows in its own days: these are
read, merged and written anew, and the rest of the table is neither read nor moved.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscore.operators.clean import clean_columns
from fleetscore.operators.landing import delivery_identity, utc_day
from fleetscore.schema import LANDED_SCHEMA, SOURCE_COLUMNS
from fleetscore.sources import snapshots

UNIQUE_COLUMNS = (*SOURCE_COLUMNS, "source_file", "recorded_at", "received_at", "last_received_at", "copies")
NO_DAY = "none"
# Days of more rows are merged and written in several parts.
PART_ROWS = 500_000


def as_deliveries(landed: DataFrame) -> DataFrame:
    """Landed rows in the table's form, each a delivery of one copy; ``identity`` tells rows apart as they landed, before cleaning."""
    return landed.select(
        *clean_columns(landed),
        "source_file",
        "recorded_at",
        "received_at",
        F.col("received_at").alias("last_received_at"),
        F.lit(1).cast("long").alias("copies"),
        delivery_identity().alias("identity"),
        F.coalesce(utc_day("recorded_at").cast("string"), F.lit(NO_DAY)).alias("day"),
    )


def merge_copies(deliveries: DataFrame) -> DataFrame:
    """One row per identity: first arrival, last arrival and all copies. The order of rows does not matter."""
    same = F.first(F.struct(*SOURCE_COLUMNS, "recorded_at")).alias("same")
    first = F.min(F.struct("received_at", "source_file")).alias("first")
    merged = deliveries.groupBy(*[c for c in ("day", "part", "identity") if c in deliveries.columns]).agg(same, first, F.max("last_received_at").alias("last_received_at"), F.sum("copies").alias("copies"))
    return merged.select("same.*", "first.*", "last_received_at", "copies", "identity", "day")


def dealt_by_day(deliveries: DataFrame) -> DataFrame:
    """The rows laid out by day and part of a day, all copies of a row together, so that merging and writing move no row again."""
    sizes = [(r["day"], -(-r["count"] // PART_ROWS)) for r in deliveries.groupBy("day").count().collect()]
    parts = deliveries.sparkSession.createDataFrame(sizes, "day string, parts long")
    part = F.pmod(F.xxhash64("identity"), "parts").alias("part")
    return deliveries.join(F.broadcast(parts), "day").select(*deliveries.columns, part).repartition("day", "part")


def merge_landed(spark: SparkSession, landed: DataFrame, table: str) -> None:
    """Merge landed rows into the table at ``table``, which is made if there is none.

    Only the days that occur in ``landed`` are read and written. Readers see the table as it was
    until the merge is complete; a merge that failed may be run again. One merge runs at a time.
    """
    new, known = as_deliveries(landed), snapshots.latest(spark, f"{table}/days")
    days = spark.read.parquet(known) if known else None
    if days is not None:
        touched = F.col("day").isin([r["day"] for r in new.select("day").distinct().collect()])
        held = [r["folder"] for r in days.where(touched).collect()]
        if held:
            new = new.unionByName(spark.read.parquet(*held).withColumn("day", F.coalesce(utc_day("recorded_at").cast("string"), F.lit(NO_DAY))))
        days = days.where(~touched)
    folder = f"{table}/rows/{uuid.uuid4().hex}"
    merge_copies(dealt_by_day(new)).write.partitionBy("day").parquet(folder)
    written = [f.getPath().getName() for f in snapshots.children(spark, folder) if f.isDirectory()]
    own = spark.createDataFrame([(name.partition("=")[2], f"{folder}/{name}") for name in written], "day string, folder string")
    snapshots.publish((own if days is None else own.unionByName(days)).coalesce(1), f"{table}/days")


def read_unique(spark: SparkSession, table: str) -> DataFrame:
    """The merged deliveries, one row each, with ``copies`` and the first and last arrival."""
    folders = [r["folder"] for r in snapshots.read_latest(spark, f"{table}/days").collect()]
    if not folders:
        return as_deliveries(spark.createDataFrame([], LANDED_SCHEMA)).select(*UNIQUE_COLUMNS)
    return spark.read.parquet(*folders).select(*UNIQUE_COLUMNS)
