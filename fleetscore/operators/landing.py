"""Landing-zone analytics: arrival lag per file, replayed rows, daily trends.

Timestamps are handled as UTC microseconds so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscore.functions.expressions import pct, round_half_even, row_digest
from fleetscore.operators import metrics
from fleetscore.schema import SOURCE_COLUMNS

LATE_AFTER_HOURS = 24
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def lag_hours() -> Column:
    """received_at minus recorded_at, in hours."""
    return (F.unix_micros("received_at") - F.unix_micros("recorded_at")) / F.lit(float(_MICROS_PER_HOUR))


def is_late(late_after_hours: int = LATE_AFTER_HOURS) -> Column:
    """True when a row landed more than ``late_after_hours`` after it was recorded."""
    late = F.unix_micros("received_at") - F.unix_micros("recorded_at") > F.lit(late_after_hours * _MICROS_PER_HOUR)
    return F.coalesce(late, F.lit(False))


def utc_day(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def delivery_identity() -> Column:
    """A digest that two landed rows share when their source columns, as stored, and recorded_at are equal."""
    return row_digest([*map(F.col, SOURCE_COLUMNS), F.unix_micros("recorded_at")])


def arrival_lag_profile(records: DataFrame) -> DataFrame:
    """Per landing file: rows, late rows, worst lag in hours and the arrival span."""
    return records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_late()).alias("late_rows"),
        F.max(lag_hours()).alias("max_lag_hours"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def replayed_rows(records: DataFrame) -> DataFrame:
    """Per landing file holding originals that land again later: how many
    originals were replayed and how many later copies followed.

    Rows are the same delivery row when the fifteen source columns and
    recorded_at agree (null equal to null); the original is the earliest
    arrival. Aggregations only, no window over rows:

    1. rows per identity and arrival time: partial aggregation folds exact
       repeats map-side, so a group of copies holding any share of the table
       crosses the shuffle as one row per task;
    2. per identity, the earliest arrival's row count and file, and the total;
    3. per original file, the replayed originals and their later copies.

    A digest stands for a row's sixteen identity columns, so no text is shuffled.
    Every aggregate buffer is fixed-width (counts, timestamps, a 64-bit hash
    standing in for the file name), so all three run as hash aggregates with
    no sort; file names come back through a join with the distinct files.
    """
    identity = delivery_identity().alias("identity")
    file_key = F.xxhash64("source_file")
    per_arrival = records.groupBy(identity, "received_at").agg(
        F.count(F.lit(1)).alias("n"), F.min(file_key).alias("file_key")
    )
    per_row = per_arrival.groupBy("identity").agg(
        F.sum("n").alias("total"),
        F.min_by("n", "received_at").alias("first_n"),
        F.min_by("file_key", "received_at").alias("file_key"),
    )
    copies = F.col("total") - F.col("first_n")
    per_file = (
        per_row.where(copies > 0)
        .groupBy("file_key")
        .agg(F.count(F.lit(1)).alias("replayed"), F.sum(copies).alias("copies"))
    )
    files = records.select(file_key.alias("file_key"), "source_file").distinct()
    return per_file.join(files, "file_key").select("source_file", "replayed", "copies")


def daily_kpis(clean: DataFrame) -> DataFrame:
    """Per UTC day of recorded_at: volume, status rates, mean cost and rating, total cost."""
    n = F.col("_n")
    return (
        clean.where(F.col("recorded_at").isNotNull())
        .groupBy(utc_day("recorded_at").alias("day"))
        .agg(*metrics.partial_measures())
        .select(
            "day",
            n.alias("deliveries"),
            round_half_even(pct("_k_delivered", n), 1).alias("on_time_pct"),
            round_half_even(pct("_k_delayed_status", n), 1).alias("delayed_pct"),
            round_half_even(pct("_k_failed", n), 1).alias("failed_pct"),
            round_half_even(metrics.mean_of("cost"), 2).alias("avg_delivery_cost"),
            round_half_even(metrics.mean_of("rating"), 2).alias("avg_rating"),
            metrics.total_cost().alias("total_delivery_cost"),
        )
    )


def daily_status_counts(clean: DataFrame) -> DataFrame:
    """Per UTC day of recorded_at and status: rows and rows that landed late."""
    return (
        clean.where(F.col("recorded_at").isNotNull())
        .groupBy(utc_day("recorded_at").alias("day"), "delivery_status")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(is_late()).alias("late_rows"))
    )
