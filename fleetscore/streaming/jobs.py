"""Structured Streaming jobs over a landing folder of delivery files.

Each job reads the folder as a file stream with the fixed landed schema (no
inference), cleans rows with the same expressions as the batch jobs, and keeps
its progress and state in a checkpoint folder, so a stopped job resumes where
it left off: files already committed are not read again and no file is
skipped. No watermark drops rows, so late rows still count.

* :func:`start_clean_sink` appends clean rows to a Parquet table. The file
  sink commits each micro-batch through its own log, so a restart neither
  loses nor repeats rows.
* :func:`start_network_kpis` keeps the partial measures of the headline KPIs
  as streaming state and publishes a one-row result table after each batch.
* :func:`start_daily_status_counts` keeps per (day, status) counts as state;
  a late row updates its day's counts.
* :func:`start_delay_alerts` keeps delayed rows per (partner, day) as state and judges
  every day against the week before it; a late row corrects earlier alerts.

Result tables are read with :func:`fleetscore.sources.snapshots.read_latest`, which always
finds the result of the last complete batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscore.operators import landing, metrics, trends
from fleetscore.operators.clean import clean_deliveries
from fleetscore.operators.features import is_delayed
from fleetscore.schema import LANDED_SCHEMA
from fleetscore.sources import snapshots


def read_landing_stream(spark: SparkSession, landing_dir: str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """Landed files as a stream with the fixed text-and-timestamp schema."""
    reader = spark.readStream.schema(LANDED_SCHEMA).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fmt == "csv":
        reader = reader.option("header", True).option("multiLine", True).option("escape", '"')
    return reader.load(landing_dir)


# Counts per day and label are small. Every partition of their state costs a task and files in
# each batch, and each task reports on all partitions, so these reports grow with the square.
STATE_PARTITIONS = 16


def _start_counts(spark: SparkSession, writer, available_now: bool, interval: str) -> StreamingQuery:
    """Start a stream with small state; it copies the session's settings and keeps its number of partitions."""
    key = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(key)
    spark.conf.set(key, min(int(usual), STATE_PARTITIONS))
    try:
        return _trigger(writer, available_now, interval).start()
    finally:
        spark.conf.set(key, usual)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_clean_sink(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files: int | None = None,
) -> StreamingQuery:
    """Append every landed row, cleaned, to the Parquet table at ``table_dir``."""
    clean = clean_deliveries(read_landing_stream(spark, landing_dir, max_files=max_files))
    writer = clean.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, interval).start(table_dir)


def _publish_to(path: str, finish: Callable[[DataFrame], DataFrame] = lambda counts: counts) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        snapshots.publish(finish(batch), path, batch_id)

    return write


def start_network_kpis(
    spark: SparkSession,
    landing_dir: str,
    result_dir: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files: int | None = None,
) -> StreamingQuery:
    """Maintain the fifteen headline KPIs as a one-row table; every micro-batch adds a
    version to ``result_dir``."""
    clean = clean_deliveries(read_landing_stream(spark, landing_dir, max_files=max_files))
    kpis = clean.agg(*metrics.partial_measures()).select(*metrics.kpi_projection())
    writer = (
        kpis.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_to(result_dir))
    )
    return _start_counts(spark, writer, available_now, interval)


def start_daily_status_counts(
    spark: SparkSession,
    landing_dir: str,
    result_dir: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files: int | None = None,
) -> StreamingQuery:
    """Maintain rows and late rows per recorded UTC day and status; every micro-batch
    adds a version with the current counts to ``result_dir``."""
    clean = clean_deliveries(read_landing_stream(spark, landing_dir, max_files=max_files))
    counts = landing.daily_status_counts(clean)
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_to(result_dir))
    )
    return _start_counts(spark, writer, available_now, interval)


def start_delay_alerts(
    spark: SparkSession,
    landing_dir: str,
    result_dir: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files: int | None = None,
    min_rows: int = 30,
    min_deviations: float = 3.0,
) -> StreamingQuery:
    """Raise an alert for each day on which a partner runs clearly later than in its week before."""
    clean = clean_deliveries(read_landing_stream(spark, landing_dir, max_files=max_files)).where("recorded_at is not null")
    daily = clean.groupBy("delivery_partner", landing.utc_day("recorded_at").alias("day"))
    counts = daily.agg(F.count("*").alias("deliveries"), F.sum(is_delayed()).alias("late"))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_to(result_dir, lambda now: trends.delay_alerts(now, min_rows, min_deviations)))
    )
    return _start_counts(spark, writer, available_now, interval)


def run_until_idle(query: StreamingQuery, timeout_seconds: int | None = None) -> None:
    """Wait for an available-now query to finish, without a limit by default; re-raise its failure."""
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish within {timeout_seconds}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
