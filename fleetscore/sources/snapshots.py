"""Tables that are replaced as a whole: readers always find the last complete version.

Every version is written to a folder of its own and counts once Spark has marked it complete,
so a reader never meets a half-written or missing table, and a writer that fails leaves the
version before it in force. Old versions stay until their owner removes them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def children(spark: SparkSession, path: str) -> list:
    """Status of the files and folders directly in a folder; none if it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return list(files.listStatus(folder)) if files.exists(folder) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    return any(child.getPath().getName() == "_SUCCESS" for child in children(spark, path))


def latest(spark: SparkSession, table: str) -> str | None:
    """The folder of the last complete version, or None before the first."""
    names = [child.getPath().getName() for child in children(spark, table)]
    for name in sorted((n for n in names if n.startswith("version=")), reverse=True):
        if is_complete(spark, f"{table}/{name}"):
            return f"{table}/{name}"
    return None


def publish(rows: DataFrame, table: str, version: int | None = None) -> None:
    """Write ``rows`` as the next version, or as a numbered one, which is left alone if it is complete already."""
    spark = rows.sparkSession
    if version is None:
        last = latest(spark, table)
        version = int(last.rpartition("=")[2]) + 1 if last else 0
    path = f"{table}/version={version:012d}"
    if not is_complete(spark, path):
        rows.write.mode("overwrite").parquet(path)


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    path = latest(spark, table)
    if path is None:
        raise FileNotFoundError(f"no complete version of {table}")
    return spark.read.parquet(path)


def content_key(spark: SparkSession, path: str) -> str:
    """A name for the files at ``path`` as they are: it changes with their names, sizes or times, and reads none of them."""
    found = sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in children(spark, path))
    return hashlib.sha256(repr((path, found)).encode()).hexdigest()[:24]
