"""Helpers shared by the corpus operators: table access, per-text Python steps, storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


BOUNDARY_SAMPLE = 20_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def row_of_file() -> Column:
    """Which row of which file: tells rows of a table apart that is read from files, even equal ones, and never changes."""
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def ensure_checkpoints(spark: SparkSession) -> None:
    """Make ``checkpoint()`` usable: the session's folder, or one of its own in a local session."""
    from fleetscore.session import checkpoint_dir

    folder = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def measure_rows(
    rows: DataFrame,
    inputs: list[str],
    results: dict[str, T.DataType],
    start: Callable[[], Callable[..., tuple]],
    carry: list[str] | None = None,
) -> DataFrame:
    """``rows`` with the columns ``results``, computed row by row in Python from ``inputs``.

    ``start()`` runs once per task and returns the function from one row's inputs to
    its results. Strings reach it as UTF-8 bytes, nulls as None. ``carry`` names the
    columns to keep (default all); a kept column named like a result is replaced.
    """
    kept = [f for f in rows.schema if f.name not in results and (carry is None or f.name in carry)]
    fields = [T.StructField(name, kind) for name, kind in results.items()]
    kinds = [to_arrow_type(kind) for kind in results.values()]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = start()
        for batch in batches:
            columns = [batch.column(name) for name in inputs]
            columns = [c.cast(pa.binary()) if pa.types.is_string(c.type) else c for c in columns]
            found = [measure(*row) for row in zip(*(c.to_pylist() for c in columns), strict=True)]
            made = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + made, [*names, *results])

    needed = rows.select(*dict.fromkeys([*names, *inputs]))
    return needed.mapInArrow(run, T.StructType(kept + fields))


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that every executor reaches; local files are memory-mapped."""
    system, path = fs.FileSystem.from_uri(uri)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


def range_bounds(rows: DataFrame, key: str, size: Column, range_bytes: int) -> np.ndarray:
    """Whole-number keys that cut the rows into ranges of about ``range_bytes``; they depend on the rows alone.

    Every bound is the key of a row, taken from a sample of at most about 40,000 keys.
    """
    n, total = rows.agg(F.count(key), F.coalesce(F.sum(size), F.lit(0))).first()
    thin = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(max(1, n // BOUNDARY_SAMPLE))) == 0
    sample = np.sort([row[0] for row in rows.select(F.col(key).cast("long")).where(thin).dropna().collect()])
    cuts = np.arange(1, total // range_bytes + 1) / (total // range_bytes + 1)
    return np.unique(sample[(cuts * len(sample)).astype(int)]) if len(sample) else np.array([], np.int64)
