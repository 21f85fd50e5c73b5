"""Readers for landed delivery records, spreadsheet uploads and the two small
reference tables. Every reader keeps source columns as text: typing is the
cleaner's job, and type inference would erase the hours hidden in the
nanosecond digits of the duration columns."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscore.functions.expressions import null_na_tokens
from fleetscore.operators.clean import MissingColumnsError, normalize_header_column, require_columns
from fleetscore.schema import RAW_TEXT_SCHEMA, SOURCE_COLUMNS


class InputNotFoundError(FileNotFoundError):
    """Raised when an input path does not exist."""


def _read(reader, path: str) -> DataFrame:
    try:
        return reader(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise InputNotFoundError(f"input not found: {path}") from exc
        raise


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored under ``data_dir``."""
    return _read(spark.read.parquet, table_path(data_dir, name))


def read_delivery_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed delivery records: 15 text source columns plus landing metadata."""
    df = read_table(spark, data_dir, "delivery_records")
    try:
        require_columns(df)
    except MissingColumnsError as exc:
        raise MissingColumnsError(f"{table_path(data_dir, 'delivery_records')}: {exc}") from exc
    return df


def read_manual_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spreadsheet uploads, headers as stored (normalise them before use)."""
    return read_table(spark, data_dir, "manual_uploads")


def read_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "carriers")


def read_saved_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_views")


def read_delivery_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered, quoted CSV exports of delivery records, read as text.

    The schema is fixed (no inference), fields keep their bytes (white space
    included), embedded newlines and doubled quotes are honoured, and a field
    that is empty or exactly a missing-value token becomes null. Raises
    :class:`InputNotFoundError` for a missing path.
    """
    reader = (
        spark.read.schema(RAW_TEXT_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
    )
    df = _read(reader.csv, path)
    return df.select(*[null_na_tokens(F.col(c)).alias(c) for c in SOURCE_COLUMNS])


def read_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """The header fields of a headered CSV file as (position, source_name,
    normalized_name), without reading any value.

    Two fields that normalise to the same name make the job fail.
    """
    first = _read(
        spark.read.option("header", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv,
        path,
    ).limit(1)
    fields = F.array(*[F.col(c) for c in first.columns])
    out = first.select(F.posexplode(fields).alias("pos", "source_name")).select(
        (F.col("pos") + 1).cast("int").alias("position"),
        "source_name",
        normalize_header_column(F.col("source_name")).alias("normalized_name"),
    )
    clashes = F.count(F.lit(1)).over(_by("normalized_name"))
    return out.select(
        "position",
        "source_name",
        F.when(
            clashes > 1,
            F.raise_error(F.concat(F.lit("header collision on normalised name: "), F.col("normalized_name"))),
        )
        .otherwise(F.col("normalized_name"))
        .cast("string")
        .alias("normalized_name"),
    )


def _by(c: str):
    from pyspark.sql import Window

    return Window.partitionBy(c)


def read_spreadsheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with untidy headers (spreadsheet exports, manual uploads).

    Every field is read as text; headers are normalised before any column is
    read by name (a collision is an error); source-column fields that are
    exactly a missing-value token become null; other columns pass through.
    """
    from fleetscore.operators.clean import normalize_headers

    df = _read(
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv,
        path,
    )
    df = normalize_headers(df)
    require_columns(df)
    return df.select(
        *[null_na_tokens(F.col(c)).alias(c) if c in SOURCE_COLUMNS else F.col(c) for c in df.columns]
    )
