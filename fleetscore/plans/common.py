"""Loading steps shared by the jobs: raw records, clean records, feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscore.operators.clean import clean_deliveries, normalize_headers
from fleetscore.operators.features import add_features
from fleetscore.sources.readers import read_delivery_csv, read_delivery_records, read_manual_uploads


# Folders of stored clean tables end so; jobs read them without cleaning again.
CLEAN_SUFFIX = ".clean"


def raw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records as landed, from a folder of tables or from a CSV export (a path ending in .csv)."""
    return read_delivery_csv(spark, data_dir) if data_dir.endswith(".csv") else read_delivery_records(spark, data_dir)


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records cleaned and typed; every row kept. A stored clean table is read as it is."""
    if data_dir.rstrip("/").endswith(CLEAN_SUFFIX):
        return spark.read.parquet(data_dir)
    return clean_deliveries(raw_deliveries(spark, data_dir))


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean landed records with the ten derived columns."""
    return add_features(clean_records(spark, data_dir))


def clean_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manual uploads with normalised headers, cleaned like landed records."""
    return clean_deliveries(normalize_headers(read_manual_uploads(spark, data_dir)))
