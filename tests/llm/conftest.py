import os

import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture
def texts(spark: SparkSession):
    """Builds documents from texts, with ids from 0 and columns that results may clash with."""

    def build(*bodies: str | None) -> DataFrame:
        rows = [(i, body, "en", f"src{i % 3}", "old") for i, body in enumerate(bodies)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string").repartition(3)

    return build
