"""From raw documents to training shards: five stages, each reading what the one before it kept.

``run(spark, data_dir)`` applies them to ``documents``. Every stage's result is written as
Parquet in the shared checkpoint folder, so a lost executor never reaches back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscore.llm import stages
from fleetscore.session import run_dir

STAGES = [
    ("quality rules", stages.keep_good_documents),
    ("near duplicates", stages.keep_one_of_each_group),
    ("benchmark decontamination", stages.drop_contaminated),
    ("source mixture", stages.mix_sources),
    ("sharding", stages.shuffle_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
