"""Pipeline stages of (spark, docs, data_dir): each returns the documents it keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscore.llm import decontaminate, mixture, ngram_join, quality_rules, shuffle_shards
from fleetscore.llm.common import read_table, row_of_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and the cutoffs certified for their language."""
    labels = read_table(spark, data_dir, "labels")
    cutoffs = quality_rules.fit_cutoffs(quality_rules.measure(docs, carry=["doc_id", "lang"]), labels)
    return quality_rules.judge(quality_rules.measure(docs), cutoffs).where("kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row, that with the smallest id, of every near-duplicate group (five words, 80 %).

    Ids may be null or repeated, so rows are told apart by their place in the files that ``docs`` is read from.
    """
    rows = docs.withColumn("__row", row_of_file())
    groups = ngram_join.link_documents(rows, key="__row").join(rows.select("__row", "doc_id"), "__row").groupBy("component_id")
    first = groups.agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first")).select("first.__row")
    return rows.join(first, "__row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    found = decontaminate.find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    return found.where("n_hit = 0").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the target shares, scarce sources repeated; as many tokens as before."""
    return mixture.mix_to_weights(docs, mixture.TREE, mixture.TARGETS, by_size=True).select(*docs.columns)


def shuffle_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal count, in uniformly random order."""
    return shuffle_shards.shuffle_into_shards(docs, 40, from_files=True)
