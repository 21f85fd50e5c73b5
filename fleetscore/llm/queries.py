"""Corpus jobs of (spark, data_dir): each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscore.llm import decontaminate, divergence, mixture, ngram_join, quality_rules, shuffle_shards, surrogates, token_counts, token_files, toxicity, warc
from fleetscore.llm.common import ensure_checkpoints, read_table
from fleetscore.session import run_dir

SHARDS = 40


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words repeat benchmark passages, and of which items."""
    docs, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = decontaminate.find_benchmark_items(docs, benchmark, carry=["doc_id"])
    items = F.array_sort(F.array_distinct(F.filter("spans.item_id", lambda item: item.isNotNull())))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and lists the records read back from them."""
    folder = run_dir(spark, "page_archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, with_payload=False).drop("url")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents in 40 shards, dealt by a uniform shuffle, and lists them as read back; counts differ by one at most."""
    folder = run_dir(spark, "shuffled_shards")
    shuffle_shards.shuffle_into_shards(read_table(spark, data_dir, "documents"), SHARDS, from_files=True).write.parquet(folder)
    text = F.coalesce("text", F.lit(""))
    return spark.read.parquet(folder).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents to binary files and lists the documents read back from them."""
    folder = run_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder)
    return token_files.read_token_files(spark, folder, with_ids=False)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges every document by the base rules and by cutoffs certified on the quality labels."""
    ensure_checkpoints(spark)
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    measured = quality_rules.measure(docs, carry=["doc_id", "lang"]).checkpoint()
    judged = quality_rules.judge(measured, quality_rules.fit_cutoffs(measured, labels))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *base, "failed_rules")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents from labelled neighbours; a quarter of the ids is held out from learning."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = toxicity.score(docs, model, carry=["doc_id"])
    predicted = (F.col("score") >= 0.3).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "evidence")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the tokens of its best unigram split."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), carry=["doc_id"])


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents, and how often, give a corpus of the same size with the target shares."""
    docs = read_table(spark, data_dir, "documents")
    return mixture.mix_to_weights(docs, mixture.TREE, mixture.TARGETS, by_size=True).select("doc_id", "lang", "source", "epoch")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by an 85 % overlap of their four-word sequences."""
    return ngram_join.link_documents(read_table(spark, data_dir, "documents"), n=4, percent=85)


def private_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with private data replaced; a real run takes its key from a secret store."""
    docs = read_table(spark, data_dir, "documents")
    return surrogates.replace_private_data(docs, secret="demonstration key").select("doc_id", "text", "n_entities")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, pair by pair, and the words that set each apart."""
    return divergence.audit_sources(read_table(spark, data_dir, "documents"))
