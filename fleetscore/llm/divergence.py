"""Audit how far sources of one language differ in their words, exactly.

A price is a group's smoothed share of a word in parts per 10^9; a group is a source within a
language, or the whole language. The divergence of two groups sums (p - q)^2 / q over every word
of the language, in whole numbers. A word's price depends on its count alone, so each group has
few price levels. In blocks of words, indicator columns for (group, level) are multiplied by
their transpose: the product holds, for every two groups, how many words stand at each pair of
levels. Each pair of levels is then priced once, however many words share it. Blocks are added
up, and languages with many sources are tiled by groups as well, so no task grows with the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscore.llm.common import ensure_checkpoints

SCALE = 1_000_000_000
WORDS_PER_BLOCK = 8192
GROUPS_PER_TILE = 64
# ASCII letters in lower case, other ASCII characters as spaces, bytes beyond ASCII as they are.
FOLDED = np.array([b if b > 127 else b | 32 if chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and where the run of each begins and ends when all are sorted."""
    keys = np.sort(keys)
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.append(starts, len(keys))


def count_batch(texts: pa.RecordBatch) -> pa.RecordBatch:
    """(lang, source, word, n, n_docs) of one batch of (lang, source, text) without nulls."""
    langs, sources, text = texts.columns
    _, ends, letters = text.buffers()
    letters = FOLDED[np.frombuffer(letters or b"", np.uint8)]
    text = pa.Array.from_buffers(text.type, len(text), [None, ends, pa.py_buffer(letters)], offset=text.offset)
    split = pc.ascii_split_whitespace(text)
    word, doc = split.flatten().dictionary_encode(), pc.list_parent_indices(split).to_numpy()
    langs, sources = langs.dictionary_encode(), sources.dictionary_encode()
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()

    width = max(1, len(word.dictionary))
    in_doc, ends = runs(doc.astype(np.int64) * width + word.indices.to_numpy())
    keys = group[in_doc // width] * width + in_doc % width
    order = np.argsort(keys, kind="stable")
    found, bounds = runs(keys)
    occurrences = np.concatenate([[0], np.cumsum(np.diff(ends)[order])])
    named = np.flatnonzero(pc.binary_length(word.dictionary).to_numpy()[found % width] > 0)  # splitting leaves empty words
    of_group, of_word = found[named] // width, found[named] % width
    counts = [np.diff(occurrences[bounds])[named], np.diff(bounds)[named]]
    names = [langs.dictionary.take(of_group // len(sources.dictionary)), sources.dictionary.take(of_group % len(sources.dictionary))]
    columns = [*names, word.dictionary.take(of_word), *map(pa.array, counts)] if len(named) else [[]] * 5
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    columns = [c.cast(kind) if isinstance(c, pa.Array) else pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "word", "n", "n_docs"])


def count_words(docs: DataFrame, lang: str, source: str, text: str) -> DataFrame:
    """(lang, source, word, n, n_docs) in parts: occurrences and documents per word, to be added up."""
    cells = [F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))]
    return docs.select(*cells).mapInArrow(lambda batches: map(count_batch, batches), "lang string, source string, word string, n long, n_docs long")


def price(n: Column, total: Column, words: Column) -> Column:
    """A word's share of its group, each word counted once more, in parts per 10^9 and never 0; exact."""
    short = F.call_function("div", (n + 1) * SCALE, total + words)
    long = F.call_function("div", (n + 1).cast("decimal(20,0)") * SCALE, (total + words).cast("decimal(20,0)"))
    return F.when(words > 0, 1 + F.when(n < SCALE, short).otherwise(long))


def divergence(p, q):
    return (p - q) * (p - q) // q


def price_tile(key: tuple, tile: pa.Table) -> pa.Table:
    """What the words of one block add to the divergence of its groups, beyond that of words no group has.

    ``key`` is (block, low, high, lang); with low < high, groups of side 0 only meet those of
    side 1. Rows without a word hold each group's price of an absent word.
    """
    across, word = int(key[1].as_py() < key[2].as_py()), tile["word"].combine_chunks().dictionary_encode()
    row, group, side, paid = pc.fill_null(word.indices, -1).to_numpy(), *(tile[c].to_numpy() for c in ("group", "side", "price"))
    absent = np.flatnonzero(row < 0)
    absent = absent[np.argsort(group[absent])]
    groups, base, sides = group[absent], paid[absent], side[absent]
    n_words, found = len(word.dictionary), []
    prices = np.tile(base, (n_words, 1))
    prices[row[row >= 0], np.searchsorted(groups, group[row >= 0])] = paid[row >= 0]

    levels, owners, column = [], [], np.zeros(prices.shape, np.int64)
    for g in range(len(groups) if n_words else 0):
        own, at = np.unique(prices[:, g], return_inverse=True)
        column[:, g] = at + len(owners)
        levels += own.tolist()
        owners += [g] * len(own)
    level, owner = np.array(levels, np.int64), np.array(owners, np.int64)
    indicators = np.zeros((n_words, len(level)), np.float32)  # sums of up to 2^24 ones are exact
    np.put_along_axis(indicators, column, 1, axis=1)

    of_side = [np.flatnonzero(sides[owner] == s) for s in range(1 + across)]
    for left, right in [of_side, of_side[::-1]] if across else [of_side * 2]:
        if len(left) and len(right):
            together = (indicators[:, left].T @ indicators[:, right]).astype(np.int64)
            priced = together * divergence(level[left][:, None], level[right][None, :])
            starts = [np.flatnonzero(np.diff(owner[columns], prepend=-1)) for columns in (left, right)]
            summed = np.add.reduceat(np.add.reduceat(priced, starts[0], axis=0), starts[1], axis=1)
            a, b = owner[left][starts[0]], owner[right][starts[1]]
            summed -= n_words * divergence(base[a][:, None], base[b][None, :])
            found.append((np.repeat(groups[a], len(b)), np.tile(groups[b], len(a)), summed.ravel()))
    columns = [np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in range(3)]
    langs = pa.repeat(key[3], len(columns[0]))
    return pa.table([langs, *map(pa.array, columns)], ["lang", "group", "other", "added"])


def audit_sources(
    docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", min_docs: int = 3, top_words: int = 200
) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source lies from its like, and the words that set it apart.

    Part ``pair`` ranks the other sources of the language by their divergence from the source.
    Part ``term`` ranks the words that the source uses more than its language does, the first
    ``top_words``. Words are runs of letters, A-Z in lower case; a language keeps those in at
    least ``min_docs`` of its documents. Null texts, languages and sources count as empty ones,
    a source without words takes part in pairs, and without kept words all pairs are 0. Equal
    values rank by their item in UTF-8 order.
    """
    ensure_checkpoints(docs.sparkSession)
    parts = count_words(docs, lang, source, text).repartition("word", "lang")
    counts = parts.groupBy("word", "lang", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    over = "over (partition by word, lang)"
    words = counts.select(
        "lang", "source", "word", "n",
        F.expr(f"sum(n) {over}").alias("lang_n"), F.expr(f"sum(n_docs) {over}").alias("in_docs"),
        F.expr(f"source = min(source) {over}").alias("first"),
    )
    words = words.where(F.col("in_docs") >= min_docs).drop("in_docs").checkpoint()

    names = [F.coalesce(c, F.lit("")).alias(c) for c in (lang, source)]
    totals = words.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("first_words"))
    groups = docs.select(*names).toDF("lang", "source").distinct().join(totals, ["lang", "source"], "left").na.fill(0)
    within = "over (partition by lang"
    groups = groups.select(
        "lang", "source", "total", F.expr(f"sum(first_words) {within})").alias("n_words"), F.expr(f"sum(total) {within})").alias("lang_total"),
        F.expr(f"row_number() {within} order by source) - 1L").alias("group"), F.expr(f"(count(*) {within}) - 1) div {GROUPS_PER_TILE}").alias("last_tile"),
    )
    groups = groups.withColumn("absent", price(F.lit(0), F.col("total"), F.col("n_words"))).checkpoint()
    priced = words.join(groups, ["lang", "source"]).withColumns(
        {"price": price(F.col("n"), F.col("total"), F.col("n_words")), "lang_price": price(F.col("lang_n"), F.col("lang_total"), F.col("n_words"))}
    )

    # Words of like frequency share a block, as they have few levels between them.
    like = F.floor(F.log2("lang_n"))
    block = F.expr(f"pmod(xxhash64(word), (n_words - 1) div {WORDS_PER_BLOCK} + 1)") * 64 + like
    present = priced.select("lang", "group", "last_tile", "word", "price", block.alias("block"))
    magnitudes = "sequence(0L, cast(log2(lang_total) as bigint))"
    blocks = F.expr(f"explode(flatten(transform(sequence(0L, (n_words - 1) div {WORDS_PER_BLOCK}), b -> transform({magnitudes}, m -> b * 64 + m))))").alias("block")
    absent = groups.where("n_words > 0").select("lang", "group", "last_tile", F.lit(None).cast("string").alias("word"), F.col("absent").alias("price"), blocks)
    tile = f"group div {GROUPS_PER_TILE}"
    meets = F.expr(f"transform(sequence(0L, last_tile), o -> struct(least(o, {tile}) as low, greatest(o, {tile}) as high, int({tile} > o) as side))")
    tiled = present.unionByName(absent).select("lang", "group", "word", "price", "block", F.inline(meets))
    added = tiled.groupBy("block", "low", "high", "lang").applyInArrow(price_tile, "lang string, group long, other long, added long")
    added = added.groupBy("lang", "group", "other").agg(F.sum("added").alias("added"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("group").alias("other"), F.col("absent").alias("other_absent"))
    pairs = groups.join(other, "lang").where("group != other").join(added, ["lang", "group", "other"], "left")

    apart = "(({0} - {1}) * ({0} - {1})) div {1}"
    total = F.expr(f"if(n_words > 0, n_words * ({apart.format('absent', 'other_absent')}) + added, 0L)")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", total.alias("value"))
    value = F.expr(apart.format("price", "lang_price")).alias("value")
    terms = priced.where("price > lang_price").select("lang", "source", F.lit("term").alias("part"), F.col("word").alias("item"), value)
    rank = F.expr("row_number() over (partition by lang, source order by value desc, item)")
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_words))
