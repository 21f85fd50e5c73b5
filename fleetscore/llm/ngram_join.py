"""Exact similarity join of documents on word n-grams (Jaccard), and the groups it links.

Similarities are exact, and no list of pairs is ever built. A link between large sets can only
be missed by the chance that step 2 bounds:

1. A document becomes its set of hashed n-grams; documents with equal sets are one class.
2. Linked documents share a key. For small sets, all n-grams are put in one order, from rare
   to common: two sets that reach a threshold of 85 % share one of their first 15 % and one
   more, whatever the order, so a phrase that many texts repeat is no key. For larger sets
   the hash range is cut into segments whose content is the key. By a bound on random hashes,
   one well-filled segment without a difference is missing in less than one pair of 10^10.
   Sizes fall into bands, each with its own cut; sets near the upper edge of a band also
   join the next.
3. Classes that share a key, directly or in a chain, form a candidate group. Its
   members meet in size-banded tiles; a group beyond a tile's capacity is cut into
   buckets, and every two of them whose sizes are compatible share a tile.
4. In a tile, hashed bitmaps bound the overlap of two sets from above; sets that could
   reach the threshold are intersected exactly, unless they are connected already.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscore.llm.common import ensure_checkpoints, measure_rows
from fleetscore.llm.components import connected_components

BAND = 1.5
TILE_SHINGLES = 2_000_000
CACHED_WORDS = 300_000
LOST_LINKS = 1e-10
SHORT = 150  # n-grams of a set whose rarest ones are its keys
SLOTS, SLOT_PARTS = 1 << 18, 16
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: bytes | None, n: int, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct hashes of all n-word sequences; a shorter text is one sequence."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = min(n, len(ids))
    mixed = np.zeros(len(ids) - n + 1, np.uint64)
    for i in range(n):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX + ids[i : len(ids) - n + 1 + i]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def digest(found: np.ndarray) -> bytes | None:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None


def band_of(size: int) -> int:
    return int(math.log(size) / math.log(BAND) + 1e-9)


def at_least(least: int, n: int, p: float) -> float:
    """P(X >= least) for X ~ Binomial(n, p)."""
    term, below = (1 - p) ** n, 0.0
    for k in range(least):
        below += term
        term *= (n - k) / (k + 1) * p / (1 - p)
    return max(0.0, 1 - below)


@lru_cache(maxsize=None)
def segmentation(band: int, percent: int) -> tuple[int, int]:
    """Into how many segments a band's sets are cut, and how many n-grams a segment needs to count.

    A pair that just reaches the threshold has a union between the two sizes below. A
    segment serves it if no difference and enough common n-grams fall into it. Of all
    cuts that fail a pair with a chance below LOST_LINKS, the one with the fewest keys wins.
    """
    most = BAND ** (band + 1)
    unions = [math.ceil(most / BAND), math.ceil(200 * most / (100 + percent))]
    differences = unions[1] * (100 - percent) // 100
    best, fewest = (differences + 5 + differences // 10, 1), math.inf
    for count in range(8, differences + 6, 1 + differences // 50):
        for least in range(1, 2 + int(most / count)):
            served = [
                (1 - 1 / count) ** (u * (100 - percent) / 100) * at_least(least, u * percent // 100, 1 / count) for u in unions
            ]
            if count * math.log1p(-min(served)) > math.log(LOST_LINKS):
                break
            keys = count * at_least(least, int(most), 1 / count)
            if keys < fewest:
                best, fewest = (count, least), keys
    return best


def segment_keys(found: np.ndarray, percent: int, commonness: np.ndarray) -> np.ndarray:
    """Keys of which any two linked but different sets share one at least."""
    size, keys = len(found), []
    if size * (100 - percent) < percent:  # too small to be linked to any other set
        return np.zeros(0, np.int64)
    band = band_of(size)
    mixed = (found ^ (found >> np.uint64(32))) * MIX
    for b in [band, band + 1] if size * 100 >= percent * BAND ** (band + 1) else [band]:
        if BAND ** (b + 1) <= SHORT:
            order = np.argsort(commonness[found & np.uint64(len(commonness) - 1)], kind="stable")  # equals stay in the order of their hashes
            parts = mixed[order[: size - -(-size * percent // 100) + 1]]
        else:
            count, least = segmentation(b, percent)
            segment = ((found >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            starts = np.concatenate([[0], np.flatnonzero(np.diff(segment)) + 1])
            parts = np.add.reduceat(mixed, starts)[np.diff(starts, append=size) >= least]
        keys.append(((parts ^ (parts >> np.uint64(30))) + np.uint64(b)) * MIX)
    return np.concatenate(keys).view(np.int64)


def count_ngrams(docs: DataFrame, text: str, n: int) -> np.ndarray:
    """How common the n-grams of each hash slot are in all short texts: the number of binary digits of their count.

    Counts only decide the order of n-grams, so slots may be shared. A task adds one array of
    fixed size, and so does the driver's result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, total = WordHashes(), np.zeros(SLOTS, np.int64)
        for batch in batches:
            held, size = [], 0
            for body in batch.column(0).to_pylist():
                if len((body or b"").split(None, 2 * SHORT)) <= 2 * SHORT:  # repeats make a set smaller than its text
                    held.append(shingles(body, n, hashes))
                    size += len(held[-1])
                if size > SLOTS:
                    total += np.bincount((np.concatenate(held) & np.uint64(SLOTS - 1)).view(np.int64), minlength=SLOTS)
                    held, size = [], 0
            if held:
                total += np.bincount((np.concatenate(held) & np.uint64(SLOTS - 1)).view(np.int64), minlength=SLOTS)
        parts = [part.tobytes() for part in np.split(total, SLOT_PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLOT_PARTS)), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(counts, np.int64) for counts in parts["counts"].to_pylist()], axis=0)
        digits = np.ceil(np.log2(total + 1)).astype(np.uint8).tobytes()
        return pa.table({"part": parts["part"][:1], "digits": pa.array([digits], pa.binary())})

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(count, "part long, counts binary")
    found = dict(counted.groupBy("part").applyInArrow(add, "part long, digits binary").collect())
    return np.concatenate([np.frombuffer(found.get(part, bytes(SLOTS // SLOT_PARTS)), np.uint8) for part in range(SLOT_PARTS)])


def describe(n: int, percent: int, commonness: np.ndarray) -> Callable[[], Callable[[bytes | None], tuple]]:
    def start() -> Callable[[bytes | None], tuple]:
        hashes, seen = WordHashes(), set()

        def measure(text: bytes | None) -> tuple:
            found = shingles(text, n, hashes)
            own = digest(found)
            fresh = own is not None and own not in seen  # copies in a task add nothing
            seen.add(own)
            node = int.from_bytes(own[:8], "little", signed=True) if own else None
            return len(found), own, node, segment_keys(found, percent, commonness) if fresh else []

        return measure

    return start


def link_tile(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> np.ndarray:
    """For each set the number of the first set it is connected to; pairs on one side meet only if all are on it."""
    sizes = np.array([len(s) for s in sets])
    width = 64 << max(0, int(2 * sizes.max() - 1).bit_length() - 6)
    bits = np.zeros((len(sets), width // 64), np.uint64)
    for i, found in enumerate(sets):
        row = np.zeros(width, bool)
        row[found & np.uint64(width - 1)] = True
        bits[i] = np.packbits(row).view(np.uint64)
    roots, order, one_sided = np.arange(len(sets)), np.argsort(sizes, kind="stable"), len(np.unique(sides)) == 1
    for at, i in enumerate(order.tolist()):
        first = np.searchsorted(sizes[order[:at]] * 100, percent * sizes[i])
        near = order[first:at]
        near = near[(roots[near] != roots[i]) & (one_sided | (sides[near] != sides[i]))]
        own, other = bits[i], bits[near]
        most = np.minimum(
            sizes[i] - np.bitwise_count(own & ~other).sum(1, dtype=int),
            sizes[near] - np.bitwise_count(other & ~own).sum(1, dtype=int),
        )
        enough = (percent * (sizes[near] + sizes[i]) + 99 + percent) // (100 + percent)
        rank = np.argsort(enough - most, kind="stable")
        for j in near[rank[(most >= enough)[rank]]].tolist():
            if roots[j] != roots[i]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if common * (100 + percent) >= percent * (sizes[i] + sizes[j]):
                    low, high = sorted((roots[i], roots[j]))
                    roots[roots == high] = low
    return roots


def tile_columns(percent: int) -> str:
    """SQL for the tiles of one class, from its band, size, bucket and the buckets of its group's bands."""
    upper = f"size * 100 >= {percent} * pow({BAND}, band + 1)"
    lower = f"size * {percent} <= 100 * pow({BAND}, band)"
    tile = "named_struct('low', {}, 'across', {}, 'i', {}, 'j', {}, 'side', {})"
    others = "transform(sequence(0L, buckets[{}] - 1), o -> {})"
    own = others.format("band", tile.format("band", "false", "least(o, bucket)", "greatest(o, bucket)", "int(o < bucket)"))
    up = others.format("band + 1", tile.format("band", "true", "bucket", "o", "0"))
    down = others.format("band - 1", tile.format("band - 1", "true", "o", "bucket", "1"))
    none = f"filter({own}, t -> false)"
    return (
        f"concat({own}, if({upper} and map_contains_key(buckets, band + 1), {up}, {none}),"
        f" if({lower} and map_contains_key(buckets, band - 1), {down}, {none}))"
    )


def link_documents(
    docs: DataFrame,
    n: int = 5,
    percent: int = 80,
    key: str = "doc_id",
    text: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Per document: ``key``, ``n_shingles`` and ``component_id``, the smallest key it is linked with.

    Documents are linked when their sets of distinct n-word sequences (A-Z in lower case,
    ASCII white space between words) share at least ``percent`` % of their union. A text
    without words has no sequences and is linked with nothing, not even its like. A null
    key is no component's smallest unless all its keys are null.
    """
    if percent * BAND < 100:
        raise ValueError("linked sets would lie more than one size band apart")
    ensure_checkpoints(docs.sparkSession)
    kinds = {"n_shingles": T.LongType(), "digest": T.BinaryType(), "node": T.LongType(), "keys": T.ArrayType(T.LongType())}
    described = measure_rows(docs, [text], kinds, describe(n, percent, count_ngrams(docs, text, n)), [key]).checkpoint()
    sets = described.drop("keys")

    shared = described.select("node", F.explode("keys").alias("segment"))
    first = F.expr("min(node) over (partition by segment order by node)")
    groups = connected_components(shared.select("node", first.alias("first")).where("node != first"))

    classes = sets.join(groups.withColumnRenamed("component", "group"), "node").groupBy("group", "digest", "n_shingles")
    members = classes.agg(F.min(key).alias("member")).withColumnRenamed("n_shingles", "size")
    members = members.withColumn("band", F.expr(f"int(ln(size) / ln({BAND}) + 1e-9)")).checkpoint()
    capacity = F.ceil(F.sum("size") / F.lit(tile_shingles)).alias("buckets")
    bands = members.groupBy("group", "band").agg(capacity).groupBy("group")
    bands = bands.agg(F.map_from_entries(F.collect_list(F.struct("band", "buckets"))).alias("buckets"))
    placed = members.join(bands, "group").withColumn("bucket", F.expr("pmod(xxhash64(digest), buckets[band])"))
    placed = placed.select("group", "digest", "member", F.expr(tile_columns(percent)).alias("tiles"))

    def link(tile: pa.Table) -> pa.Table:
        hashes, found, sides = WordHashes(), {}, {}
        for own, body, side in zip(*(tile.column(c).to_pylist() for c in ("digest", "body", "side")), strict=True):
            if own not in found and digest(words := shingles(body, n, hashes)) == own:
                found[own], sides[own] = words, side
        names = list(found)
        roots = link_tile(list(found.values()), np.array(list(sides.values())), percent) if len(names) > 1 else []
        edges = [(names[i], names[root]) for i, root in enumerate(roots) if i != root]
        return pa.table({"a": pa.array([a for a, _ in edges], pa.binary()), "b": pa.array([b for _, b in edges], pa.binary())})

    texts = docs.select(F.col(key).alias("member_key"), F.col(text).cast("binary").alias("body"))
    tiles = texts.join(placed, F.col("member_key").eqNullSafe(F.col("member"))).select("group", "digest", "body", F.inline("tiles"))
    linked = connected_components(tiles.groupBy("group", "low", "across", "i", "j").applyInArrow(link, "a binary, b binary"))

    smallest = sets.where("digest is not null").groupBy("digest").agg(F.min(key).alias("smallest"), F.count("*").alias("copies"))
    smallest = smallest.join(linked.withColumnRenamed("node", "digest"), "digest", "left").where("copies > 1 or component is not null")
    smallest = smallest.withColumn("component", F.coalesce("component", "digest")).checkpoint()
    components = smallest.groupBy("component").agg(F.min("smallest").alias("component_id"))
    of_class = smallest.select("digest", "component").join(components, "component").drop("component")
    result = sets.join(of_class, "digest", "left")
    return result.select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))
