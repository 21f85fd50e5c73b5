"""Digests of texts by their improbable features, to see how much of two texts is alike.

A feature is a window of bytes. Windows are ranked by the rarity of their entropy: how many
windows of the whole corpus have the same. Where a window is the rarest among its neighbours
often enough, it is selected, so edits elsewhere do not change the choice. Selected windows
enter Bloom filters; a full filter is followed by the next. Two digests are compared by the
bits that their filters share beyond what chance gives.

All steps work on a batch of texts at once; texts are parted by bytes that no text contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 16  # bytes of a feature
NEIGHBOURS = 32  # windows that compete with each other
SELECTED = 8  # of how many such competitions a feature must win
LEVELS = 256
DULL = 64  # entropy levels below this one
GAP = 64  # bytes between texts, more than a window or its neighbours
FILTER_BITS, FILTER_HASHES, FILTER_FEATURES = 2048, 5, 160
FILTER_BYTES = FILTER_BITS // 8
BATCH_BYTES = 512 << 10
MIX = np.uint64(0x9E3779B97F4A7C15)

# What one more byte of a kind adds to the sum of c * log2(c) over a window, in fixed point: sums do not depend on their order.
COUNTS = np.arange(WINDOW + 1, dtype=float)
WEIGHTS = np.round(65536 * COUNTS * np.log2(np.maximum(COUNTS, 1))).astype(np.int64)
GAINS = np.diff(WEIGHTS, prepend=0)


def lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, each followed by a gap; their starts, and how many windows each has.

    A text shorter than a window has one, which reaches into the gap.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + GAP)])[:-1]
    gap = b"\xff" * GAP
    data = np.frombuffer(gap.join([*texts, b""]) if texts else b"", np.uint8)
    return data, starts, np.where(sizes > 0, np.maximum(sizes - WINDOW + 1, 1), 0)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of the window at each place, from 0 to LEVELS - 1."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    ahead, behind = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for distance in range(1, WINDOW):
        same = data[distance:] == data[:-distance]
        ahead[:-distance] += same
        behind[distance:] += same
    # Sliding on by one byte adds the byte's gain among those behind it and takes that of the first among those ahead.
    entered, left = np.cumsum(GAINS[behind]), np.cumsum(GAINS[ahead])
    weight = entered[WINDOW - 1 :].copy()
    weight[1:] -= left[: len(data) - WINDOW]
    return (LEVELS - 1) - weight * (LEVELS - 1) // WEIGHTS[WINDOW]


def places_of(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[i], starts[i] + 1, ... for counts[i] places, one text after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def batches_of(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text) + GAP
        if size >= BATCH_BYTES:
            yield held
            held, size = [], 0
    yield held


def fit_rarity(docs: DataFrame, text: str = "text") -> list[int]:
    """The rank of each entropy level by the number of windows that have it, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for texts in batches_of(body for batch in batches for body in batch.column(0).to_pylist()):
            data, starts, counts = lay_out(texts)
            total += np.bincount(entropy_levels(data)[places_of(starts, counts)], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(total)], ["level", "n"])

    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).cast("binary"))
    found = dict(texts.mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n")).collect())
    return rank_levels([found.get(level, 0) for level in range(LEVELS)])


def rank_levels(counts: list[int]) -> list[int]:
    """The rank of each level, the rarest first; windows that mostly repeat one byte say little and come last."""
    order = sorted(range(LEVELS), key=lambda level: (level < DULL, counts[level], level))
    return [order.index(level) for level in range(LEVELS)]


def select_features(levels: np.ndarray, starts: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Places of the windows that are the rarest, and of equals the first, in at least SELECTED runs of NEIGHBOURS windows.

    A text with fewer windows than make such runs selects its rarest one.
    """
    places = places_of(starts, counts)
    never = np.iinfo(np.int64).max
    best = np.full(len(levels) + NEIGHBOURS, never)
    best[places] = (rarity[levels[places]] << 32) | places
    reach = 1
    while reach < NEIGHBOURS:
        step = min(reach, NEIGHBOURS - reach)
        best[:-step] = np.minimum(best[:-step], best[step:])
        reach += step
    contests = np.maximum(counts - NEIGHBOURS + 1, np.minimum(counts, 1))
    winners = best[places_of(starts, contests)] & 0xFFFFFFFF
    first = np.flatnonzero(np.diff(winners, prepend=-1))
    wins = np.diff(first, append=len(winners))
    few = np.repeat(contests < 2 * SELECTED, contests)[first]
    return winners[first][(wins >= SELECTED) | few]


def digests(texts: list[bytes], rarity: np.ndarray) -> list[bytes]:
    """Of each text its number of features in the last filter (two bytes) and its chained filters; empty texts have none."""
    data, starts, counts = lay_out(texts)
    chosen = select_features(entropy_levels(data), starts, counts, rarity)
    words = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen].view(np.uint64) if len(chosen) else np.zeros((0, 1), np.uint64)
    mixed = np.zeros(len(chosen), np.uint64)
    for column in words.T:
        mixed = (mixed ^ column ^ (mixed >> np.uint64(31))) * MIX
        mixed ^= mixed >> np.uint64(29)
    out, ends = [], np.searchsorted(chosen, np.append(starts, len(data)))
    for first, last in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        features = np.unique(mixed[first:last], return_index=True)[1]
        features = mixed[first:last][np.sort(features)]
        filters = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), bool)
        number = np.arange(len(features)) // FILTER_FEATURES
        for i in range(FILTER_HASHES):
            filters[number, (features >> np.uint64(11 * i)) & np.uint64(FILTER_BITS - 1)] = True
        held = len(features) - FILTER_FEATURES * (len(filters) - 1) if len(filters) else 0
        out.append(held.to_bytes(2, "big") + np.packbits(filters).tobytes() if len(filters) else b"")
    return out


def likeness(a: bytes, b: bytes) -> float:
    """0 to 1: how much of the digest with fewer filters is found in the other; equal digests give 1, an empty one 0 with any other."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    small, large = sorted((a, b), key=lambda digest: (len(digest), digest))
    small, last = np.frombuffer(small, np.uint8, offset=2).reshape(-1, FILTER_BYTES), int.from_bytes(small[:2], "big")
    large = np.frombuffer(large, np.uint8, offset=2).reshape(-1, FILTER_BYTES)
    own, other = (np.bitwise_count(side.view(np.uint64)).sum(1, dtype=float) for side in (small, large))
    best = np.zeros(len(small))
    for i, bits in enumerate(small.view(np.uint64)):
        shared = np.bitwise_count(large.view(np.uint64) & bits).sum(1, dtype=float)
        chance = own[i] * other / FILTER_BITS
        chance += 3 * np.sqrt(chance)  # the best of many filters shares more than the average one
        most = np.minimum(own[i], other)
        best[i] = np.clip((shared - chance) / np.maximum(most - chance, 1), 0, 1).max()
    features = np.full(len(small), FILTER_FEATURES)
    features[-1] = last
    return float((best * features).sum() / features.sum())


def fingerprint_texts(
    rows: DataFrame, rarity: list[int], texts: dict[str, str], compare: dict[str, tuple[str, str]] | None = None, carry: list[str] | None = None
) -> DataFrame:
    """``rows`` with a fingerprint in hex for each column of ``texts`` (column to result), and likenesses from 0 to 1.

    ``compare`` names a result for every two text columns to be compared. ``rarity`` comes from
    :func:`fit_rarity`; only fingerprints made with the same one can be compared. Equal texts have
    equal fingerprints and a likeness of 1. Null and empty texts have an empty fingerprint, like
    only to itself. ``carry`` names the columns to keep (default all); a kept column named like a
    result is replaced. Texts that repeat within a batch are read once.
    """
    compare = compare or {}
    results = [*texts.values(), *compare]
    kept = [f for f in rows.schema if f.name not in results and (carry is None or f.name in carry)]
    names, ranks = [f.name for f in kept], np.array(rarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[bytes, bytes] = {}
        for batch in batches:
            columns = {c: [body or b"" for body in batch.column(c).cast(pa.binary()).to_pylist()] for c in texts}
            distinct = dict.fromkeys(body for column in columns.values() for body in column)
            made = {body: made[body] for body in distinct if body in made}
            for some in batches_of(body for body in distinct if body not in made):
                made.update(zip(some, digests(some, ranks), strict=True))
            prints = [pa.array([made[body].hex() for body in columns[c]], pa.string()) for c in texts]
            alike = [pa.array([likeness(made[x], made[y]) for x, y in zip(columns[a], columns[b], strict=True)], pa.float64()) for a, b in compare.values()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *prints, *alike], [*names, *results])

    schema = T.StructType([*kept, *(T.StructField(c, T.StringType()) for c in texts.values()), *(T.StructField(c, T.DoubleType()) for c in compare)])
    return rows.select(*dict.fromkeys([*names, *texts])).mapInArrow(run, schema)
