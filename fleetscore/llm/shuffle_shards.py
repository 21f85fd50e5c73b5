"""A uniform shuffle into shards whose sizes are exact.

Of all ways to deal the rows to shards of given sizes, each is equally likely. How many
rows of partition p go to shard s is drawn first, as a matrix with hypergeometric
entries; then each partition permutes its own rows and deals them out by those counts,
and each shard permutes what it gets. No row has to meet all others. Permutations are
keyed bijections on the row numbers, so a task that runs again places its rows the same.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscore.llm.common import ensure_checkpoints, row_of_file

# More partitions than this share rows of the matrix, which keeps it small enough to broadcast.
MATRIX_ROWS = 4096
# Ranges of fewer rows are not worth a task of their own.
RANGE_ROWS = 1000
MIX = np.uint64(0x9E3779B97F4A7C15)


def hypergeometric(good: int, bad: int, draws: int, rng: np.random.Generator) -> int:
    """How many of ``draws`` rows out of good + bad are good; exact inversion around the mean, at any size."""
    total = good + bad
    if not draws or not good:
        return 0
    mean = draws * good / total
    spread = 12 * np.sqrt(mean * (bad / total) * ((total - draws) / max(1, total - 1))) + 12
    low, high = max(0, draws - bad, int(mean - spread)), min(draws, good, int(mean + spread) + 1)
    k = np.arange(low, high, dtype=float)
    logs = np.concatenate([[0.0], np.cumsum(np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1)))])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], "right"))


def communication_matrix(rows: np.ndarray, shards: np.ndarray, seed: int) -> np.ndarray:
    """How many rows each partition sends to each shard; the margins are ``rows`` and ``shards``."""
    rng, left = np.random.default_rng(seed), shards.copy()
    matrix = np.zeros((len(rows), len(shards)), np.int64)
    for p, n in enumerate(rows.tolist()):
        rest = int(left.sum())
        for s, room in enumerate(left.tolist()):
            rest -= room
            matrix[p, s] = hypergeometric(room, rest, n, rng)
            n -= matrix[p, s]
        left -= matrix[p]
    return matrix


def permute(places: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. n - 1: Feistel rounds, repeated for results beyond n."""
    half = np.uint64(max(1, (int(n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = places.astype(np.uint64)
    todo = np.arange(len(out))
    keys = np.random.default_rng(key).integers(0, 2**63, 6, np.uint64)
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            mixed = (right + k) * MIX
            mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 42, from_files: bool = False) -> DataFrame:
    """``rows`` with ``shard`` and ``slot`` (the place in the shard, gapless from 0), laid out in that order.

    Shard sizes differ by one row at most. Every row, repeated or null, is placed once;
    columns named shard or slot are replaced. The order of rows must not change between
    counting and dealing. With ``from_files``, ``rows`` is a whole table as read from files,
    whose rows are fixed already, and files stand for partitions; other rows are checkpointed
    first. The driver holds one number per partition or file, and the matrix.
    """
    ensure_checkpoints(rows.sparkSession)
    kept = rows.drop("shard", "slot")
    origin, number = "__origin", "__number"
    if from_files:
        fixed = kept.withColumns({origin: row_of_file()["file"], number: row_of_file()["row"]})
    else:
        row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        fixed = kept.withColumns({origin: F.spark_partition_id().cast("long"), number: row}).checkpoint()
    counts = dict(fixed.groupBy(origin).count().collect())
    total = sum(counts.values())
    sent, begin = np.zeros(min(MATRIX_ROWS, len(counts) + 1), np.int64), {}
    for place, p in enumerate(sorted(counts)):
        row = place % len(sent)
        begin[p] = row, int(sent[row])
        sent[row] += counts[p]
    sizes = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    matrix = communication_matrix(sent, sizes, seed)
    plan = rows.sparkSession.sparkContext.broadcast((begin, sent, sizes, matrix, np.cumsum(matrix, axis=0) - matrix))

    @F.pandas_udf("shard int, slot long")
    def deal(origins: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        begin, sent, sizes, matrix, before = plan.value
        shard, slot = np.zeros(len(origins), np.int32), np.zeros(len(origins), np.int64)
        origins, numbers = origins.to_numpy(), numbers.to_numpy()
        for p in np.unique(origins).tolist():
            here, (row, first) = np.flatnonzero(origins == p), begin[p]
            place = permute(numbers[here] + first, int(sent[row]), seed * 1_000_003 + row)
            ends = np.cumsum(matrix[row])
            shard[here] = np.searchsorted(ends, place, "right")
            slot[here] = place - (ends - matrix[row])[shard[here]] + before[row, shard[here]]
        for s in np.unique(shard).tolist():
            here = shard == s
            slot[here] = permute(slot[here], int(sizes[s]), seed * 1_000_003 + MATRIX_ROWS + s)
        return pd.DataFrame({"shard": shard, "slot": slot})

    # Only the row numbers go to Python. All places are known, so no sample of the rows has to find the ranges.
    dealt = fixed.withColumn(origin, deal(origin, number)).withColumns({"shard": F.col(origin)["shard"], "slot": F.col(origin)["slot"]}).drop(origin, number)
    parts = max(1, min(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // RANGE_ROWS)))
    larger = total % shards
    place = F.col("shard") * F.lit(total // shards) + F.least("shard", F.lit(larger)) + F.col("slot")
    ranged = dealt.repartitionById(parts, F.floor(place * F.lit(parts) / F.lit(max(1, total))).cast("int"))
    return ranged.sortWithinPartitions("shard", "slot")
