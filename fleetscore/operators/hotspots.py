"""Root causes of delay: combinations of conditions that run later than any of their parts explains."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscore.schema import SCORECARD_DIMENSIONS

LARGEST = 3


def delay_hotspots(
    features: DataFrame,
    min_rows: int = 100,
    min_excess: float = 0.05,
    min_deviations: float = 3.0,
    dimensions: tuple[str, ...] = SCORECARD_DIMENSIONS,
) -> DataFrame:
    """Combinations of one to three values whose share of delayed rows stands out from every part of them.

    ``base`` is the highest share among all rows and the combination's parts of any size. Rows
    are counted per full set of values first, then per combination. A part has at least as many
    rows as the whole, so combinations below ``min_rows`` are dropped before any comparison; the
    base grows size by size, each time from the parts that lack a single value.
    """
    slices = features.groupBy(*dimensions).agg(F.count("*").alias("n"), F.sum("is_delayed").alias("late"))
    sets = [[F.col(d) for d in chosen] for size in range(1, LARGEST + 1) for chosen in combinations(dimensions, size)]
    counted = slices.groupingSets(sets, *dimensions).agg(F.sum("n").alias("deliveries"), F.sum("late").alias("delayed_count"), F.grouping_id().alias("unset"))
    # A value that is set but null is a missing band, which is no condition.
    filled = reduce(Column.__add__, [F.col(d).isNotNull().cast("int") for d in dimensions])
    size = len(dimensions) - F.bit_count("unset")
    found = counted.where((F.col("deliveries") >= min_rows) & (filled == size)).withColumns(
        {"size": size, "rate": F.col("delayed_count") / F.col("deliveries"), "name": F.to_json(F.struct(*dimensions))}
    )
    found = found.drop("unset").checkpoint()

    network = slices.agg((F.sum("late") / F.sum("n")).alias("base"))
    judged = found.where("size = 1").join(F.broadcast(network))
    results = [judged]
    for size_now in range(2, LARGEST + 1):
        known = judged.select(F.col("name").alias("part"), F.greatest("rate", "base").alias("part_rate"))
        own = found.where(F.col("size") == size_now)
        without = lambda left_out: F.to_json(F.struct(*[F.when(F.lit(d != left_out), F.col(d)).alias(d) for d in dimensions]))
        parts = F.array_compact(F.array(*[F.when(F.col(d).isNotNull(), without(d)) for d in dimensions]))
        bases = own.select("name", F.explode(parts).alias("part")).join(known, "part").groupBy("name").agg(F.max("part_rate").alias("base"))
        judged = own.join(bases, "name")
        results.append(judged.select(*results[0].columns))
    excess = F.col("rate") - F.col("base")
    deviation = F.sqrt(F.col("base") * (1 - F.col("base")) / F.col("deliveries"))
    late = reduce(DataFrame.unionByName, results).where((excess > min_excess) & (excess > min_deviations * deviation))
    return late.select(
        *dimensions, "deliveries", "delayed_count", (F.col("rate") * 100).alias("delayed_pct"), (F.col("base") * 100).alias("base_pct"),
        (F.col("delayed_count") - F.col("base") * F.col("deliveries")).alias("excess_delayed"),
    )
