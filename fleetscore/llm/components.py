"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscore.llm.common import ensure_checkpoints


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge; the component is its smallest node.

    ``edges`` has two columns of one orderable type. Nodes tell their larger neighbours,
    then their smaller ones, about the smallest node they know, until every node points
    to its component's smallest; the number of rounds grows with the logarithm of the
    longest path. Each round is checkpointed, so a lost executor costs one round.
    """
    ensure_checkpoints(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node != low").distinct().checkpoint()
    before = None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()) != before:
        before = now
        both = links.union(links.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node").where("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        links = small.union(least).distinct().checkpoint()
    return links.select("node", F.col("low").alias("component")).union(
        links.select("low", F.col("low").alias("component")).distinct()
    )
