"""Mix sources to target weights by budgets handed down a tree such as domain - language - source.

A node shares its token budget among its children by their weights. A child that cannot
fill its share, even by repeating its documents ``max_epochs`` times, leaves the rest to
its siblings; only what all siblings together cannot fill goes back to the level above.
A leaf takes whole epochs of its documents and then a prefix, by tokens, of one more epoch
in seeded random order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscore.llm.common import ensure_checkpoints

# A leaf's hashed order is cut into this many ranges; only the range where the budget ends is sorted.
RANGES = 4096
# A hundred bytes each: trees up to this size are sent to every executor.
BROADCAST_LEAVES = 100_000

# Sources are numbered feeds; those from 10 on are licensed collections, the others crawls.
TREE = {
    "domain": r"if(try_cast(regexp_extract(source, '(\\d+)$') as int) >= 10, 'licensed', 'crawl')",
    "lang": "lang",
    "source": "source",
}
TARGETS = {"domain": {"crawl": 0.6, "licensed": 0.4}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}


def share(budget: float, weights: pd.Series, room: pd.Series) -> pd.Series:
    """``budget`` split by weight, no part above its room; what one cannot take the others get."""
    given = pd.Series(0.0, weights.index)
    need = (room / weights.where(weights > 0)).fillna(float("inf")).sort_values(kind="stable")
    rest, weight = budget, float(weights.sum())
    for child in need.index:
        part = rest * weights[child] / weight if weight > 0 else 0.0
        given[child] = min(part, room[child])
        rest, weight = rest - given[child], weight - weights[child]
    return given


def split_by_weight(level: str, weights: dict[str, float], by_size: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def split(children: pd.DataFrame) -> pd.DataFrame:
        children = children.sort_values(level, ignore_index=True)
        own = children[level].map(lambda name: float(weights.get(name, 1.0)))
        if by_size:  # the named nodes share by weight what they hold together; room is in proportion to tokens
            named, room = children[level].isin(list(weights)), children["room"]
            total = own[named].sum()
            own = room.where(~named, own * (room[named].sum() / total if total else 0.0))
        return children.assign(budget=share(children["budget"].iloc[0], own, children["room"]))

    return split


def leaf_budgets(
    leaves: DataFrame,
    levels: list[str],
    weights: Mapping[str, Mapping[str, float]],
    tokens: int,
    max_epochs: float,
    by_size: bool = False,
) -> DataFrame:
    """``leaves`` (levels and n_tokens) with the ``budget`` of each; one small grouped step per level."""
    nodes = leaves.withColumn("room", F.col("n_tokens") * F.lit(float(max_epochs)))
    budgets = None
    for depth, level in enumerate(levels):
        above, here = levels[:depth], levels[: depth + 1]
        children = nodes.groupBy(*here).agg(F.sum("room").alias("room"))
        children = children.join(budgets, above) if above else children.withColumn("budget", F.lit(float(tokens)))
        split = split_by_weight(level, dict(weights.get(level, {})), by_size)
        budgets = children.groupBy(*above).applyInPandas(split, children.schema).drop("room")
    return leaves.join(budgets, levels)


def mix_to_weights(
    docs: DataFrame,
    levels: Mapping[str, str],
    weights: Mapping[str, Mapping[str, float]],
    budget: int | None = None,
    n_tokens: Column | None = None,
    max_epochs: float = 4,
    by_size: bool = False,
    seed: int = 42,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The chosen rows of ``docs``, one per epoch that uses them, with ``epoch`` from 0.

    ``levels`` names the tree's levels from the top, each with the SQL expression that
    gives a document's node; null nodes are called "unknown". ``weights[level][node]`` is a
    node's weight among its siblings, 1 if not named. With ``by_size``, nodes not named keep
    the share of tokens that they hold among their siblings, and the named ones divide the
    rest by weight, so only named nodes shift the mixture. ``budget`` counts tokens (default:
    as many as there are), and a document's tokens are its words unless ``n_tokens`` says
    otherwise. Documents without tokens cost nothing and stay once, in epoch 0, where
    their leaf has a budget. Rows alike in key and text are taken together. Two slim
    passes find, for each leaf, where its last epoch ends; the texts then only meet that.
    """
    ensure_checkpoints(docs.sparkSession)
    names = [f"__{level}" for level in levels]
    nodes = {f"__{level}": F.coalesce(F.expr(node).cast("string"), F.lit("unknown")) for level, node in levels.items()}
    count = F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")) if n_tokens is None else n_tokens, F.lit(0))
    slim = docs.select(
        F.struct(*(node.alias(name) for name, node in nodes.items())).alias("at"),
        count.cast("long").alias("n_tokens"),
        F.xxhash64(key, text).alias("row"),
    ).select("at.*", "n_tokens", "row").checkpoint()
    leaves = slim.groupBy(*names).agg(F.sum("n_tokens").alias("n_tokens")).checkpoint()
    total = budget if budget is not None else leaves.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    targets = {f"__{level}": dict(named) for level, named in weights.items()}
    budgets = leaf_budgets(leaves, names, targets, total, max_epochs, by_size)
    tokens = F.round("budget")  # a share that is a whole epoch must not miss it by a rounding error
    whole = F.coalesce(F.floor(F.try_divide(tokens, "n_tokens")), F.lit(0)).cast("long")
    budgets = budgets.select(*names, "budget", whole.alias("epochs"), (tokens - whole * F.col("n_tokens")).alias("rest"))
    budgets = budgets.checkpoint()

    def order(row: Column) -> Column:
        return F.xxhash64(F.lit(seed), F.col("epochs"), row)

    in_range = F.shiftright("place", 64 - RANGES.bit_length() + 1)
    placed = slim.join(budgets, names).select(*names, "n_tokens", "rest", order(F.col("row")).alias("place"))
    ranges = placed.groupBy(*names, "rest", in_range.alias("range")).agg(F.sum("n_tokens").alias("n_tokens"))
    upto = F.sum("n_tokens").over(Window.partitionBy(*names).orderBy("range"))
    ends = ranges.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("n_tokens"))
    ends = ends.where("before <= rest and upto > rest")
    last = placed.withColumn("range", in_range).join(ends.select(*names, "range", "before"), [*names, "range"])
    running = F.col("before") + F.sum("n_tokens").over(Window.partitionBy(*names).orderBy("place"))
    # The first document that no longer fits bounds the prefix; a leaf without one takes none beyond whole epochs.
    cuts = last.withColumn("upto", running).where("upto > rest").groupBy(*names).agg(F.min("place").alias("cut"))
    plan = budgets.join(cuts, names, "left").checkpoint()
    if plan.count() <= BROADCAST_LEAVES:  # else the texts are shuffled to meet their leaves
        plan = F.broadcast(plan)
    chosen = docs.drop("epoch").withColumns({**nodes, "__row": F.xxhash64(key, text), "__count": count}).join(plan, names)
    extra = (order(F.col("__row")) < F.col("cut")).cast("long")
    free = F.when((F.col("__count") == 0) & (F.col("budget") > 0), F.lit(1))
    copies = F.coalesce(free, F.col("epochs") + F.coalesce(extra, F.lit(0))).cast("int")
    epochs = F.when(copies > 0, F.sequence(F.lit(0), copies - 1))
    kept = [c for c in docs.columns if c != "epoch"]
    return chosen.select(*kept, F.explode(epochs).alias("epoch"))
