"""Stored summaries of deliveries that answer any dashboard selection without reading the deliveries again.

A summary holds, per combination of the seven filter labels, the partial measures of the KPIs
and mergeable sketches of delivery ids, hours and costs. Summaries of one landing file after
another add up to those of all files at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscore.operators import metrics, selection

ID_BITS = 14  # distinct ids within 5 %, six standard errors
RANKS = 800  # quantiles within 1 % of the rank
QUANTILES = {"p50": 0.5, "p90": 0.9}


def summarize(clean: DataFrame) -> DataFrame:
    """One row per combination of filter labels."""
    ids = F.when(F.col("delivery_id").isNotNull(), F.xxhash64("delivery_id"))
    return clean.groupBy(*selection.SLICE_COLUMNS).agg(
        *metrics.partial_measures(),
        F.hll_sketch_agg(ids, ID_BITS).alias("_ids"),
        F.kll_sketch_agg_bigint("delivery_time_hours", RANKS).alias("_hours"),
        F.kll_sketch_agg_double("delivery_cost", RANKS).alias("_costs"),
    )


def merged_sketches() -> list[Column]:
    return [
        F.hll_union_agg("_ids").alias("_ids"),
        F.kll_merge_agg_bigint("_hours").alias("_hours"),
        F.kll_merge_agg_double("_costs").alias("_costs"),
    ]


def summary_columns() -> list[Column]:
    """The KPIs, exact, and the estimates; a quantile over no values is null."""
    hours = [F.when(F.col("_c_time") > 0, F.kll_sketch_get_quantile_bigint("_hours", F.lit(q))).alias(f"{p}_hours") for p, q in QUANTILES.items()]
    costs = [F.when(F.col("_c_cost") > 0, F.kll_sketch_get_quantile_double("_costs", F.lit(q))).alias(f"{p}_cost") for p, q in QUANTILES.items()]
    return [*metrics.kpi_projection(), F.hll_sketch_estimate("_ids").alias("approx_ids"), *hours, *costs]


def answer_views(summaries: DataFrame, views: DataFrame) -> DataFrame:
    """One row per saved view that selects anything."""
    matched = selection.match_views(summaries, views)
    return matched.groupBy("view_id").agg(*metrics.merged_measures(), *merged_sketches()).select("view_id", *summary_columns())


def answer_selection(summaries: DataFrame, picks: Mapping[str, Sequence[str] | None] | None) -> DataFrame:
    """One row for a selection; none if it selects nothing."""
    chosen = selection.filter_deliveries(summaries, picks).agg(*metrics.merged_measures(), *merged_sketches())
    return chosen.where("_n > 0").select(*summary_columns())
