"""Comparisons within lanes: who would do better on the same work, and which promises would hold."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscore.operators.landing import utc_day
from fleetscore.operators.metrics import EXACT_SUM

PARTNER_LANE = ("region", "delivery_mode", "weather_condition", "distance_band")
PROMISE_LANE = ("region", "delivery_mode", "distance_band")


def partner_reallocation(features: DataFrame, lane: tuple[str, ...] = PARTNER_LANE) -> DataFrame:
    """Per partner, its service and cost beside what the other partners reach on the same lanes.

    A partner's peers on a lane are the lane's totals without its own, so rows never meet each
    other: everything follows from one row per lane and partner. Lanes served by one partner
    alone compare nothing; a partner with only such lanes has null figures.
    """
    own = features.groupBy(*lane, "delivery_partner").agg(
        F.count("*").alias("n"),
        F.sum("is_on_time").alias("on_time"),
        F.count("delivery_cost").alias("n_costs"),
        F.coalesce(F.sum(F.col("delivery_cost").cast(EXACT_SUM)), F.lit(0).cast(EXACT_SUM)).alias("costs"),
    )
    others = {f"other_{c}": F.expr(f"sum({c}) over (partition by {', '.join(lane)}) - {c}") for c in ("n", "on_time", "n_costs", "costs")}
    compared = own.withColumns(others)
    rows = F.when(F.col("other_n") > 0, F.col("n"))
    priced = F.when(F.col("other_n_costs") > 0, F.col("n_costs"))

    def peers(value: str, count: str) -> Column:
        return F.try_divide(F.col(f"other_{value}").cast("double"), F.col(f"other_{count}").cast("double"))

    def mean(total: Column, count: Column) -> Column:
        return F.try_divide(F.sum(total).cast("double"), F.sum(count).cast("double"))

    return compared.groupBy("delivery_partner").agg(
        F.sum("n").alias("deliveries"),
        F.coalesce(F.sum(rows), F.lit(0)).cast("long").alias("compared"),
        (mean(F.when(F.col("other_n") > 0, F.col("on_time")), rows) * 100).alias("on_time_pct"),
        (mean(rows * peers("on_time", "n"), rows) * 100).alias("peer_on_time_pct"),
        mean(F.when(F.col("other_n_costs") > 0, F.col("costs")), priced).alias("avg_cost"),
        mean(priced * peers("costs", "n_costs"), priced).alias("peer_avg_cost"),
    )


def promise_hours(features: DataFrame, kept: float = 0.9, lane: tuple[str, ...] = PROMISE_LANE) -> DataFrame:
    """Per lane and month, the promise that a share ``kept`` of the month before would have met, and how it fares.

    Rows become counts per whole hour first; proposals and their outcome are read off these.
    """
    used = features.where("recorded_at is not null and delivery_time_hours is not null and expected_time_hours is not null")
    month = F.trunc(utc_day("recorded_at"), "month").alias("month")
    # Null bands are one lane; a join needs a value for them.
    keys = [F.coalesce(c, F.lit("")).alias(c) for c in lane]
    hours = used.groupBy(*keys, month, F.col("delivery_time_hours").alias("hours")).agg(
        F.count("*").alias("n"),
        F.sum("expected_time_hours").alias("promised"),
        F.count_if(F.col("delivery_time_hours") <= F.col("expected_time_hours")).alias("kept"),
    )
    group = f"partition by {', '.join(lane)}, month"
    running = hours.withColumns({"within": F.expr(f"sum(n) over ({group} order by hours)"), "total": F.expr(f"sum(n) over ({group})")})
    enough = F.when(F.col("within") >= F.col("total") * F.lit(Decimal(str(kept))), F.col("hours"))
    proposed = running.groupBy(*lane, F.add_months("month", 1).alias("month")).agg(F.max("total").alias("based_on"), F.min(enough).alias("proposed_hours"))
    own = hours.join(proposed, [*lane, "month"], "full").groupBy(*lane, "month", "based_on", "proposed_hours")
    n = F.coalesce(F.sum("n"), F.lit(0))
    within = F.sum(F.when(F.col("hours") <= F.col("proposed_hours"), F.col("n")).when(F.col("proposed_hours").isNotNull(), F.lit(0)))
    figures = own.agg(
        n.cast("long").alias("deliveries"),
        F.try_divide(F.sum("promised").cast("double"), n.cast("double")).alias("avg_promised_hours"),
        (F.try_divide(F.sum("kept").cast("double"), n.cast("double")) * 100).alias("kept_pct"),
        (F.try_divide(within.cast("double"), n.cast("double")) * 100).alias("proposed_kept_pct"),
    )
    lanes = [F.when(F.col(c) != "", F.col(c)).alias(c) if c.endswith("_band") else F.col(c) for c in lane]
    return figures.select(
        *lanes, "month", "deliveries", "avg_promised_hours", "kept_pct", F.coalesce("based_on", F.lit(0)).cast("long").alias("based_on"),
        F.col("proposed_hours").cast("long"), "proposed_kept_pct",
    )
