"""Rankings, extremes, spreads, tiers and comparisons over scorecards.

These run on scorecards (one row per dimension value), never on delivery rows.
Arg-extremes are a ``min`` over a struct whose first field is the sort key and
second the member, so ties go to the alphabetically first member and nulls are
skipped. Network values reach member rows as scalar subqueries: a one-row
aggregate evaluated once and shipped to every task as a constant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscore.functions.expressions import pct

# Arg-extreme picks: (pick, dimension, measure, direction).
EXTREME_PICKS = (
    ("E1", "delivery_partner", "on_time_pct", "max"),
    ("E2", "delivery_partner", "on_time_pct", "min"),
    ("E3", "delivery_partner", "avg_cost", "max"),
    ("E4", "delivery_partner", "avg_cost", "min"),
    ("E5", "region", "delayed_pct", "max"),
    ("E6", "region", "delayed_pct", "min"),
    ("E7", "region", "on_time_pct", "max"),
    ("E8", "weather_condition", "delayed_pct", "max"),
    ("E9", "weather_condition", "delayed_pct", "min"),
    ("E10", "vehicle_type", "avg_delivery_time", "max"),
    ("E11", "delivery_mode", "avg_rating", "max"),
    ("E12", "delivery_mode", "avg_cost", "max"),
)

# Orderings the dashboard and report show: (dimension, measure, direction).
RANKED_ORDERINGS = (
    ("delivery_partner", "on_time_pct", "asc"),
    ("delivery_partner", "on_time_pct", "desc"),
    ("delivery_partner", "avg_delivery_time", "asc"),
    ("delivery_partner", "avg_cost", "asc"),
    ("delivery_partner", "avg_cost_per_km", "asc"),
    ("delivery_partner", "avg_rating", "desc"),
    ("delivery_partner", "avg_rating", "asc"),
    ("region", "on_time_pct", "desc"),
    ("region", "avg_rating", "desc"),
    ("vehicle_type", "on_time_pct", "desc"),
    ("vehicle_type", "avg_rating", "desc"),
    ("weather_condition", "delayed_pct", "desc"),
    ("delivery_mode", "avg_rating", "desc"),
    ("delivery_mode", "avg_cost", "desc"),
    ("package_type", "avg_rating", "desc"),
)

# Weather delay tiers: above the first threshold 'high', above the second 'medium'.
SEVERITY_HIGH_ABOVE = 30.0
SEVERITY_MEDIUM_ABOVE = 20.0

ON_TIME_GREEN_AT = 70.0
ON_TIME_TARGET = 80.0


def _sort_key(measure: Column, direction: str) -> Column:
    return -measure if direction in ("max", "desc") else measure


def extreme(dimension: str, measure: str, direction: str) -> Column:
    """Aggregate over a long scorecard: struct(member, value) of the extreme,
    ties to the alphabetically first member, null measures skipped."""
    m = F.col(measure)
    hit = (F.col("dimension") == dimension) & m.isNotNull()
    best = F.min(F.when(hit, F.struct(_sort_key(m, direction).alias("k"), F.col("dim_value").alias("member"), m.alias("value"))))
    return F.struct(best["member"].alias("member"), best["value"].alias("value"))


def dimension_extremes(scorecards: DataFrame, picks: Sequence[tuple[str, str, str, str]] = EXTREME_PICKS) -> DataFrame:
    """One row per pick with a non-null value: (pick, dimension, measure,
    direction, dim_value, metric_value)."""
    row = scorecards.agg(*[extreme(d, m, dirn).alias(p) for p, d, m, dirn in picks])
    structs = [
        F.struct(
            F.lit(p).alias("pick"),
            F.lit(d).alias("dimension"),
            F.lit(m).alias("measure"),
            F.lit(dirn).alias("direction"),
            F.col(p)["member"].alias("dim_value"),
            F.col(p)["value"].cast("double").alias("metric_value"),
        )
        for p, d, m, dirn in picks
    ]
    return row.select(F.inline(F.array(*structs))).where(F.col("dim_value").isNotNull())


def ranked_scorecards(
    scorecards: DataFrame, orderings: Sequence[tuple[str, str, str]] = RANKED_ORDERINGS
) -> DataFrame:
    """Each ordering's members with their 1-based position (nulls last, ties by member).

    Rows are stacked one per ordering the member's dimension takes part in, then
    ranked within each ordering; an ordering holds one row per dimension value.
    """
    structs = [
        F.struct(
            F.lit(d).alias("dimension"),
            F.lit(m).alias("measure"),
            F.lit(dirn).alias("direction"),
            (F.col("dimension") == d).alias("hit"),
            F.col(m).cast("double").alias("metric_value"),
        )
        for d, m, dirn in orderings
    ]
    stacked = (
        scorecards.select("dim_value", F.inline(F.array(*structs)))
        .where("hit")
        .drop("hit")
        .withColumn("_key", F.when(F.col("direction") == "desc", -F.col("metric_value")).otherwise(F.col("metric_value")))
    )
    w = Window.partitionBy("dimension", "measure", "direction").orderBy(
        F.col("_key").asc_nulls_last(), F.col("dim_value").asc()
    )
    return stacked.select(
        "dimension", "measure", "direction", "dim_value", "metric_value",
        F.row_number().over(w).cast("int").alias("position"),
    )


def performance_spreads(scorecards: DataFrame) -> DataFrame:
    """Best minus worst: partner on-time points, partner average cost, region delay points."""

    def spread(dimension: str, measure: str) -> Column:
        v = F.when(F.col("dimension") == dimension, F.col(measure))
        return F.max(v) - F.min(v)

    return scorecards.agg(
        spread("delivery_partner", "on_time_pct").alias("partner_on_time_spread"),
        spread("delivery_partner", "avg_cost").alias("partner_cost_spread"),
        spread("region", "delayed_pct").alias("region_delay_spread"),
    )


# Comparisons of a member value with a network value:
# (comparison, dimension, member measure, network value column).
COMPARISONS = (
    ("region_delay_status", "region", "delayed_pct", "delayed_pct"),
    ("region_delay_flag", "region", "delayed_pct", "delayed_flag_pct"),
    ("partner_on_time", "delivery_partner", "on_time_pct", "on_time_pct"),
    ("partner_cost", "delivery_partner", "avg_cost", "avg_delivery_cost"),
    ("partner_rating", "delivery_partner", "avg_rating", "avg_rating"),
)


def network_comparison(scorecards: DataFrame, network: DataFrame) -> DataFrame:
    """Each member's value beside the network value and the gap.

    ``network`` is a one-row frame with the KPI columns and
    ``delayed_flag_pct`` (the rounded share of rows flagged delayed).
    """
    net = network.select(F.struct(*[F.col(n) for _, _, _, n in COMPARISONS]).alias("s"))
    net_values = net.scalar()
    structs = [
        F.struct(
            F.lit(name).alias("comparison"),
            (F.col("dimension") == dim).alias("hit"),
            F.col(measure).cast("double").alias("member_value"),
            net_values[col].cast("double").alias("network_value"),
        )
        for name, dim, measure, col in COMPARISONS
    ]
    return (
        scorecards.select("dim_value", F.inline(F.array(*structs)))
        .where("hit")
        .select(
            "comparison",
            "dim_value",
            "member_value",
            "network_value",
            (F.col("member_value") - F.col("network_value")).alias("gap"),
        )
    )


def severity(delayed_pct: Column, high_above: float = SEVERITY_HIGH_ABOVE, medium_above: float = SEVERITY_MEDIUM_ABOVE) -> Column:
    return (
        F.when(delayed_pct > high_above, F.lit("high"))
        .when(delayed_pct > medium_above, F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def weather_severity(weather_scorecard: DataFrame) -> DataFrame:
    """Weather conditions tiered by their (rounded) delay rate."""
    return weather_scorecard.select(
        "weather_condition", "delayed_pct", severity(F.col("delayed_pct")).alias("severity")
    )


def kpi_status(kpis: DataFrame, green_at: float = ON_TIME_GREEN_AT, target: float = ON_TIME_TARGET) -> DataFrame:
    """On-time pill (green at ``green_at`` or more) and the absolute mean time gap with its direction."""
    gap = F.col("avg_time_gap")
    return kpis.select(
        "on_time_pct",
        F.when(F.col("on_time_pct") >= green_at, F.lit("green")).otherwise(F.lit("amber")).alias("on_time_status"),
        F.lit(float(target)).alias("target_pct"),
        F.abs(gap).alias("abs_time_gap"),
        F.when(gap < 0, F.lit("early")).when(gap > 0, F.lit("late")).when(gap == 0, F.lit("on time")).alias("gap_direction"),
    )


def value_distribution(df: DataFrame, column: str, position: bool = True, skip_null: bool = False) -> DataFrame:
    """Count and percent share per value; optionally the rank by count (ties by value).

    The share divides by the total count, taken as a scalar subquery over the
    (small) grouped result.
    """
    base = df.where(F.col(column).isNotNull()) if skip_null else df
    counts = base.groupBy(column).agg(F.count(F.lit(1)).alias("deliveries"))
    return shares(counts, column, position)


def shares(counts: DataFrame, column: str, position: bool = True) -> DataFrame:
    """Percent share of each value's ``deliveries``; optionally its rank by count."""
    total = counts.agg(F.sum("deliveries")).scalar()
    out = counts.withColumn("share_pct", pct(F.col("deliveries"), total))
    if position:
        w = Window.orderBy(F.col("deliveries").desc(), F.col(column).asc())
        out = out.withColumn("position", F.row_number().over(w).cast("int"))
    return out


def rating_high_low(clean: DataFrame) -> DataFrame:
    """Count and percent of ratings >= 4 and <= 2 over all rows (null ratings in the denominator)."""
    n = F.count(F.lit(1))
    high = F.count_if(F.col("delivery_rating") >= 4)
    low = F.count_if(F.col("delivery_rating") <= 2)
    return clean.agg(
        high.alias("high_count"),
        low.alias("low_count"),
        pct(high, n).alias("high_pct"),
        pct(low, n).alias("low_pct"),
    )
