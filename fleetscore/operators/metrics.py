"""Headline KPIs and per-dimension scorecards.

All measures come from one list of *decomposable* aggregates (row counts,
conditional counts, sums and non-null counts). A mean is a sum over a count,
which is exactly how Spark's ``avg`` computes it, so the same partial state
serves a plain group-by, a multi-dimension pass and a re-aggregation of
pre-aggregated slices (saved views). Partial aggregation runs map-side, so only
one small row per group and task crosses the shuffle, and a hot key holding a
third of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscore.functions.expressions import band, pct, round_half_even, safe_ratio
from fleetscore.schema import (
    DELAYED_YES,
    DISTANCE_BANDS,
    RATING_BANDS,
    SCORECARD_DIMENSIONS,
    STATUS_DELAYED,
    STATUS_DELIVERED,
    STATUS_FAILED,
    WEIGHT_BANDS,
)

# Clean columns the measures read.
MEASURE_INPUTS = (
    "delivery_status",
    "delayed",
    "delivery_time_hours",
    "expected_time_hours",
    "delivery_cost",
    "delivery_rating",
    "distance_km",
    "package_weight_kg",
)

# Bands that can be derived on the fly when a table lacks them.
BAND_SPECS = {
    "distance_band": ("distance_km", DISTANCE_BANDS),
    "weight_band": ("package_weight_kg", WEIGHT_BANDS),
    "rating_band": ("delivery_rating", RATING_BANDS),
}

KPI_COLUMNS = (
    "total_deliveries",
    "on_time_deliveries",
    "delayed_deliveries",
    "failed_deliveries",
    "on_time_pct",
    "delayed_pct",
    "failed_pct",
    "avg_delivery_time",
    "avg_expected_time",
    "avg_time_gap",
    "avg_delivery_cost",
    "total_delivery_cost",
    "avg_cost_per_km",
    "avg_cost_per_kg",
    "avg_rating",
)

SCORECARD_COLUMNS = (
    "total_deliveries",
    "on_time",
    "delayed_count",
    "failed_count",
    "avg_delivery_time",
    "avg_expected_time",
    "avg_cost",
    "total_cost",
    "avg_rating",
    "avg_cost_per_km",
    "avg_cost_per_kg",
    "avg_distance",
    "on_time_pct",
    "delayed_pct",
    "failed_pct",
)

REPORT_SCORECARD_COLUMNS = (
    "total",
    "on_time",
    "delayed",
    "failed",
    "avg_time",
    "avg_cost",
    "total_cost",
    "avg_rating",
    "avg_cpkm",
    "on_time_pct",
    "delayed_pct",
    "failed_pct",
)

# Values whose mean is tracked, with the expression that yields each per row.
_MEAN_INPUTS = {
    "time": lambda: F.col("delivery_time_hours").cast("double"),
    "expected": lambda: F.col("expected_time_hours").cast("double"),
    "gap": lambda: (F.col("delivery_time_hours") - F.col("expected_time_hours")).cast("double"),
    "cost": lambda: F.col("delivery_cost"),
    "rating": lambda: F.col("delivery_rating"),
    "cpkm": lambda: safe_ratio("delivery_cost", "distance_km"),
    "cpkg": lambda: safe_ratio("delivery_cost", "package_weight_kg"),
    "distance": lambda: F.col("distance_km"),
}

# Conditional row counts.
_COUNTS = {
    "delivered": lambda: F.col("delivery_status") == STATUS_DELIVERED,
    "delayed_status": lambda: F.col("delivery_status") == STATUS_DELAYED,
    "failed": lambda: F.col("delivery_status") == STATUS_FAILED,
    "delayed_flag": lambda: F.col("delayed") == DELAYED_YES,
    "rating_high": lambda: F.col("delivery_rating") >= 4,
    "rating_low": lambda: F.col("delivery_rating") <= 2,
}

# Costs carry cents, so their double sums would depend on summation order and
# move a mean that sits on a rounding tie. They are summed exactly, as decimals,
# in every group; a total beyond the type's range is an error, not another rule.
EXACT_SUM = "decimal(38,8)"
_EXACT = ("cost",)


def partial_measures() -> list[Column]:
    """Aggregates over delivery rows that every measure is derived from."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(cond()).alias(f"_k_{k}") for k, cond in _COUNTS.items()]
    for k, expr in _MEAN_INPUTS.items():
        aggs.append(F.sum(expr().cast(EXACT_SUM) if k in _EXACT else expr()).alias(f"_s_{k}"))
        aggs.append(F.count(expr()).alias(f"_c_{k}"))
    return aggs


def merged_measures() -> list[Column]:
    """Aggregates that combine rows of partial measures into coarser groups."""
    aggs = [F.sum("_n").alias("_n")]
    aggs += [F.sum(f"_k_{k}").alias(f"_k_{k}") for k in _COUNTS]
    for k in _MEAN_INPUTS:
        aggs.append(F.sum(f"_s_{k}").alias(f"_s_{k}"))
        aggs.append(F.sum(f"_c_{k}").alias(f"_c_{k}"))
    return aggs


def _sum(k: str) -> Column:
    return F.col(f"_s_{k}").cast("double")


def _mean(k: str) -> Column:
    return F.try_divide(_sum(k), F.col(f"_c_{k}").cast("double"))


def mean_of(k: str) -> Column:
    """Mean of a measure input (``time``, ``cost``, ``rating`` ...) from partial measures."""
    return _mean(k)


def total_cost() -> Column:
    """Sum of cost from partial measures, 0 when every cost is missing."""
    return _total_cost()


def _r(x: Column, decimals: int, rounded: bool = True) -> Column:
    return round_half_even(x, decimals) if rounded else x


def _total_cost() -> Column:
    return F.coalesce(_sum("cost"), F.lit(0.0))


def kpi_projection() -> list[Column]:
    """The fifteen headline KPIs from partial measures."""
    n = F.col("_n")
    return [
        n.alias("total_deliveries"),
        F.col("_k_delivered").alias("on_time_deliveries"),
        F.col("_k_delayed_status").alias("delayed_deliveries"),
        F.col("_k_failed").alias("failed_deliveries"),
        _r(pct("_k_delivered", n), 1).alias("on_time_pct"),
        _r(pct("_k_delayed_status", n), 1).alias("delayed_pct"),
        _r(pct("_k_failed", n), 1).alias("failed_pct"),
        _r(_mean("time"), 2).alias("avg_delivery_time"),
        _r(_mean("expected"), 2).alias("avg_expected_time"),
        _r(_mean("gap"), 2).alias("avg_time_gap"),
        _r(_mean("cost"), 2).alias("avg_delivery_cost"),
        _r(_total_cost(), 2).alias("total_delivery_cost"),
        _r(_mean("cpkm"), 2).alias("avg_cost_per_km"),
        _r(_mean("cpkg"), 2).alias("avg_cost_per_kg"),
        _r(_mean("rating"), 2).alias("avg_rating"),
    ]


def scorecard_projection(round_means: bool = True) -> list[Column]:
    """The fifteen scorecard measures from partial measures.

    Rates always round to one decimal; ``round_means=False`` keeps the means
    unrounded (the batch report picks extremes on those).
    """
    n = F.col("_n")
    return [
        n.alias("total_deliveries"),
        F.col("_k_delivered").alias("on_time"),
        F.col("_k_delayed_flag").alias("delayed_count"),
        F.col("_k_failed").alias("failed_count"),
        _r(_mean("time"), 2, round_means).alias("avg_delivery_time"),
        _mean("expected").alias("avg_expected_time"),
        _r(_mean("cost"), 2, round_means).alias("avg_cost"),
        _total_cost().alias("total_cost"),
        _r(_mean("rating"), 2, round_means).alias("avg_rating"),
        _r(_mean("cpkm"), 2, round_means).alias("avg_cost_per_km"),
        _r(_mean("cpkg"), 2, round_means).alias("avg_cost_per_kg"),
        _mean("distance").alias("avg_distance"),
        _r(pct("_k_delivered", n), 1).alias("on_time_pct"),
        _r(pct("_k_delayed_flag", n), 1).alias("delayed_pct"),
        _r(pct("_k_failed", n), 1).alias("failed_pct"),
    ]


def report_scorecard_projection() -> list[Column]:
    """The batch report's twelve scorecard measures, means unrounded."""
    n = F.col("_n")
    return [
        n.alias("total"),
        F.col("_k_delivered").alias("on_time"),
        F.col("_k_delayed_flag").alias("delayed"),
        F.col("_k_failed").alias("failed"),
        _mean("time").alias("avg_time"),
        _mean("cost").alias("avg_cost"),
        _total_cost().alias("total_cost"),
        _mean("rating").alias("avg_rating"),
        _mean("cpkm").alias("avg_cpkm"),
        _r(pct("_k_delivered", n), 1).alias("on_time_pct"),
        _r(pct("_k_delayed_flag", n), 1).alias("delayed_pct"),
        _r(pct("_k_failed", n), 1).alias("failed_pct"),
    ]


def dimension_value(df: DataFrame, name: str) -> Column:
    """A dimension column, deriving a band when the table lacks it."""
    if name in df.columns:
        return F.col(name)
    if name in BAND_SPECS:
        source, spec = BAND_SPECS[name]
        return band(source, spec)
    raise ValueError(f"unknown dimension {name!r}")


def stack_dimensions(df: DataFrame, dimensions: Sequence[str], keep: Sequence[str] = MEASURE_INPUTS) -> DataFrame:
    """One row per input row and dimension: (dimension, dim_value, *keep).

    This is the shape grouping sets take inside Spark (an Expand), written as a
    generator so every dimension shares one scan and one exchange.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(d).alias("dimension"), dimension_value(df, d).cast("string").alias("dim_value"))
            for d in dimensions
        ]
    )
    return df.select(F.inline(pairs), *[F.col(c) for c in keep])


def network_partials(df: DataFrame) -> DataFrame:
    """One row of partial measures over every row (none on empty input)."""
    return df.agg(*partial_measures()).where(F.col("_n") > 0)


def network_kpis(df: DataFrame) -> DataFrame:
    """The fifteen headline KPIs; no row when the input is empty."""
    return network_partials(df).select(*kpi_projection())


def scorecard(df: DataFrame, dimension: str, round_means: bool = True) -> DataFrame:
    """Fifteen-measure scorecard per non-null value of one dimension."""
    key = dimension_value(df, dimension).alias(dimension)
    return (
        df.select(key, *[F.col(c) for c in MEASURE_INPUTS])
        .where(F.col(dimension).isNotNull())
        .groupBy(dimension)
        .agg(*partial_measures())
        .select(dimension, *scorecard_projection(round_means))
    )


def scorecard_partials(df: DataFrame, dimensions: Sequence[str] = SCORECARD_DIMENSIONS) -> DataFrame:
    """Partial measures per (dimension, dim_value) for several dimensions, one pass."""
    return (
        stack_dimensions(df, dimensions)
        .where(F.col("dim_value").isNotNull())
        .groupBy("dimension", "dim_value")
        .agg(*partial_measures())
    )


def all_scorecards(
    df: DataFrame, dimensions: Sequence[str] = SCORECARD_DIMENSIONS, round_means: bool = True
) -> DataFrame:
    """Fifteen-measure scorecards for every value of several dimensions in one pass."""
    return scorecard_partials(df, dimensions).select("dimension", "dim_value", *scorecard_projection(round_means))


REPORT_DIMENSIONS = ("delivery_partner", "region", "weather_condition", "delivery_mode", "distance_band")


def report_scorecards(df: DataFrame, dimensions: Sequence[str] = REPORT_DIMENSIONS) -> DataFrame:
    """The report's twelve-measure scorecards, means unrounded, in one pass."""
    return scorecard_partials(df, dimensions).select("dimension", "dim_value", *report_scorecard_projection())


def dashboard_numbers(df: DataFrame, dimensions: Sequence[str] = SCORECARD_DIMENSIONS) -> DataFrame:
    """The headline KPIs and every scorecard as (section, member, measure, value), from one pass; no rows for no input.

    Section ``network`` has the one member ``all``; the others are named after their dimension.
    """
    partials = scorecard_partials(df.withColumn("network", F.lit("all")), ("network", *dimensions))

    def named(columns: list[Column], names: Sequence[str]) -> Column:
        return F.array(*[F.struct(F.lit(n).alias("measure"), c.cast("double").alias("value")) for n, c in zip(names, columns, strict=True)])

    numbers = F.when(F.col("dimension") == "network", named(kpi_projection(), KPI_COLUMNS)).otherwise(named(scorecard_projection(), SCORECARD_COLUMNS))
    return partials.select(F.col("dimension").alias("section"), F.col("dim_value").alias("member"), F.inline(numbers))
