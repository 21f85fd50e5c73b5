"""Derived columns of a clean delivery: time gap, status flags, unit costs,
bands and the performance category. One projection; no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscore.functions.expressions import band, safe_ratio
from fleetscore.schema import (
    DELAYED_YES,
    DISTANCE_BANDS,
    RATING_BANDS,
    STATUS_DELAYED,
    STATUS_DELIVERED,
    STATUS_FAILED,
    WEIGHT_BANDS,
)

FEATURE_COLUMNS = (
    "time_gap_hours",
    "is_delayed",
    "is_failed",
    "is_on_time",
    "cost_per_km",
    "cost_per_kg",
    "distance_band",
    "weight_band",
    "rating_band",
    "performance_category",
)


def time_gap() -> Column:
    """Actual minus expected hours; negative means early."""
    return F.col("delivery_time_hours") - F.col("expected_time_hours")


def flag(column: str, value: str) -> Column:
    """1 when the column equals the value, else 0 (never null)."""
    return F.col(column).eqNullSafe(F.lit(value)).cast("int")


def is_delayed() -> Column:
    return flag("delayed", DELAYED_YES)


def is_failed() -> Column:
    return flag("delivery_status", STATUS_FAILED)


def is_on_time() -> Column:
    return flag("delivery_status", STATUS_DELIVERED)


def cost_per_km() -> Column:
    return safe_ratio("delivery_cost", "distance_km")


def cost_per_kg() -> Column:
    return safe_ratio("delivery_cost", "package_weight_kg")


def distance_band(spec=DISTANCE_BANDS) -> Column:
    return band("distance_km", spec)


def weight_band(spec=WEIGHT_BANDS) -> Column:
    return band("package_weight_kg", spec)


def rating_band(spec=RATING_BANDS) -> Column:
    return band("delivery_rating", spec)


def performance_category() -> Column:
    """'On-Time' for delivered, 'Delayed' for delayed, 'Failed' for anything else."""
    s = F.col("delivery_status")
    return (
        F.when(s == STATUS_DELIVERED, F.lit("On-Time"))
        .when(s == STATUS_DELAYED, F.lit("Delayed"))
        .otherwise(F.lit("Failed"))
    )


def add_features(
    df: DataFrame,
    distance_spec=DISTANCE_BANDS,
    weight_spec=WEIGHT_BANDS,
    rating_spec=RATING_BANDS,
) -> DataFrame:
    """Append the ten derived columns to a clean delivery table."""
    return df.withColumns(
        {
            "time_gap_hours": time_gap(),
            "is_delayed": is_delayed(),
            "is_failed": is_failed(),
            "is_on_time": is_on_time(),
            "cost_per_km": cost_per_km(),
            "cost_per_kg": cost_per_kg(),
            "distance_band": distance_band(distance_spec),
            "weight_band": weight_band(weight_spec),
            "rating_band": rating_band(rating_spec),
            "performance_category": performance_category(),
        }
    )

