"""Cost and delay anomalies relative to peers of the same partner, mode and
distance band.

Per peer group, approximate quartiles (bounded-memory sketches, merged across
tasks) give Tukey fences; each delivery is compared with its group's fences.
The group table has one row per (partner, mode, band) and joins back to the
rows on that key; adaptive execution broadcasts it when it is measured small
and otherwise shuffles both sides, splitting a hot partner's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscore.operators.stats import QUANTILE_ACCURACY

PEER_KEYS = ("delivery_partner", "delivery_mode", "distance_band")
# Fence width in interquartile ranges.
FENCE_IQR = 3.0


def _quartiles(c: str) -> Column:
    return F.percentile_approx(F.col(c), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)


def peer_fences(features: DataFrame, keys=PEER_KEYS) -> DataFrame:
    """Quartiles of cost per km and of the time gap per peer group."""
    return features.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("peer_rows"),
        _quartiles("cost_per_km").alias("_cpk"),
        _quartiles("time_gap_hours").alias("_gap"),
    )


def _outside(x: Column, q: Column, k: float) -> Column:
    iqr = q[2] - q[0]
    return F.coalesce((x < q[0] - F.lit(k) * iqr) | (x > q[2] + F.lit(k) * iqr), F.lit(False))


def _robust_z(x: Column, q: Column) -> Column:
    scale = (q[2] - q[0]) / F.lit(1.349)
    return F.when(scale > 0, (x - q[1]) / scale)


def cost_anomaly_flags(features: DataFrame, keys=PEER_KEYS, k: float = FENCE_IQR) -> DataFrame:
    """Every delivery with its peer medians, robust z-scores and the two flags."""
    fences = peer_fences(features, keys)
    cond = [features[c].eqNullSafe(fences[c]) for c in keys]
    joined = features.join(fences, cond, "left").select(features["*"], "peer_rows", "_cpk", "_gap")
    cpk, gap = F.col("_cpk"), F.col("_gap")
    return joined.select(
        "delivery_id",
        *keys,
        "delivery_cost",
        "distance_km",
        "cost_per_km",
        "time_gap_hours",
        "peer_rows",
        cpk[1].alias("peer_median_cost_per_km"),
        gap[1].cast("double").alias("peer_median_time_gap"),
        _robust_z(F.col("cost_per_km"), cpk).alias("cost_z"),
        _robust_z(F.col("time_gap_hours").cast("double"), gap.cast("array<double>")).alias("delay_z"),
        _outside(F.col("cost_per_km"), cpk, k).alias("is_cost_anomaly"),
        _outside(F.col("time_gap_hours").cast("double"), gap.cast("array<double>"), k).alias("is_delay_anomaly"),
    )
