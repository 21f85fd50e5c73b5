"""Distribution statistics: approximate quantiles, least-squares trends,
approximate distinct counts and the seeded sample for scatter views.

All are single aggregations with bounded per-group state (quantile sketches,
HyperLogLog registers, five running sums), so a hot group costs no more
memory than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy for percentile_approx: relative rank error is 1/accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct-count estimate.
DISTINCT_RSD = 0.01


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per group: exact count of non-null values and approximate quantiles."""
    qs = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("points"), qs.alias("_q"))
        .select(*keys, "points", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def least_squares(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Per group: points, slope, intercept and r2 of y = intercept + slope * x.

    Fits use pairs where both values are present; the line is null for fewer
    than two points or constant x, and r2 (the squared correlation) is null
    where the correlation is undefined.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x))
    ys = F.when(both, F.col(y))
    agg = df.groupBy(key).agg(
        F.count_if(both).alias("points"),
        F.regr_slope(ys, xs).alias("slope"),
        F.regr_intercept(ys, xs).alias("intercept"),
        F.corr(xs, ys).alias("_r"),
        F.var_pop(xs).alias("_vx"),
    )
    fit = (F.col("points") >= 2) & (F.col("_vx") > 0)
    r = F.nanvl(F.col("_r"), F.lit(None).cast("double"))
    return agg.select(
        key,
        F.col("points").cast("long").alias("points"),
        F.when(fit, F.col("slope")).alias("slope"),
        F.when(fit, F.col("intercept")).alias("intercept"),
        F.when(fit, r * r).alias("r2"),
    )


def approx_distinct_ids(clean: DataFrame, key: str = "delivery_partner", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per group: exact rows, estimated distinct non-null ids, and the estimated surplus."""
    return clean.groupBy(key).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.approx_count_distinct(F.col("delivery_id"), rsd).cast("long").alias("approx_ids"),
    ).withColumn("approx_surplus", F.col("deliveries") - F.col("approx_ids"))


SAMPLE_SIZE = 2000
SAMPLE_SEED = 42


def seeded_sample(df: DataFrame, columns: Sequence[str], n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, repeatable for a seed.

    Rows are ranked by a seeded 64-bit hash of every column of the row, which
    does not depend on partitioning, and the ``n`` lowest kept. Spark plans
    this as a per-task top-n followed by a merge of ``n`` rows per task, so the
    sample never needs a full sort or a single-task pass over the data.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.withColumn("_h", h).orderBy("_h", *columns).limit(n).select(*columns)
