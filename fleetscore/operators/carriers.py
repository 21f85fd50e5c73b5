"""Carrier contracts against partner service levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscore.functions.expressions import normalize_pick


def current_contracts(carriers: DataFrame) -> DataFrame:
    """One row per partner label: the active contract with the latest start
    (ties to the lowest carrier id). Labels match cleaned partner names after
    stripping outer white space and lower-casing."""
    active = carriers.where(F.col("active")).withColumn("partner", normalize_pick(F.col("partner_label")))
    w = Window.partitionBy("partner").orderBy(F.col("contract_start").desc(), F.col("carrier_id").asc())
    return active.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def carrier_sla(partner_scorecard: DataFrame, carriers: DataFrame) -> DataFrame:
    """Each current contract with its partner's deliveries and on-time rate,
    the contracted target and whether the target is met."""
    contracts = current_contracts(carriers)
    sc = partner_scorecard.select(
        F.col("delivery_partner").alias("partner"), "total_deliveries", "on_time_pct"
    )
    joined = contracts.join(sc, "partner", "left")
    on_time = F.col("on_time_pct")
    target = F.col("on_time_target_pct")
    return joined.select(
        "carrier_id",
        "display_name",
        F.coalesce(F.col("total_deliveries"), F.lit(0)).cast("long").alias("deliveries"),
        on_time.alias("on_time_pct"),
        target.alias("on_time_target_pct"),
        F.when(on_time.isNotNull() & target.isNotNull(), on_time >= target).alias("meets_target"),
    )


def carrier_cost_caps(features: DataFrame, carriers: DataFrame) -> DataFrame:
    """Each current contract's agreed cost-per-km cap against its partner's deliveries.

    Per contract: deliveries of the partner, priced deliveries (cost per km
    known), mean cost per km (half to even, 2 decimals), the cap, deliveries
    above the cap and their share of priced deliveries, and whether the mean is
    within the cap (null when the cap or the mean is missing).

    Adaptive execution broadcasts the contracts where their measured size allows
    it and otherwise splits a partner with a large share of rows; the
    per-contract sums are partial aggregates. Contracts without deliveries are
    attached afterwards by a join of two small tables.
    """
    contracts = current_contracts(carriers).select("carrier_id", "display_name", "partner", "cost_per_km_cap")
    lookup = contracts.select("carrier_id", "partner", "cost_per_km_cap")
    rows = features.select(F.col("delivery_partner").alias("partner"), "cost_per_km")
    cpk, cap = F.col("cost_per_km"), F.col("cost_per_km_cap")
    per_contract = (
        rows.join(lookup, "partner", "inner")
        .groupBy("carrier_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count(cpk).alias("priced_deliveries"),
            F.avg(cpk).alias("_mean"),
            F.count_if(cpk > cap).alias("over_cap_deliveries"),
        )
    )
    joined = contracts.join(per_contract, "carrier_id", "left")
    mean = F.rint(F.col("_mean") * F.lit(100.0)) / F.lit(100.0)
    priced = F.coalesce(F.col("priced_deliveries"), F.lit(0))
    over = F.coalesce(F.col("over_cap_deliveries"), F.lit(0))
    return joined.select(
        "carrier_id",
        "display_name",
        F.coalesce(F.col("deliveries"), F.lit(0)).cast("long").alias("deliveries"),
        priced.cast("long").alias("priced_deliveries"),
        mean.alias("avg_cost_per_km"),
        cap.alias("cost_per_km_cap"),
        over.cast("long").alias("over_cap_deliveries"),
        (F.try_divide(over.cast("double"), priced.cast("double")) * F.lit(100.0)).alias("over_cap_pct"),
        F.when(mean.isNotNull() & cap.isNotNull(), mean <= cap).alias("within_cap"),
    )
