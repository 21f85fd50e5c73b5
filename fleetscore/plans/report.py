"""The batch report and the dashboard bundles.

Both are built from one grouped pass over clean rows: partial measures per
(dimension, value) for the whole network, the report and dashboard
dimensions, statuses and ratings. That result is small (one row per label) and
every table of the report or a page derives from it: KPIs, scorecards,
distributions, picks and insight tables. The report checkpoints it into the
shared checkpoint folder so each written table reads it instead of rescanning
the deliveries, and executor loss cannot force a recomputation from the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscore.operators import insights, metrics, quality, ranking, selection, stats
from fleetscore.operators.features import performance_category
from fleetscore.schema import DISTANCE_BANDS, WEIGHT_BANDS
from fleetscore.functions.expressions import band_order, pct
from fleetscore.session import checkpoint_dir

NETWORK = insights.NETWORK
PAGE_DIMENSIONS = (
    "delivery_partner",
    "region",
    "delivery_mode",
    "vehicle_type",
    "weather_condition",
    "package_type",
    "distance_band",
    "weight_band",
    "delivery_status",
    "delivery_rating",
)
PARTNER_MODE = "partner_mode"
REPORT_SCORECARD_TABLES = {
    "partner": "delivery_partner",
    "region": "region",
    "weather": "weather_condition",
    "mode": "delivery_mode",
    "distance_band": "distance_band",
}


def page_partials(clean: DataFrame, dimensions: Sequence[str] = PAGE_DIMENSIONS) -> DataFrame:
    """Partial measures per (dimension, value), network slice included."""
    return insights.fact_partials(clean, dimensions)


def shared_partials(clean: DataFrame, dimensions: Sequence[str] = PAGE_DIMENSIONS) -> DataFrame:
    """Page partials computed once and checkpointed to the shared folder.

    A page reads them in several differently-pruned branches, which Spark
    would otherwise each recompute from the deliveries. The result holds one
    row per label, so the checkpoint is small.
    """
    checkpoint_dir(clean.sparkSession)
    return page_partials(clean, dimensions).checkpoint(eager=True)


def _dim(partials: DataFrame, dimension: str) -> DataFrame:
    return partials.where(F.col("dimension") == dimension)


def kpis_of(partials: DataFrame) -> DataFrame:
    return _dim(partials, NETWORK).select(*metrics.kpi_projection())


def scorecard_of(partials: DataFrame, dimension: str, round_means: bool = True) -> DataFrame:
    sc = _dim(partials, dimension).select(
        F.col("dim_value").alias(dimension), *metrics.scorecard_projection(round_means)
    )
    if dimension == "distance_band":
        sc = sc.withColumn("band_order", band_order("distance_band", DISTANCE_BANDS))
    if dimension == "weight_band":
        sc = sc.withColumn("band_order", band_order("weight_band", WEIGHT_BANDS))
    return sc


def long_scorecards_of(partials: DataFrame, round_means: bool = True) -> DataFrame:
    return partials.where(F.col("dimension") != NETWORK).select(
        "dimension", "dim_value", *metrics.scorecard_projection(round_means)
    )


def status_distribution_of(partials: DataFrame) -> DataFrame:
    counts = _dim(partials, "delivery_status").select(
        F.col("dim_value").alias("delivery_status"), F.col("_n").alias("deliveries")
    )
    return ranking.shares(counts, "delivery_status")


def rating_distribution_of(partials: DataFrame) -> DataFrame:
    counts = _dim(partials, "delivery_rating").select(
        F.col("dim_value").cast("double").alias("delivery_rating"), F.col("_n").alias("deliveries")
    )
    return ranking.shares(counts, "delivery_rating", position=False)


def rating_high_low_of(partials: DataFrame) -> DataFrame:
    """Ratings >= 4 and <= 2 as counts and shares of all rows; no row for an empty selection."""
    rating = F.when(F.col("dimension") == "delivery_rating", F.col("dim_value").cast("double"))
    count = lambda chosen: F.coalesce(F.sum(F.when(chosen, F.col("_n"))), F.lit(0))
    counts = partials.agg(
        count(rating >= 4).alias("high_count"),
        count(rating <= 2).alias("low_count"),
        count(F.col("dimension") == NETWORK).alias("rows"),
    )
    shares = [pct(f"{side}_count", "rows").alias(f"{side}_pct") for side in ("high", "low")]
    return counts.where(F.col("rows") > 0).select("high_count", "low_count", *shares)


def rating_by_performance_of(partials: DataFrame) -> DataFrame:
    statuses = _dim(partials, "delivery_status").withColumn("delivery_status", F.col("dim_value"))
    return (
        statuses.groupBy(performance_category().alias("performance_category"))
        .agg(*metrics.merged_measures())
        .select("performance_category", metrics.mean_of("rating").alias("avg_rating"), F.col("_n").alias("deliveries"))
    )


def partner_mode_cost_of(partials: DataFrame) -> DataFrame:
    pair = F.from_json("dim_value", "delivery_partner string, delivery_mode string")
    return _dim(partials, PARTNER_MODE).select(
        pair.alias("pair"), metrics.mean_of("cost").alias("avg_cost"), F.col("_n").alias("deliveries")
    ).select("pair.*", "avg_cost", "deliveries")


def label_cardinalities_of(partials: DataFrame) -> DataFrame:
    """What :func:`quality.label_cardinalities` counts: partials hold one row per label."""
    return partials.agg(*[F.count_if(F.col("dimension") == c).alias(name) for name, c in quality.PROFILE_DIMENSIONS])


def report_scorecard_of(partials: DataFrame, dimension: str) -> DataFrame:
    return _dim(partials, dimension).select(
        "dimension", "dim_value", *metrics.report_scorecard_projection()
    )


def report_tables(raw: DataFrame, partials: DataFrame, variant: str = "report") -> dict[str, DataFrame]:
    """Every result table of the batch report, keyed by table name.

    The audit's grouped pass runs once and is checkpointed (one row); the audit
    table and the profile both read it.
    """
    facts_rounded = insights.facts_from_partials(partials, round_means=True)
    facts_unrounded = insights.facts_from_partials(partials, round_means=False)
    audit = quality.audit_counts(raw).checkpoint(eager=True)
    tables = {
        "dq_report": quality.report_from_counts(audit),
        "dataset_profile": quality.profile_from_counts(audit, label_cardinalities_of(partials)),
        "network_kpis": kpis_of(partials),
        "executive_findings": insights.executive_findings(facts_rounded),
        "executive_risks": insights.executive_risks(facts_rounded),
        "executive_opportunities": insights.executive_opportunities(facts_rounded, variant),
        "recommended_actions": insights.recommended_actions(facts_rounded, variant),
        "risk_register": insights.risk_register(facts_rounded),
        "opportunity_register": insights.opportunity_register(facts_rounded, variant),
        "report_summary": insights.report_summary(facts_unrounded),
        "status_distribution": status_distribution_of(partials),
    }
    for name, dimension in REPORT_SCORECARD_TABLES.items():
        tables[f"report_scorecard_{name}"] = report_scorecard_of(partials, dimension)
    tables["weather_severity"] = ranking.weather_severity(scorecard_of(partials, "weather_condition"))
    tables["rating_distribution"] = rating_distribution_of(partials)
    return tables


MANIFEST_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def write_report(
    spark: SparkSession,
    raw: DataFrame,
    clean: DataFrame,
    out_dir: str,
    variant: str = "report",
    max_parallel_jobs: int = 6,
) -> DataFrame:
    """Write each report table to ``out_dir/<table_name>`` (replacing any earlier
    run) and return (table_name, row_count) as read back. Writes nothing and
    returns no rows when the clean input is empty."""
    if clean.isEmpty():
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    checkpoint_dir(spark)
    partials = page_partials(clean).checkpoint(eager=True)
    tables = report_tables(raw, partials, variant)

    def write(name: str) -> tuple[str, int]:
        path = f"{out_dir.rstrip('/')}/{name}"
        tables[name].write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count()

    # The tables are independent jobs; submitting them together lets the
    # scheduler fill idle cores with the small ones while the audit runs.
    with ThreadPoolExecutor(max_workers=max_parallel_jobs) as pool:
        manifest = list(pool.map(write, tables))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def read_report(spark: SparkSession, out_dir: str, names: Sequence[str]) -> DataFrame:
    """Written report tables as one long table: (table_name, payload JSON)."""
    parts = [
        spark.read.parquet(f"{out_dir.rstrip('/')}/{n}").select(
            F.lit(n).alias("table_name"), F.to_json(F.struct("*")).alias("payload")
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ dashboard pages


def _ranked(partials: DataFrame, orderings) -> DataFrame:
    return ranking.ranked_scorecards(long_scorecards_of(partials), orderings)


def overview_page(clean: DataFrame, choice: Mapping | None = None) -> dict[str, DataFrame]:
    """Command centre: KPIs with status, status shares, ranked partners, region
    and mode scorecards and the first three findings."""
    partials = shared_partials(selection.filter_deliveries(clean, choice), (*insights.FACT_DIMENSIONS, "delivery_status"))
    kpis = kpis_of(partials)
    return {
        "kpis": kpis,
        "kpi_status": ranking.kpi_status(kpis),
        "status_distribution": status_distribution_of(partials),
        "partners_by_on_time": _ranked(partials, [("delivery_partner", "on_time_pct", "asc")]),
        "regions": scorecard_of(partials, "region"),
        "modes": scorecard_of(partials, "delivery_mode"),
        "headline_findings": insights.headline_findings(insights.facts_from_partials(partials)),
    }


def service_page(clean: DataFrame, choice: Mapping | None = None) -> dict[str, DataFrame]:
    """Service: KPIs; partner, region, vehicle and weather scorecards ranked; mode scorecard."""
    partials = shared_partials(selection.filter_deliveries(clean, choice), insights.FACT_DIMENSIONS)
    return {
        "kpis": kpis_of(partials),
        "ranked": _ranked(
            partials,
            [
                ("delivery_partner", "on_time_pct", "desc"),
                ("delivery_partner", "avg_delivery_time", "asc"),
                ("region", "on_time_pct", "desc"),
                ("vehicle_type", "on_time_pct", "desc"),
                ("weather_condition", "delayed_pct", "desc"),
            ],
        ),
        "modes": scorecard_of(partials, "delivery_mode"),
    }


def cost_page(clean: DataFrame, choice: Mapping | None = None) -> dict[str, DataFrame]:
    """Cost: KPIs, partner cost ranking, region, mode and band scorecards, the
    cost-distance sample and the partner-by-mode cost matrix (long form)."""
    chosen = selection.filter_deliveries(clean, choice)
    pairs = chosen.withColumn(PARTNER_MODE, F.to_json(F.struct("delivery_partner", "delivery_mode")))
    partials = shared_partials(
        pairs, ("delivery_partner", "region", "delivery_mode", "distance_band", "weight_band", PARTNER_MODE)
    )
    return {
        "kpis": kpis_of(partials),
        "partners_by_cost": _ranked(
            partials, [("delivery_partner", "avg_cost", "asc"), ("delivery_partner", "avg_cost_per_km", "asc")]
        ),
        "regions": scorecard_of(partials, "region"),
        "modes": scorecard_of(partials, "delivery_mode"),
        "distance_bands": scorecard_of(partials, "distance_band"),
        "weight_bands": scorecard_of(partials, "weight_band"),
        "cost_distance_sample": stats.seeded_sample(chosen, ["distance_km", "delivery_cost", "delivery_mode"]),
        "partner_mode_cost": partner_mode_cost_of(partials),
    }


def ratings_page(clean: DataFrame, choice: Mapping | None = None) -> dict[str, DataFrame]:
    """Ratings: KPIs, rating distribution, high and low shares, rating by
    performance and five scorecards ranked by rating."""
    shown = ("delivery_partner", "region", "delivery_mode", "vehicle_type", "package_type")
    partials = shared_partials(
        selection.filter_deliveries(clean, choice), (*shown, "delivery_status", "delivery_rating")
    )
    return {
        "kpis": kpis_of(partials),
        "rating_distribution": rating_distribution_of(partials),
        "rating_high_low": rating_high_low_of(partials),
        "rating_by_performance": rating_by_performance_of(partials),
        "ranked_by_rating": _ranked(
            partials,
            [
                ("delivery_partner", "avg_rating", "desc"),
                ("region", "avg_rating", "desc"),
                ("delivery_mode", "avg_rating", "desc"),
                ("vehicle_type", "avg_rating", "desc"),
                ("package_type", "avg_rating", "desc"),
            ],
        ),
    }


def risk_page(raw: DataFrame, clean: DataFrame, choice: Mapping | None = None) -> dict[str, DataFrame]:
    """Risk: the insight tables for the selection plus the unfiltered audit."""
    partials = shared_partials(selection.filter_deliveries(clean, choice), insights.FACT_DIMENSIONS)
    facts_row = insights.facts_from_partials(partials)
    return {
        "executive_findings": insights.executive_findings(facts_row),
        "executive_risks": insights.executive_risks(facts_row),
        "executive_opportunities": insights.executive_opportunities(facts_row),
        "recommended_actions": insights.recommended_actions(facts_row),
        "risk_register": insights.risk_register(facts_row),
        "opportunity_register": insights.opportunity_register(facts_row),
        "dq_report": quality.audit_report(raw),
    }


def as_long_table(bundle: Mapping[str, DataFrame]) -> DataFrame:
    """A bundle as one table: (part, payload JSON of each row)."""
    out = None
    for name, df in bundle.items():
        part = df.select(F.lit(name).alias("part"), F.to_json(F.struct("*")).alias("payload"))
        out = part if out is None else out.unionByName(part)
    return out
