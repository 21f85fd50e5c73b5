"""Batch jobs over a folder of delivery tables.

Each job takes a session and the folder holding ``delivery_records.parquet``
(and, where named, ``manual_uploads``, ``carriers`` and ``saved_views``) and
returns a lazy DataFrame. Jobs whose duty includes writing a table write it
to the folder the caller names, by default a new one of their own under the
session's shared checkpoint folder, and return the table read back.

Instead of a folder of tables, jobs on deliveries also take a CSV export (a path
ending in ``.csv``) or, where they need no raw text, a stored clean table (a folder
ending in ``.clean``, as :func:`ingest_delivery_records` writes it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscore.functions.expressions import band_order, decode_hours, parse_number, pct, round_half_even
from fleetscore.operators import anomaly, carriers, hotspots, insights, landing, lanes, metrics, ml, quality, quarantine, ranking, selection, stats, summaries, trends, unique
from fleetscore.operators.clean import clean_columns
from fleetscore.operators.features import (
    cost_per_kg,
    cost_per_km,
    distance_band as distance_band_expr,
    is_delayed,
    is_failed,
    is_on_time,
    performance_category as performance_category_expr,
    rating_band as rating_band_expr,
    time_gap as time_gap_expr,
    weight_band as weight_band_expr,
)
from fleetscore.plans import report
from fleetscore.plans.common import CLEAN_SUFFIX, clean_records, clean_uploads, feature_rows, raw_deliveries
from fleetscore.schema import (
    CATEGORY_COLUMNS,
    DISTANCE_BANDS,
    HOUR_COLUMNS,
    LANDING_COLUMNS,
    NUMERIC_COLUMNS,
    RATING_BANDS,
    SOURCE_COLUMNS,
    WEIGHT_BANDS,
)
from fleetscore.sources.readers import read_carriers, read_delivery_records, read_saved_views
from fleetscore.session import checkpoint_dir, run_dir
from fleetscore.sources import snapshots

# What each source of the clean table adds to the delivery columns.
METADATA_TYPES = {
    "source_file": "string",
    "recorded_at": "timestamp",
    "received_at": "timestamp",
    "uploaded_at": "timestamp",
    "sheet_name": "string",
}

# ---------------------------------------------------------------- cleaning


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight label columns stripped, lower-cased, missing values labelled 'nan'."""
    raw = raw_deliveries(spark, data_dir)
    return raw.select(*clean_columns(raw)).select(*CATEGORY_COLUMNS)


def decode_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw duration text beside the whole hours decoded from its nanosecond digits."""
    raw = raw_deliveries(spark, data_dir)
    return raw.select(
        F.col("delivery_time_hours").alias("raw_delivery_time"),
        F.col("expected_time_hours").alias("raw_expected_time"),
        decode_hours("delivery_time_hours").alias("delivery_time_hours"),
        decode_hours("expected_time_hours").alias("expected_time_hours"),
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, distance, weight, rating and cost text parsed as numbers; junk is null."""
    raw = raw_deliveries(spark, data_dir)
    return raw.select(*[parse_number(c).alias(c) for c in NUMERIC_COLUMNS])


def _store_clean(spark: SparkSession, rows: DataFrame, table: str | None, source: str, batch: str) -> DataFrame:
    """Replace one batch of one source in a clean table; returns the batch read back.

    Every source is stored with the same columns, null where it has none, so the
    whole table reads as one, with ``source`` and ``batch`` as markers.
    """
    path = f"{table or run_dir(spark, 'deliveries') + CLEAN_SUFFIX}/source={source}/batch={batch}"
    blank = {c: F.lit(None).cast(kind) for c, kind in METADATA_TYPES.items() if c not in rows.columns}
    rows.withColumns(blank).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*rows.columns)


def ingest_delivery_records(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Clean and type every landed record, write them to the clean table, return them."""
    return _store_clean(spark, clean_records(spark, data_dir), table, "landed", "all")


def unique_deliveries(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the landed records into the table of unique deliveries and return the whole table; see ``operators.unique``."""
    table = table or run_dir(spark, "unique_deliveries")
    unique.merge_landed(spark, read_delivery_records(spark, data_dir), table)
    return unique.read_unique(spark, table)


def delivery_quarantine(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write accepted and bad deliveries to two tables under a new ``folder``; returns the bad ones with the checks they fail."""
    folder, clean = folder or run_dir(spark, "delivery_quarantine"), clean_records(spark, data_dir)
    quarantine.write_split(clean, folder)
    return quarantine.read_split(spark, folder, clean)[1]


def time_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual minus expected hours per delivery."""
    return clean_records(spark, data_dir).select(
        *HOUR_COLUMNS, time_gap_expr().alias("time_gap_hours")
    )


def status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 delayed, failed and on-time flags per delivery."""
    return clean_records(spark, data_dir).select(
        "delayed",
        "delivery_status",
        is_delayed().alias("is_delayed"),
        is_failed().alias("is_failed"),
        is_on_time().alias("is_on_time"),
    )


def unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per kilometre and per kilogram per delivery."""
    return clean_records(spark, data_dir).select(
        "delivery_cost",
        "distance_km",
        "package_weight_kg",
        cost_per_km().alias("cost_per_km"),
        cost_per_kg().alias("cost_per_kg"),
    )


def _banded(spark: SparkSession, data_dir: str, value: str, name: str, expr, spec) -> DataFrame:
    return (
        clean_records(spark, data_dir)
        .select(value, expr.alias(name))
        .withColumn("band_order", band_order(name, spec))
    )


def distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance band and its position per delivery."""
    return _banded(spark, data_dir, "distance_km", "distance_band", distance_band_expr(), DISTANCE_BANDS)


def weight_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight band and its position per delivery."""
    return _banded(spark, data_dir, "package_weight_kg", "weight_band", weight_band_expr(), WEIGHT_BANDS)


def rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating band and its position per delivery."""
    return _banded(spark, data_dir, "delivery_rating", "rating_band", rating_band_expr(), RATING_BANDS)


def performance_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-Time, Delayed or Failed per delivery."""
    return clean_records(spark, data_dir).select(
        "delivery_status", performance_category_expr().alias("performance_category")
    )


def delivery_features(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write the feature table (clean records plus ten derived columns) and return it."""
    path = table or run_dir(spark, "delivery_features")
    feature_rows(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- metrics


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen headline KPIs over every clean record."""
    return metrics.network_kpis(clean_records(spark, data_dir))


def _scorecard(spark: SparkSession, data_dir: str, dimension: str) -> DataFrame:
    return metrics.scorecard(clean_records(spark, data_dir), dimension)


def scorecard_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-measure scorecard per delivery partner."""
    return _scorecard(spark, data_dir, "delivery_partner")


def scorecard_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-measure scorecard per region."""
    return _scorecard(spark, data_dir, "region")


def scorecard_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-measure scorecard per delivery mode."""
    return _scorecard(spark, data_dir, "delivery_mode")


def scorecard_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-measure scorecard per vehicle type."""
    return _scorecard(spark, data_dir, "vehicle_type")


def scorecard_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-measure scorecard per weather condition."""
    return _scorecard(spark, data_dir, "weather_condition")


def scorecard_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-measure scorecard per package type."""
    return _scorecard(spark, data_dir, "package_type")


def scorecard_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-measure scorecard per distance band, with the band's position."""
    sc = _scorecard(spark, data_dir, "distance_band")
    return sc.withColumn("band_order", band_order("distance_band", DISTANCE_BANDS))


def scorecard_weight_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-measure scorecard per weight band, with the band's position."""
    sc = _scorecard(spark, data_dir, "weight_band")
    return sc.withColumn("band_order", band_order("weight_band", WEIGHT_BANDS))


def all_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecards of all eight dimensions from one scan and one exchange."""
    return metrics.all_scorecards(clean_records(spark, data_dir))


def report_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's twelve-measure scorecards for five dimensions, means unrounded."""
    return metrics.report_scorecards(clean_records(spark, data_dir))


# ---------------------------------------------------------------- data quality


def dq_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, source columns and final rows."""
    return quality.shape(raw_deliveries(spark, data_dir))


def dq_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row in all fifteen source columns."""
    return quality.duplicate_rows(raw_deliveries(spark, data_dir))


def dq_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or missing-token cells in the fifteen source columns."""
    return quality.missing_cells(raw_deliveries(spark, data_dir))


def dq_hours_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded hours outside 0 to 72, per duration column."""
    return quality.hours_range(clean_records(spark, data_dir))


def dq_non_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed cost, distance and weight at or below zero."""
    return quality.non_positive(clean_records(spark, data_dir))


def dq_rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings missing or outside 1 to 5."""
    return quality.rating_range(clean_records(spark, data_dir))


def dq_id_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows beyond the number of distinct parsed delivery ids."""
    return quality.id_surplus(clean_records(spark, data_dir))


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit table (twelve checks and a verdict) and return it."""
    path = run_dir(spark, "dq_report")
    quality.audit_report(raw_deliveries(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, duplicates, missing cells and label cardinalities."""
    return quality.dataset_profile(raw_deliveries(spark, data_dir))


# ---------------------------------------------------------------- distributions


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per cleaned status, ranked by count."""
    return ranking.value_distribution(clean_records(spark, data_dir), "delivery_status")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per non-null rating value."""
    return ranking.value_distribution(
        clean_records(spark, data_dir), "delivery_rating", position=False, skip_null=True
    )


def rating_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings >= 4 and <= 2 as counts and shares of all rows."""
    return ranking.rating_high_low(clean_records(spark, data_dir))


def rating_by_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per performance category."""
    return (
        feature_rows(spark, data_dir)
        .groupBy("performance_category")
        .agg(F.avg("delivery_rating").alias("avg_rating"), F.count(F.lit(1)).alias("deliveries"))
    )


def partner_mode_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cost per observed partner and mode pair."""
    return (
        clean_records(spark, data_dir)
        .groupBy("delivery_partner", "delivery_mode")
        .agg(*metrics.partial_measures())
        .select("delivery_partner", "delivery_mode", metrics.mean_of("cost").alias("avg_cost"),
                F.col("_n").alias("deliveries"))
    )


def partner_mode_cost_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per partner with its mean cost by mode, as a map (absent pairs are no keys)."""
    cell = F.struct("delivery_mode", "avg_cost")
    costs = F.map_from_entries(F.array_sort(F.collect_list(cell))).alias("avg_cost_by_mode")
    return partner_mode_cost(spark, data_dir).groupBy("delivery_partner").agg(costs)


def cost_distance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of cost against distance per delivery mode."""
    return stats.least_squares(clean_records(spark, data_dir), "delivery_mode", "distance_km", "delivery_cost")


def cost_distance_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded sample of min(2000, n) (distance, cost, mode) rows."""
    return stats.seeded_sample(
        feature_rows(spark, data_dir), ["distance_km", "delivery_cost", "delivery_mode"], seed=seed
    )


def approx_delivery_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of actual hours per partner."""
    return stats.approx_quantiles(
        clean_records(spark, data_dir), ["delivery_partner"], "delivery_time_hours",
        [0.5, 0.9, 0.99], ["p50", "p90", "p99"],
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and p99 of cost per mode and region."""
    return stats.approx_quantiles(
        clean_records(spark, data_dir), ["delivery_mode", "region"], "delivery_cost",
        [0.25, 0.5, 0.75, 0.99], ["p25", "p50", "p75", "p99"],
    )


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ids and id surplus per partner."""
    return stats.approx_distinct_ids(clean_records(spark, data_dir))


# ---------------------------------------------------------------- rankings


def ranked_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecards ordered by the fifteen measure-direction pairs."""
    return ranking.ranked_scorecards(metrics.all_scorecards(clean_records(spark, data_dir)))


def dimension_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve best and worst members."""
    return ranking.dimension_extremes(metrics.all_scorecards(clean_records(spark, data_dir)))


def performance_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-minus-worst spreads of partner on-time, partner cost and region delay."""
    sc = metrics.all_scorecards(clean_records(spark, data_dir), ("delivery_partner", "region"))
    return ranking.performance_spreads(sc)


def network_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and partner values beside the network values."""
    # Member and network values come from one grouped pass (the network is one
    # more slice of it), checkpointed so both read it and the deliveries are
    # scanned once.
    partials = report.shared_partials(clean_records(spark, data_dir), ("delivery_partner", "region"))
    sc = partials.where(F.col("dimension") != insights.NETWORK).select(
        "dimension", "dim_value", *metrics.scorecard_projection()
    )
    network = partials.where(F.col("dimension") == insights.NETWORK).select(
        *metrics.kpi_projection(),
        round_half_even(pct("_k_delayed_flag", "_n"), 1).alias("delayed_flag_pct"),
    )
    return ranking.network_comparison(sc, network)


def weather_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather conditions tiered by delay rate."""
    return ranking.weather_severity(metrics.scorecard(clean_records(spark, data_dir), "weather_condition"))


def kpi_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time status pill and absolute mean time gap with its direction."""
    return ranking.kpi_status(metrics.network_kpis(clean_records(spark, data_dir)))


# ---------------------------------------------------------------- insights


def _facts(spark: SparkSession, data_dir: str, round_means: bool = True) -> DataFrame:
    return insights.facts(clean_records(spark, data_dir), round_means)


def executive_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five key findings."""
    return insights.executive_findings(_facts(spark, data_dir))


def headline_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three findings."""
    return insights.headline_findings(_facts(spark, data_dir))


def executive_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three operational risks."""
    return insights.executive_risks(_facts(spark, data_dir))


def executive_opportunities(spark: SparkSession, data_dir: str, variant: str = "dashboard") -> DataFrame:
    """Three opportunities (``variant``: dashboard or report)."""
    return insights.executive_opportunities(_facts(spark, data_dir), variant)


def recommended_actions(spark: SparkSession, data_dir: str, variant: str = "dashboard") -> DataFrame:
    """Five recommended actions (``variant``: dashboard or report)."""
    return insights.recommended_actions(_facts(spark, data_dir), variant)


def risk_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five risk cards."""
    return insights.risk_register(_facts(spark, data_dir))


def opportunity_register(spark: SparkSession, data_dir: str, variant: str = "dashboard") -> DataFrame:
    """Four opportunity cards (``variant``: dashboard or report)."""
    return insights.opportunity_register(_facts(spark, data_dir), variant)


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the report's summary, picks on unrounded means."""
    return insights.report_summary(_facts(spark, data_dir, round_means=False))


def kpi_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven labelled KPIs as display text."""
    return insights.kpi_display(metrics.network_kpis(clean_records(spark, data_dir)))


# ---------------------------------------------------------------- selections


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned values of the seven filter columns with their display labels."""
    return selection.display_labels(clean_records(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selectable labels per filter dimension."""
    return selection.filter_options(clean_records(spark, data_dir))


def filtered_deliveries(spark: SparkSession, data_dir: str, selection_dict=None) -> DataFrame:
    """Feature rows matching a selection (default: no filter)."""
    rows = feature_rows(spark, data_dir)
    cols = [c for c in rows.columns if c not in LANDING_COLUMNS]
    return selection.filter_deliveries(rows, selection_dict).select(*cols)


def saved_view_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each saved view keeps."""
    return selection.saved_view_deliveries(clean_records(spark, data_dir), read_saved_views(spark, data_dir))


def saved_view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen KPIs for every saved view."""
    return selection.saved_view_kpis(clean_records(spark, data_dir), read_saved_views(spark, data_dir))


def saved_view_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner scorecards for every saved view."""
    return selection.saved_view_scorecards(clean_records(spark, data_dir), read_saved_views(spark, data_dir))


def view_ranked_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked partner, region and mode scorecards for every saved view."""
    return selection.saved_view_ranked_scorecards(clean_records(spark, data_dir), read_saved_views(spark, data_dir))


# ---------------------------------------------------------------- landing zone


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, late rows and worst lag per landing file."""
    return landing.arrival_lag_profile(read_delivery_records(spark, data_dir))


def replayed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Originals that landed again later, per original file."""
    return landing.replayed_rows(read_delivery_records(spark, data_dir))


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume, status rates and cost by recorded day."""
    return landing.daily_kpis(clean_records(spark, data_dir))


def union_source_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs for landed files, manual uploads and both together."""
    landed = clean_records(spark, data_dir).select(*SOURCE_COLUMNS).withColumn("source", F.lit("landed"))
    manual = clean_uploads(spark, data_dir).select(*SOURCE_COLUMNS).withColumn("source", F.lit("manual"))
    both = landed.unionByName(manual).withColumn("all", F.lit("all"))
    return (
        metrics.stack_dimensions(both, ("source", "all"))
        .groupBy(F.col("dim_value").alias("source"))
        .agg(*metrics.partial_measures())
        .select("source", *metrics.kpi_projection())
    )


def ingest_manual_uploads(spark: SparkSession, data_dir: str, table: str | None = None, batch: str = "all") -> DataFrame:
    """Normalise upload headers, clean the values, append them to the clean table
    and return them. A rerun replaces the rows of its own ``batch`` only."""
    return _store_clean(spark, clean_uploads(spark, data_dir), table, "manual", batch)


def carrier_sla_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active carriers' on-time rate against their contracted target."""
    partners = metrics.scorecard(clean_records(spark, data_dir), "delivery_partner")
    return carriers.carrier_sla(partners, read_carriers(spark, data_dir))


def carrier_cost_cap_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active carriers' cost per km against their contracted cap."""
    return carriers.carrier_cost_caps(feature_rows(spark, data_dir), read_carriers(spark, data_dir))


# ---------------------------------------------------------------- decisions and trends


def partner_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partner's service and cost beside the other partners' on the same lanes."""
    return lanes.partner_reallocation(feature_rows(spark, data_dir))


def promise_hours(spark: SparkSession, data_dir: str, kept: float = 0.9) -> DataFrame:
    """Delivery promises per lane and month that a share ``kept`` of the month before would have met."""
    return lanes.promise_hours(feature_rows(spark, data_dir), kept)


def delay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of conditions that run later than any of their parts explains."""
    checkpoint_dir(spark)
    return hotspots.delay_hotspots(feature_rows(spark, data_dir))


def weekly_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly figures of every member of every dimension beside its week before."""
    return trends.weekly_scorecards(clean_records(spark, data_dir))


def kpi_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What moved the on-time rate and the average cost from month to month, member by member."""
    return trends.kpi_change_drivers(clean_records(spark, data_dir))


# ---------------------------------------------------------------- anomalies and models


def cost_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose cost per km or time gap is far outside their peer group's."""
    return anomaly.cost_anomaly_flags(feature_rows(spark, data_dir))


def delay_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of being flagged delayed for every delivery, from a model
    trained on a seeded 80% of the rows."""
    return ml.delay_risk_scores(feature_rows(spark, data_dir))


def delivery_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means segments of deliveries with sizes and centres."""
    return ml.delivery_segments(feature_rows(spark, data_dir))


# ---------------------------------------------------------------- report and pages


def _view_choice(spark: SparkSession, data_dir: str, view_id: int | None = None, picks: dict | None = None):
    """The selection ``picks`` if given, else that of a saved view (by default the one with the lowest id)."""
    if picks is not None:
        return picks
    views = read_saved_views(spark, data_dir)
    if view_id is not None:
        views = views.where(F.col("view_id") == view_id)
    row = views.orderBy("view_id").first()
    return selection.view_selection(row) if row is not None else None


def csv_dashboard(spark: SparkSession, path: str, picks: dict | None = None, store: str | None = None) -> DataFrame:
    """Dashboard numbers of a CSV export or a stored clean table for a selection (by default all rows).

    An export is cleaned once and stored under ``store``, named after its files as they are;
    later calls find the stored table and read no CSV. A changed export is cleaned anew.
    """
    table = path
    if not path.rstrip("/").endswith(CLEAN_SUFFIX):
        rows = clean_records(spark, path)  # a missing file or column fails here
        table = f"{store or checkpoint_dir(spark) + '/fleetscore/exports'}/{snapshots.content_key(spark, path)}{CLEAN_SUFFIX}"
        if not snapshots.is_complete(spark, table):
            rows.write.mode("overwrite").parquet(table)
    return metrics.dashboard_numbers(selection.filter_deliveries(clean_records(spark, table), picks))


def dashboard_store(spark: SparkSession, data_dir: str, store: str | None = None, batch: str = "all", picks: dict | None = None) -> DataFrame:
    """Add a folder's deliveries to the stored summaries, then answer every saved view, or the selection ``picks``, from these alone.

    A rerun replaces its own ``batch``; other batches are neither read nor moved.
    """
    store = store or run_dir(spark, "dashboard_store")
    summaries.summarize(clean_records(spark, data_dir)).write.mode("overwrite").parquet(f"{store}/batch={batch}")
    stored = spark.read.parquet(store).drop("batch")
    return summaries.answer_selection(stored, picks) if picks is not None else summaries.answer_views(stored, read_saved_views(spark, data_dir))


def dashboard_overview(spark: SparkSession, data_dir: str, view_id: int | None = None, picks: dict | None = None) -> DataFrame:
    """Command-centre page for a saved view, as (part, payload) rows."""
    return report.as_long_table(report.overview_page(clean_records(spark, data_dir), _view_choice(spark, data_dir, view_id, picks)))


def dashboard_service(spark: SparkSession, data_dir: str, view_id: int | None = None, picks: dict | None = None) -> DataFrame:
    """Service page for a saved view, as (part, payload) rows."""
    return report.as_long_table(report.service_page(clean_records(spark, data_dir), _view_choice(spark, data_dir, view_id, picks)))


def dashboard_cost(spark: SparkSession, data_dir: str, view_id: int | None = None, picks: dict | None = None) -> DataFrame:
    """Cost page for a saved view, as (part, payload) rows."""
    return report.as_long_table(report.cost_page(clean_records(spark, data_dir), _view_choice(spark, data_dir, view_id, picks)))


def dashboard_ratings(spark: SparkSession, data_dir: str, view_id: int | None = None, picks: dict | None = None) -> DataFrame:
    """Ratings page for a saved view, as (part, payload) rows."""
    return report.as_long_table(report.ratings_page(clean_records(spark, data_dir), _view_choice(spark, data_dir, view_id, picks)))


def dashboard_risk(spark: SparkSession, data_dir: str, view_id: int | None = None, picks: dict | None = None) -> DataFrame:
    """Risk page for a saved view plus the unfiltered audit, as (part, payload) rows."""
    raw = raw_deliveries(spark, data_dir)
    return report.as_long_table(report.risk_page(raw, clean_records(spark, data_dir), _view_choice(spark, data_dir, view_id, picks)))


def _write_report(spark: SparkSession, data_dir: str, out_dir: str, variant: str) -> DataFrame:
    """An empty input writes nothing; otherwise every report table reads one stored clean table."""
    raw = raw_deliveries(spark, data_dir)
    clean = raw if raw.isEmpty() else ingest_delivery_records(spark, data_dir)
    return report.write_report(spark, raw, clean, out_dir, variant=variant)


def report_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every report result table to its own folder; (table_name, row_count).

    Tables are the registered jobs' results (dashboard variants), so each
    written table holds as many rows as its job returns.
    """
    return _write_report(spark, data_dir, out_dir or run_dir(spark, "report_tables"), "dashboard")


def executive_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The batch report (report variants), written table by table and read back
    as (table_name, payload) rows."""
    out_dir = out_dir or run_dir(spark, "executive_report")
    manifest = _write_report(spark, data_dir, out_dir, "report")
    names = [r["table_name"] for r in manifest.collect()]
    if not names:
        return manifest.select(F.col("table_name"), F.lit(None).cast("string").alias("payload"))
    return report.read_report(spark, out_dir, names)
