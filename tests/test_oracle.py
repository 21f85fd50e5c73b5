"""Each job against its reference SQL run in DuckDB over the same tables."""

import pytest

from compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from fleetscore.plans import batch, oracle

CASES = {
    "ingest_delivery_records": (batch.ingest_delivery_records, oracle.INGEST_DELIVERY_RECORDS_SQL),
    "normalize_categories": (batch.normalize_categories, oracle.NORMALIZE_CATEGORIES_SQL),
    "decode_hours": (batch.decode_hours_job, oracle.DECODE_HOURS_SQL),
    "coerce_numeric": (batch.coerce_numeric, oracle.COERCE_NUMERIC_SQL),
    "time_gap": (batch.time_gap, oracle.TIME_GAP_SQL),
    "status_flags": (batch.status_flags, oracle.STATUS_FLAGS_SQL),
    "unit_costs": (batch.unit_costs, oracle.UNIT_COSTS_SQL),
    "distance_band": (batch.distance_band, oracle.DISTANCE_BAND_SQL),
    "weight_band": (batch.weight_band, oracle.WEIGHT_BAND_SQL),
    "rating_band": (batch.rating_band, oracle.RATING_BAND_SQL),
    "performance_category": (batch.performance_category, oracle.PERFORMANCE_CATEGORY_SQL),
    "delivery_features": (batch.delivery_features, oracle.DELIVERY_FEATURES_SQL),
    "network_kpis": (batch.network_kpis, oracle.NETWORK_KPIS_SQL),
    "all_scorecards": (batch.all_scorecards, oracle.ALL_SCORECARDS_SQL),
    "report_scorecard": (batch.report_scorecard, oracle.REPORT_SCORECARD_SQL),
    "scorecard_partner": (batch.scorecard_partner, oracle.SCORECARD_PARTNER_SQL),
    "scorecard_region": (batch.scorecard_region, oracle.SCORECARD_REGION_SQL),
    "scorecard_mode": (batch.scorecard_mode, oracle.SCORECARD_MODE_SQL),
    "scorecard_vehicle": (batch.scorecard_vehicle, oracle.SCORECARD_VEHICLE_SQL),
    "scorecard_weather": (batch.scorecard_weather, oracle.SCORECARD_WEATHER_SQL),
    "scorecard_package": (batch.scorecard_package, oracle.SCORECARD_PACKAGE_SQL),
    "scorecard_distance_band": (batch.scorecard_distance_band, oracle.SCORECARD_DISTANCE_BAND_SQL),
    "scorecard_weight_band": (batch.scorecard_weight_band, oracle.SCORECARD_WEIGHT_BAND_SQL),
    "dq_shape": (batch.dq_shape, oracle.DQ_SHAPE_SQL),
    "dq_duplicate_rows": (batch.dq_duplicate_rows, oracle.DQ_DUPLICATE_ROWS_SQL),
    "dq_missing_cells": (batch.dq_missing_cells, oracle.DQ_MISSING_CELLS_SQL),
    "dq_hours_range": (batch.dq_hours_range, oracle.DQ_HOURS_RANGE_SQL),
    "dq_non_positive": (batch.dq_non_positive, oracle.DQ_NON_POSITIVE_SQL),
    "dq_rating_range": (batch.dq_rating_range, oracle.DQ_RATING_RANGE_SQL),
    "dq_id_surplus": (batch.dq_id_surplus, oracle.DQ_ID_SURPLUS_SQL),
    "dq_report": (batch.dq_report, oracle.DQ_REPORT_SQL),
    "dataset_profile": (batch.dataset_profile, oracle.DATASET_PROFILE_SQL),
    "status_distribution": (batch.status_distribution, oracle.STATUS_DISTRIBUTION_SQL),
    "rating_distribution": (batch.rating_distribution, oracle.RATING_DISTRIBUTION_SQL),
    "rating_high_low": (batch.rating_high_low, oracle.RATING_HIGH_LOW_SQL),
    "rating_by_performance": (batch.rating_by_performance, oracle.RATING_BY_PERFORMANCE_SQL),
    "partner_mode_cost": (batch.partner_mode_cost, oracle.PARTNER_MODE_COST_SQL),
    "cost_distance_trend": (batch.cost_distance_trend, oracle.COST_DISTANCE_TREND_SQL),
    "dimension_extremes": (batch.dimension_extremes, oracle.DIMENSION_EXTREMES_SQL),
    "ranked_scorecards": (batch.ranked_scorecards, oracle.RANKED_SCORECARDS_SQL),
    "performance_spreads": (batch.performance_spreads, oracle.PERFORMANCE_SPREADS_SQL),
    "weather_severity": (batch.weather_severity, oracle.WEATHER_SEVERITY_SQL),
    "kpi_status": (batch.kpi_status, oracle.KPI_STATUS_SQL),
    "network_comparison": (batch.network_comparison, oracle.NETWORK_COMPARISON_SQL),
    "daily_kpis": (batch.daily_kpis, oracle.DAILY_KPIS_SQL),
    "arrival_lag_profile": (batch.arrival_lag_profile, oracle.ARRIVAL_LAG_PROFILE_SQL),
    "replayed_rows": (batch.replayed_rows, oracle.REPLAYED_ROWS_SQL),
    "ingest_manual_uploads": (batch.ingest_manual_uploads, oracle.INGEST_MANUAL_UPLOADS_SQL),
    "union_source_kpis": (batch.union_source_kpis, oracle.UNION_SOURCE_KPIS_SQL),
    "filtered_deliveries": (batch.filtered_deliveries, oracle.FILTERED_DELIVERIES_SQL),
    "saved_view_deliveries": (batch.saved_view_deliveries, oracle.SAVED_VIEW_DELIVERIES_SQL),
    "saved_view_kpis": (batch.saved_view_kpis, oracle.SAVED_VIEW_KPIS_SQL),
    "saved_view_scorecards": (batch.saved_view_scorecards, oracle.SAVED_VIEW_SCORECARDS_SQL),
    "carrier_sla_scorecard": (batch.carrier_sla_scorecard, oracle.CARRIER_SLA_SCORECARD_SQL),
    "unique_deliveries": (batch.unique_deliveries, oracle.UNIQUE_DELIVERIES_SQL),
    "delivery_quarantine": (batch.delivery_quarantine, oracle.DELIVERY_QUARANTINE_SQL),
    "partner_reallocation": (batch.partner_reallocation, oracle.PARTNER_REALLOCATION_SQL),
    "promise_hours": (batch.promise_hours, oracle.PROMISE_HOURS_SQL),
    "delay_hotspots": (batch.delay_hotspots, oracle.DELAY_HOTSPOTS_SQL),
    "weekly_scorecards": (batch.weekly_scorecards, oracle.WEEKLY_SCORECARDS_SQL),
    "kpi_change_drivers": (batch.kpi_change_drivers, oracle.KPI_CHANGE_DRIVERS_SQL),
    "carrier_cost_cap_breaches": (batch.carrier_cost_cap_breaches, oracle.CARRIER_COST_CAP_BREACHES_SQL),
}

# The dirtiest tables run every case; the larger clean-ish ones a core subset.
CORE = ("network_kpis", "all_scorecards", "dq_report", "saved_view_kpis", "replayed_rows", "ranked_scorecards")


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck(odd)


@pytest.fixture(scope="module")
def sf_duck(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd, odd_duck, name):
    job, sql = CASES[name]
    df = job(spark, odd)
    assert_same_rows(rows_of_spark(df), rows_of_duck(odd_duck, sql), columns=df.columns)


@pytest.mark.parametrize("name", CORE)
def test_sf001(spark, sf001, sf_duck, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    assert_same_rows(rows_of_spark(df), rows_of_duck(sf_duck, sql), columns=df.columns)
