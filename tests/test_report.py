"""The batch report's sink: one folder per table, counts read back, rerun
replaces, empty input writes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from fleetscore.operators import metrics, quality, ranking, selection
from fleetscore.operators.features import performance_category
from fleetscore.plans import report
from fleetscore.plans.common import clean_records, raw_deliveries


def test_sink_writes_one_folder_per_table_and_replaces_on_rerun(spark, sf0001, tmp_path):
    out = str(tmp_path / "report")
    raw, clean = raw_deliveries(spark, sf0001), clean_records(spark, sf0001)
    first = {r["table_name"]: r["row_count"] for r in report.write_report(spark, raw, clean, out, "dashboard").collect()}
    second = {r["table_name"]: r["row_count"] for r in report.write_report(spark, raw, clean, out, "dashboard").collect()}
    assert first == second
    assert set(first) == set(os.listdir(out))
    assert first["dq_report"] == 13 and first["network_kpis"] == 1 and first["opportunity_register"] == 4
    assert first["report_summary"] == 19
    for name, n in first.items():
        assert spark.read.parquet(f"{out}/{name}").count() == n


def test_report_variant_tables(spark, sf0001, tmp_path):
    out = str(tmp_path / "report")
    raw, clean = raw_deliveries(spark, sf0001), clean_records(spark, sf0001)
    counts = {r["table_name"]: r["row_count"] for r in report.write_report(spark, raw, clean, out, "report").collect()}
    assert counts["opportunity_register"] == 3


def test_empty_input_writes_nothing(spark, sf0001, tmp_path):
    out = tmp_path / "report"
    raw = raw_deliveries(spark, sf0001).limit(0)
    clean = clean_records(spark, sf0001).limit(0)
    assert report.write_report(spark, raw, clean, str(out)).count() == 0
    assert not out.exists()


def test_pages_for_an_empty_selection_are_empty(spark, sf0001):
    clean = clean_records(spark, sf0001)
    nothing = {"region": []}
    for page in (report.overview_page(clean, nothing), report.service_page(clean, nothing),
                 report.ratings_page(clean, nothing), report.cost_page(clean, nothing)):
        for name, table in page.items():
            assert table.count() == 0, name
    risk = report.risk_page(raw_deliveries(spark, sf0001), clean, nothing)
    assert all(risk[n].count() == 0 for n in risk if n != "dq_report")
    assert risk["dq_report"].count() == 13


@pytest.mark.parametrize("choice", [None, {"region": ["North", "South"]}])
def test_page_parts_equal_passes_over_the_deliveries(spark, sf0001, choice):
    clean = clean_records(spark, sf0001).cache()
    chosen = selection.filter_deliveries(clean, choice)
    ratings, cost = report.ratings_page(clean, choice), report.cost_page(clean, choice)
    overview, service = report.overview_page(clean, choice), report.service_page(clean, choice)
    pairs = chosen.groupBy("delivery_partner", "delivery_mode").agg(*metrics.partial_measures())
    by_performance = chosen.groupBy(performance_category().alias("performance_category"))
    kpis = metrics.network_kpis(chosen)
    expected = [
        (ratings["rating_high_low"], ranking.rating_high_low(chosen)),
        (
            ratings["rating_by_performance"],
            by_performance.agg(F.avg("delivery_rating").alias("avg_rating"), F.count("*").alias("deliveries")),
        ),
        (
            cost["partner_mode_cost"],
            pairs.select("delivery_partner", "delivery_mode", metrics.mean_of("cost").alias("avg_cost"), F.col("_n").alias("deliveries")),
        ),
        (overview["status_distribution"], ranking.value_distribution(chosen, "delivery_status")),
        (service["modes"], metrics.scorecard(chosen, "delivery_mode")),
        *((page["kpis"], kpis) for page in (ratings, cost, overview, service)),
    ]
    for got, want in expected:
        assert got.count() > 0
        assert_same_rows(rows_of_spark(got), rows_of_spark(want), columns=want.columns)
    clean.unpersist()


def test_label_counts_from_partials_equal_a_pass_over_the_rows(spark, sf0001):
    partials = report.page_partials(clean_records(spark, sf0001))
    want = quality.label_cardinalities(raw_deliveries(spark, sf0001))
    assert report.label_cardinalities_of(partials).first() == want.first()
