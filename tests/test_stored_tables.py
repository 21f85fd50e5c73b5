"""Where jobs write, and what later runs do to earlier results."""

import pytest

from fleetscore.plans import batch


@pytest.fixture
def no_deliveries(spark, sf0001, tmp_path) -> str:
    spark.read.parquet(f"{sf0001}/delivery_records.parquet").limit(0).write.parquet(f"{tmp_path}/none/delivery_records.parquet")
    return f"{tmp_path}/none"


def test_results_outlive_other_runs(spark, sf0001, odd):
    held = batch.ingest_delivery_records(spark, sf0001)
    rows = held.count()
    assert batch.ingest_delivery_records(spark, odd).count() != rows
    assert held.count() == rows


def test_upload_batches_add_up(spark, sf0001, odd, tmp_path):
    table = f"{tmp_path}/deliveries.clean"
    landed = batch.ingest_delivery_records(spark, sf0001, table).count()
    first = batch.ingest_manual_uploads(spark, sf0001, table, "week 1").count()
    for _ in range(2):
        second = batch.ingest_manual_uploads(spark, odd, table, "week 2").count()
    stored = spark.read.parquet(table)
    counts = {(r["source"], r["batch"]): r["count"] for r in stored.groupBy("source", "batch").count().collect()}
    assert counts == {("landed", "all"): landed, ("manual", "week 1"): first, ("manual", "week 2"): second}
    assert stored.where("source = 'manual' and uploaded_at is not null").count() > 0
    assert stored.where("source = 'landed' and received_at is not null").count() > 0
    assert batch.network_kpis(spark, table).first()["total_deliveries"] == landed + first + second


def test_empty_input_leaves_reports_untouched(spark, sf0001, no_deliveries, tmp_path):
    out = f"{tmp_path}/report"
    assert batch.report_sink(spark, sf0001, out).count() > 0
    before = spark.read.parquet(f"{out}/network_kpis").collect()
    assert batch.report_sink(spark, no_deliveries, out).count() == 0
    assert spark.read.parquet(f"{out}/network_kpis").collect() == before


def test_saved_views_meet_slices_by_equality(spark, odd):
    plan = batch.saved_view_kpis(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
