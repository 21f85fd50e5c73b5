"""Physical plans: no Python evaluation, one scan for multi-dimension passes,
pruned columns and pushed filters."""

import contextlib
import io

import re

import pytest

from fleetscore.operators import quality, selection
from fleetscore.plans import batch
from fleetscore.plans.common import clean_records, feature_rows, raw_deliveries


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [batch.all_scorecards, batch.network_kpis, batch.executive_findings, batch.dq_report, batch.saved_view_kpis,
     batch.replayed_rows, batch.ranked_scorecards, batch.network_comparison, batch.filter_options],
)
def test_no_python_evaluation(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_all_scorecards_scan_once(spark, sf0001):
    df = batch.all_scorecards(spark, sf0001)
    plan = plan_of(df)
    assert plan.count("FileScan parquet") == 1
    # One shuffle for the aggregate (a small input may also be spread round-robin).
    assert plan.count("Exchange hashpartitioning") == 1


def test_insights_scan_once(spark, sf0001):
    plan = plan_of(batch.executive_findings(spark, sf0001))
    assert plan.count("FileScan parquet") == 1


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(batch.scorecard_partner(spark, sf0001))
    assert "source_file" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_selection_filter_reaches_the_scan_of_a_stored_table(spark, sf0001, tmp_path):
    path = str(tmp_path / "clean")
    clean_records(spark, sf0001).write.parquet(path)
    stored = spark.read.parquet(path)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        selection.filter_deliveries(stored, {"region": ["North", " south "]}).explain("formatted")
    assert "PushedFilters: [In(region, [north,south])]" in buf.getvalue()


@pytest.mark.parametrize("job", [batch.dq_duplicate_rows, batch.replayed_rows])
def test_no_exchange_carries_text_columns(spark, sf0001, job):
    query = job(spark, sf0001)._jdf.queryExecution()
    plan = spark._jvm.PythonSQLUtils.explainString(query, "formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffled and not any("delivery_partner" in columns for columns in shuffled)


def test_steps_over_all_rows_are_short_enough_to_compile(spark, odd):
    """The JVM interprets methods of more than 8,000 bytes, many times slower than compiled ones."""
    audit, debug = quality.audit_counts(raw_deliveries(spark, odd), ["delivery_id"]), getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for rows in (clean_records(spark, odd), audit):
            code = getattr(debug, "MODULE$").codegenString(rows._jdf.queryExecution().executedPlan())
            assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_feature_rows_are_short_enough_to_compile(spark, odd):
    debug = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$")
    code = getattr(debug, "MODULE$").codegenString(feature_rows(spark, odd)._jdf.queryExecution().executedPlan())
    assert 0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= 8000
