"""Laws the jobs keep whatever the data: row counts, totals, partitioning."""

import pytest

from pyspark.sql import functions as F

from compare import assert_same_rows

from fleetscore.operators import metrics, quality, selection
from fleetscore.plans import batch
from fleetscore.plans.common import clean_records, raw_deliveries


def test_cleaning_keeps_every_row(spark, odd):
    assert clean_records(spark, odd).count() == raw_deliveries(spark, odd).count()


def test_scorecards_add_up_to_the_total(spark, odd):
    total = clean_records(spark, odd).count()
    sc = batch.all_scorecards(spark, odd)
    sums = {r["dimension"]: r["n"] for r in sc.groupBy("dimension").agg(F.sum("total_deliveries").alias("n")).collect()}
    for dim in ("delivery_partner", "region", "delivery_mode", "vehicle_type", "weather_condition", "package_type"):
        assert sums[dim] == total
    assert sums["distance_band"] < total and sums["weight_band"] < total


def test_one_pass_equals_separate_group_bys(spark, odd):
    clean = clean_records(spark, odd)
    together = metrics.all_scorecards(clean).where(F.col("dimension") == "region").drop("dimension")
    alone = metrics.scorecard(clean, "region").withColumnRenamed("region", "dim_value")
    assert_same_rows([tuple(r) for r in together.collect()], [tuple(r) for r in alone.select(*together.columns).collect()])


def test_repartitioning_changes_nothing(spark, odd):
    clean = clean_records(spark, odd)
    a = metrics.all_scorecards(clean).collect()
    b = metrics.all_scorecards(clean.repartition(13, "delivery_cost")).collect()
    # Unrounded means may move in the last bits; everything else is identical.
    assert_same_rows([tuple(r) for r in a], [tuple(r) for r in b])


def test_status_shares_sum_to_100(spark, odd):
    rows = batch.status_distribution(spark, odd).collect()
    assert abs(sum(r["share_pct"] for r in rows) - 100.0) < 1e-9
    assert sum(r["deliveries"] for r in rows) == clean_records(spark, odd).count()
    assert sorted(r["position"] for r in rows) == list(range(1, len(rows) + 1))


def test_view_without_lists_keeps_every_row(spark, odd):
    clean = clean_records(spark, odd)
    # A made-up view with no list set, and one with an empty list.
    views = spark.createDataFrame(
        [(1, None, None, None, None, None, None, None), (2, None, [], None, None, None, None, None)],
        "view_id long, partner_picks array<string>, region_picks array<string>, mode_picks array<string>, "
        "vehicle_picks array<string>, weather_picks array<string>, package_picks array<string>, status_picks array<string>",
    )
    got = {r["view_id"]: r["matched_rows"] for r in selection.saved_view_deliveries(clean, views).collect()}
    assert got == {1: clean.count(), 2: 0}


def test_saved_view_matches_direct_filter(spark, sf0001):
    clean = clean_records(spark, sf0001)
    views = batch.read_saved_views(spark, sf0001)
    counts = {r["view_id"]: r["matched_rows"] for r in selection.saved_view_deliveries(clean, views).collect()}
    for row in views.orderBy("view_id").limit(8).collect():
        direct = selection.filter_deliveries(clean, selection.view_selection(row)).count()
        assert counts[row["view_id"]] == direct


def test_time_gap_law(spark, odd):
    df = batch.time_gap(spark, odd).where("time_gap_hours IS NOT NULL")
    assert df.where("time_gap_hours + expected_time_hours <> delivery_time_hours").count() == 0


def test_display_labels_round_trip_to_values(spark, odd):
    labels = batch.display_labels(spark, odd)
    assert labels.where(F.lower("label") != F.col("value")).count() == 0


def test_filter_options_positions(spark, odd):
    rows = batch.filter_options(spark, odd).collect()
    by_dim = {}
    for r in rows:
        by_dim.setdefault(r["dimension"], []).append((r["position"], r["label"]))
    assert len(by_dim) == 7
    for items in by_dim.values():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        assert [lbl.encode("utf-32-be") for _, lbl in items] == sorted(lbl.encode("utf-32-be") for _, lbl in items)


def title_case_rule(text: str) -> str:
    """Brute-force statement of the display-label rule: a letter at the start or
    after a non-letter is upper-cased, every other letter lower-cased."""
    out, prev_letter = [], False
    for ch in text:
        if ch.isalpha():
            out.append(ch.lower() if prev_letter else ch.upper())
            prev_letter = True
        else:
            out.append(ch)
            prev_letter = False
    return "".join(out)


def test_display_labels_follow_the_rule(spark, odd):
    rows = batch.display_labels(spark, odd).collect()
    assert rows
    bad = [(r["value"], r["label"]) for r in rows if r["label"] != title_case_rule(r["value"])]
    assert not bad, bad[:5]


def test_view_rankings_match_filtering_each_view(spark, sf0001):
    from fleetscore.operators import ranking
    from fleetscore.operators.selection import VIEW_RANKINGS, saved_view_ranked_scorecards

    clean = clean_records(spark, sf0001)
    views = batch.read_saved_views(spark, sf0001)
    got = saved_view_ranked_scorecards(clean, views).collect()
    by_view = {}
    for r in got:
        by_view.setdefault(r["view_id"], []).append(tuple(r)[1:])
    for row in views.orderBy("view_id").limit(6).collect():
        chosen = selection.filter_deliveries(clean, selection.view_selection(row))
        want = ranking.ranked_scorecards(metrics.all_scorecards(chosen), VIEW_RANKINGS).collect()
        assert_same_rows(by_view.get(row["view_id"], []), [tuple(r) for r in want])


def test_kpi_display_matches_python_formatting(spark, sf001):
    from decimal import ROUND_HALF_EVEN, Decimal

    def fixed(x, places):
        # Half to even on the stored double, as the display rule asks.
        return Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN)

    k = batch.network_kpis(spark, sf001).first().asDict()
    shown = {r["label"]: r["display"] for r in batch.kpi_display(spark, sf001).collect()}
    assert shown["Total Deliveries"] == f"{k['total_deliveries']:,}"
    assert shown["On-Time Delivery %"] == f"{k['on_time_pct']}%"
    assert shown["Failed Delivery %"] == f"{k['failed_pct']}%"
    assert shown["Avg Delivery Time"] == f"{k['avg_delivery_time']} hrs"
    assert shown["Avg Delivery Cost"] == f"₹{fixed(k['avg_delivery_cost'], 2):,}"
    assert shown["Total Delivery Cost"] == f"₹{fixed(k['total_delivery_cost'] / 1e6, 2)}M"
    assert shown["Avg Cost per KM"] == f"₹{fixed(k['avg_cost_per_km'], 2)}"
    assert shown["Avg Customer Rating"] == f"{k['avg_rating']}/5"
    assert len(shown) == 11


def test_cost_matrix_matches_long_form(spark, odd):
    long_form = {(r["delivery_partner"], r["delivery_mode"]): r["avg_cost"] for r in batch.partner_mode_cost(spark, odd).collect()}
    matrix = batch.partner_mode_cost_matrix(spark, odd).collect()
    cells = {(r["delivery_partner"], mode): cost for r in matrix for mode, cost in r["avg_cost_by_mode"].items()}
    assert cells == pytest.approx(long_form)


@pytest.mark.parametrize("late_text", [False, True])
def test_a_text_in_any_row_settles_a_column(spark, late_text):
    ids = F.when((F.col("id") == 4999) & F.lit(late_text), "a-17").otherwise(F.col("id").cast("string"))
    rows = spark.range(0, 5000, 1, 1).select(ids.alias("delivery_id"), F.lit("north").alias("region"))
    wanted = [] if late_text else ["delivery_id"]
    assert quality.numeric_source_columns(rows, ["delivery_id", "region"]) == wanted


def test_full_read_leaves_out_columns_that_show_text_at_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        seen.add(1)
        return text

    rows = spark.range(0, 5000, 1, 1).select(F.col("id").cast("string").alias("delivery_id"), counted(F.concat(F.lit("north "), "id")).alias("region"))
    assert quality.numeric_source_columns(rows, ["delivery_id", "region"]) == ["delivery_id"]
    assert seen.value < 5000
