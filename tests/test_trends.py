"""Comparisons over time and within lanes, on a few rows worked out by hand."""

import datetime as dt

import pytest

from fleetscore.operators import lanes, trends
from fleetscore.operators.features import add_features

COLUMNS = (
    "delivery_id double, delivery_partner string, package_type string, vehicle_type string, delivery_mode string, region string, "
    "weather_condition string, distance_km double, package_weight_kg double, delivery_time_hours long, expected_time_hours long, "
    "delayed string, delivery_status string, delivery_rating double, delivery_cost double, recorded_at timestamp"
)


@pytest.fixture(scope="module")
def deliveries(spark):
    def build(*rows):
        """Rows of (partner, region, actual hours, status, cost, day)."""
        filled = [
            (1.0, partner, "parcel", "van", "express", region, "clear", 50.0, 5.0, hours, 10, "yes" if status == "delayed" else "no", status, 4.0, cost, day)
            for partner, region, hours, status, cost, day in rows
        ]
        return spark.createDataFrame(filled, COLUMNS)

    return build


def test_week_before_is_exactly_seven_days_earlier(deliveries):
    days = [dt.datetime(2026, 1, d, 12) for d in (5, 12, 26)]  # Mondays; the third week has no rows
    rows = deliveries(*[("a", "north", 5, "delivered", 10.0 * (i + 1), day) for i, day in enumerate(days)], ("a", "north", 5, "failed", None, None))
    found = {r["week"].day: r for r in trends.weekly_scorecards(rows).where("dimension = 'region'").collect()}
    assert sorted(found) == [5, 12, 26]
    assert found[12]["prev_avg_cost"] == 10.0 and found[12]["prev_deliveries"] == 1
    assert found[26]["prev_deliveries"] is None and found[5]["prev_on_time_pct"] is None


def test_effects_add_up_to_the_change(deliveries):
    january, february = dt.datetime(2026, 1, 5), dt.datetime(2026, 2, 5)
    rows = deliveries(
        ("a", "north", 5, "delivered", 10.0, january), ("b", "north", 5, "failed", 30.0, january),
        ("a", "north", 5, "delivered", 20.0, february), ("c", "south", 5, "delivered", 40.0, february), ("c", "south", 5, "delivered", None, february),
    )
    found = trends.kpi_change_drivers(rows).collect()
    assert {r["month"] for r in found} == {dt.date(2026, 2, 1)}
    for dimension in {r["dimension"] for r in found}:
        for measure, change in (("on_time_pct", 50.0), ("avg_cost", 10.0)):
            own = [r for r in found if r["dimension"] == dimension and r["measure"] == measure]
            assert sum(r["mix_effect"] + r["rate_effect"] for r in own) == pytest.approx(change)


def test_partners_meet_only_others_on_their_lanes(deliveries):
    day = dt.datetime(2026, 1, 5)
    rows = deliveries(
        ("a", "north", 5, "delivered", 10.0, day), ("a", "south", 5, "failed", 99.0, day),
        ("b", "north", 5, "failed", 30.0, day), ("b", "north", 5, "delivered", None, day),
    )
    found = {r["delivery_partner"]: r for r in lanes.partner_reallocation(add_features(rows)).collect()}
    assert tuple(found["a"])[1:] == (2, 1, 100.0, 50.0, 10.0, 30.0)
    assert tuple(found["b"])[1:] == (2, 2, 50.0, 100.0, 30.0, 10.0)
    alone = lanes.partner_reallocation(add_features(rows.where("delivery_partner = 'a'"))).first()
    assert tuple(alone)[1:] == (2, 0, None, None, None, None)


def test_promises_follow_the_month_before(deliveries):
    january, february = dt.datetime(2026, 1, 5), dt.datetime(2026, 2, 5)
    rows = deliveries(*[("a", "north", h, "delivered", 1.0, january) for h in range(1, 11)], *[("a", "north", h, "delivered", 1.0, february) for h in (8, 12)])
    found = {r["month"].month: r for r in lanes.promise_hours(add_features(rows)).collect()}
    assert (found[2]["proposed_hours"], found[2]["based_on"], found[2]["proposed_kept_pct"], found[2]["kept_pct"]) == (9, 10, 50.0, 50.0)
    assert (found[3]["deliveries"], found[3]["kept_pct"], found[3]["proposed_hours"]) == (0, None, 12)
    assert found[1]["proposed_hours"] is None and found[1]["based_on"] == 0


def test_a_late_row_changes_the_days_after_it(spark):
    daily = [("a", dt.date(2026, 1, d), 100, 10) for d in range(1, 9)] + [("a", dt.date(2026, 1, 9), 100, 40), ("b", dt.date(2026, 1, 9), 10, 10)]
    alerts = lambda rows: {(r[0], r[1].day): r for r in trends.delay_alerts(spark.createDataFrame(rows, "delivery_partner string, day date, deliveries long, late long")).collect()}
    assert [k for k, r in alerts(daily).items() if r["alert"]] == [("a", 9)]
    daily[3] = ("a", dt.date(2026, 1, 4), 400, 310)
    assert not any(r["alert"] for (partner, day), r in alerts(daily).items() if day == 9)
    assert alerts(daily)["b", 9]["usual_pct"] is None
