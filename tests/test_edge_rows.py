"""Eight hand-written delivery rows covering untidy headers and labels, band
edges, zero divisors, a missing duration fraction, junk numbers, an unknown
status, a failed row also flagged as delayed, and a duplicate row. The rows
are made up for the test."""

import pytest
from pyspark.sql import functions as F

from fleetscore.operators import metrics, quality, selection
from fleetscore.operators.clean import clean_deliveries
from fleetscore.operators.features import add_features
from fleetscore.sources.readers import read_spreadsheet_csv

EDGE_CSV = """Delivery ID, Delivery Partner ,package_type,vehicle_type,delivery_mode,region,weather_condition,distance_km,package_weight_kg,delivery_time_hours,expected_time_hours,delayed,delivery_status,delivery_rating,delivery_cost
1.0,alpha,books,van,express,north,clear,100,17,1970-01-01 00:00:00.000000004,1970-01-01 00:00:00.000000008,no,delivered,5,500
2.0, ALPHA ,books,van,same-day,north,rain,200,33,1970-01-01 00:00:00.000000010,1970-01-01 00:00:00.000000008,YES,Delayed,3,1000
2.0,beta,toys,ev bike,express,south,rain,300,51,1970-01-01 00:00:00.000000012,1970-01-01 00:00:00.000000008,yes,failed,1,1500
4.0,beta,toys,van,standard,south,clear,50,10,1970-01-01 00:00:00.000000006,1970-01-01 00:00:00.000000024,no,delivered,4,250
5.0,gamma,books,truck,standard,,fog,0,0,1970-01-01 00:00:00,1970-01-01 00:00:00.000000024,no,returned,,100
6.0,gamma,toys,truck,two-day,north,fog,301,52,1970-01-01 00:00:00.000000073,1970-01-01 00:00:00.000000016,yes,delayed,7,oops
,delta,books,van,express,south,clear,150,20,1970-01-01 00:00:00.000000072,1970-01-01 00:00:00.000000072,no,delivered,2,0
1.0,alpha,books,van,express,north,clear,100,17,1970-01-01 00:00:00.000000004,1970-01-01 00:00:00.000000008,no,delivered,5,500
"""


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "edge.csv"
    path.write_text(EDGE_CSV)
    return read_spreadsheet_csv(spark, str(path)).cache()


@pytest.fixture(scope="module")
def clean(raw):
    return clean_deliveries(raw).cache()


def test_cleaning_keeps_rows(raw, clean):
    assert clean.count() == raw.count() == 8


def test_kpis(clean):
    k = metrics.network_kpis(clean).first().asDict()
    assert k == {
        "total_deliveries": 8, "on_time_deliveries": 4, "delayed_deliveries": 2, "failed_deliveries": 1,
        "on_time_pct": 50.0, "delayed_pct": 25.0, "failed_pct": 12.5,
        "avg_delivery_time": 25.86, "avg_expected_time": 21.0, "avg_time_gap": 5.29,
        "avg_delivery_cost": 550.0, "total_delivery_cost": 3850.0,
        "avg_cost_per_km": 4.17, "avg_cost_per_kg": 23.92, "avg_rating": 3.86,
    }


def test_partner_scorecard(clean):
    rows = {
        r["delivery_partner"]: (r["total_deliveries"], r["on_time_pct"], r["delayed_pct"], r["failed_pct"], r["avg_cost"], r["avg_rating"])
        for r in metrics.scorecard(clean, "delivery_partner").collect()
    }
    assert rows == {
        "alpha": (3, 66.7, 33.3, 0.0, 666.67, 4.33),
        "beta": (2, 50.0, 50.0, 50.0, 875.0, 2.5),
        "delta": (1, 100.0, 0.0, 0.0, 0.0, 2.0),
        "gamma": (2, 0.0, 50.0, 0.0, 100.0, 7.0),
    }


def test_audit(raw):
    report = {r["check"]: (r["value"], r["status"]) for r in quality.audit_report(raw).collect()}
    assert report["raw_rows"] == (8, "INFO")
    assert report["duplicate_rows"] == (1, "WARN")
    assert report["missing_cells"] == (3, "WARN")
    assert report["actual_hours_out_of_range"] == (1, "WARN")
    assert report["expected_hours_out_of_range"] == (0, "PASS")
    assert report["cost_non_positive"] == (1, "WARN")
    assert report["distance_non_positive"] == (1, "WARN")
    assert report["weight_non_positive"] == (1, "WARN")
    assert report["rating_out_of_range"] == (2, "WARN")
    assert report["id_surplus"] == (3, "INFO")
    assert report["final_rows"] == (8, "INFO")
    assert report["verdict"] == (None, "WARN")


def test_features(clean):
    f = {r["delivery_id"]: r for r in add_features(clean).where(F.col("delivery_partner") != "alpha").collect()}
    assert f[5.0]["delivery_time_hours"] is None and f[5.0]["time_gap_hours"] is None
    assert f[5.0]["cost_per_km"] is None and f[5.0]["distance_band"] is None
    assert f[5.0]["performance_category"] == "Failed" and f[5.0]["is_failed"] == 0
    assert f[2.0]["is_delayed"] == 1 and f[2.0]["is_failed"] == 1
    assert f[6.0]["distance_band"] is None and f[6.0]["weight_band"] is None
    assert f[5.0]["region"] == "nan"


def test_empty_pick_list_matches_nothing(clean):
    assert selection.filter_deliveries(clean, {"region": []}).count() == 0


def test_selection_ignores_case_and_space(clean):
    assert selection.filter_deliveries(clean, {"partner": [" ALPHA", "Beta "]}).count() == 5


def test_selecting_everything_equals_no_filter(clean):
    everything = {"partner": ["alpha", "beta", "gamma", "delta"], "status": ["Delivered", "Delayed", "Failed", "Returned"]}
    assert selection.filter_deliveries(clean, everything).count() == clean.count()


def test_header_collision_is_rejected(spark, tmp_path):
    from fleetscore.operators.clean import HeaderCollisionError

    path = tmp_path / "clash.csv"
    path.write_text(EDGE_CSV.replace("package_type", "Delivery Partner", 1))
    with pytest.raises(HeaderCollisionError):
        read_spreadsheet_csv(spark, str(path))


def test_missing_input_fails_clearly(spark, tmp_path):
    from fleetscore.sources.readers import InputNotFoundError, read_delivery_csv

    with pytest.raises(InputNotFoundError):
        read_delivery_csv(spark, str(tmp_path / "absent"))


def test_missing_column_fails_clearly(spark):
    from fleetscore.operators.clean import MissingColumnsError

    df = spark.createDataFrame([("1",)], "delivery_id string")
    with pytest.raises(MissingColumnsError):
        clean_deliveries(df)


def test_typed_input_skips_text_decoding(spark):
    # Made-up rows whose numbers and hours already arrive typed.
    df = spark.createDataFrame(
        [(7.0, " Alpha ", "books", "van", "express", "north", "clear", 10.0, 2.0, 8, 6, "YES", "delayed", 4.0, float("nan"))],
        "delivery_id double, delivery_partner string, package_type string, vehicle_type string, delivery_mode string, "
        "region string, weather_condition string, distance_km double, package_weight_kg double, "
        "delivery_time_hours long, expected_time_hours long, delayed string, delivery_status string, "
        "delivery_rating double, delivery_cost double",
    )
    row = clean_deliveries(df).first()
    assert row["delivery_time_hours"] == 8 and row["expected_time_hours"] == 6
    assert row["delivery_partner"] == "alpha" and row["delayed"] == "yes"
    assert row["delivery_cost"] is None
