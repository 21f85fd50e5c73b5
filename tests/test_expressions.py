"""Scalar rules of the column helpers, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from fleetscore.functions import expressions as X
from fleetscore.operators import ranking
from fleetscore.schema import DISTANCE_BANDS, RATING_BANDS, WEIGHT_BANDS


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def apply(spark, values, expr, type_="string"):
    df = one_column(spark, values, type_)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_decode_hours(spark):
    values = [
        "1970-01-01 00:00:00.000000008",
        "1970-01-01 00:00:00.000000099",
        "8.0",
        "8.5",
        "8",
        "1970-01-01 00:00:00",
        "NaT",
        "",
        None,
        "1970-01-01 00:00:00.000000008\n",
        "1.2.3",
    ]
    assert apply(spark, values, X.decode_hours) == [8, 99, 0, 5, None, None, None, None, None, None, 3]


def test_parse_number(spark):
    values = ["4.5", " 12 ", "-5.0", "0", "1e3", ".5", "1.", "+7", "oops", "1,200", "1d", "NaN", "inf", "12 km", "₹940.00", None, "\t3\n"]
    assert apply(spark, values, X.parse_number) == [
        4.5, 12.0, -5.0, 0.0, 1000.0, 0.5, 1.0, 7.0, None, None, None, None, None, None, None, None, 3.0
    ]


def test_clean_label(spark):
    values = ["  Kestrel Express ", "\tNORTH\n", "NA", " NA", "null", "", None, "Same-Day", "a ", "#N/A N/A"]
    assert apply(spark, values, X.clean_label) == [
        "kestrel express", "north", "nan", "na", "nan", "nan", "nan", "same-day", "a", "nan"
    ]


def test_clean_label_is_idempotent(spark):
    values = ["  Kestrel Express ", "\tNORTH\n", "NA", None, "x y"]
    once = apply(spark, values, X.clean_label)
    assert apply(spark, once, X.clean_label) == once


@pytest.mark.parametrize(
    "spec,values,expected",
    [
        (DISTANCE_BANDS, [0.0, 100.0, 100.1, 300.0, 301.0, -5.0, None],
         [None, "Short (0-100 km)", "Medium (100-200 km)", "Long (200-300 km)", None, None, None]),
        (WEIGHT_BANDS, [17.0, 51.0, 52.0], ["Light (0-17 kg)", "Heavy (33-51 kg)", None]),
        (RATING_BANDS, [0.0, 2.0, 2.5, 5.0, 7.0], [None, "Low (1-2)", "Medium (3)", "High (4-5)", None]),
    ],
)
def test_bands(spark, spec, values, expected):
    assert apply(spark, values, lambda c: X.band(c, spec), "double") == expected


def test_band_order(spark):
    labels = [lbl for _, _, lbl in DISTANCE_BANDS] + [None]
    assert apply(spark, labels, lambda c: X.band_order(c, DISTANCE_BANDS)) == [1, 2, 3, None]


def test_title_case(spark):
    values = ["same-day", "ev bike", "o'neil 3pl", "zephyr 3pl", "nan", "ÉCLAIR éclair", "", None, "a1b"]
    assert apply(spark, values, X.title_case) == [
        "Same-Day", "Ev Bike", "O'Neil 3Pl", "Zephyr 3Pl", "Nan", "Éclair Éclair", "", None, "A1B"
    ]


def test_title_case_matches_python(spark):
    values = ["kestrel express", "two-day", "mini truck", "fragile glassware", "x-ray/2nd"]
    assert apply(spark, values, X.title_case) == [v.title() for v in values]


def test_round_half_even(spark):
    df = spark.createDataFrame([(6.25, 1.125, 1.015, 0.545)], "a double, b double, c double, d double")
    row = df.select(
        X.round_half_even("a", 1), X.round_half_even("b", 2), X.round_half_even("c", 2), X.round_half_even("d", 2)
    ).first()
    assert tuple(row) == (6.2, 1.12, 1.01, 0.55)


def test_severity_thresholds(spark):
    assert apply(spark, [20.0, 20.1, 30.0, 30.1], ranking.severity, "double") == ["low", "medium", "medium", "high"]


def test_safe_ratio(spark):
    df = spark.createDataFrame([(10.0, 0.0), (10.0, -2.0), (None, 2.0), (10.0, None)], "a double, b double")
    assert [r[0] for r in df.select(X.safe_ratio("a", "b")).collect()] == [None, -5.0, None, None]
