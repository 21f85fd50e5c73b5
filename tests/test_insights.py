"""Insight tables by value, worked out by hand from the edge rows."""

import pytest
from pyspark.sql import functions as F
from test_edge_rows import clean, raw

from fleetscore.operators import insights

__all__ = ["clean", "raw"]

FINDINGS = [
    (None, 50.0, None, 12.5), ("delta", 100.0, "gamma", 0.0), ("north", 50.0, "nan", 0.0), ("rain", 100.0, "clear", 0.0),
    ("beta", 875.0, "delta", 0.0),
]
RISKS = [("north", 12.5, None, 50.0), ("delta", 100.0, "gamma", None), ("rain", 100.0, None, None)]
GAPS = [("gamma", 100.0, "delta", None), ("beta", 875.0, "delta", 0.0)]
TARGETS = [("gamma", 0.0, None, None), ("north", 50.0, None, None), ("rain", 100.0, None, None), ("delta", 100.0, None, None)]
RISK_CARDS = [
    ("north", 50.0, None, 25.0, "red"), ("gamma", 0.0, None, 50.0, "amber"), ("rain", 100.0, None, None, "amber"),
    (None, 12.5, None, 1.0, "red"), ("beta", 875.0, None, 550.0, "amber"),
]
GAIN_CARDS = [
    ("gamma", 100.0, "delta", None, "green"), ("beta", 875.0, "delta", None, "green"), ("south", 66.7, None, None, "green"),
    ("two-day", 7.0, None, None, "blue"),
]
EXPECTED = {
    ("executive_findings", None): FINDINGS,
    ("headline_findings", None): FINDINGS[:3],
    ("executive_risks", None): RISKS,
    ("executive_opportunities", "dashboard"): [*GAPS, ("north", 50.0, None, None)],
    ("executive_opportunities", "report"): [*GAPS, ("nan", 0.0, None, None)],
    ("recommended_actions", "dashboard"): [*TARGETS, ("same-day", 1000.0, None, None)],
    ("recommended_actions", "report"): [*TARGETS, ("beta", 875.0, None, None)],
    ("risk_register", None): RISK_CARDS,
    ("opportunity_register", "dashboard"): GAIN_CARDS,
    ("opportunity_register", "report"): GAIN_CARDS[:3],
}


@pytest.fixture(scope="module")
def facts(clean):
    return insights.facts(clean).cache()


@pytest.mark.parametrize("name, variant", EXPECTED)
def test_rows(facts, name, variant):
    rows = getattr(insights, name)(facts, *([variant] if variant else [])).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in rows] == list(range(1, len(rows) + 1))
    columns = ["subject", "value", "other_subject", "other_value", *(["severity"] if "severity" in rows[0] else [])]
    assert [tuple(r[c] for c in columns) for r in rows] == EXPECTED[name, variant]
    assert all(r["message"] for r in rows)


def test_messages_state_the_numbers(facts):
    messages = [r["message"] for r in insights.executive_findings(facts).orderBy("ordinal").collect()]
    assert messages[1] == "On-time rate by partner: Delta 100.0%; Gamma 0.0%"
    assert messages[4] == "Mean cost by partner: Beta ₹875.00; Delta ₹0.00; Network ₹550.00"


def test_tie_takes_the_first_label_and_an_unknown_measure_has_no_subject(clean):
    tied = clean.where(F.col("delivery_partner").isin("delta", "gamma")).withColumn("delivery_status", F.lit("delivered"))
    rows = insights.executive_findings(insights.facts(tied.withColumn("delivery_cost", F.lit(None).cast("double")))).orderBy("ordinal").collect()
    assert (rows[1]["subject"], rows[1]["other_subject"], rows[1]["value"]) == ("delta", "delta", 100.0)
    assert (rows[4]["subject"], rows[4]["value"], rows[4]["other_subject"]) == (None, None, None)
    assert "n/a" in rows[4]["message"]


def test_report_summary(clean):
    rows = {r["fact"]: (r["subject"], r["value"]) for r in insights.report_summary(insights.facts(clean, round_means=False)).collect()}
    assert rows["best_partner"] == ("delta", 100.0) and rows["worst_region"] == ("north", 50.0)
    assert rows["total_deliveries"] == (None, 8.0) and rows["costliest_partner"] == ("beta", 875.0)
    assert len(rows) == 19
