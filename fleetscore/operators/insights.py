"""Rule-based insight tables: findings, risks, opportunities, actions, the
risk and opportunity registers, the report summary and KPI display text.

Every table comes from one *facts row*: delivery rows are stacked once per
dimension (plus a whole-network slice), aggregated in one pass, and the
resulting small scorecard is reduced to a single row holding the network KPIs
and the twelve arg-extreme picks. Each table is that row turned into rows with
``inline``; a message states its row's measure, subjects and values. Nothing is
collected, and an empty input yields no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscore.functions.expressions import pct, shortest_decimal, title_case
from fleetscore.operators import metrics
from fleetscore.operators.ranking import EXTREME_PICKS, _sort_key

NETWORK = "network"
FACT_DIMENSIONS = ("delivery_partner", "region", "delivery_mode", "vehicle_type", "weather_condition")
_CARRIED = ("on_time_pct", "delayed_pct", "avg_cost")


def _pick(dimension: str, measure: str, direction: str) -> Column:
    m = F.col(measure)
    hit = (F.col("dimension") == dimension) & m.isNotNull()
    best = F.min(
        F.when(
            hit,
            F.struct(
                _sort_key(m, direction).alias("k"),
                F.col("dim_value").alias("member"),
                m.cast("double").alias("value"),
                *[F.col(c).cast("double").alias(c) for c in _CARRIED],
            ),
        )
    )
    return best


def fact_partials(clean: DataFrame, dimensions=FACT_DIMENSIONS) -> DataFrame:
    """Partial measures per (dimension, dim_value) for the network slice and the
    fact dimensions, from one scan and one exchange."""
    return (
        metrics.stack_dimensions(clean.withColumn(NETWORK, F.lit("all")), (NETWORK, *dimensions))
        .where(F.col("dim_value").isNotNull())
        .groupBy("dimension", "dim_value")
        .agg(*metrics.partial_measures())
    )


def facts(clean: DataFrame, round_means: bool = True) -> DataFrame:
    """One row: network KPIs, the flag-based delay share, rating shares and the
    picks E1..E12 (each a struct of member, value and a few of its measures).
    No row for empty input."""
    return facts_from_partials(fact_partials(clean), round_means)


def facts_from_partials(partials: DataFrame, round_means: bool = True) -> DataFrame:
    """The facts row from partial measures that include the network slice."""
    n = F.col("_n")
    sc = partials.select(
        "dimension",
        "dim_value",
        *metrics.scorecard_projection(round_means),
        *[e.alias(f"kpi_{name}") for e, name in zip(metrics.kpi_projection(), metrics.KPI_COLUMNS)],
        F.col("_k_rating_high").alias("high_rating_count"),
        F.col("_k_rating_low").alias("low_rating_count"),
        pct("_k_rating_high", n).alias("high_rating_pct"),
        pct("_k_rating_low", n).alias("low_rating_pct"),
    )
    net = F.col("dimension") == NETWORK

    def network(c: str) -> Column:
        return F.max(F.when(net, F.col(c)))

    return sc.agg(
        *[network(f"kpi_{k}").alias(k) for k in metrics.KPI_COLUMNS],
        network("delayed_pct").alias("delayed_flag_pct"),
        *[network(c).alias(c) for c in ("high_rating_count", "low_rating_count", "high_rating_pct", "low_rating_pct")],
        *[_pick(d, m, dirn).alias(p) for p, d, m, dirn in EXTREME_PICKS],
    ).where(F.col("total_deliveries").isNotNull())


# ------------------------------------------------------------ formatting


FORMATS = {
    "%": lambda x: F.concat(F.format_number(x, 1), F.lit("%")),
    "points": lambda x: F.concat(F.format_number(x, 1), F.lit(" points")),
    "cost": lambda x: F.concat(F.lit("₹"), F.format_number(x, 2)),
    "rating": lambda x: F.concat(F.format_number(x, 2), F.lit("/5")),
    "deliveries": lambda x: F.concat(F.format_number(x, 0), F.lit(" deliveries")),
}


def _null_str() -> Column:
    return F.lit(None).cast("string")


def _shown(subject: str | None, value: str, unit: str) -> Column:
    """A display label (the network's if there is no subject) and its value, 'n/a' where unknown."""
    name = title_case(F.expr(f"{subject}.member")) if subject else F.lit("Network")
    return F.concat_ws(" ", name, F.coalesce(FORMATS[unit](F.expr(value).cast("double")), F.lit("n/a")))


def _insight(
    measure: str,
    unit: str,
    value: str,
    subject: str | None = None,
    other: str | None = None,
    other_value: str | None = None,
    other_unit: str | None = None,
    also: tuple[str, str] | None = None,
    severity: str | None = None,
) -> dict[str, Column]:
    """One row. ``subject`` and ``other`` name picks, the values are SQL over the facts row; ``also``
    is one more network value for the message, with its unit."""
    parts = [_shown(subject, value, unit)]
    if other_value:
        parts.append(_shown(other, other_value, other_unit or unit))
    elif other:
        parts.append(title_case(F.expr(f"{other}.member")))
    if also:
        parts.append(_shown(None, *also))
    row = {
        "subject": F.expr(f"{subject}.member") if subject else _null_str(),
        "value": F.expr(value).cast("double"),
        "other_subject": F.expr(f"{other}.member") if other else _null_str(),
        "other_value": F.expr(other_value or "null").cast("double"),
        "message": F.concat(F.lit(f"{measure}: "), F.concat_ws("; ", *parts)),
    }
    return row | ({"severity": F.lit(severity)} if severity else {})


def _table(facts_row: DataFrame, rows: list[dict[str, Column]]) -> DataFrame:
    numbered = [{"ordinal": F.lit(i).cast("int"), **row} for i, row in enumerate(rows, start=1)]
    return facts_row.select(F.inline(F.array(*[F.struct(*[c.alias(name) for name, c in row.items()]) for row in numbered])))


# ------------------------------------------------------------ tables


def _finding_rows() -> list[dict[str, Column]]:
    return [
        _insight("On time and failed", "%", "on_time_pct", other_value="failed_pct", also=("total_deliveries", "deliveries")),
        _insight("On-time rate by partner", "%", "E1.value", "E1", "E2", "E2.value"),
        _insight("Delay rate by region", "%", "E5.value", "E5", "E6", "E6.value"),
        _insight("Delay rate by weather", "%", "E8.value", "E8", "E9", "E9.value"),
        _insight("Mean cost by partner", "cost", "E3.value", "E3", "E4", "E4.value", also=("avg_delivery_cost", "cost")),
    ]


def executive_findings(facts_row: DataFrame) -> DataFrame:
    """Five findings: volume and rates, then partner, region, weather and cost extremes."""
    return _table(facts_row, _finding_rows())


def headline_findings(facts_row: DataFrame) -> DataFrame:
    """The first three findings."""
    return _table(facts_row, _finding_rows()[:3])


def executive_risks(facts_row: DataFrame) -> DataFrame:
    """Three risks: failures with the worst-delay region, partner spread, worst weather."""
    failures = _insight("Failure rate; highest regional delay rate", "%", "failed_pct", other="E5", other_value="E5.value")
    failures |= {"subject": F.expr("E5.member"), "other_subject": _null_str()}
    rows = [
        failures,
        _insight("On-time gap between partners", "points", "E1.value - E2.value", "E1", "E2"),
        _insight("Highest delay rate by weather", "%", "E8.value", "E8"),
    ]
    return _table(facts_row, rows)


def executive_opportunities(facts_row: DataFrame, variant: str = "dashboard") -> DataFrame:
    """Three opportunities; ``variant='report'`` swaps row 3 for the lowest-delay region's on-time rate."""
    rows = [
        _insight("On-time gap to the best partner", "points", "E1.value - E2.value", "E2", "E1"),
        _insight("Mean cost by partner", "cost", "E3.value", "E3", "E4", "E4.value"),
        _insight("On-time rate of the least delayed region", "%", "E6.on_time_pct", "E6")
        if variant == "report"
        else _insight("Highest delay rate by region", "%", "E5.value", "E5"),
    ]
    return _table(facts_row, rows)


def recommended_actions(facts_row: DataFrame, variant: str = "dashboard") -> DataFrame:
    """Five actions' targets; ``variant='report'`` targets the costliest partner instead of mode in row 5."""
    rows = [
        _insight("Lowest on-time rate by partner", "%", "E2.value", "E2"),
        _insight("Highest delay rate by region", "%", "E5.value", "E5"),
        _insight("Highest delay rate by weather", "%", "E8.value", "E8"),
        _insight("Highest on-time rate by partner", "%", "E1.value", "E1"),
        _insight("Highest mean cost by partner", "cost", "E3.value", "E3")
        if variant == "report"
        else _insight("Highest mean cost by mode", "cost", "E12.value", "E12"),
    ]
    return _table(facts_row, rows)


def risk_register(facts_row: DataFrame) -> DataFrame:
    """Five risk cards with fixed severities."""
    rows = [
        _insight("Delay rate", "%", "E5.value", "E5", other_value="delayed_pct", severity="red"),
        _insight("On-time rate", "%", "E2.value", "E2", other_value="on_time_pct", severity="amber"),
        _insight("Delay rate", "%", "E8.value", "E8", severity="amber"),
        _insight("Failures", "%", "failed_pct", other_value="failed_deliveries", other_unit="deliveries", severity="red"),
        _insight("Mean cost", "cost", "E3.value", "E3", other_value="avg_delivery_cost", severity="amber"),
    ]
    return _table(facts_row, rows)


def opportunity_register(facts_row: DataFrame, variant: str = "dashboard") -> DataFrame:
    """Four opportunity cards (three for ``variant='report'``)."""
    rows = [
        _insight("On-time gap", "points", "E1.value - E2.value", "E2", "E1", severity="green"),
        _insight("Mean cost gap", "cost", "E3.value - E4.value", "E3", "E4", severity="green"),
        _insight("Highest on-time rate by region", "%", "E7.value", "E7", severity="green"),
        _insight("Highest rating by mode", "rating", "E11.value", "E11", severity="blue"),
    ]
    return _table(facts_row, rows[:3] if variant == "report" else rows)


# The report summary's facts: (fact, pick or None, value column or pick measure).
SUMMARY_FACTS = (
    ("total_deliveries", None, "total_deliveries"),
    ("on_time_pct", None, "on_time_pct"),
    ("delayed_pct", None, "delayed_pct"),
    ("failed_pct", None, "failed_pct"),
    ("avg_delivery_time", None, "avg_delivery_time"),
    ("avg_delivery_cost", None, "avg_delivery_cost"),
    ("total_delivery_cost", None, "total_delivery_cost"),
    ("avg_cost_per_km", None, "avg_cost_per_km"),
    ("avg_rating", None, "avg_rating"),
    ("best_partner", "E1", None),
    ("worst_partner", "E2", None),
    ("costliest_partner", "E3", None),
    ("cheapest_partner", "E4", None),
    ("worst_region", "E5", None),
    ("best_region", "E6", None),
    ("worst_weather", "E8", None),
    ("best_weather", "E9", None),
    ("high_rating_pct", None, "high_rating_pct"),
    ("low_rating_pct", None, "low_rating_pct"),
)


def report_summary(facts_row: DataFrame) -> DataFrame:
    """One row per fact of the report's summary: (fact, subject, value).

    Build ``facts_row`` with ``round_means=False``: the report picks extremes on
    unrounded means.
    """
    structs = []
    for fact, pick, column in SUMMARY_FACTS:
        if pick is None:
            structs.append(F.struct(F.lit(fact).alias("fact"), _null_str().alias("subject"),
                                    F.col(column).cast("double").alias("value")))
        else:
            structs.append(F.struct(F.lit(fact).alias("fact"), F.col(pick)["member"].alias("subject"),
                                    F.col(pick)["value"].cast("double").alias("value")))
    return facts_row.select(F.inline(F.array(*structs)))


# Labels of the report's KPI table, in order, with how each value is shown.
KPI_DISPLAY = (
    ("Total Deliveries", "total_deliveries", "count"),
    ("On-Time Delivery %", "on_time_pct", "percent"),
    ("Delayed Delivery %", "delayed_pct", "percent"),
    ("Failed Delivery %", "failed_pct", "percent"),
    ("Avg Delivery Time", "avg_delivery_time", "hours"),
    ("Avg Expected Time", "avg_expected_time", "hours"),
    ("Avg Delivery Cost", "avg_delivery_cost", "money"),
    ("Total Delivery Cost", "total_delivery_cost", "millions"),
    ("Avg Cost per KM", "avg_cost_per_km", "unit_money"),
    ("Avg Cost per KG", "avg_cost_per_kg", "unit_money"),
    ("Avg Customer Rating", "avg_rating", "rating"),
)


def _no_commas(c: Column) -> Column:
    return F.regexp_replace(c, ",", "")


def _display(kind: str, x: Column) -> Column:
    if kind == "count":
        return F.format_number(x, 0)
    if kind == "percent":
        return F.concat(shortest_decimal(x), F.lit("%"))
    if kind == "hours":
        return F.concat(shortest_decimal(x), F.lit(" hrs"))
    if kind == "money":
        return F.concat(F.lit("₹"), F.format_number(x, 2))
    if kind == "millions":
        return F.concat(F.lit("₹"), _no_commas(F.format_number(x / F.lit(1e6), 2)), F.lit("M"))
    if kind == "unit_money":
        return F.concat(F.lit("₹"), _no_commas(F.format_number(x, 2)))
    if kind == "rating":
        return F.concat(shortest_decimal(x), F.lit("/5"))
    raise ValueError(kind)


def kpi_display(kpis: DataFrame) -> DataFrame:
    """The report's eleven labelled KPIs as display text."""
    structs = [
        F.struct(F.lit(i).cast("int").alias("ordinal"), F.lit(lbl).alias("label"), _display(kind, F.col(c)).alias("display"))
        for i, (lbl, c, kind) in enumerate(KPI_DISPLAY, start=1)
    ]
    return kpis.select(F.inline(F.array(*structs)))
