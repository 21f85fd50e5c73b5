"""Reference SQL (DuckDB dialect) that states what each job returns.

Each constant is one SELECT over views named after the tables
(``delivery_records``, ``manual_uploads``, ``carriers``, ``saved_views``).
The test suite runs them in DuckDB and compares the rows with the Spark jobs.
They share two building blocks, the cleaning and feature CTEs below, which
spell out the same rules as the Spark expressions.
"""

from __future__ import annotations

from itertools import combinations

from fleetscore.functions.expressions import PLAIN_NUMBER_PATTERN
from fleetscore.schema import (
    CATEGORY_COLUMNS,
    DISTANCE_BANDS,
    HOUR_COLUMNS,
    NA_TOKENS,
    NUMERIC_COLUMNS,
    RATING_BANDS,
    SOURCE_COLUMNS,
    WEIGHT_BANDS,
)

_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NA_LIST_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
_NUM = PLAIN_NUMBER_PATTERN.removeprefix("^").removesuffix(r"\z")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _label(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR {x} IN ({NA_LIST_SQL}) THEN 'nan' ELSE lower({_strip(x)}) END"


def _hours(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '\\.([0-9]+)$', 1), '') AS BIGINT)"


def _number(x: str) -> str:
    s = _strip(x)
    return f"CASE WHEN regexp_full_match({s}, '{_NUM}') THEN TRY_CAST({s} AS DOUBLE) END"


def r1(x: str) -> str:
    return f"(round_even(({x}) * 10, 0) / 10)"


def r2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


def pct(part: str, total: str) -> str:
    return f"(CAST({part} AS DOUBLE) / NULLIF(CAST({total} AS DOUBLE), 0) * 100)"


def _clean_select(table: str, extra: tuple[str, ...]) -> str:
    cols = []
    for c in SOURCE_COLUMNS:
        if c in CATEGORY_COLUMNS:
            cols.append(f"{_label(c)} AS {c}")
        elif c in HOUR_COLUMNS:
            cols.append(f"{_hours(c)} AS {c}")
        elif c in NUMERIC_COLUMNS:
            cols.append(f"{_number(c)} AS {c}")
    cols += list(extra)
    return "SELECT " + ",\n  ".join(cols) + f"\nFROM {table}"


def _band(x: str, spec) -> str:
    whens = " ".join(f"WHEN {x} > {lo} AND {x} <= {hi} THEN '{label}'" for lo, hi, label in spec)
    return f"CASE {whens} END"


def _band_order(x: str, spec) -> str:
    whens = " ".join(f"WHEN {x} = '{label}' THEN {i}" for i, (_, _, label) in enumerate(spec, 1))
    return f"CASE {whens} END"


CLEAN_RECORDS_SQL = _clean_select("delivery_records", ("source_file", "recorded_at", "received_at"))
CLEAN_UPLOADS_SQL = _clean_select("manual_uploads", ("uploaded_at", "sheet_name"))

FEATURE_COLUMNS_SQL = f"""
  delivery_time_hours - expected_time_hours AS time_gap_hours,
  CAST(coalesce(delayed = 'yes', false) AS INTEGER) AS is_delayed,
  CAST(coalesce(delivery_status = 'failed', false) AS INTEGER) AS is_failed,
  CAST(coalesce(delivery_status = 'delivered', false) AS INTEGER) AS is_on_time,
  CASE WHEN distance_km <> 0 THEN delivery_cost / distance_km END AS cost_per_km,
  CASE WHEN package_weight_kg <> 0 THEN delivery_cost / package_weight_kg END AS cost_per_kg,
  {_band('distance_km', DISTANCE_BANDS)} AS distance_band,
  {_band('package_weight_kg', WEIGHT_BANDS)} AS weight_band,
  {_band('delivery_rating', RATING_BANDS)} AS rating_band,
  CASE WHEN delivery_status = 'delivered' THEN 'On-Time' WHEN delivery_status = 'delayed' THEN 'Delayed'
       ELSE 'Failed' END AS performance_category"""

WITH_CLEAN = f"WITH clean AS (\n{CLEAN_RECORDS_SQL}\n),\nfeatures AS (SELECT *, {FEATURE_COLUMNS_SQL}\nFROM clean)\n"


def kpi_select(having: bool = True) -> str:
    sel = f"""
  count(*) AS total_deliveries,
  count(*) FILTER (WHERE delivery_status = 'delivered') AS on_time_deliveries,
  count(*) FILTER (WHERE delivery_status = 'delayed') AS delayed_deliveries,
  count(*) FILTER (WHERE delivery_status = 'failed') AS failed_deliveries,
  {r1(pct("count(*) FILTER (WHERE delivery_status = 'delivered')", 'count(*)'))} AS on_time_pct,
  {r1(pct("count(*) FILTER (WHERE delivery_status = 'delayed')", 'count(*)'))} AS delayed_pct,
  {r1(pct("count(*) FILTER (WHERE delivery_status = 'failed')", 'count(*)'))} AS failed_pct,
  {r2('avg(delivery_time_hours)')} AS avg_delivery_time,
  {r2('avg(expected_time_hours)')} AS avg_expected_time,
  {r2('avg(delivery_time_hours - expected_time_hours)')} AS avg_time_gap,
  {r2('(CAST(sum(CAST(delivery_cost AS DECIMAL(38,8))) AS DOUBLE) / count(delivery_cost))')} AS avg_delivery_cost,
  {r2('coalesce(CAST(sum(CAST(delivery_cost AS DECIMAL(38,8))) AS DOUBLE), 0)')} AS total_delivery_cost,
  {r2('avg(CASE WHEN distance_km <> 0 THEN delivery_cost / distance_km END)')} AS avg_cost_per_km,
  {r2('avg(CASE WHEN package_weight_kg <> 0 THEN delivery_cost / package_weight_kg END)')} AS avg_cost_per_kg,
  {r2('avg(delivery_rating)')} AS avg_rating"""
    return sel


def scorecard_select() -> str:
    return f"""
  count(*) AS total_deliveries,
  count(*) FILTER (WHERE delivery_status = 'delivered') AS on_time,
  count(*) FILTER (WHERE delayed = 'yes') AS delayed_count,
  count(*) FILTER (WHERE delivery_status = 'failed') AS failed_count,
  {r2('avg(delivery_time_hours)')} AS avg_delivery_time,
  avg(expected_time_hours) AS avg_expected_time,
  {r2('(CAST(sum(CAST(delivery_cost AS DECIMAL(38,8))) AS DOUBLE) / count(delivery_cost))')} AS avg_cost,
  coalesce(CAST(sum(CAST(delivery_cost AS DECIMAL(38,8))) AS DOUBLE), 0) AS total_cost,
  {r2('avg(delivery_rating)')} AS avg_rating,
  {r2('avg(cost_per_km)')} AS avg_cost_per_km,
  {r2('avg(cost_per_kg)')} AS avg_cost_per_kg,
  avg(distance_km) AS avg_distance,
  {r1(pct("count(*) FILTER (WHERE delivery_status = 'delivered')", 'count(*)'))} AS on_time_pct,
  {r1(pct("count(*) FILTER (WHERE delayed = 'yes')", 'count(*)'))} AS delayed_pct,
  {r1(pct("count(*) FILTER (WHERE delivery_status = 'failed')", 'count(*)'))} AS failed_pct"""


def _scorecard_sql(dim: str, spec=None) -> str:
    order = f", {_band_order(dim, spec)} AS band_order" if spec else ""
    return (
        WITH_CLEAN
        + f"SELECT {dim}, {scorecard_select()}{order}\nFROM features WHERE {dim} IS NOT NULL GROUP BY {dim}"
    )


NETWORK_KPIS_SQL = WITH_CLEAN + f"SELECT {kpi_select()}\nFROM clean HAVING count(*) > 0"

SCORECARD_PARTNER_SQL = _scorecard_sql("delivery_partner")
SCORECARD_REGION_SQL = _scorecard_sql("region")
SCORECARD_MODE_SQL = _scorecard_sql("delivery_mode")
SCORECARD_VEHICLE_SQL = _scorecard_sql("vehicle_type")
SCORECARD_WEATHER_SQL = _scorecard_sql("weather_condition")
SCORECARD_PACKAGE_SQL = _scorecard_sql("package_type")
SCORECARD_DISTANCE_BAND_SQL = _scorecard_sql("distance_band", DISTANCE_BANDS)
SCORECARD_WEIGHT_BAND_SQL = _scorecard_sql("weight_band", WEIGHT_BANDS)

_DIMS8 = (
    "delivery_partner",
    "region",
    "delivery_mode",
    "vehicle_type",
    "weather_condition",
    "package_type",
    "distance_band",
    "weight_band",
)


def _stacked(dims) -> str:
    parts = [
        f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS dim_value, * FROM features WHERE {d} IS NOT NULL"
        for d in dims
    ]
    return "stacked AS (" + "\nUNION ALL\n".join(parts) + ")\n"


ALL_SCORECARDS_SQL = (
    WITH_CLEAN
    + ", "
    + _stacked(_DIMS8)
    + f"SELECT dimension, dim_value, {scorecard_select()}\nFROM stacked GROUP BY dimension, dim_value"
)

REPORT_SCORECARD_SQL = (
    WITH_CLEAN
    + ", "
    + _stacked(("delivery_partner", "region", "weather_condition", "delivery_mode", "distance_band"))
    + f"""SELECT dimension, dim_value,
  count(*) AS total,
  count(*) FILTER (WHERE delivery_status = 'delivered') AS on_time,
  count(*) FILTER (WHERE delayed = 'yes') AS delayed,
  count(*) FILTER (WHERE delivery_status = 'failed') AS failed,
  avg(delivery_time_hours) AS avg_time,
  (CAST(sum(CAST(delivery_cost AS DECIMAL(38,8))) AS DOUBLE) / count(delivery_cost)) AS avg_cost,
  coalesce(CAST(sum(CAST(delivery_cost AS DECIMAL(38,8))) AS DOUBLE), 0) AS total_cost,
  avg(delivery_rating) AS avg_rating,
  avg(cost_per_km) AS avg_cpkm,
  {r1(pct("count(*) FILTER (WHERE delivery_status = 'delivered')", 'count(*)'))} AS on_time_pct,
  {r1(pct("count(*) FILTER (WHERE delayed = 'yes')", 'count(*)'))} AS delayed_pct,
  {r1(pct("count(*) FILTER (WHERE delivery_status = 'failed')", 'count(*)'))} AS failed_pct
FROM stacked GROUP BY dimension, dim_value"""
)

INGEST_DELIVERY_RECORDS_SQL = WITH_CLEAN + "SELECT * FROM clean"

NORMALIZE_CATEGORIES_SQL = WITH_CLEAN + "SELECT " + ", ".join(CATEGORY_COLUMNS) + " FROM clean"

DECODE_HOURS_SQL = f"""SELECT delivery_time_hours AS raw_delivery_time, expected_time_hours AS raw_expected_time,
  {_hours('delivery_time_hours')} AS delivery_time_hours, {_hours('expected_time_hours')} AS expected_time_hours
FROM delivery_records"""

COERCE_NUMERIC_SQL = "SELECT " + ", ".join(f"{_number(c)} AS {c}" for c in NUMERIC_COLUMNS) + " FROM delivery_records"

TIME_GAP_SQL = WITH_CLEAN + "SELECT delivery_time_hours, expected_time_hours, time_gap_hours FROM features"

STATUS_FLAGS_SQL = WITH_CLEAN + "SELECT delayed, delivery_status, is_delayed, is_failed, is_on_time FROM features"

UNIT_COSTS_SQL = (
    WITH_CLEAN + "SELECT delivery_cost, distance_km, package_weight_kg, cost_per_km, cost_per_kg FROM features"
)

DISTANCE_BAND_SQL = (
    WITH_CLEAN
    + f"SELECT distance_km, distance_band, {_band_order('distance_band', DISTANCE_BANDS)} AS band_order FROM features"
)
WEIGHT_BAND_SQL = (
    WITH_CLEAN
    + f"SELECT package_weight_kg, weight_band, {_band_order('weight_band', WEIGHT_BANDS)} AS band_order FROM features"
)
RATING_BAND_SQL = (
    WITH_CLEAN
    + f"SELECT delivery_rating, rating_band, {_band_order('rating_band', RATING_BANDS)} AS band_order FROM features"
)

PERFORMANCE_CATEGORY_SQL = WITH_CLEAN + "SELECT delivery_status, performance_category FROM features"

DELIVERY_FEATURES_SQL = WITH_CLEAN + "SELECT * FROM features"


# ------------------------------------------------------------ data quality

_MISSING_ROW = " + ".join(f"CASE WHEN {c} IS NULL OR {c} IN ({NA_LIST_SQL}) THEN 1 ELSE 0 END" for c in SOURCE_COLUMNS)

DQ_SHAPE_SQL = (
    "SELECT count(*) AS raw_rows, CAST(15 AS INTEGER) AS raw_columns, count(*) AS final_rows FROM delivery_records"
)

DQ_MISSING_CELLS_SQL = f"SELECT CAST(coalesce(sum({_MISSING_ROW}), 0) AS BIGINT) AS value FROM delivery_records"

DQ_HOURS_RANGE_SQL = (
    WITH_CLEAN
    + """SELECT count(*) FILTER (WHERE delivery_time_hours < 0 OR delivery_time_hours > 72) AS actual_out_of_range,
  count(*) FILTER (WHERE expected_time_hours < 0 OR expected_time_hours > 72) AS expected_out_of_range
FROM clean"""
)

DQ_NON_POSITIVE_SQL = (
    WITH_CLEAN
    + """SELECT count(*) FILTER (WHERE delivery_cost <= 0) AS cost_non_positive,
  count(*) FILTER (WHERE distance_km <= 0) AS distance_non_positive,
  count(*) FILTER (WHERE package_weight_kg <= 0) AS weight_non_positive
FROM clean"""
)

DQ_RATING_RANGE_SQL = (
    WITH_CLEAN
    + "SELECT count(*) FILTER (WHERE delivery_rating IS NULL OR delivery_rating < 1 OR delivery_rating > 5) AS value FROM clean"
)

DQ_ID_SURPLUS_SQL = WITH_CLEAN + "SELECT CAST(count(*) - count(DISTINCT delivery_id) AS BIGINT) AS value FROM clean"

_NUMERIC_FLAGS = ",\n  ".join(
    f"count(*) FILTER (WHERE NOT ({c} IS NULL OR {c} IN ({NA_LIST_SQL})) AND NOT regexp_full_match({_strip(c)}, '{_NUM}')) = 0 AS n_{c}"
    for c in SOURCE_COLUMNS
)
_DEDUP_KEYS = ",\n  ".join(
    f"CASE WHEN f.n_{c} THEN CAST({_number(c)} AS VARCHAR) WHEN {c} IN ({NA_LIST_SQL}) THEN NULL ELSE {c} END AS k_{c}"
    for c in SOURCE_COLUMNS
)
_DUPLICATES_CTE = f"""flags AS (SELECT {_NUMERIC_FLAGS} FROM delivery_records),
dedup AS (SELECT {_DEDUP_KEYS} FROM delivery_records, flags f),
dups AS (SELECT CAST((SELECT count(*) FROM dedup) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dedup)) AS BIGINT) AS value)
"""

DQ_DUPLICATE_ROWS_SQL = "WITH " + _DUPLICATES_CTE + "SELECT value FROM dups"

_AUDIT_COUNTS = f"""counts AS (SELECT
  (SELECT count(*) FROM delivery_records) AS raw_rows,
  (SELECT value FROM dups) AS duplicate_rows,
  (SELECT CAST(coalesce(sum({_MISSING_ROW}), 0) AS BIGINT) FROM delivery_records) AS missing_cells,
  (SELECT count(*) FILTER (WHERE delivery_time_hours < 0 OR delivery_time_hours > 72) FROM clean) AS a_hours,
  (SELECT count(*) FILTER (WHERE expected_time_hours < 0 OR expected_time_hours > 72) FROM clean) AS e_hours,
  (SELECT count(*) FILTER (WHERE delivery_cost <= 0) FROM clean) AS cost_np,
  (SELECT count(*) FILTER (WHERE distance_km <= 0) FROM clean) AS dist_np,
  (SELECT count(*) FILTER (WHERE package_weight_kg <= 0) FROM clean) AS weight_np,
  (SELECT count(*) FILTER (WHERE delivery_rating IS NULL OR delivery_rating < 1 OR delivery_rating > 5) FROM clean) AS rating_bad,
  (SELECT count(*) - count(DISTINCT delivery_id) FROM clean) AS id_surplus)
"""


def _status(v: str) -> str:
    return f"CASE WHEN {v} = 0 THEN 'PASS' ELSE 'WARN' END"


DQ_REPORT_SQL = (
    WITH_CLEAN
    + ", "
    + _DUPLICATES_CTE
    + ", "
    + _AUDIT_COUNTS
    + f"""SELECT CAST(ordinal AS INTEGER) AS ordinal, "check", CAST(value AS BIGINT) AS value, status FROM (
  SELECT 1 AS ordinal, 'raw_rows' AS "check", raw_rows AS value, 'INFO' AS status FROM counts UNION ALL
  SELECT 2, 'raw_columns', 15, 'INFO' FROM counts UNION ALL
  SELECT 3, 'duplicate_rows', duplicate_rows, {_status('duplicate_rows')} FROM counts UNION ALL
  SELECT 4, 'missing_cells', missing_cells, {_status('missing_cells')} FROM counts UNION ALL
  SELECT 5, 'actual_hours_out_of_range', a_hours, {_status('a_hours')} FROM counts UNION ALL
  SELECT 6, 'expected_hours_out_of_range', e_hours, {_status('e_hours')} FROM counts UNION ALL
  SELECT 7, 'cost_non_positive', cost_np, {_status('cost_np')} FROM counts UNION ALL
  SELECT 8, 'distance_non_positive', dist_np, {_status('dist_np')} FROM counts UNION ALL
  SELECT 9, 'weight_non_positive', weight_np, {_status('weight_np')} FROM counts UNION ALL
  SELECT 10, 'rating_out_of_range', rating_bad, {_status('rating_bad')} FROM counts UNION ALL
  SELECT 11, 'id_surplus', id_surplus, 'INFO' FROM counts UNION ALL
  SELECT 12, 'final_rows', raw_rows, 'INFO' FROM counts UNION ALL
  SELECT 13, 'verdict', NULL, CASE WHEN greatest(duplicate_rows, missing_cells, a_hours, e_hours, cost_np, dist_np,
    weight_np, rating_bad) > 0 THEN 'WARN' ELSE 'PASS' END FROM counts)"""
)

DATASET_PROFILE_SQL = (
    WITH_CLEAN
    + ", "
    + _DUPLICATES_CTE
    + f"""SELECT (SELECT count(*) FROM delivery_records) AS rows, CAST(15 AS INTEGER) AS columns,
  (SELECT value FROM dups) AS duplicate_rows,
  (SELECT CAST(coalesce(sum({_MISSING_ROW}), 0) AS BIGINT) FROM delivery_records) AS missing_cells,
  count(DISTINCT delivery_partner) AS partners, count(DISTINCT package_type) AS package_types,
  count(DISTINCT vehicle_type) AS vehicle_types, count(DISTINCT delivery_mode) AS modes,
  count(DISTINCT region) AS regions, count(DISTINCT weather_condition) AS weather_conditions
FROM clean"""
)

# ------------------------------------------------------------ distributions

STATUS_DISTRIBUTION_SQL = (
    WITH_CLEAN
    + """SELECT delivery_status, count(*) AS deliveries,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () * 100 AS share_pct,
  CAST(row_number() OVER (ORDER BY count(*) DESC, delivery_status) AS INTEGER) AS position
FROM clean GROUP BY delivery_status"""
)

RATING_DISTRIBUTION_SQL = (
    WITH_CLEAN
    + """SELECT delivery_rating, count(*) AS deliveries,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () * 100 AS share_pct
FROM clean WHERE delivery_rating IS NOT NULL GROUP BY delivery_rating"""
)

RATING_HIGH_LOW_SQL = (
    WITH_CLEAN
    + """SELECT count(*) FILTER (WHERE delivery_rating >= 4) AS high_count,
  count(*) FILTER (WHERE delivery_rating <= 2) AS low_count,
  CAST(count(*) FILTER (WHERE delivery_rating >= 4) AS DOUBLE) / count(*) * 100 AS high_pct,
  CAST(count(*) FILTER (WHERE delivery_rating <= 2) AS DOUBLE) / count(*) * 100 AS low_pct
FROM clean"""
)

RATING_BY_PERFORMANCE_SQL = (
    WITH_CLEAN
    + "SELECT performance_category, avg(delivery_rating) AS avg_rating, count(*) AS deliveries FROM features GROUP BY 1"
)

PARTNER_MODE_COST_SQL = (
    WITH_CLEAN
    + "SELECT delivery_partner, delivery_mode, (CAST(sum(CAST(delivery_cost AS DECIMAL(38,8))) AS DOUBLE) / count(delivery_cost)) AS avg_cost, count(*) AS deliveries FROM clean GROUP BY 1, 2"
)

COST_DISTANCE_TREND_SQL = (
    WITH_CLEAN
    + """, pairs AS (SELECT delivery_mode,
    CASE WHEN distance_km IS NOT NULL AND delivery_cost IS NOT NULL THEN distance_km END AS x,
    CASE WHEN distance_km IS NOT NULL AND delivery_cost IS NOT NULL THEN delivery_cost END AS y FROM clean),
fit AS (SELECT delivery_mode, count(x) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    corr(x, y) AS r, var_pop(x) AS vx FROM pairs GROUP BY delivery_mode)
SELECT delivery_mode, points,
  CASE WHEN points >= 2 AND vx > 0 THEN slope END AS slope,
  CASE WHEN points >= 2 AND vx > 0 THEN intercept END AS intercept,
  CASE WHEN points >= 2 AND vx > 0 AND NOT isnan(r) THEN r * r END AS r2
FROM fit"""
)

# ------------------------------------------------------------ rankings

_SCORECARDS_CTE = ", " + _stacked(_DIMS8) + f", sc AS (SELECT dimension, dim_value, {scorecard_select()}\nFROM stacked GROUP BY dimension, dim_value)\n"

_PICKS = (
    ("E1", "delivery_partner", "on_time_pct", "max"),
    ("E2", "delivery_partner", "on_time_pct", "min"),
    ("E3", "delivery_partner", "avg_cost", "max"),
    ("E4", "delivery_partner", "avg_cost", "min"),
    ("E5", "region", "delayed_pct", "max"),
    ("E6", "region", "delayed_pct", "min"),
    ("E7", "region", "on_time_pct", "max"),
    ("E8", "weather_condition", "delayed_pct", "max"),
    ("E9", "weather_condition", "delayed_pct", "min"),
    ("E10", "vehicle_type", "avg_delivery_time", "max"),
    ("E11", "delivery_mode", "avg_rating", "max"),
    ("E12", "delivery_mode", "avg_cost", "max"),
)

DIMENSION_EXTREMES_SQL = (
    WITH_CLEAN
    + _SCORECARDS_CTE
    + ", picks AS ("
    + "\nUNION ALL\n".join(
        f"SELECT '{p}' AS pick, '{d}' AS dimension, '{m}' AS measure, '{dirn}' AS direction, dim_value, "
        f"CAST({m} AS DOUBLE) AS metric_value, row_number() OVER (ORDER BY {m} {'DESC' if dirn == 'max' else 'ASC'}, dim_value) AS rk "
        f"FROM sc WHERE dimension = '{d}' AND {m} IS NOT NULL"
        for p, d, m, dirn in _PICKS
    )
    + ")\nSELECT pick, dimension, measure, direction, dim_value, metric_value FROM picks WHERE rk = 1"
)

_ORDERINGS = (
    ("delivery_partner", "on_time_pct", "asc"),
    ("delivery_partner", "on_time_pct", "desc"),
    ("delivery_partner", "avg_delivery_time", "asc"),
    ("delivery_partner", "avg_cost", "asc"),
    ("delivery_partner", "avg_cost_per_km", "asc"),
    ("delivery_partner", "avg_rating", "desc"),
    ("delivery_partner", "avg_rating", "asc"),
    ("region", "on_time_pct", "desc"),
    ("region", "avg_rating", "desc"),
    ("vehicle_type", "on_time_pct", "desc"),
    ("vehicle_type", "avg_rating", "desc"),
    ("weather_condition", "delayed_pct", "desc"),
    ("delivery_mode", "avg_rating", "desc"),
    ("delivery_mode", "avg_cost", "desc"),
    ("package_type", "avg_rating", "desc"),
)

RANKED_SCORECARDS_SQL = (
    WITH_CLEAN
    + _SCORECARDS_CTE
    + "\nUNION ALL\n".join(
        f"SELECT '{d}' AS dimension, '{m}' AS measure, '{dirn}' AS direction, dim_value, CAST({m} AS DOUBLE) AS metric_value, "
        f"CAST(row_number() OVER (ORDER BY {m} {dirn.upper()} NULLS LAST, dim_value) AS INTEGER) AS position "
        f"FROM sc WHERE dimension = '{d}'"
        for d, m, dirn in _ORDERINGS
    )
)

PERFORMANCE_SPREADS_SQL = (
    WITH_CLEAN
    + _SCORECARDS_CTE
    + """SELECT max(on_time_pct) FILTER (WHERE dimension = 'delivery_partner') - min(on_time_pct) FILTER (WHERE dimension = 'delivery_partner') AS partner_on_time_spread,
  max(avg_cost) FILTER (WHERE dimension = 'delivery_partner') - min(avg_cost) FILTER (WHERE dimension = 'delivery_partner') AS partner_cost_spread,
  max(delayed_pct) FILTER (WHERE dimension = 'region') - min(delayed_pct) FILTER (WHERE dimension = 'region') AS region_delay_spread
FROM sc"""
)

WEATHER_SEVERITY_SQL = (
    WITH_CLEAN
    + f"""SELECT weather_condition, {r1(pct("count(*) FILTER (WHERE delayed = 'yes')", 'count(*)'))} AS delayed_pct,
  CASE WHEN {r1(pct("count(*) FILTER (WHERE delayed = 'yes')", 'count(*)'))} > 30 THEN 'high'
       WHEN {r1(pct("count(*) FILTER (WHERE delayed = 'yes')", 'count(*)'))} > 20 THEN 'medium' ELSE 'low' END AS severity
FROM features GROUP BY weather_condition"""
)

_FLAG_SHARE = r1(pct("count(*) FILTER (WHERE delayed = 'yes')", "count(*)"))
_KPIS_CTE = f", kpis AS (SELECT {kpi_select()},\n  {_FLAG_SHARE} AS delayed_flag_pct\nFROM clean HAVING count(*) > 0)\n"

KPI_STATUS_SQL = (
    WITH_CLEAN
    + _KPIS_CTE
    + """SELECT on_time_pct, CASE WHEN on_time_pct >= 70 THEN 'green' ELSE 'amber' END AS on_time_status,
  CAST(80 AS DOUBLE) AS target_pct, abs(avg_time_gap) AS abs_time_gap,
  CASE WHEN avg_time_gap < 0 THEN 'early' WHEN avg_time_gap > 0 THEN 'late' WHEN avg_time_gap = 0 THEN 'on time' END AS gap_direction
FROM kpis"""
)

NETWORK_COMPARISON_SQL = (
    WITH_CLEAN
    + _SCORECARDS_CTE
    + _KPIS_CTE
    + """, cmp AS (
  SELECT 'region_delay_status' AS comparison, s.dim_value, s.delayed_pct AS member_value, k.delayed_pct AS network_value FROM sc s, kpis k WHERE s.dimension = 'region' UNION ALL
  SELECT 'region_delay_flag', s.dim_value, s.delayed_pct, k.delayed_flag_pct FROM sc s, kpis k WHERE s.dimension = 'region' UNION ALL
  SELECT 'partner_on_time', s.dim_value, s.on_time_pct, k.on_time_pct FROM sc s, kpis k WHERE s.dimension = 'delivery_partner' UNION ALL
  SELECT 'partner_cost', s.dim_value, s.avg_cost, k.avg_delivery_cost FROM sc s, kpis k WHERE s.dimension = 'delivery_partner' UNION ALL
  SELECT 'partner_rating', s.dim_value, s.avg_rating, k.avg_rating FROM sc s, kpis k WHERE s.dimension = 'delivery_partner')
SELECT comparison, dim_value, CAST(member_value AS DOUBLE) AS member_value, CAST(network_value AS DOUBLE) AS network_value,
  member_value - network_value AS gap FROM cmp"""
)

# ------------------------------------------------------------ landing zone and sources

DAILY_KPIS_SQL = (
    WITH_CLEAN
    + f"""SELECT CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS deliveries,
  {r1(pct("count(*) FILTER (WHERE delivery_status = 'delivered')", 'count(*)'))} AS on_time_pct,
  {r1(pct("count(*) FILTER (WHERE delivery_status = 'delayed')", 'count(*)'))} AS delayed_pct,
  {r1(pct("count(*) FILTER (WHERE delivery_status = 'failed')", 'count(*)'))} AS failed_pct,
  {r2('(CAST(sum(CAST(delivery_cost AS DECIMAL(38,8))) AS DOUBLE) / count(delivery_cost))')} AS avg_delivery_cost, {r2('avg(delivery_rating)')} AS avg_rating,
  coalesce(CAST(sum(CAST(delivery_cost AS DECIMAL(38,8))) AS DOUBLE), 0) AS total_delivery_cost
FROM clean WHERE recorded_at IS NOT NULL GROUP BY 1"""
)

ARRIVAL_LAG_PROFILE_SQL = """SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(recorded_at) > 86400000000) AS late_rows,
  max((epoch_us(received_at) - epoch_us(recorded_at)) / 3600000000.0) AS max_lag_hours,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM delivery_records GROUP BY source_file"""

_IDENTITY = ", ".join([*SOURCE_COLUMNS, "recorded_at"])

REPLAYED_ROWS_SQL = f"""WITH ranked AS (
  SELECT *, min(received_at) OVER (PARTITION BY {_IDENTITY}) AS first_at FROM delivery_records),
groups AS (
  SELECT {_IDENTITY}, min(source_file) FILTER (WHERE received_at = first_at) AS original_file,
    count(*) FILTER (WHERE received_at > first_at) AS copies
  FROM ranked GROUP BY {_IDENTITY})
SELECT original_file AS source_file, count(*) AS replayed, sum(copies) AS copies
FROM groups WHERE copies > 0 GROUP BY original_file"""

INGEST_MANUAL_UPLOADS_SQL = f"WITH clean_uploads AS (\n{CLEAN_UPLOADS_SQL}\n) SELECT * FROM clean_uploads"

UNION_SOURCE_KPIS_SQL = (
    f"WITH clean AS (\n{CLEAN_RECORDS_SQL}\n), uploads AS (\n{CLEAN_UPLOADS_SQL}\n),\n"
    + "both_sources AS (SELECT 'landed' AS source, " + ", ".join(SOURCE_COLUMNS) + " FROM clean UNION ALL "
    + "SELECT 'manual', " + ", ".join(SOURCE_COLUMNS) + " FROM uploads),\n"
    + "stacked AS (SELECT * FROM both_sources UNION ALL SELECT 'all' AS source, " + ", ".join(SOURCE_COLUMNS)
    + " FROM both_sources)\n"
    + f"SELECT source, {kpi_select()}\nFROM stacked GROUP BY source"
)

FILTERED_DELIVERIES_SQL = WITH_CLEAN + "SELECT * EXCLUDE (source_file, recorded_at, received_at) FROM features"

# ------------------------------------------------------------ saved views

_VIEW_DIMS = (
    ("partner", "delivery_partner"),
    ("region", "region"),
    ("mode", "delivery_mode"),
    ("vehicle", "vehicle_type"),
    ("weather", "weather_condition"),
    ("package", "package_type"),
    ("status", "delivery_status"),
)
_VIEW_NORM = ",\n  ".join(
    f"CASE WHEN {k}_picks IS NULL THEN NULL ELSE list_filter(list_transform({k}_picks, lambda x: lower({_strip('x')})), lambda x: x IS NOT NULL) END AS {k}_picks"
    for k, _ in _VIEW_DIMS
)
_VIEW_MATCH = " AND ".join(f"(v.{k}_picks IS NULL OR list_contains(v.{k}_picks, c.{col}))" for k, col in _VIEW_DIMS)
_VIEWS_CTE = f""", views AS (SELECT DISTINCT ON (view_id) view_id,
  {_VIEW_NORM}
FROM saved_views),
matched AS (SELECT v.view_id, c.* FROM features c JOIN views v ON {_VIEW_MATCH})
"""

SAVED_VIEW_DELIVERIES_SQL = (
    WITH_CLEAN
    + _VIEWS_CTE
    + """SELECT v.view_id, CAST(coalesce(m.n, 0) AS BIGINT) AS matched_rows
FROM (SELECT DISTINCT view_id FROM saved_views) v LEFT JOIN (SELECT view_id, count(*) AS n FROM matched GROUP BY view_id) m
  ON v.view_id = m.view_id"""
)

SAVED_VIEW_KPIS_SQL = WITH_CLEAN + _VIEWS_CTE + f"SELECT view_id, {kpi_select()}\nFROM matched GROUP BY view_id"

SAVED_VIEW_SCORECARDS_SQL = (
    WITH_CLEAN + _VIEWS_CTE + f"SELECT view_id, delivery_partner, {scorecard_select()}\nFROM matched GROUP BY view_id, delivery_partner"
)

CARRIER_SLA_SCORECARD_SQL = (
    WITH_CLEAN
    + f""", partners AS (SELECT delivery_partner, count(*) AS total_deliveries,
    {r1(pct("count(*) FILTER (WHERE delivery_status = 'delivered')", 'count(*)'))} AS on_time_pct
  FROM clean GROUP BY delivery_partner),
contracts AS (SELECT *, lower({_strip('partner_label')}) AS partner,
    row_number() OVER (PARTITION BY lower({_strip('partner_label')}) ORDER BY contract_start DESC, carrier_id) AS rk
  FROM carriers WHERE active)
SELECT c.carrier_id, c.display_name, CAST(coalesce(p.total_deliveries, 0) AS BIGINT) AS deliveries, p.on_time_pct,
  c.on_time_target_pct,
  CASE WHEN p.on_time_pct IS NOT NULL AND c.on_time_target_pct IS NOT NULL THEN p.on_time_pct >= c.on_time_target_pct END AS meets_target
FROM contracts c LEFT JOIN partners p ON p.delivery_partner = c.partner WHERE c.rk = 1"""
)

CARRIER_COST_CAP_BREACHES_SQL = (
    WITH_CLEAN
    + f""", contracts AS (SELECT *, lower({_strip('partner_label')}) AS partner,
    row_number() OVER (PARTITION BY lower({_strip('partner_label')}) ORDER BY contract_start DESC, carrier_id) AS rk
  FROM carriers WHERE active),
per AS (SELECT c.carrier_id, count(*) AS deliveries, count(f.cost_per_km) AS priced,
    avg(f.cost_per_km) AS m, count(*) FILTER (WHERE f.cost_per_km > c.cost_per_km_cap) AS over_cap
  FROM features f JOIN contracts c ON f.delivery_partner = c.partner AND c.rk = 1 GROUP BY c.carrier_id)
SELECT c.carrier_id, c.display_name, CAST(coalesce(p.deliveries, 0) AS BIGINT) AS deliveries,
  CAST(coalesce(p.priced, 0) AS BIGINT) AS priced_deliveries, {r2('p.m')} AS avg_cost_per_km, c.cost_per_km_cap,
  CAST(coalesce(p.over_cap, 0) AS BIGINT) AS over_cap_deliveries,
  CAST(coalesce(p.over_cap, 0) AS DOUBLE) / NULLIF(CAST(coalesce(p.priced, 0) AS DOUBLE), 0) * 100 AS over_cap_pct,
  CASE WHEN p.m IS NOT NULL AND c.cost_per_km_cap IS NOT NULL THEN {r2('p.m')} <= c.cost_per_km_cap END AS within_cap
FROM contracts c LEFT JOIN per p ON c.carrier_id = p.carrier_id WHERE c.rk = 1"""
)

_UTC_DAY = "CAST(recorded_at AT TIME ZONE 'UTC' AS DATE)"

UNIQUE_DELIVERIES_SQL = (
    f"WITH first_arrivals AS (\n  SELECT *, count(*) OVER same AS copies, max(received_at) OVER same AS last_received_at,\n"
    f"    row_number() OVER (PARTITION BY {_IDENTITY} ORDER BY received_at, source_file) AS arrival\n"
    f"  FROM delivery_records WINDOW same AS (PARTITION BY {_IDENTITY}))\n"
    + _clean_select("first_arrivals", ("source_file", "recorded_at", "received_at", "last_received_at", "copies"))
    + " WHERE arrival = 1"
)

DELIVERY_QUARANTINE_SQL = (
    WITH_CLEAN
    + """, judged AS (SELECT *, list_filter([
    CASE WHEN NOT delivery_time_hours BETWEEN 0 AND 72 THEN 'actual_hours_out_of_range' END,
    CASE WHEN NOT expected_time_hours BETWEEN 0 AND 72 THEN 'expected_hours_out_of_range' END,
    CASE WHEN delivery_cost <= 0 THEN 'cost_non_positive' END,
    CASE WHEN distance_km <= 0 THEN 'distance_non_positive' END,
    CASE WHEN package_weight_kg <= 0 THEN 'weight_non_positive' END,
    CASE WHEN delivery_rating IS NULL OR NOT delivery_rating BETWEEN 1 AND 5 THEN 'rating_out_of_range' END
  ], lambda x: x IS NOT NULL) AS failed_checks FROM clean)
SELECT * FROM judged WHERE len(failed_checks) > 0"""
)

# Every row is compared with every other row of its lane.
PARTNER_REALLOCATION_SQL = (
    WITH_CLEAN
    + """, f AS (SELECT row_number() OVER () AS id, CAST(is_on_time AS DOUBLE) AS served, * FROM features),
peers AS (
  SELECT a.id AS row_id, avg(b.served) AS served, avg(b.delivery_cost) AS cost
  FROM f a JOIN f b ON a.region = b.region AND a.delivery_mode = b.delivery_mode AND a.weather_condition = b.weather_condition
    AND a.distance_band IS NOT DISTINCT FROM b.distance_band AND a.delivery_partner <> b.delivery_partner
  GROUP BY a.id)
SELECT delivery_partner, count(*) AS deliveries, count(row_id) AS compared,
  avg(CASE WHEN row_id IS NOT NULL THEN f.served END) * 100 AS on_time_pct, avg(peers.served) * 100 AS peer_on_time_pct,
  avg(CASE WHEN cost IS NOT NULL THEN delivery_cost END) AS avg_cost, avg(CASE WHEN delivery_cost IS NOT NULL THEN cost END) AS peer_avg_cost
FROM f LEFT JOIN peers ON row_id = id GROUP BY delivery_partner"""
)

PROMISE_HOURS_SQL = (
    WITH_CLEAN
    + f""", f AS (
  SELECT region, delivery_mode, distance_band, CAST(date_trunc('month', {_UTC_DAY}) AS DATE) AS month, delivery_time_hours AS actual, expected_time_hours AS promised
  FROM features WHERE recorded_at IS NOT NULL AND delivery_time_hours IS NOT NULL AND expected_time_hours IS NOT NULL),
proposals AS (
  SELECT region, delivery_mode, distance_band, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS based_on, quantile_disc(actual, 0.9) AS proposed_hours
  FROM f GROUP BY ALL),
months AS (SELECT region, delivery_mode, distance_band, month FROM f UNION SELECT region, delivery_mode, distance_band, month FROM proposals)
SELECT m.region, m.delivery_mode, m.distance_band, m.month, count(actual) AS deliveries, avg(promised) AS avg_promised_hours,
  avg(CAST(actual <= promised AS INTEGER)) * 100 AS kept_pct, coalesce(any_value(based_on), 0) AS based_on,
  any_value(proposed_hours) AS proposed_hours, avg(CAST(actual <= proposed_hours AS INTEGER)) * 100 AS proposed_kept_pct
FROM months m
LEFT JOIN f ON f.region = m.region AND f.delivery_mode = m.delivery_mode AND f.distance_band IS NOT DISTINCT FROM m.distance_band AND f.month = m.month
LEFT JOIN proposals p ON p.region = m.region AND p.delivery_mode = m.delivery_mode AND p.distance_band IS NOT DISTINCT FROM m.distance_band AND p.month = m.month
GROUP BY m.region, m.delivery_mode, m.distance_band, m.month"""
)

WEEKLY_SCORECARDS_SQL = (
    WITH_CLEAN
    + ", "
    + _stacked(_DIMS8)
    + f""", weeks AS (
  SELECT dimension, dim_value, CAST(date_trunc('week', {_UTC_DAY}) AS DATE) AS week, count(*) AS deliveries,
    {pct("count(*) FILTER (WHERE delivery_status = 'delivered')", 'count(*)')} AS on_time_pct,
    {pct("count(*) FILTER (WHERE delayed = 'yes')", 'count(*)')} AS delayed_pct, avg(delivery_cost) AS avg_cost, avg(delivery_rating) AS avg_rating
  FROM stacked WHERE recorded_at IS NOT NULL GROUP BY ALL)
SELECT w.*, p.deliveries, p.on_time_pct, p.delayed_pct, p.avg_cost, p.avg_rating
FROM weeks w LEFT JOIN weeks p ON p.dimension = w.dimension AND p.dim_value = w.dim_value AND p.week = w.week - 7"""
)

KPI_CHANGE_DRIVERS_SQL = (
    WITH_CLEAN
    + f""", dated AS (SELECT *, CAST(date_trunc('month', {_UTC_DAY}) AS DATE) AS month FROM features WHERE recorded_at IS NOT NULL),
points AS (
  SELECT 'on_time_pct' AS measure, is_on_time * 100.0::DOUBLE AS value, * FROM dated
  UNION ALL SELECT 'avg_cost', delivery_cost, * FROM dated WHERE delivery_cost IS NOT NULL),
overall AS (SELECT measure, month, count(*) AS n, avg(value) AS mean FROM points GROUP BY ALL),
members AS ("""
    + "\nUNION ALL\n".join(
        f"SELECT measure, month, '{d}' AS dimension, coalesce({d}, 'no band') AS dim_value, count(*) AS n, avg(value) AS average FROM points GROUP BY ALL"
        for d in _DIMS8
    )
    + """),
pairs AS (SELECT a.measure, a.month, a.n, a.mean, b.n AS prev_n, b.mean AS prev_mean, b.month AS prev_month
  FROM overall a JOIN overall b ON a.measure = b.measure AND b.month = a.month - INTERVAL 1 MONTH),
known AS (SELECT DISTINCT p.measure, p.month, dimension, dim_value FROM pairs p JOIN members m ON m.measure = p.measure AND m.month IN (p.month, p.prev_month)),
compared AS (
  SELECT k.*, mean, prev_mean, coalesce(m.n, 0) / p.n AS share, coalesce(q.n, 0) / p.prev_n AS prev_share, m.average, q.average AS prev_average
  FROM known k JOIN pairs p ON p.measure = k.measure AND p.month = k.month
  LEFT JOIN members m ON m.measure = k.measure AND m.month = p.month AND m.dimension = k.dimension AND m.dim_value = k.dim_value
  LEFT JOIN members q ON q.measure = k.measure AND q.month = p.prev_month AND q.dimension = k.dimension AND q.dim_value = k.dim_value)
SELECT measure, month, dimension, dim_value, share, prev_share, average, prev_average,
  (share - prev_share) * (coalesce(average, prev_average) + coalesce(prev_average, average) - mean - prev_mean) / 2 AS mix_effect,
  (coalesce(average, prev_average) - coalesce(prev_average, average)) * (share + prev_share) / 2 AS rate_effect
FROM compared"""
)

_COMBINATIONS = ", ".join(f"({', '.join(c)})" for size in range(4) for c in combinations(_DIMS8, size))

# Every combination is compared with every combination that is a part of it.
DELAY_HOTSPOTS_SQL = (
    WITH_CLEAN
    + f""", counted AS (
  SELECT {', '.join(_DIMS8)}, count(*) AS n, sum(is_delayed) AS late, sum(is_delayed) / count(*) AS rate, GROUPING_ID({', '.join(_DIMS8)}) AS unset
  FROM features GROUP BY GROUPING SETS ({_COMBINATIONS}) HAVING count(*) >= 100
    AND NOT (GROUPING(distance_band) = 0 AND distance_band IS NULL) AND NOT (GROUPING(weight_band) = 0 AND weight_band IS NULL)),
judged AS (
  SELECT {', '.join('a.' + d for d in _DIMS8)}, any_value(a.n) AS n, any_value(a.late) AS late, any_value(a.rate) AS rate, max(b.rate) AS base
  FROM counted a JOIN counted b ON b.unset > a.unset AND (b.unset | a.unset) = b.unset AND {' AND '.join(f'(b.{d} IS NULL OR b.{d} = a.{d})' for d in _DIMS8)}
  GROUP BY {', '.join('a.' + d for d in _DIMS8)})
SELECT {', '.join(_DIMS8)}, n AS deliveries, late AS delayed_count, rate * 100 AS delayed_pct, base * 100 AS base_pct, late - base * n AS excess_delayed
FROM judged WHERE rate - base > 0.05 AND rate - base > 3 * sqrt(base * (1 - base) / n)"""
)


def _measures(select: str, sections: str) -> str:
    numbers = f"SELECT {sections}, CAST(COLUMNS(* EXCLUDE (dimension, dim_value)) AS DOUBLE) FROM ({select})"
    return f"SELECT section, member, measure, value FROM ({numbers}) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (section, member))))"


DASHBOARD_NUMBERS_SQL = (
    _measures(NETWORK_KPIS_SQL.replace("SELECT \n  count(*)", "SELECT NULL AS dimension, NULL AS dim_value, count(*)"), "'network' AS section, 'all' AS member")
    + "\nUNION ALL\n"
    + _measures(ALL_SCORECARDS_SQL, "dimension AS section, dim_value AS member")
)
