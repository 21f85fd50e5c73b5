"""Data-quality audit of raw delivery records.

Checks on the raw text (duplicate rows, missing cells) and on typed values
(hour ranges, non-positive numbers, rating range, id surplus) are all
functions of one row's fifteen source columns. The full audit therefore groups
rows by those columns once, carrying each per-row check as a summed flag: one
scan and one shuffle give every count, and a group of identical rows, however
large, collapses map-side before the shuffle. Distinct ids come from the same
shuffled groups.

Only one small result reaches the Spark driver: the names of the source columns
that hold anything but plain numbers, because columns of plain numbers
compare as numbers ('1.0' equals '1.00') when rows are matched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscore.functions.expressions import (
    clean_label,
    decode_hours,
    is_na_token,
    is_plain_number,
    null_na_tokens,
    parse_number,
    row_digest,
)
from fleetscore.schema import SOURCE_COLUMNS

# The ordered checks of the audit table; ordinals 1, 2, 11 and 12 are
# informational, the others pass at zero and warn above.
AUDIT_CHECKS = (
    "raw_rows",
    "raw_columns",
    "duplicate_rows",
    "missing_cells",
    "actual_hours_out_of_range",
    "expected_hours_out_of_range",
    "cost_non_positive",
    "distance_non_positive",
    "weight_non_positive",
    "rating_out_of_range",
    "id_surplus",
    "final_rows",
)
INFO_CHECKS = ("raw_rows", "raw_columns", "id_surplus", "final_rows")

HOURS_MIN, HOURS_MAX = 0, 72
FIRST_ROWS = 1000
RATING_MIN, RATING_MAX = 1, 5

# Per-row checks on typed values, each true when the row fails it.
ROW_CHECKS = {
    "actual_hours_out_of_range": lambda: ~decode_hours("delivery_time_hours").between(HOURS_MIN, HOURS_MAX),
    "expected_hours_out_of_range": lambda: ~decode_hours("expected_time_hours").between(HOURS_MIN, HOURS_MAX),
    "cost_non_positive": lambda: parse_number("delivery_cost") <= 0,
    "distance_non_positive": lambda: parse_number("distance_km") <= 0,
    "weight_non_positive": lambda: parse_number("package_weight_kg") <= 0,
    # A missing rating counts as out of range.
    "rating_out_of_range": lambda: ~F.coalesce(
        parse_number("delivery_rating").between(RATING_MIN, RATING_MAX), F.lit(False)
    ),
}

PROFILE_DIMENSIONS = (
    ("partners", "delivery_partner"),
    ("package_types", "package_type"),
    ("vehicle_types", "vehicle_type"),
    ("modes", "delivery_mode"),
    ("regions", "region"),
    ("weather_conditions", "weather_condition"),
)


def missing_cells_in_row(columns: Sequence[str] = SOURCE_COLUMNS) -> Column:
    """Number of null or missing-token cells among ``columns`` in a row."""
    return sum((is_na_token(c).cast("int") for c in columns), F.lit(0))


def numeric_source_columns(raw: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> list[str]:
    """Source columns whose every non-missing value is plain decimal text.

    The names of the others are the only result of the audit that the Spark driver
    reads. All columns go through one check, cell by cell: a check written out per
    column makes a method that is too long for the JVM to compile. One text is enough to
    settle a column, and most show it in their first rows; only the others are read in full.
    """

    def wholly_numeric(rows: DataFrame, names: Sequence[str]) -> list[str]:
        cells = rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("cell")) for c in names])))
        texts = {row["name"] for row in cells.where(~is_na_token("cell") & ~is_plain_number("cell")).select("name").distinct().collect()}
        return [c for c in names if c not in texts]

    candidates = wholly_numeric(raw.limit(FIRST_ROWS), columns)
    return wholly_numeric(raw, candidates) if candidates else []


def dedup_keys(numeric: Sequence[str], columns: Sequence[str] = SOURCE_COLUMNS) -> list[Column]:
    """Comparison keys: numbers for wholly numeric columns, else the raw text
    with missing tokens as null (so missing equals missing)."""
    # Adding zero makes -0.0 the same text as 0.0.
    return [parse_number(c) + F.lit(0.0) if c in numeric else null_na_tokens(c) for c in columns]


def duplicate_rows(raw: DataFrame, numeric: Sequence[str] | None = None) -> DataFrame:
    """One row: ``value`` = rows minus distinct rows over the fifteen source columns."""
    if numeric is None:
        numeric = numeric_source_columns(raw)
    return (
        raw.groupBy(row_digest(dedup_keys(numeric)))
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("value"))
    )


def missing_cells(raw: DataFrame) -> DataFrame:
    """One row: ``value`` = null or missing-token cells in the fifteen source columns."""
    return raw.agg(F.coalesce(F.sum(missing_cells_in_row()), F.lit(0)).cast("long").alias("value"))


def hours_range(clean: DataFrame) -> DataFrame:
    """Decoded hours below 0 or above 72 (null not counted), per column."""
    return clean.agg(
        F.count_if(~F.col("delivery_time_hours").between(HOURS_MIN, HOURS_MAX)).alias("actual_out_of_range"),
        F.count_if(~F.col("expected_time_hours").between(HOURS_MIN, HOURS_MAX)).alias("expected_out_of_range"),
    )


def non_positive(clean: DataFrame) -> DataFrame:
    """Parsed cost, distance and weight at or below zero (null not counted)."""
    return clean.agg(
        F.count_if(F.col("delivery_cost") <= 0).alias("cost_non_positive"),
        F.count_if(F.col("distance_km") <= 0).alias("distance_non_positive"),
        F.count_if(F.col("package_weight_kg") <= 0).alias("weight_non_positive"),
    )


def rating_range(clean: DataFrame) -> DataFrame:
    """Ratings missing or outside 1 to 5."""
    ok = F.coalesce(F.col("delivery_rating").between(RATING_MIN, RATING_MAX), F.lit(False))
    return clean.agg(F.count_if(~ok).alias("value"))


def id_surplus(clean: DataFrame) -> DataFrame:
    """Rows minus distinct non-null parsed ids (exact); null ids add to the surplus.

    Distinct ids are found by a group-by whose partial aggregation collapses a
    hot id (a bulk-manifest id on a tenth of the rows) before the shuffle.
    """
    per_id = clean.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count("delivery_id")).cast("long").alias("value")
    )


def shape(raw: DataFrame) -> DataFrame:
    """Raw rows, the fifteen source columns, and final rows (cleaning keeps every row)."""
    rows = F.count(F.lit(1))
    return raw.agg(
        rows.alias("raw_rows"),
        F.lit(len(SOURCE_COLUMNS)).cast("int").alias("raw_columns"),
        rows.alias("final_rows"),
    )


def audit_groups(raw: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Rows grouped by a digest of their fifteen comparison keys, with the parsed
    id and per-group counts of every row-level check. The single shuffle the
    audit needs; it carries no text."""
    flags = [missing_cells_in_row().alias("missing_cells")] + [
        check().cast("int").alias(name) for name, check in ROW_CHECKS.items()
    ]
    return (
        raw.select(row_digest(dedup_keys(numeric)).alias("_row"), parse_number("delivery_id").alias("_id"), *flags)
        .groupBy("_row", "_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(f).alias(f) for f in ["missing_cells", *ROW_CHECKS]],
        )
    )


def audit_counts(raw: DataFrame, numeric: Sequence[str] | None = None) -> DataFrame:
    """One row holding every audit count, from one scan.

    The grouped rows feed a single aggregate: the sums, and the distinct ids,
    which Spark plans as one more exchange keyed by id. Two separate
    aggregates would prune the grouped rows differently and recompute them.
    """
    if numeric is None:
        numeric = numeric_source_columns(raw)
    groups = audit_groups(raw, numeric)
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        *[F.coalesce(F.sum(f), F.lit(0)).cast("long").alias(f) for f in ["missing_cells", *ROW_CHECKS]],
        F.count_distinct("_id").cast("long").alias("distinct_ids"),
    )


def audit_report(raw: DataFrame, numeric: Sequence[str] | None = None) -> DataFrame:
    """The twelve ordered checks and a verdict: (ordinal, check, value, status)."""
    return report_from_counts(audit_counts(raw, numeric))


def report_from_counts(counts: DataFrame) -> DataFrame:
    """The audit table from the one-row result of :func:`audit_counts`."""
    values = {
        "raw_rows": F.col("raw_rows"),
        "raw_columns": F.lit(len(SOURCE_COLUMNS)).cast("long"),
        "duplicate_rows": F.col("duplicate_rows"),
        "missing_cells": F.col("missing_cells"),
        **{name: F.col(name) for name in ROW_CHECKS},
        "id_surplus": F.col("raw_rows") - F.col("distinct_ids"),
        "final_rows": F.col("raw_rows"),
    }

    def status(name: str, v: Column) -> Column:
        if name in INFO_CHECKS:
            return F.lit("INFO")
        return F.when(v == 0, F.lit("PASS")).otherwise(F.lit("WARN"))

    structs = [
        F.struct(
            F.lit(i).cast("int").alias("ordinal"),
            F.lit(name).alias("check"),
            values[name].cast("long").alias("value"),
            status(name, values[name]).alias("status"),
        )
        for i, name in enumerate(AUDIT_CHECKS, start=1)
    ]
    any_warn = F.greatest(*[values[n] for n in AUDIT_CHECKS if n not in INFO_CHECKS]) > 0
    verdict = F.struct(
        F.lit(len(AUDIT_CHECKS) + 1).cast("int").alias("ordinal"),
        F.lit("verdict").alias("check"),
        F.lit(None).cast("long").alias("value"),
        F.when(any_warn, F.lit("WARN")).otherwise(F.lit("PASS")).alias("status"),
    )
    return counts.select(F.inline(F.array(*structs, verdict)))


def label_cardinalities(df: DataFrame, dimensions=PROFILE_DIMENSIONS) -> DataFrame:
    """One row: number of distinct cleaned labels per dimension ('nan' counts).

    Each row is stacked into (dimension, label) pairs and de-duplicated
    map-side, so only the few distinct labels per task are shuffled.
    """
    pairs = F.array(
        *[F.struct(F.lit(name).alias("dimension"), clean_label(c).alias("label")) for name, c in dimensions]
    )
    distinct = df.select(F.inline(pairs)).groupBy("dimension", "label").agg(F.lit(1).alias("one"))
    per_dim = distinct.groupBy("dimension").agg(F.count(F.lit(1)).alias("n"))
    return per_dim.agg(
        *[F.coalesce(F.max(F.when(F.col("dimension") == name, F.col("n"))), F.lit(0)).cast("long").alias(name)
          for name, _ in dimensions]
    )


def dataset_profile(raw: DataFrame, numeric: Sequence[str] | None = None) -> DataFrame:
    """Rows, source columns, duplicate rows, missing cells and label cardinalities."""
    if numeric is None:
        numeric = numeric_source_columns(raw)
    return profile_from_counts(audit_counts(raw, numeric), label_cardinalities(raw))


def profile_from_counts(audit: DataFrame, labels: DataFrame) -> DataFrame:
    """The profile row from :func:`audit_counts` and :func:`label_cardinalities`."""
    counts = audit.select(
        F.col("raw_rows").alias("rows"),
        F.lit(len(SOURCE_COLUMNS)).cast("int").alias("columns"),
        "duplicate_rows",
        "missing_cells",
    )
    stacked = counts.unionByName(labels, allowMissingColumns=True)
    out = [
        F.max("rows").cast("long").alias("rows"),
        F.max("columns").cast("int").alias("columns"),
        F.max("duplicate_rows").cast("long").alias("duplicate_rows"),
        F.max("missing_cells").cast("long").alias("missing_cells"),
    ] + [F.max(name).cast("long").alias(name) for name, _ in PROFILE_DIMENSIONS]
    return stacked.agg(*out).where(F.col("rows").isNotNull())
