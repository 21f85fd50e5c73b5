"""Cleaning: raw text records in, typed records out, one row per row.

Cleaning is a single projection (no shuffle, no row ever dropped), so at any
scale it fuses with the scan into one codegen stage and Catalyst prunes the
columns a later step does not read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscore.functions.expressions import clean_label, decode_hours, parse_number, strip_ws
from fleetscore.schema import CATEGORY_COLUMNS, HOUR_COLUMNS, MISSING_LABEL, NUMERIC_COLUMNS, SOURCE_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns the cleaning needs."""


class HeaderCollisionError(ValueError):
    """Raised when two source headers normalise to the same column name."""


def normalize_header(name: str) -> str:
    """Strip outer white space, lower-case, and turn each space into '_'."""
    return name.strip().lower().replace(" ", "_")


def normalize_header_column(c: Column) -> Column:
    """The same rule as :func:`normalize_header`, as a column expression."""
    return F.replace(F.lower(strip_ws(c)), F.lit(" "), F.lit("_"))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name; reject collisions."""
    names = [normalize_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise HeaderCollisionError(f"headers {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return df.toDF(*names)


def require_columns(df: DataFrame, required: Sequence[str] = SOURCE_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"input lacks required columns: {', '.join(missing)}")


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def clean_columns(df: DataFrame, missing_label: str = MISSING_LABEL) -> list[Column]:
    """Typed expressions for the fifteen source columns, in source order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out: list[Column] = []
    for c in SOURCE_COLUMNS:
        if c in CATEGORY_COLUMNS:
            out.append(clean_label(F.col(c).cast("string"), missing_label).alias(c))
        elif c in HOUR_COLUMNS:
            # Input that is already numeric carries hours directly.
            expr = F.col(c).cast("long") if _is_numeric(types[c]) else decode_hours(F.col(c))
            out.append(expr.alias(c))
        elif c in NUMERIC_COLUMNS:
            expr = (
                F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
                if _is_numeric(types[c])
                else parse_number(F.col(c))
            )
            out.append(expr.alias(c))
    return out


def clean_deliveries(df: DataFrame, missing_label: str = MISSING_LABEL) -> DataFrame:
    """Normalise labels, decode hours and parse numbers; extra columns pass through.

    Fails with :class:`MissingColumnsError` when a source column is absent.
    """
    require_columns(df)
    extras = [F.col(c) for c in df.columns if c not in SOURCE_COLUMNS]
    return df.select(*clean_columns(df, missing_label), *extras)
