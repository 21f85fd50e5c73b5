"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("delivery_records", "manual_uploads", "carriers", "saved_views")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (2, "") for v in row)


def _floats(row):
    return tuple(v if isinstance(v, float) else 0.0 for v in row)


def assert_same_rows(got, want, digits=6, columns=None):
    """Multisets of rows equal, floats compared with a small tolerance."""
    g = [tuple(_norm(v, 12) for v in r) for r in got]
    w = [tuple(_norm(v, 12) for v in r) for r in want]
    if len(g) != len(w):
        raise AssertionError(f"{len(g)} rows vs {len(w)} expected; columns={columns}")
    if Counter(tuple(_norm(v, digits) for v in r) for r in g) == Counter(tuple(_norm(v, digits) for v in r) for r in w):
        return
    gs = sorted(g, key=lambda r: (_sort_key(r), _floats(r)))
    ws = sorted(w, key=lambda r: (_sort_key(r), _floats(r)))
    bad = [(a, b) for a, b in zip(gs, ws) if not _close(a, b)]
    if bad:
        raise AssertionError(f"{len(bad)} of {len(g)} rows differ; columns={columns}\nfirst: {bad[:3]}")
