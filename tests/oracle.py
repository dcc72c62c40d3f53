"""Compare a Spark result with the same result computed by SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("ad_impressions", "ad_requests", "scored_impressions", "explanations", "model_runs", "column_roles")


def duck_rows(sql: str, table_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = f"{table_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, repr(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (False, "float", round(x, 6)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(df, sql: str, table_dir: str, tol: float = 1e-9, check_names: bool = True):
    """Asserts that a DataFrame and a SQL query give the same multiset of rows."""
    names, expected = duck_rows(sql, table_dir)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if check_names:
        assert list(df.columns) == names, (df.columns, names)
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert _close(g, e, tol), (g, e)
