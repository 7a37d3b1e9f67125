"""Helpers to compare a Spark result with rows from DuckDB or from Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("ledger_trades", "screener_legs", "instruments", "trade_models")


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        elif isinstance(v, tuple):
            out.append((2, repr(tuple("N" if x is None else (f"{round(x, 4):.4f}" if isinstance(x, float) else x) for x in v))))
        else:
            out.append((3, repr(v)))
    return out


def _close(a, b, rel=1e-7, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except TypeError:
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual_cols, actual_rows, expected_cols, expected_rows, ordered: bool = False):
    """Same column names and the same multiset of rows, doubles compared with a tolerance."""
    assert list(actual_cols) == list(expected_cols), (actual_cols, expected_cols)
    a = [tuple(_norm(v) for v in r) for r in actual_rows]
    e = [tuple(_norm(v) for v in r) for r in expected_rows]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a.sort(key=_key)
        e.sort(key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        ok = all(_close(p, q) for p, q in zip(x, y))
        assert ok, f"row {i} differs:\n  spark  {x}\n  expect {y}"


def assert_matches_sql(df, sql: str, root: str, ordered: bool = False):
    cols, rows = duckdb_rows(sql, root)
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], cols, rows, ordered=ordered)
