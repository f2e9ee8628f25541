"""Comparing a Spark result with rows from DuckDB, order-free and with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["areas", "schools", "pupils", "attendance_marks", "behaviour_events", "exclusions",
          "income_reports", "pupil_summaries", "return_lines", "customer", "orders"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, key: list[str] | None = None, rel: float = 1e-6,
                     abs_: float = 1e-9):
    """The Spark DataFrame and the SQL give the same rows (same columns, any order)."""
    con = duck(folder)
    rel_df = con.execute(sql)
    cols = [d[0] for d in rel_df.description]
    expected = [tuple(_norm(v) for v in r) for r in rel_df.fetchall()]
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    if key:
        idx = [cols.index(k) for k in key]
        gk = sorted(got, key=lambda r: _sort_key([r[i] for i in idx]))
        ek = sorted(expected, key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        gk, ek = sorted(got, key=_sort_key), sorted(expected, key=_sort_key)
    for g, e in zip(gk, ek):
        for c, a, b in zip(cols, g, e):
            assert close(a, b, rel, abs_), f"column {c}: {a!r} vs {b!r}\nrow {g}\nexpected {e}"
