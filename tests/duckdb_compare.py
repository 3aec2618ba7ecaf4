"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "gl_postings", "sheet_cells", "sales_ops", "headcount_ops", "entities",
    "accounts", "products", "cost_centers", "driver_rates",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm_value(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{round(v, 2):020.2f}"))
        else:
            out.append((0, repr(v)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df):
    return [tuple(norm_value(v) for v in r) for r in df.collect()]


def sql_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(norm_value(v) for v in r) for r in rel.fetchall()]


def assert_same(df, con, sql, ordered=False, check_names=True):
    cols, expected = sql_rows(con, sql)
    got = spark_rows(df)
    if check_names:
        assert list(df.columns) == list(cols), (df.columns, cols)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for g, e in zip(got, expected):
        assert _close(g, e), f"\nspark: {g}\nduck:  {e}"
