"""Comparing a Spark result with the same statement run by DuckDB over the tables."""

import datetime as dt
import decimal
import math
import os

import duckdb

from boxwatch.sources.tables import TABLES


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if isinstance(v, float) else repr(v))
                 for v in row)


def close(a, b, tol=1e-6):
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(got, want, tol=1e-6):
    g = sorted((norm(tuple(r)) for r in got), key=_key)
    w = sorted((norm(tuple(r)) for r in want), key=_key)
    assert len(g) == len(w), (len(g), len(w))
    bad = [(x, y) for x, y in zip(g, w) if not close(x, y, tol)]
    assert not bad, bad[:5]


def assert_same(spark_df, folder: str, sql: str, tol: float = 1e-6):
    cols, want = duckdb_rows(folder, sql)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    assert_rows_equal(spark_df.collect(), want, tol)
