"""Compare Spark results with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from voucherlens.schemas import RAW_TABLES


def duck_query(sql: str, folder: str):
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v)), v if not isinstance(v, float) else round(v, 6))) for v in row)


def spark_rows(df):
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual, expected, ordered: bool = False, tol: float = 1e-9):
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert list(a_cols) == list(e_cols), (a_cols, e_cols)
    a_rows = [tuple(_norm(v) for v in r) for r in a_rows]
    e_rows = [tuple(_norm(v) for v in r) for r in e_rows]
    assert len(a_rows) == len(e_rows), (len(a_rows), len(e_rows))
    if not ordered:
        a_rows = sorted(a_rows, key=_key)
        e_rows = sorted(e_rows, key=_key)
    for i, (a, e) in enumerate(zip(a_rows, e_rows)):
        for c, x, y in zip(a_cols, a, e):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (i, c, a, e)
                assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (i, c, a, e)
            else:
                assert x == y, (i, c, a, e)


def assert_matches_sql(df, sql: str, folder: str, ordered: bool = False):
    assert_same_rows(spark_rows(df), duck_query(sql, folder), ordered=ordered)
