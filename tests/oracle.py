"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb



def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for file in sorted(os.listdir(root)):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, file)}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if abs(v) >= 1e9:
            return float(f"{v:.12g}")
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(root: str, sql: str, digits: int = 6):
    con = duck(root)
    res = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v, digits) for v in r) for r in res), key=_key)


def assert_same(df, root: str, sql: str, digits: int = 6):
    got = rows_of_spark(df, digits)
    want = rows_of_sql(root, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    step = 1.01 * 10.0 ** -digits
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(_close(x, y, step) for x, y in zip(a, b)), f"{a} != {b}"


def _close(x, y, step: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= max(step, 1e-9 * max(abs(x), abs(y)))
    return x == y
