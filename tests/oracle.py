"""Comparing a Spark result with a DuckDB statement over the same extracts."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in duck(folder).sql(sql).fetchall()]


def assert_same(df, folder: str, sql: str, ordered: bool = False) -> None:
    got = rows_of(df)
    want = duck_rows(folder, sql)
    if ordered:
        assert got == want
        return
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} ({len(got)} vs {len(want)})"
