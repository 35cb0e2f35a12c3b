"""Comparing a Spark result with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ["listing_cards", "suburb_gazetteer", "result_pages", "landing_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        v = float(value)
        if math.isnan(v):
            return "nan"
        return float(f"{round(v, 6):.9g}") + 0.0
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (tuple, list)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str, ordered: bool = False):
    con = duck(data_dir)
    result = con.execute(sql)
    expected_cols = [d[0] for d in result.description]
    expected = result.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected_cols], (df.columns, expected_cols)
    got = spark_rows(df)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    g, e = normalise(got), normalise(expected)
    missing, extra = e - g, g - e
    assert not missing and not extra, f"rows only in reference: {list(missing.items())[:5]}; only in Spark: {list(extra.items())[:5]}"
    return len(got)
