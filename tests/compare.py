"""Comparing a Spark job's rows with its DuckDB reference query, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("weather_messages", "snapshot_lines", "stations", "api_responses", "network_lines")


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def multiset(cols, rows, digits=6, columns=None):
    idx = [cols.index(c) for c in (columns or cols)]
    return Counter(tuple(_norm(r[i], digits) for i in idx) for r in rows)


def assert_same_rows(df, sql, tables_dir, digits=6, columns=None):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, tables_dir)
    columns = columns or s_cols
    assert [c.lower() for c in d_cols] == [c.lower() for c in s_cols], (d_cols, s_cols)
    a = multiset(s_cols, s_rows, digits, columns)
    b = multiset([c.lower() for c in d_cols], d_rows, digits, [c.lower() for c in columns])
    only_spark = a - b
    only_duck = b - a
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in reference, e.g. {list(only_duck)[:3]}"
    )
    return sum(a.values())
