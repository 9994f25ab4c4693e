"""Comparison helpers: normalise Spark and DuckDB values and compare row multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("intake_messages", "patient_registry", "registry_imports", "audit_history",
          "public_records", "producer_acks")


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(norm(v) for v in row) for row in rel.fetchall()]


def assert_same_rows(actual, expected, label=""):
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert a == e, f"{label}: {len(actual)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
