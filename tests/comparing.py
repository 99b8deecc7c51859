"""Comparing Spark results with DuckDB results as multisets or ordered lists."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = ("tweets", "stop_lines", "watch_terms", "stream_messages", "tweet_labels")


def normalize(value):
    if isinstance(value, Row):
        return normalize(value.asDict(recursive=True))
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall()]


def multiset_diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    a, b = Counter(left), Counter(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"{len(left)} vs {len(right)} rows; only left {only_a}; only right {only_b}"
