"""Row filters over posts and occurrence tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import temporal


def filter_hour_range(
    posts: DataFrame, lo: int = 0, hi: int = 23, local_ts: str = "local_ts", ts: str = "ts"
) -> DataFrame:
    """Posts whose local hour h has lo <= h <= hi; no wrap past midnight, unparsed times drop out.

    A range covering the whole day keeps exactly the posts whose time parsed;
    the instant ``ts`` says so without deriving the wall clock, which saves
    a second timestamp parse per row.
    """
    if lo <= 0 and hi >= 23 and ts in posts.columns:
        return posts.where(F.col(ts).isNotNull())
    return posts.where(temporal.hour_in_range(local_ts, lo, hi))


def filter_key_equals(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Rows whose column equals value, case-sensitive and null-safe."""
    return df.where(F.col(column).eqNullSafe(F.lit(value)))


def with_parsed_time(posts: DataFrame, ts: str = "ts") -> DataFrame:
    """Posts whose written time parsed."""
    return posts.where(F.col(ts).isNotNull())
