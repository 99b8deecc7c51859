"""Grouped counts and histograms.

All of these are single hash aggregations: Spark combines partial counts in
each task before the shuffle, so a key that holds a large share of all rows
(a promotional hashtag, a bot's repeated text) reaches the exchange as one
partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURS_IN_DAY = 24


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def where_per_key(counts: DataFrame, predicate: Column, count: str = "count") -> DataFrame:
    """Keep aggregated rows whose key satisfies ``predicate``, evaluated once per key.

    A filter that reads only grouping keys would be moved below the
    aggregation by the optimizer and then run once per occurrence.  Guarding
    it with the count, which is always positive, keeps it above, so an
    expensive per-key rule (such as a stop-word lookup) runs once per
    distinct key instead of once per row.
    """
    return counts.where(F.when(F.col(count) > 0, predicate).otherwise(F.lit(False)))


def sum_by(df: DataFrame, keys: Sequence[str], weight: str, name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(weight).cast("bigint").alias(name))


def hour_slots(hour: Column, weight: Column | None = None) -> Column:
    """24 aggregate slots, slot h counting (or summing ``weight`` over) rows at hour h."""
    if weight is None:
        slots = [F.count_if(hour == F.lit(h)) for h in range(HOURS_IN_DAY)]
    else:
        slots = [
            F.coalesce(F.sum(F.when(hour == F.lit(h), weight)), F.lit(0)).cast("bigint")
            for h in range(HOURS_IN_DAY)
        ]
    return F.array(*slots)


def hourly_histogram(
    occ: DataFrame, keys: Sequence[str], hour: str = "hour", weight: str | None = None, name: str = "hours"
) -> DataFrame:
    """One row per key group with a 24-slot array of counts by hour, zero where none."""
    w = F.col(weight) if weight is not None else None
    return occ.groupBy(*keys).agg(hour_slots(F.col(hour), w).alias(name))


def first_last_seen(occ: DataFrame, key: str = "hashtag", ts: str = "ts") -> DataFrame:
    """Earliest and latest instant per key, compared as instants."""
    return occ.groupBy(key).agg(F.min(ts).alias("first_seen"), F.max(ts).alias("last_seen"))


def span_with_count(occ: DataFrame, keys: Sequence[str], ts: str = "ts") -> DataFrame:
    """Occurrences, earliest and latest instant per key group, in one aggregation."""
    return occ.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.min(ts).alias("first_seen"), F.max(ts).alias("last_seen")
    )


def timeline(occ: DataFrame, ts: str = "ts") -> DataFrame:
    """Occurrences per instant (one-second grain)."""
    return count_by(occ, [ts])
