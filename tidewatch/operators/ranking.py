"""Ordering, top-k and top-k per group.

Ties are always broken by the key ascending in code point order (Spark
compares strings by their UTF-8 bytes, which is the same order), nulls last,
so every top-k is deterministic.

* A global top-k is ``orderBy(...).limit(k)``, which Spark plans as a
  ``TakeOrderedAndProject``: each task keeps only its k best rows.
* A top-k per group is a ``row_number`` filter; Spark plans it with a
  ``WindowGroupLimit`` on both sides of the shuffle, so each task sends at
  most k rows per group, and a huge group never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_order(key: str, count: str = "count") -> list:
    return [F.col(count).desc(), F.col(key).asc_nulls_last()]


def sort_by_count(df: DataFrame, key: str, count: str = "count") -> DataFrame:
    return df.orderBy(*count_order(key, count))


def top_k(df: DataFrame, key: str, k: int = 10, count: str = "count") -> DataFrame:
    return df.orderBy(*count_order(key, count)).limit(k)


def sort_by_key(df: DataFrame, column: str, descending: bool = False) -> DataFrame:
    c = F.col(column)
    return df.orderBy(c.desc_nulls_last() if descending else c.asc_nulls_last())


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    key: str,
    k: int = 10,
    count: str = "count",
    rank: str = "rank",
) -> DataFrame:
    """Rows numbered 1.. within each group by count descending, key ascending; ranks 1..k kept."""
    w = Window.partitionBy(*group).orderBy(*count_order(key, count))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def restrict_to_top_keys(occ: DataFrame, key: str = "hashtag", k: int = 10) -> DataFrame:
    """Occurrence rows whose key is among the k most frequent, repeats kept.

    The top keys are at most k rows, a bound set by the caller, so they are
    broadcast to a semi join and the occurrences are not shuffled for it.
    """
    top = top_k(occ.groupBy(key).agg(F.count(F.lit(1)).alias("count")), key, k).select(
        F.col(key).alias("_top_key")
    )
    return occ.join(F.broadcast(top), occ[key].eqNullSafe(top["_top_key"]), "left_semi")
