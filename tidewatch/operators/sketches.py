"""Approximate aggregates with bounded memory per task.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed-size
  register array per group, merged across tasks.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``), which
  tracks at most ``max_tracked`` items per task and merges sketches; its
  counts are exact while fewer distinct items than that pass through a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(
    df: DataFrame, group: Sequence[str], key: str, rsd: float = 0.01, name: str = "distinct"
) -> DataFrame:
    """Estimated distinct values of ``key`` per group; ``rsd`` is the relative standard deviation."""
    return df.groupBy(*group).agg(F.approx_count_distinct(key, rsd).cast("double").alias(name))


def approx_top_items(df: DataFrame, key: str, k: int = 10, max_tracked: int = 100_000) -> DataFrame:
    """Estimated k most frequent values of ``key`` with estimated counts (columns key, count)."""
    sketch = df.agg(F.call_function("approx_top_k", F.col(key), F.lit(k), F.lit(max_tracked)).alias("top"))
    return sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias(key), F.col("t.count").cast("double").alias("count")
    )
