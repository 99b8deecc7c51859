"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of the links ``(a, b)``.

    Each pass moves every node's links to its smallest neighbour, first those
    to larger nodes, then those to smaller ones, until the links form stars.
    Only minima are gathered by node, never lists of neighbours.
    """
    larger, smaller = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    links = saved(links.filter("a <> b").select(larger, smaller).distinct())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        nearest = both.groupBy("node").agg(F.least(F.min("parent"), F.col("node")).alias("root"))
        stars = (
            both.filter("parent > node")
            .join(nearest, "node")
            .select(F.col("parent").alias("node"), F.col("root").alias("parent"))
            .distinct()
        )
        lowest = stars.groupBy("node").agg(F.min("parent").alias("root"))
        moved = stars.join(lowest, "node").select(
            F.when(F.col("parent") == F.col("root"), F.col("node")).otherwise(F.col("parent")).alias("node"),
            F.col("root").alias("parent"),
        )
        links = saved(moved.distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select("node", F.col("parent").alias("component")).unionByName(
                links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
            )
        seen = state
