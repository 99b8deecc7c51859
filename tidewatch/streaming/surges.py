"""Surge alerts over final hourly hashtag counts.

A hashtag surges in an hour when its count there exceeds ``factor`` times
its mean count over the ``trailing_hours`` hours before (hours without the
hashtag count as zero) and reaches ``min_count``.  Only hours with a whole
trailing span inside the counted data are assessed, so the first hours of a
stream do not all look like surges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def hashtag_surges(
    hours: DataFrame, trailing_hours: int = 6, factor: float = 3.0, min_count: int = 10
) -> DataFrame:
    """Surging (hour, hashtag) rows of ``hours`` (window_start, hashtag, count).

    Columns: window_start, hashtag, count, trailing_mean, ratio (count over
    the trailing mean; null when that mean is zero).  The trailing sums are a
    range window per hashtag over its hours, bounded by the span of time
    covered, not by the number of posts.
    """
    at = F.unix_seconds("window_start")
    before = Window.partitionBy("hashtag").orderBy(at).rangeBetween(-trailing_hours * SECONDS_PER_HOUR, -1)
    mean = F.coalesce(F.sum("count").over(before), F.lit(0)) / F.lit(float(trailing_hours))
    scored = hours.select("window_start", "hashtag", "count", mean.alias("trailing_mean"))
    first = hours.agg(F.min(at).alias("_first"))
    # One row, by construction, so broadcasting it is safe.
    eligible = scored.join(
        F.broadcast(first), F.unix_seconds(scored["window_start"]) >= first["_first"] + trailing_hours * SECONDS_PER_HOUR,
        "left_semi",
    )
    surging = eligible.where(
        (F.col("count") >= F.lit(min_count)) & (F.col("count") > F.lit(factor) * F.col("trailing_mean"))
    )
    ratio = F.when(F.col("trailing_mean") > 0, F.col("count") / F.col("trailing_mean"))
    return surging.withColumn("ratio", ratio)
