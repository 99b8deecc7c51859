"""When hashtags were used far more than usual: a two-state model of each hashtag's hours.

In the usual state a post carries the hashtag with its overall share, in a burst
with twice that.  A burst costs something to begin, so that a single busy hour
doesn't count as one unless it is far out of line.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import text as T
from tidewatch.operators.filters import with_parsed_time
from tidewatch.session import saved

SECONDS_PER_HOUR = 3600


def best_runs(hours: pd.DataFrame, cost: float) -> list[tuple[int, int, int, float]]:
    """The runs of a hashtag's hours with the largest sum of gains, less ``cost`` for each: first and last hour, posts, gain.

    ``hours`` has, in order, the hours that use the hashtag: ``hour``, ``used`` (posts that carry it), ``gain``, and
    ``idle``, what a run loses by passing over the hours since the row before.  A run never gains by beginning or ending
    in an hour without the hashtag.  Of equal sums the one with fewest hours counts, so nothing is begun or kept on for
    no gain.
    """
    # Best total so far outside a burst and inside one, each with its runs as a linked list from the last one back.
    outside, outside_runs = 0.0, None
    inside, inside_runs = -math.inf, None
    for row in hours.itertuples():
        begun = outside - cost
        if inside + row.idle > begun:
            first, _, used, gain, before = inside_runs
            inside_runs = first, row.hour, used + row.used, gain + row.idle + row.gain, before
            inside = inside + row.idle + row.gain
        else:
            inside_runs = row.hour, row.hour, row.used, row.gain, outside_runs
            inside = begun + row.gain
        if inside > outside:
            outside, outside_runs = inside, inside_runs
    found = []
    while outside_runs:
        *run, outside_runs = outside_runs
        found.append(tuple(run))
    return found[::-1]


def hashtag_bursts(posts: DataFrame, stop: Iterable[str]) -> DataFrame:
    """Each burst of each hashtag: when it began and ended, its posts, and how much better a burst explains them.

    A hashtag needs more than ln n / ln 2 posts in all to gain what a burst costs over n hours, so the many rare ones
    drop out before anything is gathered by hashtag.  What is gathered are hours, not posts.
    """
    dated = with_parsed_time(posts).withColumn("hour", F.floor(F.unix_timestamp("ts") / SECONDS_PER_HOUR))
    volume = saved(dated.groupBy("hour").agg(F.count("*").alias("posts")))  # one row for each hour of the collection
    n, total = volume.agg(F.count("*"), F.coalesce(F.sum("posts"), F.lit(0))).first()
    cost = math.log(max(n, 1))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    volume = volume.withColumn("posts_before", F.coalesce(F.sum("posts").over(before), F.lit(0)))

    tags = F.explode(F.array_distinct(T.hashtags("text", stop))).alias("hashtag")
    carrying = dated.where(F.col("text").contains("#")).select("hour", tags)
    used = saved(carrying.groupBy("hashtag", "hour").agg(F.count("*").alias("used")))
    often = used.groupBy("hashtag").agg((F.sum("used") / F.lit(max(total, 1))).alias("share"), F.sum("used").alias("uses"))
    often = often.where((F.col("uses") * math.log(2) > cost) & (F.col("share") < 0.5))
    loss = F.log((1 - 2 * F.col("share")) / (1 - F.col("share")))
    by_hashtag = Window.partitionBy("hashtag").orderBy("hour")
    reached = F.lag(F.col("posts_before") + F.col("posts")).over(by_hashtag)
    hours = (
        used.join(often, "hashtag")
        .join(volume, "hour")
        .select(
            "hashtag",
            "hour",
            "used",
            (F.col("used") * math.log(2) + (F.col("posts") - F.col("used")) * loss).alias("gain"),
            F.coalesce((F.col("posts_before") - reached) * loss, F.lit(0.0)).alias("idle"),
        )
    )

    def bursts(hours: pd.DataFrame) -> pd.DataFrame:
        found = best_runs(hours.sort_values("hour"), cost)
        rows = pd.DataFrame(found, columns=["first", "last", "posts", "strength"])
        rows.insert(0, "hashtag", hours.hashtag.iloc[0])
        return rows

    runs = hours.groupBy("hashtag").applyInPandas(bursts, "hashtag string, first long, last long, posts long, strength double")
    return runs.select(
        "hashtag",
        F.timestamp_seconds(F.col("first") * SECONDS_PER_HOUR).alias("started_at"),
        F.timestamp_seconds((F.col("last") + 1) * SECONDS_PER_HOUR).alias("ended_at"),
        "posts",
        "strength",
    )
