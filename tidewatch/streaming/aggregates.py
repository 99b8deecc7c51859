"""Results over the message stream.

Delivery is at-least-once, so posts count once by id.  Totals by hour work on
unique posts of one hour after another (see :mod:`tidewatch.streaming.hours`),
and the table of current posts is read from a log of posts and deletions, so
neither keeps streaming state.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators import tokens as TK
from tidewatch.streaming import messages as M

SECONDS_PER_HOUR = 3600


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding an instant (independent of the session zone)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def hashtag_hours(posts: DataFrame, stop: Iterable[str]) -> DataFrame:
    """Per hour and hashtag: occurrences, and first and last posting instant."""
    occ = TK.hashtag_rows(posts.where(F.col("ts").isNotNull()), stop, keep=["hour", "ts"])
    return occ.groupBy("hour", "hashtag").agg(
        F.count(F.lit(1)).alias("count"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )


def keyword_hours(posts: DataFrame, stop: Iterable[str], keyword: str) -> DataFrame:
    """Per hour and country (null is a group), the sum of each post's matching words."""
    weighted = TK.keyword_weighted_posts(posts, keyword, stop, keep=["hour", "country"])
    return weighted.groupBy("hour", "country").agg(F.sum("m").cast("bigint").alias("count"))


def volume_hours(posts: DataFrame) -> DataFrame:
    """Per hour: its start and its posts."""
    dated = posts.where(F.col("ts").isNotNull()).select("hour", hour_start("ts").alias("window_start"))
    return dated.groupBy("hour", "window_start").agg(F.count(F.lit(1)).alias("posts"))


def post_events(classified: DataFrame) -> DataFrame:
    """Post messages and deletion notices by post id."""
    m, kind = F.col("m"), F.col("kind")
    is_post = kind == F.lit(M.POST)
    post = F.struct(
        F.col("received_at"),
        F.col("msg_offset"),
        m["created_at"].alias("created_at"),
        m["text"].alias("text"),
        m["lang"].alias("lang"),
        m["user"]["id"].alias("user_id"),
        m["user"]["screen_name"].alias("user_screen_name"),
        m["place"]["country"].alias("country"),
    )
    return classified.where(
        (is_post & m["id"].isNotNull())
        | ((kind == F.lit(M.DELETE)) & m["delete"]["status"]["id"].isNotNull())
    ).select(
        F.when(is_post, m["id"]).otherwise(m["delete"]["status"]["id"]).alias("tweet_id"),
        F.when(is_post, post).alias("post"),
        (kind == F.lit(M.DELETE)).alias("deleted"),
    )


def current_posts(events: DataFrame) -> DataFrame:
    """The posts seen and never deleted, each as it first arrived.

    ``min`` over a struct led by (received_at, msg_offset) keeps the first
    arrival; a deletion counts whether it came before or after the post.
    """
    state = events.groupBy("tweet_id").agg(F.min("post").alias("post"), F.max("deleted").alias("deleted"))
    live = state.where(F.col("post").isNotNull() & ~F.col("deleted"))
    return live.select(
        "tweet_id",
        F.col("post.created_at").alias("created_at"),
        F.col("post.text").alias("text"),
        F.col("post.lang").alias("lang"),
        F.col("post.user_id").alias("user_id"),
        F.col("post.user_screen_name").alias("user_screen_name"),
        F.col("post.country").alias("country"),
        F.col("post.received_at").alias("received_at"),
    )


def final_hashtag_hour_counts(posts: DataFrame, stop: Iterable[str], lateness: str = "6 hours") -> DataFrame:
    """Hashtag occurrences per UTC hour of posting, each hour emitted once, when it is final.

    A watermark on posting time trails the latest posting instant seen by
    ``lateness``; Spark applies the cheap "holds '#'" test before the
    watermark, so only posts that may carry hashtags move it.  An hour is emitted (append mode) when the watermark passes
    its end; a post arriving after that for an earlier hour is dropped here
    (it still counts in the totals by hour).  State holds only the
    hours still open.  Columns: window_start, hashtag, count.
    """
    # Copies of a post share its time, so the watermark bounds the ids kept to tell them apart as well.
    dated = posts.where(F.col("ts").isNotNull()).withWatermark("ts", lateness).dropDuplicates(["tweet_id", "ts"])
    occ = TK.hashtag_rows(dated, stop, keep=["ts"])
    counts = occ.groupBy(F.window("ts", "1 hour").alias("_hour"), "hashtag").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("_hour.start").alias("window_start"), "hashtag", "count")
