"""How long posts stood before they were deleted, and the spells in which accounts post.

Both keep a short log of what each message says of a post (its id, author and
times, never its text), and work out the result from it, so that messages may
arrive in any order and any time apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import temporal
from tidewatch.streaming import messages as M


def life_events(classified: DataFrame) -> DataFrame:
    """``tweet_id`` with ``posted_at`` for each post message, or ``deleted_ms`` for each deletion notice, if that time is valid."""
    m, is_post = F.col("m"), F.col("kind") == M.POST
    stamped = m["delete"]["timestamp_ms"]
    rows = classified.where(F.col("kind").isin(M.POST, M.DELETE)).select(
        F.when(is_post, m["id"]).otherwise(m["delete"]["status"]["id"]).alias("tweet_id"),
        F.when(is_post, temporal.normalized_created_at(m["created_at"])).alias("written"),
        F.when(~is_post & stamped.rlike(r"^-?[0-9]+$"), stamped.try_cast("bigint")).alias("deleted_ms"),
    )
    events = rows.select("tweet_id", temporal.instant_from_normalized("written").alias("posted_at"), "deleted_ms")
    return events.where("tweet_id is not null and (posted_at is not null or deleted_ms is not null)")


def deletion_delays(events: DataFrame) -> DataFrame:
    """Posts that were deleted: when, by the earliest notice, and how many milliseconds they had stood."""
    met = events.groupBy("tweet_id").agg(F.min("posted_at").alias("posted_at"), F.min("deleted_ms").alias("deleted_ms"))
    return met.where("posted_at is not null and deleted_ms is not null").select(
        "tweet_id",
        "posted_at",
        F.timestamp_millis("deleted_ms").alias("deleted_at"),
        (F.col("deleted_ms") - F.unix_millis("posted_at")).alias("stood_ms"),
    )


def posting_sessions(posts: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Each account's runs of posts (``tweet_id``, ``user_id``, ``ts``) in which no two neighbours are more than the gap apart.

    Posts in one slot as long as the gap always belong together, so slots are joined into sessions, not posts: an account
    has as many rows as slots in which it posts, however many posts it writes.
    """
    dated = posts.where("user_id is not null and ts is not null").dropDuplicates(["tweet_id"])
    slots = dated.groupBy("user_id", F.floor(F.unix_seconds("ts") / gap_seconds).alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("posts")
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    since = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = slots.withColumn("begins", F.when(since <= gap_seconds * 1_000_000, 0).otherwise(1))
    numbered = begins.withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("posts").alias("posts")
    ).drop("session")
