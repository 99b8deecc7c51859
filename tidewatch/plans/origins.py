"""Where trends start: the accounts that used a top hashtag first, and the words that gained most between dumps."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch import session
from tidewatch.operators import ranking as R
from tidewatch.operators import tokens as TK
from tidewatch.operators.filters import with_parsed_time


def _hour_start(ts: str) -> Column:
    """The start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_timestamp(ts) / 3600) * 3600)


def trending_hours(posts: DataFrame, stop: Iterable[str], k: int = 10) -> DataFrame:
    """Each batch's top k hashtags and ``trended_at``, the UTC hour with most of their occurrences (ties: the earliest)."""
    dated = with_parsed_time(posts).where(F.col("batch").isNotNull())
    hourly = TK.hashtag_rows(dated, stop, keep=["batch", _hour_start("ts").alias("hour")]).groupBy("batch", "hashtag", "hour").count()
    busiest = F.min(F.struct(-F.col("count"), F.col("hour").alias("hour")))["hour"]
    totals = hourly.groupBy("batch", "hashtag").agg(F.sum("count").alias("count"), busiest.alias("trended_at"))
    return R.top_k_per_group(totals, ["batch"], "hashtag", k).select("batch", "rank", "hashtag", "trended_at")


def hashtag_first_movers(posts: DataFrame, stop: Iterable[str], k: int = 10, accounts: int = 10) -> DataFrame:
    """The first ``accounts`` accounts to use each batch's top hashtags, and how many of their posts came before the trend.

    Posts of all batches count.  A post is reduced to its earliest instant and
    an account to its posts per hour before anything is gathered by hashtag, so
    neither a busy account nor a frequent hashtag fills one task.  The top
    hashtags are k rows for each daily dump, which bounds what is broadcast.
    """
    session.ensure_checkpoint_dir(posts.sparkSession)
    top = trending_hours(posts, stop, k).checkpoint(eager=True)
    used = TK.hashtag_rows(with_parsed_time(posts), stop, keep=["tweet_id", "user_id", "ts"])
    used = used.join(F.broadcast(top.select("hashtag").distinct()), "hashtag", "left_semi")
    each_post = used.groupBy("hashtag", "user_id", "tweet_id").agg(F.min("ts").alias("ts"))
    per_hour = each_post.groupBy("hashtag", "user_id", _hour_start("ts").alias("hour")).agg(
        F.min("ts").alias("first_used"), F.count("*").alias("posts")
    )
    per_account = per_hour.groupBy("hashtag", "user_id").agg(
        F.min("first_used").alias("first_used"), F.collect_list(F.struct("hour", "posts")).alias("hours")
    )
    order = Window.partitionBy("hashtag").orderBy("first_used", "user_id")
    first = per_account.withColumn("position", F.row_number().over(order)).where(F.col("position") <= accounts)
    before = F.filter("hours", lambda h: h["hour"] < F.col("trended_at"))
    return first.join(F.broadcast(top), "hashtag").select(
        "batch",
        "rank",
        "hashtag",
        "trended_at",
        "position",
        "user_id",
        "first_used",
        F.aggregate(before, F.lit(0).cast("long"), lambda n, h: n + h["posts"]).alias("posts_before"),
    )


def rising_words(before: DataFrame, after: DataFrame, stop: Iterable[str], k: int = 10) -> DataFrame:
    """The k words whose share of all non-noise tokens rose most from the posts ``before`` to those ``after``.

    The counts, one row for each different word, are checkpointed, as the totals and the ranking both need them.
    """
    session.ensure_checkpoint_dir(before.sparkSession)
    sides = before.select("text", F.lit(False).alias("later")).unionAll(after.select("text", F.lit(True).alias("later")))
    counts = TK.noise_free_counts(TK.token_occurrences(sides, keep=["later"]), stop, ["later"])

    def on_side(later: bool) -> Column:
        return F.sum(F.when(F.col("later") == later, F.col("count")).otherwise(0))

    words = counts.groupBy("word").agg(on_side(False).alias("count_before"), on_side(True).alias("count_after")).checkpoint(eager=True)
    total = words.agg(F.sum("count_before").alias("before"), F.sum("count_after").alias("after")).first()
    rise = F.col("count_after") / F.lit(total.after or 1) - F.col("count_before") / F.lit(total.before or 1)
    return words.withColumn("rise", rise).where(F.col("rise") > 0).orderBy(F.desc("rise"), "word").limit(k)
