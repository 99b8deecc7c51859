"""How posts spread: cascades of reshares, threads of replies, and the accounts that others reshare."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators import tokens as TK
from tidewatch.operators.chains import chain_ends
from tidewatch.session import saved


def hashtag_reshare_spread(posts: DataFrame, retweets: DataFrame, stop: Iterable[str]) -> DataFrame:
    """Each hashtag's posts, reshares, different originals, and its largest and deepest cascade.

    A reshare is followed from post to post to its original, which may be
    missing from ``posts``; a post that reshares nothing is its own original.
    Posts whose links run into a circle have none.  Posts are counted by hashtag
    and original first, so a hashtag with a third of all posts meets in one task
    only as one row for each original.
    """
    carrying = TK.hashtag_rows(posts, stop, keep=["tweet_id"]).distinct()
    cascades = chain_ends(retweets, "tweet_id", "source_id").select(
        F.col("node").alias("tweet_id"), F.col("end").alias("original"), "steps", F.lit(True).alias("followed")
    )
    links = retweets.select("tweet_id", F.lit(1).alias("reshare"))
    placed = (
        carrying.join(links, "tweet_id", "left")
        .join(cascades, "tweet_id", "left")
        .select(
            "hashtag",
            F.when(F.col("followed"), F.col("original")).otherwise(F.col("tweet_id")).alias("original"),
            F.when(F.col("followed"), F.col("steps")).otherwise(0).alias("steps"),
            F.coalesce("reshare", F.lit(0)).alias("reshare"),
        )
    )
    by_original = placed.groupBy("hashtag", "original").agg(
        F.count("*").alias("posts"), F.sum("reshare").alias("reshares"), F.max("steps").alias("depth")
    )
    has_original = F.col("original").isNotNull()
    return by_original.groupBy("hashtag").agg(
        F.sum("posts").alias("posts"),
        F.sum("reshares").alias("reshares"),
        F.count("original").alias("originals"),
        F.coalesce(F.max(F.when(has_original, F.col("posts"))), F.lit(0).cast("long")).alias("largest"),
        F.coalesce(F.max("depth"), F.lit(0)).alias("depth"),
    )


def discussion_threads(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """The posts that set off discussions, with the replies that lead back to each.

    ``posts`` needs ``tweet_id``, ``user_id`` and ``ts``.  The root of a thread
    may be missing from ``posts``, and so may replies: they count as replies but
    add no account or time.
    """
    threads = saved(chain_ends(replies, "tweet_id", "source_id").where(F.col("end").isNotNull()))
    sizes = threads.groupBy(F.col("end").alias("root_id")).agg(
        F.count("*").alias("replies"), F.count_if(F.col("steps") == 1).alias("direct"), F.max("steps").alias("depth")
    )
    written = posts.select(F.col("tweet_id").alias("node"), "user_id", "ts").join(threads, "node")
    by_account = written.groupBy(F.col("end").alias("root_id"), "user_id").agg(F.max("ts").alias("ts"))
    people = by_account.groupBy("root_id").agg(F.count("user_id").alias("accounts"), F.max("ts").alias("last_reply"))
    return sizes.join(people, "root_id", "left").select(
        "root_id", "replies", "direct", "depth", F.coalesce("accounts", F.lit(0).cast("long")).alias("accounts"), "last_reply"
    )


def reshare_votes(posts: DataFrame, retweets: DataFrame) -> DataFrame:
    """How many reshared posts each account (``voter``) took from each other account (``account``)."""
    authors = posts.select("tweet_id", "user_id").distinct()
    cast = authors.join(retweets, "tweet_id").where(F.col("user_id") != F.col("source_user_id"))
    return cast.groupBy(F.col("user_id").alias("voter"), F.col("source_user_id").alias("account")).agg(F.count("*").alias("votes"))


def influential_accounts(
    posts: DataFrame, retweets: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, steps_per_pass: int = 5
) -> DataFrame:
    """Every account's votes received and its influence: PageRank over reshares.

    Accounts that never reshare give their influence to all alike.  That part is
    the same for everybody, so it only scales the result: each account starts
    with one unit, votes pass on a share of what their voter has, and at the end
    all is divided by the total.  Only accounts that received votes have a row
    while this goes on.  It ends when all that is still to come is below
    ``tolerance`` of the total; ``steps_per_pass`` steps share one Spark job.
    """
    votes = saved(reshare_votes(posts, retweets))
    received = votes.groupBy(F.col("account").alias("user_id")).agg(F.sum("votes").alias("reshared"))
    accounts = saved(posts.select("user_id").distinct().join(received, "user_id", "full"))
    cast = votes.groupBy("voter").agg(F.sum("votes").alias("cast"))
    shares = saved(votes.join(cast, "voter").select("voter", "account", (damping * F.col("votes") / F.col("cast")).alias("share")))
    n, before = accounts.count(), 0.0
    inflow = accounts.select(F.col("user_id").alias("voter"), F.lit(0.0).alias("inflow")).limit(0)
    still_to_come = damping**steps_per_pass / (1 - damping**steps_per_pass)
    while True:
        for _ in range(steps_per_pass):
            passed = shares.join(inflow, "voter", "left").withColumn("passed", F.col("share") * (1 + F.coalesce("inflow", F.lit(0.0))))
            inflow = passed.groupBy(F.col("account").alias("voter")).agg(F.sum("passed").alias("inflow"))
        inflow = saved(inflow)
        total = inflow.agg(F.coalesce(F.sum("inflow"), F.lit(0.0))).first()[0]
        if (total - before) * still_to_come <= tolerance * (n + total):
            break
        before = total
    value = (1 + F.coalesce("inflow", F.lit(0.0))) / (n + total)
    return accounts.join(inflow.withColumnRenamed("voter", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("reshared", F.lit(0).cast("long")).alias("reshared"), value.alias("influence")
    )
