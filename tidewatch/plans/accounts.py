"""Account-level analyses: which hashtags the heaviest posters push.

A trend carried by many accounts and a campaign run by a handful look the same
in plain hashtag counts.  Ranking hashtags within each heavy poster shows which
top hashtags come mostly from a few accounts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators import aggregates as A
from tidewatch.operators import ranking as R
from tidewatch.operators import tokens as TK

DEFAULT_MIN_POSTS = 50


def posts_per_user(posts: DataFrame) -> DataFrame:
    """Post rows per user_id (a null user id is its own group)."""
    return A.count_by(posts.select("user_id"), ["user_id"], name="posts")


def user_top_hashtags(
    posts: DataFrame, stop: Iterable[str], k: int = 5, min_posts: int = DEFAULT_MIN_POSTS
) -> DataFrame:
    """The k hashtags each user with at least ``min_posts`` post rows uses most.

    Columns: user_id, posts (the user's post rows), rank, hashtag, count
    (occurrences of the hashtag in that user's posts).  Ties go to the
    hashtag first in code point order.

    The hashtag occurrences are counted per (user, hashtag) with map-side
    combining, so an account that writes a large share of all posts reaches
    the shuffle as one partial row per task and hashtag.  The post totals come
    from a second scan that reads only ``user_id``; the heavy users are joined
    to the counts with the join Spark picks from their measured size, and the
    per-user ranking keeps only k rows per user in every task before its
    shuffle.
    """
    heavy = posts_per_user(posts).where(F.col("posts") >= F.lit(min_posts))
    occ = TK.hashtag_rows(posts, stop, keep=["user_id"])
    counts = A.count_by(occ, ["user_id", "hashtag"])
    ranked = R.top_k_per_group(counts.join(heavy, "user_id"), ["user_id"], "hashtag", k)
    return ranked.select("user_id", "posts", "rank", "hashtag", "count")


def home_countries(posts: DataFrame) -> DataFrame:
    """The country that most posts of each account name (ties: the first in code point order); accounts without any have no row."""
    named = posts.where(F.col("country").isNotNull()).select("user_id", "country", "tweet_id").distinct()
    counts = named.groupBy("user_id", "country").agg(F.count("*").alias("posts"))
    return counts.groupBy("user_id").agg(F.min(F.struct((-F.col("posts")).alias("order"), "country"))["country"].alias("home"))


def located_posts(posts: DataFrame) -> DataFrame:
    """Every post row with its own country or else its author's home, and ``origin``, which of the two it is.

    Only rows without a country are joined with the homes.
    """
    rows = posts.select("tweet_id", "source_file", "user_id", "country")
    own = rows.where(F.col("country").isNotNull()).withColumn("origin", F.lit("post"))
    placed = rows.where(F.col("country").isNull()).drop("country").join(home_countries(posts), "user_id", "left")
    origin = F.when(F.col("home").isNotNull(), "author").alias("origin")
    return own.unionByName(placed.select("tweet_id", "source_file", "user_id", F.col("home").alias("country"), origin))
