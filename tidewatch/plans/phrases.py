"""Phrases of two and three words that occur together more often than chance allows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import text as T
from tidewatch.session import stored

#: Shares into which the accounts that use a common pair are dealt, and how many pairs are treated so.
SHARES = 64
COMMON_PAIRS = 1_000


def word_places(text: str, stop: Iterable[str]) -> Column:
    """The post's tokens in order, lower-cased, with null in the place of those that are no words."""
    stop = list(stop)
    tokens = F.split(F.rtrim(F.lower(F.col(text))), T.TOKEN_SEPARATOR, -1)
    def dropped(w: Column) -> Column:
        return (w == "") | F.btrim(w, F.lit(T.EDGE_CHARS)).isin(stop) | T.is_link(w)

    return F.transform(tokens, lambda w: F.when(~dropped(w), w))


def _surprise(both: Column, first: Column, second: Column, total: Column) -> Column:
    """Log-likelihood ratio of a first and a second part that stand together ``both`` times; null unless more than expected."""

    def cell(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0)

    sums = (
        cell(both, first, second)
        + cell(first - both, first, total - second)
        + cell(second - both, total - first, second)
        + cell(total - first - second + both, total - first, total - second)
    )
    return F.when(both * total > first * second, 2 * sums)


def word_runs(posts: DataFrame, stop: Iterable[str]) -> DataFrame:
    """Each pair of neighbours ``x y`` with the word ``z`` after it, if any, and whether a word stands before it.

    An account that posts one text over and over has one row for all of them, with their number ``n``.
    """
    texts = posts.where(F.col("text").isNotNull()).groupBy("user_id", "text").agg(F.count("*").alias("n"))
    places = texts.select("user_id", "n", word_places("text", stop).alias("w")).where(F.size("w") >= 2)
    at = F.sequence(F.lit(1), F.size("w") - 1)

    def run(i: Column) -> Column:
        inside = F.when(i > 1, F.get("w", i - 2)).isNotNull()
        return F.struct(*(F.get("w", i - 1 + k).alias(c) for k, c in enumerate("xyz")), inside.alias("inside"))

    runs = F.filter(F.transform(at, run), lambda r: r["x"].isNotNull() & r["y"].isNotNull())
    return places.select("user_id", "n", F.explode(runs).alias("r")).select("user_id", "n", "r.*")


def phrase_counts(posts: DataFrame, stop: Iterable[str], least_accounts: int) -> DataFrame:
    """``n`` occurrences and ``accounts`` of every pair ``x y`` (``z`` is null) and of triples that enough accounts use.

    A pair also has its occurrences ``followed`` and ``preceded`` by a third word.  Each occurrence travels once, to the
    task that counts its first two words; pairs common in a hundredth of the posts are counted by several tasks.
    """
    some = posts.where(F.pmod(F.xxhash64("user_id", "text"), F.lit(100)) == 0)
    common = word_runs(some, stop).groupBy("x", "y").count().where("count >= 10").orderBy(F.desc("count"), "x", "y").limit(COMMON_PAIRS)
    share = F.when(F.col("common"), F.pmod(F.hash("user_id"), F.lit(SHARES))).alias("share")
    near = word_runs(posts, stop).join(F.broadcast(common.select("x", "y", F.lit(True).alias("common"))), ["x", "y"], "left")
    near = near.select("x", "y", "z", "inside", "user_id", "n", share).repartition("x", "y", "share")
    pair = F.struct(F.lit(None).cast("string").alias("z"), F.when(F.col("z").isNotNull(), F.col("n")).otherwise(0).alias("followed"))
    triple = F.struct("z", F.lit(0).cast("long").alias("followed"))
    sizes = F.when(F.col("z").isNull(), F.array(pair)).otherwise(F.array(pair, triple))
    preceded = F.when(F.col("inside"), F.col("n")).otherwise(0).alias("preceded")
    each = near.select("x", "y", "share", "user_id", "n", preceded, F.explode(sizes).alias("s")).select("*", "s.*")
    sums = [F.sum(c).alias(c) for c in ("n", "followed", "preceded")]
    by_account = each.groupBy("x", "y", "z", "share", "user_id").agg(*sums)
    counted = by_account.groupBy("x", "y", "z", "share").agg(*sums, F.count("*").alias("accounts"))
    enough = F.col("z").isNull() | (F.col("accounts") >= least_accounts)
    counted = stored(counted.where(F.col("share").isNotNull() | enough))
    shared = counted.where("share is not null").groupBy("x", "y", "z").agg(*sums, F.sum("accounts").alias("accounts")).where(enough)
    return counted.where("share is null").drop("share").unionByName(shared)


def trending_phrases(posts: DataFrame, stop: Iterable[str], least_accounts: int = 5, least_score: float = 10.83) -> DataFrame:
    """Phrases that ``least_accounts`` accounts use, with their occurrences, accounts and score.

    The default least score is one that chance exceeds for one pair in a thousand.  What a triple is compared with
    follows from the pairs: how often its first two words are followed by a word, and its last two preceded by one.
    """
    phrases = phrase_counts(posts, stop, least_accounts)
    every = phrases.where("z is null").drop("z")
    starts = every.groupBy("x").agg(F.sum("n").alias("starting"), F.sum("followed").alias("starting_three"))
    ends = every.groupBy("y").agg(F.sum("n").alias("ending"), F.sum("preceded").alias("ending_three"))
    total, total_three = (float(n or 0) for n in every.agg(F.sum("n"), F.sum("followed")).first())

    def score(first: str, second: str, total: float) -> Column:
        return _surprise(*(F.col(c).cast("double") for c in ("n", first, second)), F.lit(total))

    # Each pair inside a triple is used by at least the accounts that use the triple.
    wanted = every.where(F.col("accounts") >= least_accounts)
    pairs = wanted.join(starts, "x").join(ends, "y").withColumn("score", score("starting", "ending", total))
    triples = (
        phrases.where("z is not null").select("x", "y", "z", "n", "accounts")
        .join(wanted.select("x", "y", F.col("followed").alias("first_two")), ["x", "y"])
        .join(wanted.select(F.col("x").alias("y"), F.col("y").alias("z"), F.col("preceded").alias("last_two")), ["y", "z"])
        .join(starts, "x")
        .join(ends.withColumnRenamed("y", "z"), "z")
    )
    by_end, by_start = score("first_two", "ending_three", total_three), score("starting_three", "last_two", total_three)
    longer = triples.withColumn("score", F.when(by_end.isNotNull() & by_start.isNotNull(), F.least(by_end, by_start)))

    def shown(rows: DataFrame, *words: str) -> DataFrame:
        return rows.where(F.col("score") >= least_score).select(
            F.concat_ws(" ", *words).alias("phrase"), F.lit(len(words)).alias("size"), F.col("n").alias("count"), "accounts", "score"
        )

    return shown(pairs, "x", "y").unionByName(shown(longer, "x", "y", "z"))
