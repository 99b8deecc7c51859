"""Keyword analyses: where, with what and when a keyword is posted.

A post's words are its extract_words list (lower-cased, stop words and links
removed).  ``m`` is the number of those words that contain the keyword as a
literal substring, repeats counted; each analysis weights a post by ``m``.
A row is only tokenised when its lowered text contains the keyword at all,
which skips most rows before any array work.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import temporal
from tidewatch.functions import text as T
from tidewatch.operators import aggregates as A
from tidewatch.operators import ranking as R
from tidewatch.operators import tokens as TK
from tidewatch.operators.filters import with_parsed_time

DEFAULT_KEYWORD = "asim"


def keyword_by_country(posts: DataFrame, stop: Iterable[str], keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Sum of m per place.country (null is one group), largest first."""
    weighted = TK.keyword_weighted_posts(posts, keyword, stop, keep=[F.col("place.country").alias("country")])
    return R.sort_by_count(A.sum_by(weighted, ["country"], "m"), "country")


def keyword_posts(posts: DataFrame, stop: Iterable[str], keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """The text of each matching post, once per matching word."""
    return TK.keyword_rows(posts, keyword, stop, keep=["text"]).select("text")


def filter_keyword(posts: DataFrame, stop: Iterable[str], keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return TK.keyword_rows(posts, keyword, stop, keep=["tweet_id", "source_file", "text"])


def keyword_cooccurrence(posts: DataFrame, stop: Iterable[str], keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Every word of matching posts, weighted by the post's m, largest first.

    One explode with the weight carried along replaces the m-by-n row
    product of pairing every match with every word.
    """
    weighted = TK.keyword_weighted_posts(posts, keyword, stop)
    words = weighted.select(F.explode("words").alias("word"), "m")
    return R.sort_by_count(A.sum_by(words, ["word"], "m"), "word")


def keyword_hourly_profile(posts: DataFrame, stop: Iterable[str], keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Per batch and day label, the keyword's matches spread over 24 local hours."""
    weighted = TK.keyword_weighted_posts(
        with_parsed_time(posts).where(F.col("batch").isNotNull()),
        keyword,
        stop,
        keep=[
            "batch",
            temporal.day_label("local_ts").alias("day_label"),
            temporal.hour_of_day("local_ts").alias("hour"),
        ],
    )
    return A.hourly_histogram(weighted, ["batch", "day_label"], weight="m")


def word_substrings(word: Column, shortest: int, longest: int) -> Column:
    """The distinct substrings of ``word`` with ``shortest`` to ``longest`` characters."""
    size = F.length(word)

    def from_start(i):
        room = size - i + F.lit(1)
        lengths = F.sequence(F.lit(shortest), F.least(F.lit(longest), room))
        return F.when(room >= F.lit(shortest), F.transform(lengths, lambda n: F.substring(word, i, n))).otherwise(
            F.array().cast("array<string>")
        )

    starts = F.when(size >= F.lit(shortest), F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.flatten(F.transform(starts, from_start)))


def watch_terms_by_country(posts: DataFrame, stop: Iterable[str], keywords: DataFrame) -> DataFrame:
    """keyword_by_country for every watched keyword at once: term, country, count.

    A term's count in a country is the sum, over that country's word
    occurrences, of whether the word contains the term, so words are first
    counted per (country, word) with map-side combining.  Each counted word
    is then cut into its distinct substrings whose lengths lie between the
    shortest and longest term (the work per row is bounded by the word's own
    length), the substrings are equi-joined with the terms (Spark picks that
    join from the measured sizes), and the word counts are summed per term
    and country.  The posts are read once.
    """
    stop = list(stop)
    terms = keywords.select(F.lower(F.col("term")).alias("term")).where(F.col("term") != F.lit("")).distinct()
    bounds = terms.agg(F.min(F.length("term")).alias("lo"), F.max(F.length("term")).alias("hi")).first()
    words = posts.select(F.col("place.country").alias("country"), F.explode(T.words("text", stop)).alias("word"))
    per_word = words.groupBy("country", "word").agg(F.count(F.lit(1)).alias("n"))
    if bounds is None or bounds.lo is None:
        # An empty watch list matches nothing.
        return per_word.select(F.col("word").alias("term"), "country", F.col("n").alias("count")).where(F.lit(False))
    subs = per_word.select("country", "n", F.explode(word_substrings(F.col("word"), bounds.lo, bounds.hi)).alias("term"))
    return A.sum_by(subs.join(terms, "term"), ["term", "country"], "n")
