"""Table-level token operators.

Two shapes are offered.  The ``with_*`` functions add an array column per
post (tokens, words, hashtags).  The ``*_rows`` functions give one row per
occurrence; they explode first and filter afterwards, so the rules run as
plain predicates inside whole-stage code generation rather than as array
lambdas, and rows that cannot hold a match are skipped before tokenising.
Both shapes give the same multiset of tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import text as T
from tidewatch.operators.aggregates import where_per_key

DEFAULT_KEEP = ("tweet_id", "source_file")


def _keep(keep: Sequence[str | Column]) -> list[str | Column]:
    return list(keep)


def token_rows(
    posts: DataFrame, keep: Sequence[str | Column] = DEFAULT_KEEP, text: str = "text"
) -> DataFrame:
    """One row per token of split_tokens, with ``pos`` its 0-based position."""
    return posts.select(*_keep(keep), F.posexplode(T.split_tokens(text)).alias("pos", "token"))


def drop_stop_words(tokens: DataFrame, stop: Iterable[str], token: str = "token") -> DataFrame:
    return tokens.where(~T.is_stop_word(F.col(token), list(stop)))


def drop_noise_tokens(tokens: DataFrame, stop: Iterable[str], token: str = "token") -> DataFrame:
    return tokens.where(~T.is_noise(F.col(token), list(stop)))


def drop_links(tokens: DataFrame, token: str = "token") -> DataFrame:
    return tokens.where(~T.is_link(F.col(token)))


def keep_hash_prefixed(tokens: DataFrame, token: str = "token") -> DataFrame:
    return tokens.where(F.col(token).startswith("#"))


def keep_mentions(tokens: DataFrame, token: str = "token") -> DataFrame:
    return tokens.where(T.is_mention(F.col(token)))


def token_occurrences(
    posts: DataFrame, keep: Sequence[str | Column] = (), text: str = "text"
) -> DataFrame:
    """Token occurrences that pass the cheap word-count rules, column ``word``.

    The length, '&' and apostrophe rules run here; the stop-word rule, which
    depends on the token alone, is left for after counting (see
    :func:`noise_free_counts`).
    """
    rows = posts.where(F.col(text).isNotNull()).select(
        *_keep(keep), F.explode(F.split(F.col(text), T.TOKEN_SEPARATOR, -1)).alias("word")
    )
    word = F.col("word")
    return rows.where(T.utf16_longer_than(word, 1) & ~word.startswith("&") & ~word.contains("'"))


def noise_free_counts(occurrences: DataFrame, stop: Iterable[str], keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences per (keys, word), without stop words; the stop lookup runs once per group."""
    counts = occurrences.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))
    return where_per_key(counts, ~T.is_stop_word(F.col("word"), list(stop)))


def hashtag_rows(
    posts: DataFrame, stop: Iterable[str], keep: Sequence[str | Column] = DEFAULT_KEEP, text: str = "text"
) -> DataFrame:
    """Hashtag occurrences, column ``hashtag``; posts without '#' are skipped unsplit."""
    stop = list(stop)
    rows = posts.where(F.col(text).contains("#")).select(
        *_keep(keep), F.explode(F.split(F.col(text), T.TOKEN_SEPARATOR, -1)).alias("hashtag")
    )
    return rows.where(T.is_hashtag(F.col("hashtag"), stop))


def word_rows(
    posts: DataFrame, stop: Iterable[str], keep: Sequence[str | Column] = (), text: str = "text"
) -> DataFrame:
    """Occurrences of extract_words words, column ``word``."""
    stop = list(stop)
    txt = F.col(text)
    lowered = F.lower(txt)
    body = F.rtrim(lowered)
    blank = (body == F.lit("")) & (lowered != F.lit(""))
    rows = posts.where(txt.isNotNull() & ~blank).select(
        *_keep(keep), F.explode(F.split(body, T.TOKEN_SEPARATOR, -1)).alias("word")
    )
    return rows.where(~(F.btrim("word", F.lit(T.EDGE_CHARS)).isin(stop) | T.is_link(F.col("word"))))


def keyword_rows(
    posts: DataFrame,
    keyword: str,
    stop: Iterable[str],
    keep: Sequence[str | Column] = ("tweet_id", "source_file", "text"),
    text: str = "text",
) -> DataFrame:
    """One row per extract_words word that contains the keyword, column ``matched``."""
    stop = list(stop)
    kw = T.keyword_literal(keyword)
    candidates = posts.where(T.may_contain_keyword(text, kw))
    return candidates.select(
        *_keep(keep),
        F.explode(F.filter(T.words(text, stop), lambda w: w.contains(kw))).alias("matched"),
    )


def keyword_weighted_posts(
    posts: DataFrame,
    keyword: str,
    stop: Iterable[str],
    keep: Sequence[str | Column] = (),
    text: str = "text",
) -> DataFrame:
    """Posts with m > 0 matching words, with ``words`` and the weight ``m``."""
    stop = list(stop)
    kw = T.keyword_literal(keyword)
    with_w = posts.where(T.may_contain_keyword(text, kw)).select(
        *_keep(keep), T.words(text, stop).alias("words")
    )
    return with_w.withColumn("m", T.keyword_matches(F.col("words"), kw)).where(F.col("m") > 0)
