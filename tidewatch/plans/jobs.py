"""Jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``tweets.parquet`` (the posts table), ``stop_lines.parquet``,
``watch_terms.parquet``, ``stream_messages.parquet`` and ``tweet_labels.parquet``.
Jobs that write (reports, text lines, tables) put their files under
``spark.checkpoint.dir`` (see :func:`tidewatch.session.job_dir`) and return
what they wrote.  Parameters default to the values the analyses are usually
run with; every one can be changed by the caller.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import session
from tidewatch.functions import temporal
from tidewatch.functions import text as T
from tidewatch.operators import filters as FL
from tidewatch.operators import ranking as R
from tidewatch.operators import sketches as SK
from tidewatch.operators import tokens as TK
from tidewatch.plans import accounts, annotators, bursts, ingest, keywords, origins, phrases, sentiment, spellings, spread, topics, trends
from tidewatch.sinks import files
from tidewatch.sources import dumps, stop_words, tables, watch_terms

log = logging.getLogger(__name__)

DEFAULT_HASHTAG = "#Zelvora"
DEFAULT_GATE_HASHTAG = "#Asim"
DEFAULT_DUMPS = ("English/Twitter-Day1.json", "English/Twitter-Day2.json", "English/Twitter-Day3.json")


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.prepare_posts(tables.read_posts(spark, data_dir))


def stop_set(spark: SparkSession, data_dir: str, list_name: str = stop_words.DEFAULT_LIST) -> tuple[str, ...]:
    lines = tables.read_stop_lines(spark, data_dir)
    return stop_words.collect_stop_set(stop_words.stop_words_from_lines(lines, list_name))


# Sources and projections ------------------------------------------------------------


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dump row as stored, under the declared schema; logs the column count."""
    raw = tables.read_posts(spark, data_dir)
    dumps.column_count(raw)
    return raw


def scan_json_multi(spark: SparkSession, data_dir: str, names=DEFAULT_DUMPS) -> DataFrame:
    raw = dumps.select_dumps(tables.read_posts(spark, data_dir), names)
    return raw.select("tweet_id", "source_file", "created_at", "text", "place")


def scan_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.read_posts(spark, data_dir)
    return raw.select("tweet_id", "source_file", dumps.batch_of("source_file").alias("batch"))


def project_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.project_posts(tables.read_posts(spark, data_dir))


def project_country(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.read_posts(spark, data_dir)
    return raw.select("tweet_id", "source_file", F.col("place.country").alias("country"))


def load_stop_words(spark: SparkSession, data_dir: str, list_name: str = stop_words.DEFAULT_LIST) -> DataFrame:
    return stop_words.stop_words_from_lines(tables.read_stop_lines(spark, data_dir), list_name)


def parse_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select("tweet_id", "source_file", "created_at", "ts", "local_ts")


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select(
        "tweet_id", "source_file", "created_at", temporal.hour_of_day("local_ts").alias("hour")
    )


def minute_of_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select(
        "tweet_id", "source_file", "created_at", temporal.minute_of_hour("local_ts").alias("minute")
    )


def minute_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select(
        "tweet_id", "source_file", "created_at", temporal.minute_of_day("local_ts").alias("minute_of_day")
    )


def day_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select(
        "tweet_id", "source_file", "created_at", temporal.day_label("local_ts").alias("day_label")
    )


# Tokens -----------------------------------------------------------------------------


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.read_posts(spark, data_dir)
    return raw.select("tweet_id", "source_file", T.split_tokens("text").alias("tokens"))


def extract_words(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = stop_set(spark, data_dir)
    raw = tables.read_posts(spark, data_dir)
    return raw.select("tweet_id", "source_file", T.words("text", stop).alias("words"))


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = stop_set(spark, data_dir)
    raw = tables.read_posts(spark, data_dir)
    return raw.select("tweet_id", "source_file", T.hashtags("text", stop).alias("hashtags"))


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = stop_set(spark, data_dir)
    return TK.hashtag_rows(tables.read_posts(spark, data_dir), stop)


def _token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.token_rows(tables.read_posts(spark, data_dir))


def drop_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.drop_stop_words(_token_rows(spark, data_dir), stop_set(spark, data_dir))


def drop_noise_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.drop_noise_tokens(_token_rows(spark, data_dir), stop_set(spark, data_dir))


def drop_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.drop_links(_token_rows(spark, data_dir))


def filter_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.keep_hash_prefixed(_token_rows(spark, data_dir))


def filter_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.keep_mentions(_token_rows(spark, data_dir))


def filter_keyword(spark: SparkSession, data_dir: str, keyword: str = keywords.DEFAULT_KEYWORD) -> DataFrame:
    return keywords.filter_keyword(tables.read_posts(spark, data_dir), stop_set(spark, data_dir), keyword)


def filter_key_equals(spark: SparkSession, data_dir: str, value: str | None = DEFAULT_HASHTAG) -> DataFrame:
    occ = TK.hashtag_rows(tables.read_posts(spark, data_dir), stop_set(spark, data_dir))
    return FL.filter_key_equals(occ, "hashtag", value)


def filter_hour_range(spark: SparkSession, data_dir: str, lo: int = 22, hi: int = 23) -> DataFrame:
    rows = FL.filter_hour_range(_posts(spark, data_dir), lo, hi)
    return rows.select("tweet_id", "source_file", "created_at", "text")


def restrict_to_top_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    occ = TK.hashtag_rows(tables.read_posts(spark, data_dir), stop_set(spark, data_dir))
    return R.restrict_to_top_keys(occ, "hashtag", k)


# Counts and orderings ---------------------------------------------------------------


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.word_counts(tables.read_posts(spark, data_dir), stop_set(spark, data_dir))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.hashtag_counts(tables.read_posts(spark, data_dir), stop_set(spark, data_dir))


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.country_counts(tables.read_posts(spark, data_dir))


def hashtag_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.hashtag_day_counts(_posts(spark, data_dir), stop_set(spark, data_dir))


def hashtag_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.hashtag_hour_counts(_posts(spark, data_dir), stop_set(spark, data_dir))


def hourly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.hourly_histogram(_posts(spark, data_dir), stop_set(spark, data_dir))


def hashtag_timeline(spark: SparkSession, data_dir: str, hashtag: str = DEFAULT_HASHTAG) -> DataFrame:
    return trends.hashtag_timeline(_posts(spark, data_dir), stop_set(spark, data_dir), hashtag)


def first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.first_last_seen(_posts(spark, data_dir), stop_set(spark, data_dir))


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sort_by_count(country_counts(spark, data_dir), "country")


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.top_k(word_counts(spark, data_dir), "word", k)


def top_k_per_batch(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return trends.top_k_per_batch(_posts(spark, data_dir), stop_set(spark, data_dir), k)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sort_by_key(hashtag_counts(spark, data_dir), "hashtag")


# Whole analyses ---------------------------------------------------------------------


def top_words(spark: SparkSession, data_dir: str, hours: tuple[int, int] = (0, 23), k: int = 10) -> DataFrame:
    """The k most frequent non-noise tokens of posts in an hour range, in rank order."""
    return trends.top_words(_posts(spark, data_dir), stop_set(spark, data_dir), hours, k)


def top_event_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_event_span(_posts(spark, data_dir), stop_set(spark, data_dir))


def daily_hashtag_profiles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k hashtags of each batch with hourly histograms; writes one JSON report per batch.

    The profiles are materialised once under the job folder; the reports and
    the returned rows are both read from there.
    """
    out = session.job_dir(spark, "daily_hashtag_profiles", data_dir, k)
    profiles = trends.daily_hashtag_profiles(_posts(spark, data_dir), stop_set(spark, data_dir), k)
    profiles.write.mode("overwrite").parquet(f"{out}/profiles")
    stored = spark.read.parquet(f"{out}/profiles")
    files.write_histogram_reports(stored, f"{out}/reports")
    return stored


def keyword_by_country(spark: SparkSession, data_dir: str, keyword: str = keywords.DEFAULT_KEYWORD) -> DataFrame:
    """Keyword matches per country; writes 'country, count' lines in rank order."""
    raw = tables.read_posts(spark, data_dir)
    dumps.column_count(raw)
    out = session.job_dir(spark, "keyword_by_country", data_dir, keyword)
    counts = keywords.keyword_by_country(raw, stop_set(spark, data_dir), keyword)
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    stored = R.sort_by_count(spark.read.parquet(f"{out}/counts"), "country")
    files.write_count_lines(stored, "country", f"{out}/lines")
    return stored


def keyword_posts(spark: SparkSession, data_dir: str, keyword: str = keywords.DEFAULT_KEYWORD) -> DataFrame:
    """Texts of matching posts, once per matching word; written as JSON lines and read back."""
    out = session.job_dir(spark, "keyword_posts", data_dir, keyword)
    texts = keywords.keyword_posts(tables.read_posts(spark, data_dir), stop_set(spark, data_dir), keyword)
    return files.write_texts(texts, f"{out}/texts")


def keyword_cooccurrence(spark: SparkSession, data_dir: str, keyword: str = keywords.DEFAULT_KEYWORD) -> DataFrame:
    """Words of matching posts weighted by their matches; writes 'word, count' lines."""
    out = session.job_dir(spark, "keyword_cooccurrence", data_dir, keyword)
    counts = keywords.keyword_cooccurrence(tables.read_posts(spark, data_dir), stop_set(spark, data_dir), keyword)
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    stored = R.sort_by_count(spark.read.parquet(f"{out}/counts"), "word")
    files.write_count_lines(stored.withColumn("word", files.on_one_line("word")), "word", f"{out}/lines")
    return stored


def top_hashtags_in_hours(spark: SparkSession, data_dir: str, hours: tuple[int, int] = (0, 23), k: int = 10) -> DataFrame:
    return trends.top_hashtags_in_hours(_posts(spark, data_dir), stop_set(spark, data_dir), hours, k)


def top_event_span_in_hours(spark: SparkSession, data_dir: str, hours: tuple[int, int] = (8, 10)) -> DataFrame:
    return trends.top_event_span_in_hours(_posts(spark, data_dir), stop_set(spark, data_dir), hours)


def hashtag_span(spark: SparkSession, data_dir: str, hashtag: str = DEFAULT_HASHTAG) -> DataFrame:
    return trends.hashtag_span(_posts(spark, data_dir), stop_set(spark, data_dir), hashtag)


def top_words_if_hashtag(
    spark: SparkSession, data_dir: str, hashtag: str = DEFAULT_GATE_HASHTAG, k: int = 20, scope: str = "all"
) -> DataFrame:
    return trends.top_words_if_hashtag(tables.read_posts(spark, data_dir), stop_set(spark, data_dir), hashtag, k, scope)


def top_mentions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return trends.top_mentions(tables.read_posts(spark, data_dir), stop_set(spark, data_dir), k)


def hashtag_cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.hashtag_cooccurrence_pairs(tables.read_posts(spark, data_dir), stop_set(spark, data_dir))


def top_words_per_hour(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return trends.top_words_per_hour(_posts(spark, data_dir), stop_set(spark, data_dir), k)


def top_hashtags_per_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return trends.top_hashtags_per_country(_posts(spark, data_dir), stop_set(spark, data_dir), k)


def top_words_per_batch(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return trends.top_words_per_batch(_posts(spark, data_dir), stop_set(spark, data_dir), k)


def top_event_span_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_event_span_per_batch(_posts(spark, data_dir), stop_set(spark, data_dir))


def post_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.post_volume_by_hour(_posts(spark, data_dir))


def post_volume_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.post_volume_by_minute(_posts(spark, data_dir))


def hashtag_hour_anomalies(
    spark: SparkSession, data_dir: str, min_lift: float = 3.0, min_count: int = 5
) -> DataFrame:
    """Hours where a hashtag's share of posts is at least ``min_lift`` times its usual share that day."""
    return trends.hashtag_hour_anomalies(_posts(spark, data_dir), stop_set(spark, data_dir), min_lift, min_count)


def user_top_hashtags(
    spark: SparkSession, data_dir: str, k: int = 5, min_posts: int = accounts.DEFAULT_MIN_POSTS
) -> DataFrame:
    """The k hashtags each user with at least ``min_posts`` post rows uses most."""
    return accounts.user_top_hashtags(_posts(spark, data_dir), stop_set(spark, data_dir), k, min_posts)


def keyword_hourly_profile(spark: SparkSession, data_dir: str, keyword: str = keywords.DEFAULT_KEYWORD) -> DataFrame:
    return keywords.keyword_hourly_profile(_posts(spark, data_dir), stop_set(spark, data_dir), keyword)


def watch_terms_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword matches per country for every watched keyword."""
    watched = watch_terms.watch_keywords(tables.read_watch_terms(spark, data_dir))
    return keywords.watch_terms_by_country(tables.read_posts(spark, data_dir), stop_set(spark, data_dir), watched)


def watch_hashtag_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    tracked = watch_terms.watch_hashtags(tables.read_watch_terms(spark, data_dir))
    return trends.watch_hashtag_spans(_posts(spark, data_dir), stop_set(spark, data_dir), tracked)


def approx_distinct_hashtags_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    occ = TK.hashtag_rows(_posts(spark, data_dir).where(F.col("batch").isNotNull()), stop_set(spark, data_dir), keep=["batch"])
    return SK.approx_distinct_by(occ, ["batch"], "hashtag", name="distinct_hashtags")


def approx_top_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    occ = TK.hashtag_rows(tables.read_posts(spark, data_dir), stop_set(spark, data_dir), keep=())
    return SK.approx_top_items(occ, "hashtag", k)


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.classify_held_out(tables.read_posts(spark, data_dir), tables.read_tweet_labels(spark, data_dir))


def sentiment_by_hashtag(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k hashtags of each batch with the predicted sentiment mix of their occurrences.

    The classifier is trained on every post's current label, then scores the
    posts that carry hashtags.
    """
    raw = tables.read_posts(spark, data_dir)
    model = sentiment.train(sentiment.stored_labelled_texts(raw, tables.read_tweet_labels(spark, data_dir)))
    return sentiment.sentiment_by_hashtag(dumps.prepare_posts(raw), stop_set(spark, data_dir), model, k)


def keyword_sentiment_by_hour(spark: SparkSession, data_dir: str, keyword: str = keywords.DEFAULT_KEYWORD) -> DataFrame:
    """The predicted sentiment of the posts that match a keyword, for each local hour; logs the held-out accuracy."""
    raw = tables.read_posts(spark, data_dir)
    labelled = sentiment.stored_labelled_texts(raw, tables.read_tweet_labels(spark, data_dir))
    held_out = sentiment.held_out(F.col("tweet_id"))
    model = sentiment.train(labelled.where(~held_out))
    log.info("held-out accuracy %s", sentiment.accuracy(sentiment.predict(model, labelled.where(held_out))).first().accuracy)
    return sentiment.keyword_sentiment_by_hour(dumps.prepare_posts(raw), stop_set(spark, data_dir), model, keyword)


def hashtag_first_movers(spark: SparkSession, data_dir: str, k: int = 10, accounts: int = 10) -> DataFrame:
    """The accounts that used each batch's top hashtags first."""
    return origins.hashtag_first_movers(_posts(spark, data_dir), stop_set(spark, data_dir), k, accounts)


def hashtag_reshare_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each hashtag spread through reshares."""
    retweets = tables.read_tweet_links(spark, data_dir, "retweet")
    return spread.hashtag_reshare_spread(tables.read_posts(spark, data_dir), retweets, stop_set(spark, data_dir))


def discussion_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts that set off discussions, with how many replies and accounts each drew."""
    return spread.discussion_threads(_posts(spark, data_dir), tables.read_tweet_links(spark, data_dir, "reply"))


def influential_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All accounts with their influence, in which a reshare by an influential account counts for more."""
    return spread.influential_accounts(tables.read_posts(spark, data_dir), tables.read_tweet_links(spark, data_dir, "retweet"))


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each hashtag was used far more than usual, and how strongly."""
    return bursts.hashtag_bursts(_posts(spark, data_dir), stop_set(spark, data_dir))


def annotator_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each annotator takes one sentiment for another; writes every labelled post's probabilities."""
    rates, posts = annotators.annotator_reliability(tables.read_tweet_labels(spark, data_dir))
    posts.write.mode("overwrite").parquet(f"{session.job_dir(spark, 'annotator_reliability', data_dir)}/posts")
    return rates


def trending_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of two or three words that occur together more often than chance allows."""
    return phrases.trending_phrases(tables.read_posts(spark, data_dir), stop_set(spark, data_dir))


def hashtag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag with the spelling that stands for it."""
    return spellings.hashtag_spellings(hashtag_counts(spark, data_dir))


def hashtag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags sorted into topics by which are used together."""
    return topics.hashtag_topics(hashtag_cooccurrence_pairs(spark, data_dir), hashtag_counts(spark, data_dir))


def hashtag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sets of three or more hashtags that posts use together again and again."""
    return topics.hashtag_sets(extract_hashtags(spark, data_dir))


def located_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with their own country or the one their author usually posts from."""
    return accounts.located_posts(_posts(spark, data_dir))


def rising_words(
    spark: SparkSession, data_dir: str, before=DEFAULT_DUMPS[:2], after=DEFAULT_DUMPS[2:], lists=("english", "twitter_extra"), k: int = 10
) -> DataFrame:
    """The words that gained most from one set of dumps to another, without the stop words of all ``lists``.

    With dump files for input, ``before`` and ``after`` are their paths, and only those files are read.
    """
    stop = {word for name in lists for word in stop_set(spark, data_dir, name)}
    if isinstance(data_dir, tables.Inputs) and data_dir.dumps:
        return origins.rising_words(dumps.read_dumps(spark, before), dumps.read_dumps(spark, after), stop, k)
    posts = tables.read_posts(spark, data_dir)
    return origins.rising_words(dumps.select_dumps(posts, before), dumps.select_dumps(posts, after), stop, k)


# Sinks and loading ------------------------------------------------------------------


def write_counts(spark: SparkSession, data_dir: str, keyword: str = keywords.DEFAULT_KEYWORD) -> DataFrame:
    out = session.job_dir(spark, "write_counts", data_dir, keyword)
    counts = keywords.keyword_by_country(tables.read_posts(spark, data_dir), stop_set(spark, data_dir), keyword)
    return files.write_count_lines(counts, "country", f"{out}/lines")


def write_histogram_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    out = session.job_dir(spark, "write_histogram_report", data_dir, k)
    profiles = trends.daily_hashtag_profiles(_posts(spark, data_dir), stop_set(spark, data_dir), k)
    return files.write_histogram_reports(profiles, f"{out}/reports")


def write_texts(spark: SparkSession, data_dir: str, keyword: str = keywords.DEFAULT_KEYWORD) -> DataFrame:
    out = session.job_dir(spark, "write_texts", data_dir, keyword)
    texts = keywords.keyword_posts(tables.read_posts(spark, data_dir), stop_set(spark, data_dir), keyword)
    return files.write_texts(texts, f"{out}/texts")


def ingest_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    out = session.job_dir(spark, "ingest_dumps", data_dir)
    raw = tables.read_posts(spark, data_dir)
    return ingest.ingest_dumps(raw, f"{out}/posts", f"{out}/quarantine")
