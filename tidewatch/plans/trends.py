"""Trend analyses over the posts frame.

Each function takes a posts frame (see :func:`tidewatch.sources.dumps.prepare_posts`)
and the stop set, and returns a DataFrame.  Each reads its input once.  All
are lazy except :func:`top_words_if_hashtag`, which materialises its word
counts before returning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch import session
from tidewatch.functions import temporal
from tidewatch.functions import text as T
from tidewatch.operators import aggregates as A
from tidewatch.operators import ranking as R
from tidewatch.operators import tokens as TK
from tidewatch.operators.filters import filter_hour_range, with_parsed_time

ALL_HOURS = (0, 23)


def top_words(posts: DataFrame, stop: Iterable[str], hours: tuple[int, int] = ALL_HOURS, k: int = 10) -> DataFrame:
    """The k most frequent non-noise tokens of posts whose local hour lies in ``hours``.

    Tokens are counted exactly as written: case, punctuation, links, hashtags
    and mentions included.  Columns: word, count.
    """
    rows = filter_hour_range(posts, *hours)
    return R.top_k(TK.noise_free_counts(TK.token_occurrences(rows), stop), "word", k)


def word_counts(posts: DataFrame, stop: Iterable[str]) -> DataFrame:
    """Occurrences of each non-noise token over all posts, with no time requirement."""
    return TK.noise_free_counts(TK.token_occurrences(posts), stop)


def top_hashtags_in_hours(
    posts: DataFrame, stop: Iterable[str], hours: tuple[int, int] = ALL_HOURS, k: int = 10
) -> DataFrame:
    """The k most frequent '#'-prefixed tokens under the word-count noise rules (so '#ab' counts)."""
    rows = filter_hour_range(posts, *hours)
    tags = TK.token_occurrences(rows.where(F.col("text").contains("#"))).where(F.col("word").startswith("#"))
    counts = TK.noise_free_counts(tags, stop).withColumnRenamed("word", "hashtag")
    return R.top_k(counts, "hashtag", k)


def top_mentions(posts: DataFrame, stop: Iterable[str], k: int = 10) -> DataFrame:
    """The k most mentioned handles, as written (glued punctuation kept)."""
    mentions = TK.token_occurrences(posts.where(F.col("text").contains("@"))).where(T.is_mention(F.col("word")))
    counts = TK.noise_free_counts(mentions, stop).withColumnRenamed("word", "mention")
    return R.top_k(counts, "mention", k)


def hashtag_counts(posts: DataFrame, stop: Iterable[str]) -> DataFrame:
    return A.count_by(TK.hashtag_rows(posts, stop, keep=()), ["hashtag"])


def country_counts(posts: DataFrame) -> DataFrame:
    """Post rows per country; a null place or country is one null group."""
    return A.count_by(posts.select(F.col("place.country").alias("country")), ["country"])


def _dated_hashtags(posts: DataFrame, stop: Iterable[str], keep: list) -> DataFrame:
    return TK.hashtag_rows(with_parsed_time(posts), stop, keep=keep)


def hashtag_day_counts(posts: DataFrame, stop: Iterable[str]) -> DataFrame:
    occ = _dated_hashtags(posts, stop, [temporal.day_label("local_ts").alias("day_label")])
    counts = A.count_by(occ, ["hashtag", "day_label"])
    return counts.orderBy(F.col("count").desc(), "hashtag", "day_label")


def hashtag_hour_counts(posts: DataFrame, stop: Iterable[str]) -> DataFrame:
    occ = _dated_hashtags(
        posts,
        stop,
        [temporal.day_label("local_ts").alias("day_label"), temporal.hour_of_day("local_ts").alias("hour")],
    )
    return A.count_by(occ, ["hashtag", "day_label", "hour"])


def hourly_histogram(posts: DataFrame, stop: Iterable[str]) -> DataFrame:
    occ = _dated_hashtags(
        posts,
        stop,
        [temporal.day_label("local_ts").alias("day_label"), temporal.hour_of_day("local_ts").alias("hour")],
    )
    return A.hourly_histogram(occ, ["hashtag", "day_label"])


def hashtag_timeline(posts: DataFrame, stop: Iterable[str], hashtag: str) -> DataFrame:
    """Occurrences of one hashtag per posting second, latest first."""
    candidates = with_parsed_time(posts).where(F.col("text").contains(hashtag))
    occ = TK.hashtag_rows(candidates, stop, keep=["ts"]).where(F.col("hashtag") == F.lit(hashtag))
    return R.sort_by_key(A.timeline(occ), "ts", descending=True)


def first_last_seen(posts: DataFrame, stop: Iterable[str]) -> DataFrame:
    return A.first_last_seen(_dated_hashtags(posts, stop, ["ts"]))


def top_event_span(posts: DataFrame, stop: Iterable[str], k: int = 1) -> DataFrame:
    """The most frequent hashtag, its count and first and last instants; no hashtag, no row."""
    spans = A.span_with_count(_dated_hashtags(posts, stop, ["ts"]), ["hashtag"])
    return R.top_k(spans, "hashtag", k).select("hashtag", "count", "first_seen", "last_seen")


def top_event_span_in_hours(
    posts: DataFrame, stop: Iterable[str], hours: tuple[int, int] = (8, 10), k: int = 1
) -> DataFrame:
    """The hashtag with most occurrences in ``hours``, with its span over all hours."""
    occ = _dated_hashtags(posts, stop, ["ts", temporal.hour_of_day("local_ts").alias("hour")])
    lo, hi = hours
    spans = (
        occ.groupBy("hashtag")
        .agg(
            F.count_if(F.col("hour").between(lo, hi)).alias("count"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
        .where(F.col("count") > 0)
    )
    return R.top_k(spans, "hashtag", k)


def hashtag_span(posts: DataFrame, stop: Iterable[str], hashtag: str) -> DataFrame:
    """When a named hashtag was first and last seen; no occurrence, no row."""
    candidates = with_parsed_time(posts).where(F.col("text").contains(hashtag))
    occ = TK.hashtag_rows(candidates, stop, keep=["ts"]).where(F.col("hashtag") == F.lit(hashtag))
    return A.first_last_seen(occ)


def top_words_if_hashtag(
    posts: DataFrame, stop: Iterable[str], hashtag: str, k: int = 20, scope: str = "all"
) -> DataFrame:
    """Top k words if ``hashtag`` occurs anywhere, otherwise no rows.

    With ``scope='all'`` the words of the whole input are counted; with
    ``scope='tagged'`` only the words of posts that carry the hashtag.

    For ``scope='all'`` the posts are read once: a post that holds the hashtag
    adds one null word, which opens the gate and is not ranked.  The counts (one row per distinct
    word, far fewer than the posts) are checkpointed under
    ``spark.checkpoint.dir`` so the gate and the ranking both read them.
    """
    stop = list(stop)
    tagged = F.col("text").contains(hashtag) & F.array_contains(T.hashtags("text", stop), hashtag)
    if scope == "tagged":
        # No tagged post, no words: the gate holds by construction.
        return R.top_k(A.count_by(TK.word_rows(posts.where(tagged), stop), ["word"]), "word", k)
    if scope != "all":
        raise ValueError(f"unknown scope {scope!r}")
    gate = F.when(tagged, F.array(F.lit(None).cast("string"))).otherwise(F.array().cast("array<string>"))
    rows = posts.where(F.col("text").isNotNull()).select(F.explode(F.concat(T.words("text", stop), gate)).alias("word"))
    counts = rows.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    session.ensure_checkpoint_dir(posts.sparkSession)
    counts = counts.checkpoint(eager=True)
    # A global aggregate: exactly one row, so broadcasting it is safe.
    present = counts.agg(F.max(F.col("word").isNull()).alias("_present")).where(F.col("_present"))
    gated = counts.where(F.col("word").isNotNull()).join(F.broadcast(present), how="left_semi")
    return R.top_k(gated, "word", k).select("word", "count")


def watch_hashtag_spans(posts: DataFrame, stop: Iterable[str], tracked: DataFrame) -> DataFrame:
    """Count, first and last instant of every tracked hashtag; never-seen ones get 0 and nulls.

    ``tracked`` has one column ``hashtag``.  Watch lists are small, so Spark
    broadcasts them to the semi join by its own size estimate.
    """
    occ = _dated_hashtags(posts, stop, ["ts"])
    seen = A.span_with_count(occ.join(tracked, "hashtag", "left_semi"), ["hashtag"])
    return tracked.join(seen, "hashtag", "left").select(
        "hashtag",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "first_seen",
        "last_seen",
    )


def top_k_per_batch(posts: DataFrame, stop: Iterable[str], k: int = 10) -> DataFrame:
    """Per daily batch, hashtags numbered by count; ranks 1..k."""
    occ = TK.hashtag_rows(posts.where(F.col("batch").isNotNull()), stop, keep=["batch"])
    counts = A.count_by(occ, ["batch", "hashtag"])
    return R.top_k_per_group(counts, ["batch"], "hashtag", k).select("batch", "rank", "hashtag", "count")


def daily_hashtag_profiles(posts: DataFrame, stop: Iterable[str], k: int = 10) -> DataFrame:
    """For each batch, its top k hashtags with a 24-hour histogram per day label.

    Occurrences are counted by hour; a window sums a hashtag's hours into its
    batch total; a second window ranks hashtags within the batch.  The rank
    filter lets Spark cut each batch to its top rows in every task before the
    shuffle by batch, and only those rows are laid out as histograms.
    """
    occ = TK.hashtag_rows(
        with_parsed_time(posts).where(F.col("batch").isNotNull()),
        stop,
        keep=[
            "batch",
            temporal.day_label("local_ts").alias("day_label"),
            temporal.hour_of_day("local_ts").alias("hour"),
        ],
    )
    cells = A.count_by(occ, ["batch", "hashtag", "day_label", "hour"], "_n")
    totals = cells.withColumn("_total", F.sum("_n").over(Window.partitionBy("batch", "hashtag")))
    by_total = Window.partitionBy("batch").orderBy(F.col("_total").desc(), F.col("hashtag").asc())
    ranked = totals.withColumn("rank", F.dense_rank().over(by_total)).where(F.col("rank") <= k)
    return A.hourly_histogram(ranked, ["batch", "rank", "hashtag", "day_label"], weight="_n")


def top_words_per_hour(posts: DataFrame, stop: Iterable[str], k: int = 10) -> DataFrame:
    rows = with_parsed_time(posts)
    words = TK.token_occurrences(rows, keep=[temporal.hour_of_day("local_ts").alias("hour")])
    counts = TK.noise_free_counts(words, stop, ["hour"])
    return R.top_k_per_group(counts, ["hour"], "word", k).select("hour", "rank", "word", "count")


def top_words_per_batch(posts: DataFrame, stop: Iterable[str], k: int = 10) -> DataFrame:
    rows = with_parsed_time(posts).where(F.col("batch").isNotNull())
    words = TK.token_occurrences(rows, keep=["batch"])
    counts = TK.noise_free_counts(words, stop, ["batch"])
    return R.top_k_per_group(counts, ["batch"], "word", k).select("batch", "rank", "word", "count")


def top_event_span_per_batch(posts: DataFrame, stop: Iterable[str]) -> DataFrame:
    occ = _dated_hashtags(posts.where(F.col("batch").isNotNull()), stop, ["batch", "ts"])
    spans = A.span_with_count(occ, ["batch", "hashtag"])
    return R.top_k_per_group(spans, ["batch"], "hashtag", 1).select(
        "batch", "hashtag", "count", "first_seen", "last_seen"
    )


def top_hashtags_per_country(posts: DataFrame, stop: Iterable[str], k: int = 10) -> DataFrame:
    occ = TK.hashtag_rows(posts.where(F.col("country").isNotNull()), stop, keep=["country"])
    counts = A.count_by(occ, ["country", "hashtag"])
    return R.top_k_per_group(counts, ["country"], "hashtag", k).select("country", "rank", "hashtag", "count")


def hashtag_pairs(tags):
    """Every unordered pair (a, b), a < b, of a sorted array of distinct hashtags."""
    return F.flatten(
        F.transform(
            tags,
            lambda x, i: F.transform(
                F.slice(tags, i + 2, F.size(tags)), lambda y: F.struct(x.alias("a"), y.alias("b"))
            ),
        )
    )


def hashtag_cooccurrence_pairs(posts: DataFrame, stop: Iterable[str]) -> DataFrame:
    """Post rows carrying each pair of different hashtags.

    Pairs are formed inside one post, from its distinct hashtags, so the work
    per row is bounded by that post's own text; partial aggregation merges a
    pair repeated across many posts before the shuffle.
    """
    tags = posts.where(F.col("text").contains("#")).select(
        F.array_sort(F.array_distinct(T.hashtags("text", stop))).alias("tags")
    )
    pairs = tags.where(F.size("tags") >= 2).select(F.explode(hashtag_pairs(F.col("tags"))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("hashtag_a"), F.col("p.b").alias("hashtag_b")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def post_volume_by_hour(posts: DataFrame) -> DataFrame:
    rows = with_parsed_time(posts).where(F.col("batch").isNotNull()).select(
        "batch",
        temporal.day_label("local_ts").alias("day_label"),
        temporal.hour_of_day("local_ts").alias("hour"),
    )
    return rows.groupBy("batch", "day_label").agg(
        A.hour_slots(F.col("hour")).alias("hours"), F.count(F.lit(1)).alias("posts")
    )


def post_volume_by_minute(posts: DataFrame) -> DataFrame:
    rows = with_parsed_time(posts).where(F.col("batch").isNotNull()).select(
        "batch", temporal.minute_of_day("local_ts").alias("minute_of_day")
    )
    return A.count_by(rows, ["batch", "minute_of_day"], name="posts")


def hashtag_hour_anomalies(
    posts: DataFrame, stop: Iterable[str], min_lift: float = 3.0, min_count: int = 5
) -> DataFrame:
    """Hours in which a hashtag's share of posts rises far above its usual share that day.

    For each batch, day label and local hour, ``count`` post rows carry the
    hashtag among the hour's ``posts`` post rows, so its share of the hour is
    count / posts.  Its usual share is the same ratio over the whole day label
    of that batch (all hours, including those without the hashtag).  Rows with
    ``lift`` = share / usual_share of at least ``min_lift`` and a count of at
    least ``min_count`` are kept.  Columns: batch, day_label, hour, hashtag,
    count, posts, share, usual_share, lift.

    One aggregation over the posts gives, per (batch, day label, hour,
    hashtag), the posts carrying the hashtag, and marks each post once (under
    its first hashtag, or under a null hashtag when it has none) so the same
    cells also sum to the hour's post volume.  The cells, far fewer than the
    posts, are checkpointed under ``spark.checkpoint.dir`` so the volume and
    the hashtag rows both read them.  The volumes hold one row per batch, day
    label and hour; Spark joins them with the join it picks from their
    measured size.
    """
    tags = F.when(F.col("text").contains("#"), F.array_distinct(T.hashtags("text", stop)))
    rows = with_parsed_time(posts).where(F.col("batch").isNotNull()).select(
        "batch",
        temporal.day_label("local_ts").alias("day_label"),
        temporal.hour_of_day("local_ts").alias("hour"),
        F.posexplode_outer(tags).alias("_pos", "hashtag"),
    )
    cells = rows.groupBy("batch", "day_label", "hour", "hashtag").agg(
        F.count("hashtag").alias("count"),
        F.count_if(F.col("_pos").isNull() | (F.col("_pos") == F.lit(0))).alias("_posts"),
    )
    session.ensure_checkpoint_dir(posts.sparkSession)
    cells = cells.checkpoint(eager=True)

    hour_volume = cells.groupBy("batch", "day_label", "hour").agg(F.sum("_posts").alias("posts"))
    day_volume = hour_volume.groupBy("batch", "day_label").agg(F.sum("posts").alias("_day_posts"))
    per_day = Window.partitionBy("batch", "day_label", "hashtag")
    tagged = cells.where(F.col("hashtag").isNotNull()).select(
        "batch", "day_label", "hour", "hashtag", "count", F.sum("count").over(per_day).alias("_day_count")
    )
    joined = tagged.join(hour_volume, ["batch", "day_label", "hour"]).join(day_volume, ["batch", "day_label"])
    share = F.col("count") / F.col("posts")
    usual = F.col("_day_count") / F.col("_day_posts")
    scored = joined.select(
        "batch", "day_label", "hour", "hashtag", "count", "posts", share.alias("share"), usual.alias("usual_share")
    ).withColumn("lift", F.col("share") / F.col("usual_share"))
    return scored.where((F.col("count") >= F.lit(min_count)) & (F.col("lift") >= F.lit(min_lift)))
