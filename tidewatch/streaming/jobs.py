"""Streaming jobs over the live message stream of a table folder.

Each job reads ``stream_messages`` as a file stream, runs until everything
available is processed (``availableNow``), and returns its result table.
State and change logs live under the job's folder in ``spark.checkpoint.dir``,
so running a job again resumes from its checkpoint: messages already applied
are not applied again, and new files in the stream folder are picked up.
The same transformations run continuously when started with a processing-time
trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import session
from tidewatch.operators import ranking as R
from tidewatch.plans.keywords import DEFAULT_KEYWORD
from tidewatch.sources.schemas import STREAM_MESSAGE_SCHEMA
from tidewatch.sources.tables import read_stop_lines
from tidewatch.sources import stop_words
from tidewatch.streaming import aggregates as SA
from tidewatch.streaming import changelog
from tidewatch.streaming import lifetimes
from tidewatch.streaming import messages as M
from tidewatch.streaming import surges
from tidewatch.streaming.hours import run_by_hour

# Part of every state folder name: bump it when a stateful plan changes shape,
# so a new plan never resumes from an incompatible checkpoint.
STATE_VERSION = "v2"


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of messages under the declared schema.

    ``path`` may be a folder that receives new Parquet files, or a glob.
    """
    reader = spark.readStream.schema(STREAM_MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _table_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    # The file source takes a table stored as one file only by a glob; this one matches that name alone.
    return message_stream(spark, f"{data_dir.rstrip('/')}/stream_messages.parque[t]", files_per_batch)


def _stop(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    return stop_words.collect_stop_set(stop_words.stop_words_from_lines(read_stop_lines(spark, data_dir)))


def _folder(spark: SparkSession, job: str, data_dir: str, *parameters: object) -> str:
    """The job's folder; all that shapes its state takes part in the name."""
    return f"{session.job_dir(spark, job, data_dir, *parameters)}-{STATE_VERSION}"


def stream_ingest_posts(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Current posts: earliest arrival kept, deletions applied in either order."""
    folder = _folder(spark, "stream_ingest_posts", data_dir)
    events = SA.post_events(M.classify_messages(_table_stream(spark, data_dir, files_per_batch)))
    changelog.run_to_changelog(events, f"{folder}/changes", f"{folder}/checkpoint")
    return SA.current_posts(spark.read.schema(events.schema).parquet(f"{folder}/changes"))


def stream_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank and invalid messages, appended exactly once to a Parquet quarantine."""
    folder = _folder(spark, "stream_bad_messages", data_dir)
    bad = M.bad_messages(M.classify_messages(_table_stream(spark, data_dir)))
    query = (
        bad.writeStream.format("parquet")
        .option("path", f"{folder}/quarantine")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(bad.schema).parquet(f"{folder}/quarantine")


def _hashtag_hours(spark: SparkSession, job: str, data_dir: str, files_per_batch: int | None) -> DataFrame:
    stop = _stop(spark, data_dir)
    return run_by_hour(
        _table_stream(spark, data_dir, files_per_batch),
        _folder(spark, job, data_dir, stop),
        lambda posts: SA.hashtag_hours(posts, stop),
        "hashtag string, count bigint, first_seen timestamp, last_seen timestamp",
    )


def stream_hashtag_hour_counts(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Hashtag occurrences per UTC hour of posting, late posts included."""
    counts = _hashtag_hours(spark, "stream_hashtag_hour_counts", data_dir, files_per_batch)
    return counts.select(SA.hour_start("first_seen").alias("window_start"), "hashtag", "count")


def stream_top_hashtags_by_hour(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most used hashtags of each UTC hour, ranked over the current hour counts."""
    counts = stream_hashtag_hour_counts(spark, data_dir)
    return R.top_k_per_group(counts, ["window_start"], "hashtag", k).select(
        "window_start", "rank", "hashtag", "count"
    )


def stream_trending_spans(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per hashtag: occurrences and first and last posting instants."""
    hours = _hashtag_hours(spark, "stream_trending_spans", data_dir, files_per_batch)
    return hours.groupBy("hashtag").agg(
        F.sum("count").alias("count"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def stream_keyword_by_country(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD, files_per_batch: int | None = None
) -> DataFrame:
    stop = _stop(spark, data_dir)
    hours = run_by_hour(
        _table_stream(spark, data_dir, files_per_batch),
        _folder(spark, "stream_keyword_by_country", data_dir, keyword, stop),
        lambda posts: SA.keyword_hours(posts, stop, keyword),
        "country string, count bigint",
    )
    return hours.groupBy("country").agg(F.sum("count").alias("count"))


def stream_post_volume_by_hour(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Distinct posts per UTC hour of posting."""
    folder = _folder(spark, "stream_post_volume_by_hour", data_dir)
    stream = _table_stream(spark, data_dir, files_per_batch)
    return run_by_hour(stream, folder, SA.volume_hours, "window_start timestamp, posts bigint").select("window_start", "posts")


def stream_deletion_delays(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """How long posts stood before they were deleted, whichever of post and notice arrived first."""
    folder = _folder(spark, "stream_deletion_delays", data_dir)
    events = lifetimes.life_events(M.classify_messages(_table_stream(spark, data_dir, files_per_batch)))
    changelog.run_to_changelog(events, f"{folder}/changes", f"{folder}/checkpoint")
    return lifetimes.deletion_delays(spark.read.schema(events.schema).parquet(f"{folder}/changes"))


def stream_posting_sessions(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The spells in which each account posts without a break of more than 30 minutes, late posts included."""
    folder = _folder(spark, "stream_posting_sessions", data_dir)
    posts = M.post_messages(M.classify_messages(_table_stream(spark, data_dir, files_per_batch))).select("tweet_id", "user_id", "ts")
    changelog.run_to_changelog(posts, f"{folder}/changes", f"{folder}/checkpoint")
    return lifetimes.posting_sessions(spark.read.schema(posts.schema).parquet(f"{folder}/changes"))


def stream_hashtag_surges(
    spark: SparkSession,
    data_dir: str,
    lateness: str = "6 hours",
    trailing_hours: int = 6,
    factor: float = 3.0,
    min_count: int = 10,
) -> DataFrame:
    """Hashtags whose count in a final hour exceeds ``factor`` times their trailing mean.

    Hours become final when the watermark on posting time passes their end;
    each is appended once to a Parquet table (the file sink's log keeps the
    appends exactly once across restarts), and the surges are assessed over
    that table, so an alert, once raised, is never revised.
    """
    stop = _stop(spark, data_dir)
    folder = _folder(spark, "stream_hashtag_surges", data_dir, lateness, stop)
    posts = M.post_messages(M.classify_messages(_table_stream(spark, data_dir)))
    final = SA.final_hashtag_hour_counts(posts, stop, lateness)
    query = (
        final.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{folder}/hours")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    hours = spark.read.schema(final.schema).parquet(f"{folder}/hours")
    return surges.hashtag_surges(hours, trailing_hours, factor, min_count)
