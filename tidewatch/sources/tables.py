"""A folder of Parquet tables, one ``<name>.parquet`` per table.

The jobs in :mod:`tidewatch.plans.jobs` read their inputs from such a folder:
``tweets`` (the posts table), ``stop_lines``, ``watch_terms``,
``stream_messages``, ``tweet_labels`` and ``tweet_links``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.partitioning import spread_input
from tidewatch.sources import schemas
from tidewatch.sources.dumps import read_dumps, read_posts_table
from tidewatch.sources.stop_words import stop_lines_from_text


@dataclass(frozen=True)
class Inputs:
    """What a job reads, where that isn't a folder of tables alone; jobs take it in the folder's place.

    ``dumps`` are JSON-lines files of the days to analyse, read instead of the
    posts table.  ``stop_file`` is a text file with one stop word on each line.
    """

    data_dir: str = ""
    dumps: tuple[str, ...] = ()
    stop_file: str | None = None


def table_path(data_dir: str | Inputs, name: str) -> str:
    folder = data_dir.data_dir if isinstance(data_dir, Inputs) else data_dir
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_posts(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """The posts of the chosen dumps, or else the posts table."""
    if isinstance(data_dir, Inputs) and data_dir.dumps:
        return spread_input(read_dumps(spark, data_dir.dumps))
    return spread_input(read_posts_table(spark, table_path(data_dir, "tweets")))


def read_stop_lines(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    if isinstance(data_dir, Inputs) and data_dir.stop_file:
        return stop_lines_from_text(spark, data_dir.stop_file)
    return spark.read.schema(schemas.STOP_LINES_SCHEMA).parquet(table_path(data_dir, "stop_lines"))


def read_watch_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.WATCH_TERMS_SCHEMA).parquet(table_path(data_dir, "watch_terms"))


def read_stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.STREAM_MESSAGE_SCHEMA).parquet(
        table_path(data_dir, "stream_messages")
    )


def read_tweet_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.TWEET_LABELS_SCHEMA).parquet(table_path(data_dir, "tweet_labels"))


def read_tweet_links(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """The links of one kind, ``retweet`` or ``reply``: tweet_id, source_id, source_user_id."""
    links = spark.read.schema(schemas.TWEET_LINKS_SCHEMA).parquet(table_path(data_dir, "tweet_links"))
    return links.where(F.col("kind") == kind).drop("kind")
