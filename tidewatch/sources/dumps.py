"""Reading daily dumps of posts.

A dump is one JSON-lines file per collection day, kept in one folder per
language (``English/Twitter-Day1.json``, ``French/Twitter-Day1.json``).  The
posts table holds the same rows flattened, with the dump each row came from
in ``source_file``.  Both forms are read under a declared schema.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import temporal
from tidewatch.sources.schemas import POST_SCHEMA, RAW_POST_SCHEMA

log = logging.getLogger(__name__)

# File name of a daily dump; the captured number is the collection day.
_DUMP_NAME = r"(?:^|/)Twitter-Day(\d+)\.json$"


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_dumps(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read JSON-lines dumps of post objects into the posts-table shape.

    ``source_file`` is the dump's folder and file name, taken from the file
    each row was read from.  Every line becomes one row: repeats are kept.
    """
    raw = spark.read.schema(RAW_POST_SCHEMA).option("mode", "PERMISSIVE").json(_paths(paths))
    file_path = F.col("_metadata.file_path")
    return raw.select(
        F.col("id").alias("tweet_id"),
        "created_at",
        "text",
        "lang",
        F.col("user.id").alias("user_id"),
        F.col("user.screen_name").alias("user_screen_name"),
        "place",
        "geo",
        "coordinates",
        F.regexp_extract(file_path, r"([^/]+/[^/]+)$", 1).alias("source_file"),
    )


def read_posts_table(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read a Parquet posts table under the declared posts schema."""
    return spark.read.schema(POST_SCHEMA).parquet(*_paths(path))


def column_count(df: DataFrame) -> int:
    """Number of top-level columns, reported by the jobs that scan dumps."""
    n = len(df.columns)
    log.info("posts scanned with %d top-level columns", n)
    return n


def select_dumps(posts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows of the named dumps only, duplicates kept.

    On a posts table this is a filter on ``source_file`` that Parquet can
    push down; with dump files, pass the paths to :func:`read_dumps` instead.
    """
    return posts.where(F.col("source_file").isin(list(names)))


def batch_of(source_file: Column | str) -> Column:
    """'Day' plus the day number of a dump named 'Twitter-DayN.json', in any folder; else null."""
    source_file = F.col(source_file) if isinstance(source_file, str) else source_file
    day = F.regexp_extract(source_file, _DUMP_NAME, 1)
    return F.when(day != F.lit(""), F.concat(F.lit("Day"), day))


def with_batch(posts: DataFrame, source_file: str = "source_file") -> DataFrame:
    return posts.withColumn("batch", batch_of(source_file))


def prepare_posts(raw: DataFrame) -> DataFrame:
    """Add the derived columns every analysis uses to raw post rows.

    Adds ``ts`` and ``local_ts`` (parsed from ``created_at``), ``country``
    (``place.country``) and ``batch`` (from ``source_file``); all other
    columns pass through.  The parse is split over two projections so the
    regular expression runs once per row.
    """
    written = raw.withColumn("_written_at", temporal.normalized_created_at("created_at"))
    parsed = written.withColumn("ts", temporal.instant_from_normalized("_written_at"))
    return parsed.select(
        *[c for c in raw.columns],
        "ts",
        temporal.wall_clock_from_normalized("_written_at", "ts").alias("local_ts"),
        F.col("place.country").alias("country"),
        batch_of("source_file").alias("batch"),
    )


POSTS_COLUMNS = ["tweet_id", "text", "ts", "local_ts", "country", "batch", "source_file"]


def project_posts(raw: DataFrame) -> DataFrame:
    """The normalised posts frame: tweet_id, text, ts, local_ts, country, batch, source_file."""
    return prepare_posts(raw).select(*POSTS_COLUMNS)
