"""Loading daily dumps into the posts table.

The posts table is partitioned by batch (the collection day of the dump), so
reloading one day's dumps replaces only that day's partition.  Rows whose
written time does not parse stay in the table with null times and are also
listed in a quarantine, with their raw value, for someone to look at.
Nothing is de-duplicated: a post captured in two dumps stays twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.sinks.files import write_partitioned_table
from tidewatch.sources.dumps import POSTS_COLUMNS, batch_of, prepare_posts

POSTS_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("local_ts", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]
)


def ingest_dumps(raw: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the posts table and its quarantine; returns the posts table as written.

    Only the days in ``raw`` are read and replaced, in the table and in the
    quarantine; read the latter with :func:`read_quarantine`.
    """
    posts = prepare_posts(raw).select(
        "tweet_id", "text", "ts", "local_ts", "country", "source_file", "created_at", "batch"
    )
    write_partitioned_table(posts, table_path, "batch")
    spark = raw.sparkSession
    table = spark.read.schema(POSTS_TABLE_SCHEMA).parquet(table_path)
    loaded = raw.select(batch_of("source_file").alias("batch")).distinct()
    days = [row.batch for row in loaded.collect()]  # one for each day loaded
    in_days = F.col("batch").isin([d for d in days if d is not None]) | (F.col("batch").isNull() & F.lit(None in days))
    bad = table.where(in_days & F.col("ts").isNull()).select(
        "tweet_id",
        "source_file",
        "created_at",
        F.when(F.col("created_at").isNull(), F.lit("missing")).otherwise(F.lit("unparsed")).alias("reason"),
        "batch",
    )
    # A row without a reason stands for each day, so that a day that has no bad rows any more is replaced too.
    write_partitioned_table(bad.unionByName(loaded, allowMissingColumns=True), quarantine_path, "batch")
    return table.select(*POSTS_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Posts whose written time is missing or doesn't parse."""
    return spark.read.parquet(quarantine_path).where(F.col("reason").isNotNull())
