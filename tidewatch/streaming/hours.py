"""Streaming totals by hour of posting, exact for late posts, without streaming state.

Each micro-batch adds its posts to a log kept by posting hour.  A redelivered
post has the time of its first copy, so copies meet within one hour.  The hours
that a batch touches are counted anew from the log and replaced; all others
stay as they are.  A replayed batch overwrites its own posts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.streaming import messages as M
from tidewatch.streaming.aggregates import hour_start

LOGGED = "tweet_id bigint, text string, country string, ts timestamp"
#: Names the partition of posts without a valid time.
NO_HOUR = "none"


def run_by_hour(messages: DataFrame, folder: str, summarise: Callable[[DataFrame], DataFrame], summary: str) -> DataFrame:
    """Apply all new messages; returns the summary of every hour.

    ``summarise`` gets unique posts with their ``hour`` and returns rows of the schema ``summary`` and the ``hour``.
    """
    spark = messages.sparkSession
    log, hours = f"{folder}/posts", f"{folder}/hours"
    # An empty partition gives a table without posts its schema.
    spark.createDataFrame([], summary).write.mode("ignore").parquet(f"{hours}/hour=start")

    def apply(batch: DataFrame, batch_id: int) -> None:
        hour = F.coalesce(F.date_format(F.to_utc_timestamp(hour_start("ts"), F.current_timezone()), "yyyy-MM-dd-HH"), F.lit(NO_HOUR))
        posts = M.post_messages(M.classify_messages(batch)).select("tweet_id", "text", "country", "ts", hour.alias("hour"))
        own = f"{log}/batch_id={batch_id}"
        posts.write.mode("overwrite").partitionBy("hour").parquet(own)
        written = batch.sparkSession.read.schema(f"{LOGGED}, hour string").parquet(own)
        touched = [row.hour for row in written.select("hour").distinct().collect()]  # hours, not posts
        if not touched:
            return
        logged = batch.sparkSession.read.schema(f"{LOGGED}, batch_id bigint, hour string").parquet(log)
        unique = logged.where(F.col("hour").isin(touched)).dropDuplicates(["hour", "tweet_id"])
        (
            summarise(unique)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("hour")
            .parquet(hours)
        )

    query = (
        messages.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(f"{summary}, hour string").parquet(hours)
