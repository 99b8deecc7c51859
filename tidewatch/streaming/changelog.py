"""Exactly-once logs of what a stream delivers.

Each micro-batch is written by ``foreachBatch`` to ``<changes>/batch_id=<n>/``,
overwriting that folder, so a batch replayed after a failure writes the same
files again and nothing is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_COLUMN = "batch_id"


def run_to_changelog(
    stream: DataFrame,
    changes_dir: str,
    checkpoint_dir: str,
    query_name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start ``stream`` in update mode into a change log; waits when ``available_now``.

    Returns the streaming query handle (already finished when ``available_now``).
    """
    spark = stream.sparkSession
    # An empty batch folder gives the change log its schema even before data arrives.
    spark.createDataFrame([], stream.schema).write.mode("overwrite").parquet(f"{changes_dir}/{BATCH_COLUMN}=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_dir}/{BATCH_COLUMN}={batch_id}")

    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
