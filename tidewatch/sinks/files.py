"""Sinks: text lines, JSON reports, texts and the partitioned posts table.

Every writer overwrites its target and lets a failed write raise.  Each
returns what it wrote, read back from storage, so callers get a DataFrame
whose lineage starts at the written files rather than at the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def count_lines(counts: DataFrame, key: str, count: str = "count") -> DataFrame:
    """'key, count' lines; a null key prints as 'null'; no header, quoting or escaping."""
    return counts.select(
        F.concat(F.coalesce(F.col(key).cast("string"), F.lit("null")), F.lit(", "), F.col(count).cast("string")).alias(
            "line"
        )
    )


def on_one_line(text: str) -> Column:
    """A text column with backslashes and line ends written as escapes."""
    escaped = F.replace(F.col(text), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(escaped, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def write_count_lines(counts: DataFrame, key: str, path: str, count: str = "count") -> DataFrame:
    """Write UTF-8 'key, count' lines to ``path`` in the frame's order; returns the lines."""
    count_lines(counts, key, count).write.mode("overwrite").text(path)
    return counts.sparkSession.read.text(path).withColumnRenamed("value", "line")


def _by_hashtag(left, right):
    return F.when(left["hashtag"] < right["hashtag"], -1).when(left["hashtag"] > right["hashtag"], 1).otherwise(0)


def histogram_reports(profiles: DataFrame) -> DataFrame:
    """One JSON document per batch: {hashtag: {day label: [24 counts]}}.

    Map keys are escaped by ``to_json``, so hashtags holding quotes still give
    valid JSON.  Each batch holds at most its top k hashtags, so the lists
    collected per batch are bounded by k times the day labels.
    """
    per_tag = profiles.groupBy("batch", "hashtag").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("day_label", "hours")))).alias("labels")
    )
    per_batch = per_tag.groupBy("batch").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("hashtag", "labels")), _by_hashtag)).alias("doc")
    )
    return per_batch.select("batch", F.to_json("doc").alias("report"))


def write_histogram_reports(profiles: DataFrame, path: str) -> DataFrame:
    """Write one report per batch under ``path/batch=<batch>/``; returns batch, report."""
    histogram_reports(profiles).write.mode("overwrite").partitionBy("batch").text(path)
    spark = profiles.sparkSession
    back = spark.read.schema("value string, batch string").text(path)
    return back.select("batch", F.col("value").alias("report"))


def write_texts(texts: DataFrame, path: str, column: str = "text") -> DataFrame:
    """Write texts as JSON lines, so newlines inside a text survive; returns them read back."""
    texts.select(column).write.mode("overwrite").json(path)
    schema = T.StructType([T.StructField(column, T.StringType())])
    return texts.sparkSession.read.schema(schema).json(path)


def write_partitioned_table(df: DataFrame, path: str, partition: str) -> DataFrame:
    """Write Parquet partitioned by ``partition``, replacing only the partitions present in ``df``."""
    # Each partition's rows meet in few tasks, and Spark splits the large ones.
    (
        df.hint("rebalance", partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)
