"""Stop-word lists.

A list arrives as lines (from a text file or a table of lines).  Each line is
lower-cased and stripped of every character up to U+0020 at both ends, so
carriage returns and tabs left over from other systems disappear; a blank
line becomes the empty string, which is then a stop word too.

The analyses test tokens against the set inside array expressions, where a
join is not possible, so the whole set is collected once on the driver.  Its
size does not grow with the posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.text import EDGE_CHARS

DEFAULT_LIST = "english"


def stop_words_from_lines(lines: DataFrame, list_name: str | None = DEFAULT_LIST) -> DataFrame:
    """One row per distinct normalised word of the named list (all lists when None)."""
    if list_name is not None:
        lines = lines.where(F.col("list_name") == F.lit(list_name))
    return lines.select(F.btrim(F.lower("line"), F.lit(EDGE_CHARS)).alias("word")).distinct()


def stop_lines_from_text(spark: SparkSession, path: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Lines of a plain-text stop list, one word per line, in the stop-lines shape."""
    return spark.read.text(path).select(
        F.lit(None).cast("int").alias("line_no"),
        F.lit(list_name).alias("list_name"),
        F.col("value").alias("line"),
    )


def collect_stop_set(words: DataFrame) -> tuple[str, ...]:
    """The whole stop set as a sorted tuple."""
    return tuple(sorted({r.word for r in words.select("word").where(F.col("word").isNotNull()).collect()}))
