"""Watch lists: keywords and hashtags that analysts track.

Terms are stripped of every character up to U+0020 at both ends.  Keywords
are lower-cased (matching is case-insensitive); hashtags keep their case
(matching is exact).  Null and empty terms are ignored and equal terms
collapse into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import EDGE_CHARS


def watch_keywords(terms: DataFrame) -> DataFrame:
    term = F.lower(F.btrim(F.col("term"), F.lit(EDGE_CHARS)))
    return (
        terms.where(F.col("kind") == F.lit("keyword"))
        .select(term.alias("term"))
        .where(F.col("term").isNotNull() & (F.col("term") != F.lit("")))
        .distinct()
    )


def watch_hashtags(terms: DataFrame) -> DataFrame:
    term = F.btrim(F.col("term"), F.lit(EDGE_CHARS))
    return (
        terms.where(F.col("kind") == F.lit("hashtag"))
        .select(term.alias("hashtag"))
        .where(F.col("hashtag").isNotNull() & (F.col("hashtag") != F.lit("")))
        .distinct()
    )
