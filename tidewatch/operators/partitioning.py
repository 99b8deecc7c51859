"""Spreading an input that has fewer splits than there are cores.

Tokenising and parsing cost far more than reading, so on one machine a table
kept in a single row group leaves most cores idle.  The setting
``spark.tidewatch.inputPartitions`` asks for a round-robin repartition of the
columns a job reads.  It is off unless set: on a cluster, where inputs have many
splits, it would only add a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

INPUT_PARTITIONS = "spark.tidewatch.inputPartitions"


def spread_input(df: DataFrame) -> DataFrame:
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df
