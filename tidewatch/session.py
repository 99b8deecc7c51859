"""Session helpers: where jobs keep checkpoints and outputs.

Jobs that write (reports, tables, streaming state) place their files under
the folder the cluster names in ``spark.checkpoint.dir``, which must be
shared by all executors.  The library never chooses a folder of its own.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD checkpoints of this session go under ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def saved(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept under ``spark.checkpoint.dir``; later plans start there."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Like :func:`saved`, as a Parquet table, whose true size Spark knows.

    Use it in loops of joins: a checkpoint passes on an estimate, which each join multiplies.
    """
    path = f"{ensure_checkpoint_dir(frame.sparkSession)}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def source_tag(data_dir: object, *parameters: object) -> str:
    """A short stable tag for an input and a job's parameters, so that their outputs never mix."""
    source = data_dir.rstrip("/") if isinstance(data_dir, str) else repr(data_dir)
    return hashlib.sha1(repr((source, *parameters)).encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, data_dir: object, *parameters: object) -> str:
    """Output folder of one job over one input with these parameters; equal ones share it."""
    return f"{checkpoint_root(spark)}/tidewatch/{job}-{source_tag(data_dir, *parameters)}"


DEFAULT_PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = DEFAULT_PARTITION_BYTES, minimum: int = 200) -> int:
    """A starting shuffle partition count for an input of ``input_bytes``.

    One partition per ``partition_bytes`` of input, so the widest shuffle
    (before partial aggregation shrinks it) still fits each task in memory;
    adaptive execution then merges the partitions that turn out small.
    """
    return max(minimum, -(-int(input_bytes) // int(partition_bytes)))


def cluster_conf(input_bytes: int | None = None, partition_bytes: int = DEFAULT_PARTITION_BYTES) -> dict[str, str]:
    """Settings the jobs are designed for on a large cluster.

    * Adaptive execution re-plans joins from measured sizes (the jobs give no
      broadcast hint for tables that grow with the data), merges small
      shuffle partitions, and splits skewed join partitions.
    * Scan splits and the advisory shuffle partition size are both
      ``partition_bytes``; with ``input_bytes`` the starting shuffle
      partition count is sized by :func:`shuffle_partitions_for`.
    * Streaming state (the exact de-duplication of post ids, hourly counts)
      lives in RocksDB, so it can outgrow executor memory.

    ``spark.checkpoint.dir`` is not set here: it must name a folder shared by
    all executors, which only the deployment knows.
    """
    size = str(int(partition_bytes))
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": size,
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if input_bytes is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(input_bytes, partition_bytes))
    return conf


def configure(builder: SparkSession.Builder, input_bytes: int | None = None) -> SparkSession.Builder:
    """Apply :func:`cluster_conf` to a session builder."""
    for key, value in cluster_conf(input_bytes).items():
        builder = builder.config(key, value)
    return builder
