"""Cluster settings and output folders."""

from __future__ import annotations

import pytest

from tidewatch import session


def test_shuffle_partitions_grow_with_the_input():
    mb = 1024 * 1024
    assert session.shuffle_partitions_for(0) == 200
    assert session.shuffle_partitions_for(128 * mb * 1000) == 1000
    assert session.shuffle_partitions_for(128 * mb * 1000 + 1) == 1001
    # 100 TiB in 128 MiB partitions
    assert session.shuffle_partitions_for(100 * 1024**4) == 819_200


def test_cluster_conf_turns_on_adaptive_execution_and_sizes_partitions():
    conf = session.cluster_conf(input_bytes=256 * 1024 * 1024 * 300)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.files.maxPartitionBytes"] == str(128 * 1024 * 1024)
    assert conf["spark.sql.shuffle.partitions"] == "600"
    assert "spark.checkpoint.dir" not in conf
    assert "spark.sql.shuffle.partitions" not in session.cluster_conf()


def test_configure_passes_every_setting_to_the_builder():
    class Recorder:
        def __init__(self):
            self.seen = {}

        def config(self, key, value):
            self.seen[key] = value
            return self

    recorder = Recorder()
    assert session.configure(recorder, input_bytes=1) is recorder
    assert recorder.seen == session.cluster_conf(input_bytes=1)


def test_job_folders_depend_on_the_input(spark):
    a = session.job_dir(spark, "top_words", "/data/a")
    b = session.job_dir(spark, "top_words", "/data/b/")
    assert a != b and a.startswith(session.checkpoint_root(spark))
    assert session.job_dir(spark, "top_words", "/data/a/") == a


def test_missing_checkpoint_dir_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda self: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default=None: default)
    with pytest.raises(RuntimeError):
        session.checkpoint_root(spark)
