"""The command line runs a job and writes its result."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir
from tidewatch import __main__ as cli
from tidewatch.plans import jobs


def test_lists_batch_and_streaming_jobs(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"top_words", "daily_hashtag_profiles", "stream_hashtag_surges", "user_top_hashtags"} <= set(names)
    assert "stop_set" not in names


def test_params_are_read_as_json_or_text():
    assert cli.parse_param("hours=[8,10]") == ("hours", (8, 10))
    assert cli.parse_param("k=5") == ("k", 5)
    assert cli.parse_param("keyword=asim") == ("keyword", "asim")
    assert cli.parse_param('hashtag="#Bay"') == ("hashtag", "#Bay")
    with pytest.raises(ValueError):
        cli.parse_param("k")


def test_runs_a_job_into_parquet(spark, scratch):
    out = os.path.join(scratch, "top")
    folder = data_dir("sf0.001")
    assert cli.main(["top_words", folder, "--out", out, "--param", "hours=[8,10]", "--param", "k=3"], spark=spark) == 0
    got = [tuple(r) for r in spark.read.parquet(out).orderBy("count", ascending=False).collect()]
    want = [tuple(r) for r in jobs.top_words(spark, folder, hours=(8, 10), k=3).collect()]
    assert sorted(got) == sorted(want) and len(got) == 3


def test_runs_on_dumps_with_a_stop_file(spark, scratch):
    """Made-up posts of two days, and a stop list of one word."""
    paths = [os.path.join(scratch, f"Twitter-Day{day}.json") for day in (1, 2)]
    for path in paths:
        with open(path, "w", encoding="utf-8") as dump:
            dump.write('{"id": 1, "created_at": "Mon Feb 03 08:30:00 +0000 2020", "text": "le bay"}\n')
    with open(os.path.join(scratch, "stop.txt"), "w", encoding="utf-8") as stop:
        stop.write("LE\n")
    out = os.path.join(scratch, "out")
    given = ["--dump", paths[0], "--dump", paths[1], "--stop-file", os.path.join(scratch, "stop.txt")]
    assert cli.main(["top_words", *given, "--out", out], spark=spark) == 0
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("bay", 2)]
