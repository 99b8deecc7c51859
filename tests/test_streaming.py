"""Streaming jobs across a restart, on made-up messages.

Messages arrive in two files.  The jobs run to completion after the first
file, the second file lands, and the jobs run again from their checkpoints.
The results must equal the batch answer over all messages: redelivered
posts count once, a post arriving hours late counts in its own hour, bad
payloads are quarantined once each, and a deletion removes its post whether
it arrives before or after the post.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tidewatch.sources import schemas
from tidewatch.streaming import jobs as SJ
from tidewatch.streaming import messages as M

RECEIVED = dt.datetime(2020, 2, 3, 12, 0, 0)


def _post(i, when, text, country="Spain"):
    return json.dumps(
        {
            "id": i,
            "created_at": when,
            "text": text,
            "lang": "en",
            "user": {"id": 7, "screen_name": "someone"},
            "place": {"country": country},
        }
    )


def _delete(i):
    return json.dumps({"delete": {"status": {"id": i, "user_id": 7}}})


FIRST = [
    _post(1, "Mon Feb 03 08:30:00 +0000 2020", "#Bay rising #Bay asim"),
    _post(2, "Mon Feb 03 08:45:00 +0000 2020", "#Coast calm"),
    "",
    "   ",
    "{broken",
    _post(1, "Mon Feb 03 08:30:00 +0000 2020", "#Bay rising #Bay asim"),  # redelivery
    _delete(3),  # deletion before its post
    json.dumps({"limit": {"track": 5}}),
]
SECOND = [
    _post(3, "Mon Feb 03 09:05:00 +0000 2020", "#Bay gone soon", "France"),
    _post(4, "Mon Feb 03 07:10:00 +0000 2020", "#Coast late arrival asim"),  # hours late
    _post(2, "Mon Feb 03 08:45:00 +0000 2020", "#Coast calm"),  # redelivery across files
    _delete(2),
    "[1, 2]",
]


def _write_messages(spark, folder, name, payloads, first_offset):
    rows = [(first_offset + i, RECEIVED + dt.timedelta(seconds=first_offset + i), p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, schemas.STREAM_MESSAGE_SCHEMA).coalesce(1)
    df.write.mode("overwrite").parquet(os.path.join(folder, "incoming", name))
    # Move the finished part file into the watched folder in one step.
    part = [f for f in os.listdir(os.path.join(folder, "incoming", name)) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, "incoming", name, part), os.path.join(folder, "stream_messages.parquet", f"{name}.parquet"))


@pytest.fixture()
def data_dir(spark, tmp_path):
    folder = str(tmp_path)
    os.makedirs(os.path.join(folder, "stream_messages.parquet"))
    spark.createDataFrame([(1, "english", "the")], schemas.STOP_LINES_SCHEMA).write.parquet(
        os.path.join(folder, "stop_lines.parquet")
    )
    return folder


def _hour(h):
    return dt.datetime(2020, 2, 3, h, 0, 0)


def _utc(value):
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def test_jobs_resume_and_converge(spark, data_dir):
    _write_messages(spark, data_dir, "a", FIRST, 0)
    counts = {(_utc(r.window_start), r.hashtag): r["count"] for r in SJ.stream_hashtag_hour_counts(spark, data_dir).collect()}
    assert counts == {(_hour(8), "#Bay"): 2, (_hour(8), "#Coast"): 1}
    assert SJ.stream_bad_messages(spark, data_dir).count() == 3

    _write_messages(spark, data_dir, "b", SECOND, 100)
    counts = {(_utc(r.window_start), r.hashtag): r["count"] for r in SJ.stream_hashtag_hour_counts(spark, data_dir).collect()}
    assert counts == {
        (_hour(7), "#Coast"): 1,
        (_hour(8), "#Bay"): 2,
        (_hour(8), "#Coast"): 1,
        (_hour(9), "#Bay"): 1,
    }
    bad = SJ.stream_bad_messages(spark, data_dir).collect()
    assert sorted(r.reason for r in bad) == ["blank", "blank", "invalid", "invalid"]

    spans = {r.hashtag: (r["count"], _utc(r.first_seen), _utc(r.last_seen)) for r in SJ.stream_trending_spans(spark, data_dir).collect()}
    assert spans["#Bay"] == (3, dt.datetime(2020, 2, 3, 8, 30), dt.datetime(2020, 2, 3, 9, 5))
    assert spans["#Coast"][0] == 2

    volume = {_utc(r.window_start): r.posts for r in SJ.stream_post_volume_by_hour(spark, data_dir).collect()}
    assert volume == {_hour(7): 1, _hour(8): 2, _hour(9): 1}

    by_country = {r.country: r["count"] for r in SJ.stream_keyword_by_country(spark, data_dir, "asim").collect()}
    assert by_country == {"Spain": 2}

    current = sorted(r.tweet_id for r in SJ.stream_ingest_posts(spark, data_dir).collect())
    # post 2 was deleted after it arrived, post 3 before
    assert current == [1, 4]

    # A third run with nothing new changes nothing.
    again = {(_utc(r.window_start), r.hashtag): r["count"] for r in SJ.stream_hashtag_hour_counts(spark, data_dir).collect()}
    assert again == counts
    assert SJ.stream_bad_messages(spark, data_dir).count() == 4


def _at(hhmm):
    return f"Mon Feb 03 {hhmm}:00 +0000 2020"


SURGE_FIRST = [
    _post(1, _at("00:10"), "#Bay one"),
    _post(2, _at("01:10"), "#Bay two"),
    _post(3, _at("02:10"), "#Bay three"),
    _post(4, _at("03:10"), "#Bay up"),
    _post(5, _at("03:20"), "#Bay up"),
    _post(6, _at("03:30"), "#Bay up"),
    _post(7, _at("00:20"), "#Coast early"),
    _post(8, _at("00:25"), "#Coast early"),
    _post(9, _at("03:40"), "#Coast back"),
    _post(10, _at("03:45"), "#Coast back"),
    _post(11, _at("06:00"), "#Fin"),
    _post(4, _at("03:10"), "#Bay up"),  # redelivery
]
SURGE_SECOND = [
    _post(12, _at("01:30"), "#Bay too late"),  # its hour is already final
    _post(13, _at("05:05"), "#Bay again"),
    _post(14, _at("05:10"), "#Bay again"),
    _post(15, _at("05:15"), "#Bay again"),
    _post(16, _at("05:20"), "#Bay again"),
    _post(17, _at("09:00"), "#Fin morning"),  # moves the watermark to 08:00
    _post(5, _at("03:20"), "#Bay up"),  # redelivery across files
]


def test_surges_assess_final_hours_once(spark, data_dir):
    def surges():
        rows = SJ.stream_hashtag_surges(
            spark, data_dir, lateness="1 hour", trailing_hours=2, factor=2.0, min_count=2
        ).collect()
        return {(_utc(r.window_start), r.hashtag): (r["count"], r.trailing_mean, r.ratio) for r in rows}

    # Watermark 05:00 after the first file: hours 00..04 are final.
    _write_messages(spark, data_dir, "a", SURGE_FIRST, 0)
    first = surges()
    assert first == {(_hour(3), "#Bay"): (3, 1.0, 3.0), (_hour(3), "#Coast"): (2, 0.0, None)}

    # Watermark 08:00 after the second: hours up to 07 are final; the 01:30 post is dropped.
    _write_messages(spark, data_dir, "b", SURGE_SECOND, 100)
    second = surges()
    assert second.keys() == first.keys() | {(_hour(5), "#Bay")}
    assert second[(_hour(5), "#Bay")][:2] == (4, 1.5)
    assert second[(_hour(5), "#Bay")][2] == pytest.approx(4 / 1.5)
    assert {k: v for k, v in second.items() if k in first} == first
    # The hour counts without a watermark still take the late post.
    counts = {(_utc(r.window_start), r.hashtag): r["count"] for r in SJ.stream_hashtag_hour_counts(spark, data_dir).collect()}
    assert counts[(_hour(1), "#Bay")] == 2
    # Nothing new: nothing changes.
    assert surges() == second


@pytest.mark.parametrize("keywords", [("asim", "calm"), ("calm", "asim")])
def test_keywords_have_state_of_their_own(spark, data_dir, keywords):
    _write_messages(spark, data_dir, "a", FIRST, 0)
    got = {k: [r["count"] for r in SJ.stream_keyword_by_country(spark, data_dir, k).collect()] for k in keywords}
    assert got == {"asim": [1], "calm": [1]}


@pytest.mark.parametrize(
    "payload, kind",
    [
        ('{"id": 1, "text": "x"}', "post"),
        ('{"id": 1, "geo": "x"}', "post"),  # an optional member of another type
        ('{"id": 1, "place": 5}', "post"),
        ('  {"id": 1}  ', "post"),
        ('{"id": 1} trailing', "invalid"),
        ('{"id": 1}{"id": 2}', "invalid"),
        ('{"id": 1}, {"id": 2}', "invalid"),
        ('{"id": 1', "invalid"),
        ("{'id': 1}", "invalid"),
        ("[1]", "invalid"),
        ("5", "invalid"),
        ("null", "invalid"),
        ('{"id": "one"}', "other"),
        ('{"text": "x"}', "other"),
        ("{}", "other"),
        ("", "blank"),
        (None, "blank"),
    ],
)
def test_message_kinds(spark, payload, kind):
    """Made-up payloads, valid and corrupted."""
    row = spark.createDataFrame([(payload,)], "payload string")
    assert M.classify_messages(row).first().kind == kind
