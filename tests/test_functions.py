"""Token, stop-word and time rules on small hand-made rows, odd cases included.

All texts and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions import temporal
from tidewatch.functions import text as TX
from tidewatch.operators import tokens as TK
from tidewatch.plans import trends
from tidewatch.sources import stop_words

STOP = ("the", "a", "is", "")


def _texts(spark, texts):
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("text", T.StringType())])
    return spark.createDataFrame(list(enumerate(texts)), schema)


def _eval(spark, texts, fn):
    df = _texts(spark, texts)
    return [r.v for r in df.select("i", fn(F.col("text")).alias("v")).orderBy("i").collect()]


def test_split_keeps_empty_tokens_and_case(spark):
    got = _eval(spark, ["x  y  ", "Go Now", None, "", "go\n#Storm"], TX.split_tokens)
    assert got == [["x", "", "y", "", ""], ["Go", "Now"], [], [""], ["go\n#Storm"]]


def test_words_trim_trailing_spaces_and_guard_blank_text(spark):
    # the empty string is not a stop word here, so inner empty tokens survive
    got = _eval(spark, ["x  y  ", "", "   ", None, "The Cat IS"], lambda c: TX.words(c, ("the", "is")))
    assert got == [["x", "", "y"], [""], [], [], ["cat"]]


def test_words_drop_links_after_lowering(spark):
    got = _eval(spark, ["#xhttps://y #xhttp://y #xHTTPS://y http://a.b"], lambda c: TX.words(c, ()))
    assert got == [["#xhttp://y"]]


def test_hashtags_keep_case_and_apply_length_and_link_rules(spark):
    text = "#ab #abc #a\U0001F600 #Storm #storm #xhttps://y #xhttp://y #xHTTPS://y #the"
    got = _eval(spark, [text, "go\n#Storm", None], lambda c: TX.hashtags(c, ("#the",)))
    assert got == [
        ["#abc", "#a\U0001F600", "#Storm", "#storm", "#xhttp://y", "#xHTTPS://y"],
        [],
        [],
    ]


def test_noise_rules(spark):
    tokens = ["x", "\U0001F600", "it's", "it’s", "&amp", "\tThe\n", "ok", ""]
    df = spark.createDataFrame([(t,) for t in tokens], "token string")
    kept = {r.token for r in TK.drop_noise_tokens(df, STOP).collect()}
    assert kept == {"\U0001F600", "it’s", "ok"}


def test_stop_word_lookup_trims_control_characters(spark):
    df = spark.createDataFrame([("\tThe\n",), ("There",), (" a ",)], "token string")
    assert [r.token for r in TK.drop_stop_words(df, STOP).collect()] == ["There"]


def test_link_and_prefix_filters(spark):
    df = spark.createDataFrame(
        [("http://a",), ("xhttps://b",), ("xhttp://c",), ("#tag",), ("@who",), (None,)], "token string"
    )
    assert {r.token for r in TK.drop_links(df).collect()} == {"xhttp://c", "#tag", "@who"}
    assert [r.token for r in TK.keep_hash_prefixed(df).collect()] == ["#tag"]
    assert [r.token for r in TK.keep_mentions(df).collect()] == ["@who"]


def test_stop_list_lines_are_normalised(spark):
    lines = spark.createDataFrame(
        [(1, "english", " The \r"), (2, "english", "\r"), (3, "english", "Été\r"), (4, "english", "the"),
         (5, "other", "zzz"), (6, "english", None)],
        "line_no int, list_name string, line string",
    )
    words = stop_words.stop_words_from_lines(lines)
    assert stop_words.collect_stop_set(words) == ("", "the", "été")
    assert set(stop_words.collect_stop_set(stop_words.stop_words_from_lines(lines, None))) == {
        "", "the", "été", "zzz"
    }


def test_long_stop_lists_are_used_whole(spark):
    words = spark.range(100_001).select(F.concat(F.lit("w"), "id").alias("word"))
    stop = stop_words.collect_stop_set(words)
    assert len(stop) == 100_001
    posts = spark.createDataFrame([("w100000 kept W5",)], "text string")
    assert [r.word for r in trends.word_counts(posts, stop).collect()] == ["kept"]


def _parsed(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, created_at string")
    norm = df.withColumn("n", temporal.normalized_created_at("created_at"))
    norm = norm.withColumn("ts", temporal.instant_from_normalized("n"))
    out = norm.select(
        "i",
        "ts",
        temporal.wall_clock_from_normalized("n", "ts").alias("local_ts"),
    ).select(
        "i",
        "ts",
        "local_ts",
        temporal.hour_of_day("local_ts").alias("hour"),
        temporal.minute_of_hour("local_ts").alias("minute"),
        temporal.minute_of_day("local_ts").alias("minute_of_day"),
        temporal.day_label("local_ts").alias("day_label"),
    )
    return out.orderBy("i").collect()


def test_written_times_parse_with_their_own_offset(spark):
    rows = _parsed(
        spark,
        [
            "Mon Feb 3 08:30:00 +0000 2020",
            "Tue Feb 03 08:30:00 +0000 2020",
            "Fri Jan 10 23:15:00 +0530 2020",
        ],
    )
    assert [(r.hour, r.minute, r.minute_of_day) for r in rows] == [(8, 30, 510), (8, 30, 510), (23, 15, 1395)]
    # the weekday written in the string is ignored; the date decides the label
    assert [r.day_label for r in rows] == ["MONDAY FEBRUARY", "MONDAY FEBRUARY", "FRIDAY JANUARY"]
    assert rows[2].local_ts == dt.datetime(2020, 1, 10, 23, 15)
    assert rows[2].ts.astimezone(dt.timezone.utc).replace(tzinfo=None) == dt.datetime(2020, 1, 10, 17, 45)


def test_malformed_times_give_nulls(spark):
    rows = _parsed(
        spark,
        [None, "", "garbage", "Sun Feb 30 08:30:00 +0000 2020", "2020-02-03T08:30:00Z"],
    )
    assert all(r.ts is None and r.local_ts is None and r.hour is None and r.day_label is None for r in rows)


def test_hour_range_has_no_wrap(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, h),) for h in (0, 1, 2, 8, 22, 23)] + [(None,)], "local_ts timestamp_ntz"
    )
    hours = lambda lo, hi: sorted(r.local_ts.hour for r in df.where(temporal.hour_in_range("local_ts", lo, hi)).collect())
    assert hours(22, 2) == []
    assert hours(22, 23) == [22, 23]
    assert hours(0, 23) == [0, 1, 2, 8, 22, 23]
    assert hours(8, 8) == [8]
