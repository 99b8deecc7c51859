"""Sinks read back exactly, ingest quarantines bad times, and the classifier holds its accuracy.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewatch import session
from tidewatch.plans import ingest, jobs, sentiment
from tidewatch.sinks import files
from tidewatch.sources import schemas


def test_count_lines_print_null_keys(spark, tmp_path):
    counts = spark.createDataFrame([("Spain", 3), (None, 2), ("Côte d'Ivoire", 1)], "country string, count long")
    back = files.write_count_lines(counts, "country", str(tmp_path / "lines"))
    assert sorted(r.line for r in back.collect()) == sorted(["Spain, 3", "null, 2", "Côte d'Ivoire, 1"])


def test_texts_round_trip_unchanged(spark, tmp_path):
    texts = ["two\nlines", "tab\there", 'quote " inside', "", None, "emoji \U0001F600", "same", "same"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    back = [r.text for r in files.write_texts(df, str(tmp_path / "texts")).collect()]
    assert sorted(back, key=lambda t: (t is None, t or "")) == sorted(texts, key=lambda t: (t is None, t or ""))


def test_ingest_partitions_by_batch_and_quarantines(spark, tmp_path):
    rows = [
        (1, "Mon Feb 03 08:30:00 +0000 2020", "a", "English/Twitter-Day1.json"),
        (2, "garbage", "b", "English/Twitter-Day1.json"),
        (3, None, "c", "English/Twitter-Day2.json"),
        (3, None, "c", "English/Twitter-Day2.json"),
        (4, "Tue Feb 04 08:30:00 +0000 2020", "d", "other/notes.json"),
    ]
    raw = spark.createDataFrame(
        [(i, when, text, None, 1, "u", None, None, None, src) for i, when, text, src in rows], schemas.POST_SCHEMA
    )
    table = ingest.ingest_dumps(raw, str(tmp_path / "posts"), str(tmp_path / "quarantine"))
    assert table.count() == 5
    partitions = sorted(f for f in os.listdir(tmp_path / "posts") if f.startswith("batch="))
    assert partitions == ["batch=Day1", "batch=Day2", "batch=__HIVE_DEFAULT_PARTITION__"]

    def bad():
        return sorted((r.tweet_id, r.reason) for r in ingest.read_quarantine(spark, str(tmp_path / "quarantine")).collect())

    assert bad() == [(2, "unparsed"), (3, "missing"), (3, "missing")]
    # One day again, with fewer rows and none of them bad: the other days stay.
    again = raw.where("tweet_id = 1")
    assert ingest.ingest_dumps(again, str(tmp_path / "posts"), str(tmp_path / "quarantine")).count() == 4
    assert bad() == [(3, "missing"), (3, "missing")]


def test_results_of_other_parameters_stay_readable(spark, tmp_path):
    def post(i, text):
        return (i, "Mon Feb 03 08:30:00 +0000 2020", text, None, 1, "u", None, None, None, "English/Twitter-Day1.json")

    rows = [post(1, "one\nasim\\x bay"), post(2, "bay"), post(3, "#xHTTPS://y calm")]
    spark.createDataFrame(rows, schemas.POST_SCHEMA).write.parquet(str(tmp_path / "tweets.parquet"))
    spark.createDataFrame([(1, "english", "the")], schemas.STOP_LINES_SCHEMA).write.parquet(str(tmp_path / "stop_lines.parquet"))
    folder = str(tmp_path)
    first, second = jobs.keyword_posts(spark, folder, "asim"), jobs.keyword_posts(spark, folder, "bay")
    assert (first.count(), second.count()) == (1, 2)
    assert jobs.keyword_posts(spark, folder, "asim").count() == 1
    # A word with a line end takes one line, from which it can be read back.
    jobs.keyword_cooccurrence(spark, folder, "asim")
    lines = spark.read.text(session.job_dir(spark, "keyword_cooccurrence", folder, "asim") + "/lines").collect()
    assert sorted(r.value for r in lines) == ["bay, 1", "one\\nasim\\\\x, 1"]
    # The hashtag is no word of its post, as it holds a link, but it occurs.
    assert jobs.top_words_if_hashtag(spark, folder, "#xHTTPS://y").count() == 3
    assert jobs.top_words_if_hashtag(spark, folder, "#nowhere").count() == 0


def test_current_labels_take_the_latest_valid_one(spark):
    t0 = dt.datetime(2020, 1, 1)
    labels = spark.createDataFrame(
        [
            (1, 10, t0, " Positive\n"),
            (2, 10, t0 + dt.timedelta(hours=1), "negative"),
            (3, 10, t0, "neutral"),
            (4, 10, t0 + dt.timedelta(hours=1), "spam"),
            (5, 10, t0 + dt.timedelta(hours=2), None),
            (6, 11, t0, "negative"),
            (7, 11, t0, "positive"),
        ],
        "label_id long, tweet_id long, labeled_at timestamp, sentiment string",
    )
    got = {r.tweet_id: r.label for r in sentiment.current_labels(labels).collect()}
    # post 10: the latest valid label wins; post 11: equal times, the larger label id wins
    assert got == {10: "negative", 11: "positive"}


def test_classifier_holds_out_every_fifth_post_and_is_accurate(spark):
    predictions = jobs.sentiment_classifier(spark, data_dir("sf0.01")).cache()
    assert predictions.where(F.pmod("tweet_id", F.lit(5)) != 0).count() == 0
    assert predictions.count() == predictions.select("tweet_id").distinct().count() > 0
    assert {r.predicted for r in predictions.select("predicted").distinct().collect()} <= set(sentiment.SENTIMENTS)
    assert sentiment.accuracy(predictions).first().accuracy >= 0.70


def test_sentiment_by_hashtag_counts_predicted_mix(spark):
    from collections import Counter, defaultdict

    # made-up labelled posts, three plain moods
    training = spark.createDataFrame(
        [(i, text, label) for i, (text, label) in enumerate(
            [("great happy love", "positive"), ("happy great day", "positive"), ("love it great", "positive"),
             ("awful sad hate", "negative"), ("sad awful day", "negative"), ("hate it awful", "negative"),
             ("report update notice", "neutral"), ("update on report", "neutral"), ("notice the update", "neutral")]
        )],
        "tweet_id long, text string, label string",
    )
    model = sentiment.train(training)
    # made-up posts: repeated hashtags, a null text, a null batch, a post without hashtags
    posts = spark.createDataFrame(
        [
            ("Day1", "great happy #Sun #Sun"),
            ("Day1", "awful sad #Sun #Rain"),
            ("Day1", "report update #Rain"),
            ("Day1", "love #Moon"),
            ("Day1", None),
            ("Day1", "no tags here"),
            ("Day2", "hate it #Rain #Sun"),
            ("Day2", "notice #Rain"),
            (None, "great #Sun"),
        ],
        "batch string, text string",
    )
    stop = ("the", "a")
    predicted = {r.text: r.predicted for r in sentiment.predict(model, posts.where("text is not null")).collect()}
    counts = defaultdict(Counter)
    for r in posts.collect():
        if r.batch is None or r.text is None:
            continue
        for t in r.text.split(" "):
            if t.startswith("#") and len(t) > 3:
                counts[(r.batch, t)]["count"] += 1
                counts[(r.batch, t)][predicted[r.text]] += 1
    for k in (1, 2):
        want = []
        for batch in ("Day1", "Day2"):
            tags = sorted((key for key in counts if key[0] == batch), key=lambda key: (-counts[key]["count"], key[1]))
            for rank, key in enumerate(tags[:k], start=1):
                c = counts[key]
                want.append((batch, rank, key[1], c["count"], c["positive"], c["negative"], c["neutral"]))
        got = [tuple(r) for r in sentiment.sentiment_by_hashtag(posts, stop, model, k=k).collect()]
        assert sorted(got) == sorted(want)
