"""Trend origins, rising words and opinion by hour against plain-Python results, on two sets of tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tests.conftest import data_dir
from tidewatch.plans import jobs


def hour_of(ts: datetime) -> datetime:
    return ts.replace(minute=0, second=0, microsecond=0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_first_movers(spark, folder):
    directory = data_dir(folder)
    tags = jobs.extract_hashtags(spark, directory).select("hashtags")
    posts = jobs._posts(spark, directory).select("tweet_id", "user_id", "batch", "ts", "text")
    known = {tag for row in tags.collect() for tag in row.hashtags}
    uses = [(r, t) for r in posts.where("ts is not null and text is not null").collect() for t in r.text.split(" ") if t in known]
    hours, first, instants = defaultdict(Counter), {}, defaultdict(list)
    for row, tag in uses:
        if row.batch is not None:
            hours[row.batch, tag][hour_of(row.ts)] += 1
        first[tag, row.user_id] = min(row.ts, first.get((tag, row.user_id), row.ts))
        instants[tag, row.user_id].append((row.ts, row.tweet_id))
    want = set()
    for batch in {b for b, _ in hours}:
        ranked = sorted((-sum(n.values()), tag) for (b, tag), n in hours.items() if b == batch)[:10]
        for rank, (_, tag) in enumerate(ranked, 1):
            trended = min(hours[batch, tag].items(), key=lambda item: (-item[1], item[0]))[0]
            movers = sorted((ts, user) for (t, user), ts in first.items() if t == tag)[:10]
            for position, (ts, user) in enumerate(movers, 1):
                earlier = {post for at, post in instants[tag, user] if at < trended}
                want.add((batch, rank, tag, trended, position, user, ts, len(earlier)))
    got = [tuple(row) for row in jobs.hashtag_first_movers(spark, directory).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rising_words(spark, folder):
    directory = data_dir(folder)
    stop = {w for name in ("english", "twitter_extra") for w in jobs.stop_set(spark, directory, name)}
    sides = [Counter(), Counter()]
    for row in jobs.scan_json_multi(spark, directory).where("text is not null").collect():
        for token in row.text.split(" "):
            long_enough = len(token.encode("utf-16-le")) > 2
            if long_enough and token[0] != "&" and "'" not in token and token.lower().strip("".join(map(chr, range(33)))) not in stop:
                sides[row.source_file.endswith("Day3.json")][token] += 1
    before, after = sides
    rise = {w: after[w] / (after.total() or 1) - before[w] / (before.total() or 1) for w in after}
    want = [(w, before[w], after[w], r) for w, r in sorted(rise.items(), key=lambda item: (-item[1], item[0])) if r > 0][:10]
    assert [tuple(row) for row in jobs.rising_words(spark, directory).collect()] == want


def test_keyword_sentiment_adds_up(spark):
    directory = data_dir("sf0.01")
    rows = jobs.keyword_sentiment_by_hour(spark, directory).collect()
    matching = jobs.filter_keyword(spark, directory).join(jobs._posts(spark, directory).where("ts is not null").select("tweet_id").distinct(), "tweet_id")
    assert {r.tweet_id for r in matching.collect()} and len({r.local_hour for r in rows}) == len(rows)
    assert all(r.posts == r.positive + r.negative + r.neutral and hour_of(r.local_hour) == r.local_hour for r in rows)
    assert sum(r.posts for r in rows) >= len({r.tweet_id for r in matching.collect()})
