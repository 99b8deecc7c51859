"""Bursts, phrases, spellings, annotators and home countries against plain-Python versions, on two sets of tables."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tests.conftest import data_dir
from tidewatch import session
from tidewatch.plans import jobs, phrases, spellings

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])
SENTIMENTS = ("positive", "negative", "neutral")


def utc_hour(ts: datetime) -> int:
    return int(ts.timestamp() // 3600)


@FOLDERS
def test_bursts_have_the_largest_sum(spark, folder):
    directory = data_dir(folder)
    tags = {t for r in jobs.extract_hashtags(spark, directory).collect() for t in r.hashtags}
    volume, used = Counter(), defaultdict(Counter)
    for row in jobs._posts(spark, directory).where("ts is not null").select("ts", "text").collect():
        hour = utc_hour(row.ts)
        volume[hour] += 1
        for tag in tags & set((row.text or "").split(" ")):
            used[tag][hour] += 1
    hours, want = sorted(volume), {}
    for tag, counts in used.items():
        p = counts.total() / volume.total()
        if p >= 0.5:
            continue
        gains = [counts[h] * math.log(2) + (volume[h] - counts[h]) * math.log((1 - 2 * p) / (1 - p)) for h in hours]
        # Every hour, idle ones included: the best total outside and inside a burst, with the bursts so far.
        out, inside = (0.0, ()), (-math.inf, ())
        for i, gain in enumerate(gains):
            begin, go_on = out[0] - math.log(len(hours)), inside[0]
            inside = (go_on + gain, inside[1][:-1] + ((inside[1][-1][0], i),)) if go_on > begin else (begin + gain, out[1] + ((i, i),))
            out = max(out, inside, key=lambda x: x[0])
        for a, b in out[1]:
            want[tag, hours[a]] = hours[b] + 1, sum(counts[h] for h in hours[a : b + 1]), sum(gains[a : b + 1])
    rows = jobs.hashtag_bursts(spark, directory).collect()
    got = {(r.hashtag, utc_hour(r.started_at)): (utc_hour(r.ended_at), r.posts, pytest.approx(r.strength)) for r in rows}
    assert len(rows) == len(got) and want == got
    if folder == "sf0.01":
        planted = max(rows, key=lambda r: r.strength)
        begun = datetime(2026, 3, 4, 14, tzinfo=timezone.utc)
        assert abs(planted.started_at.astimezone(timezone.utc) - begun) <= timedelta(hours=1)


@FOLDERS
def test_phrases(spark, folder):
    directory = data_dir(folder)
    stop, counts, people = set(jobs.stop_set(spark, directory)), [Counter(), Counter()], defaultdict(set)
    for row in jobs.tables.read_posts(spark, directory).select("user_id", "text").where("text is not null").collect():
        words = [None if not w or w.strip("".join(map(chr, range(33)))) in stop or w.startswith("http://") or "https://" in w else w for w in row.text.lower().rstrip(" ").split(" ")]
        for size in (2, 3):
            for phrase in zip(*(words[k:] for k in range(size))):
                if None not in phrase:
                    counts[size - 2][phrase] += 1
                    people[phrase].add(row.user_id)
    pairs, triples = counts

    def ratio(table, split, phrase):
        total, first, second = table.total(), starts[len(phrase), split][phrase[:split]], ends[len(phrase), split][phrase[split:]]
        seen = [table[phrase], first - table[phrase], second - table[phrase], total - first - second + table[phrase]]
        expected = [first * second / total, first * (total - second) / total, (total - first) * second / total, (total - first) * (total - second) / total]
        return 2 * sum(o * math.log(o / e) for o, e in zip(seen, expected) if o) if seen[0] > expected[0] else -1.0

    starts, ends = defaultdict(Counter), defaultdict(Counter)
    for table, splits in ((pairs, (1,)), (triples, (1, 2))):
        for phrase, n in table.items():
            for split in splits:
                starts[len(phrase), split][phrase[:split]] += n
                ends[len(phrase), split][phrase[split:]] += n
    want = {}
    for table, splits in ((pairs, (1,)), (triples, (1, 2))):
        for phrase, n in table.items():
            if len(people[phrase]) >= 5 and (score := min(ratio(table, s, phrase) for s in splits)) >= 10.83:
                want[" ".join(phrase)] = len(phrase), n, len(people[phrase]), pytest.approx(score)
    got = {r.phrase: tuple(r)[1:] for r in jobs.trending_phrases(spark, directory).collect()}
    assert got == want and (want or folder == "odd")


def test_phrases_store_less_than_the_posts(spark):
    """Made-up posts of rare words: only counts of pairs are kept, not every occurrence with its account."""
    rows = [(u, " ".join(f"w{(u * 31 + k * k * 7) % 5_000}" for k in range(20))) for u in range(5_000)]

    def stored() -> int:
        root = session.checkpoint_root(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files)

    before = stored()
    phrases.trending_phrases(spark.createDataFrame(rows, "user_id long, text string"), []).count()
    assert 0 < stored() - before < 2 * sum(len(text) for _, text in rows)


def test_accounts_of_a_common_phrase_are_counted_once(spark):
    """Made-up posts: each of 1,500 accounts uses one phrase in two texts, and 1,500 more posts share none."""
    rows = [(u, f"calm grey harbour {u} {k}") for u in range(1_500) for k in range(2)] + [(u, f"a{u} b{u}") for u in range(1_500)]
    got = {r.phrase: tuple(r)[1:4] for r in phrases.trending_phrases(spark.createDataFrame(rows, "user_id long, text string"), []).collect()}
    assert got["calm grey"] == got["grey harbour"] == (2, 3_000, 1_500)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_spellings(counts: dict[str, int]) -> dict[str, tuple[int, str, int]]:
    uses = Counter()
    for tag, n in counts.items():
        uses[tag.lower()] += n
    joins = {}
    for form, n in uses.items():
        near = [(-m, other) for other, m in uses.items() if m >= 10 * n and abs(len(other) - len(form)) < 2 and one_edit(form, other)]
        if near:
            joins[form] = min(near)[1]

    def last(form: str) -> str:
        return last(joins[form]) if form in joins else form

    ends = {tag: last(tag.lower()) for tag in counts}
    total = Counter()
    for tag, n in counts.items():
        total[ends[tag]] += n
    shown = {end: min((-n, tag) for tag, n in counts.items() if tag.lower() == end)[1] for end in set(ends.values())}
    return {tag: (n, shown[ends[tag]], total[ends[tag]]) for tag, n in counts.items()}


@FOLDERS
def test_spellings(spark, folder):
    directory = data_dir(folder)
    counts = {r.hashtag: r["count"] for r in jobs.hashtag_counts(spark, directory).collect()}
    assert {r.hashtag: tuple(r)[1:] for r in jobs.hashtag_spellings(spark, directory).collect()} == plain_spellings(counts)


def test_spellings_that_join_one_after_another(spark):
    counts = {"#Harbour": 2_000, "#harbour": 500, "#harbor": 100, "#harbr": 9, "#harbar": 3, "#h\U0001f600rbour": 1, "#harbours": 300, "#xarbour,": 1, "#ab": 50, "#ba": 1}
    got = spellings.hashtag_spellings(spark.createDataFrame(list(counts.items()), "hashtag string, count long"))
    assert {r.hashtag: tuple(r)[1:] for r in got.collect()} == plain_spellings(counts)


@FOLDERS
def test_annotator_rates(spark, folder):
    directory = data_dir(folder)
    labels = defaultdict(list)
    for row in jobs.tables.read_tweet_labels(spark, directory).collect():
        if (label := (row.sentiment or "").strip().lower()) in SENTIMENTS:
            labels[row.tweet_id].append((row.annotator, label))
    now = {post: {s: sum(g == s for _, g in given) / len(given) for s in SENTIMENTS} for post, given in labels.items()}
    for _ in range(20):
        mean = {s: sum(p[s] for p in now.values()) / len(now) for s in SENTIMENTS}
        sums, totals = Counter(), Counter()
        for post, given in labels.items():
            for annotator, label in given:
                for s in SENTIMENTS:
                    sums[annotator, s, label] += now[post][s]
                    totals[annotator, s] += now[post][s]
        rate = {(a, s, g): sums[a, s, g] / totals[a, s] if totals[a, s] else 0.0 for a, s in totals for g in SENTIMENTS}
        for post, given in labels.items():
            likely = {s: mean[s] * math.prod(rate[a, s, g] for a, g in given) for s in SENTIMENTS}
            now[post] = {s: x / sum(likely.values()) for s, x in likely.items()}
    rows = jobs.annotator_reliability(spark, directory).collect()
    assert len(rows) == len(rate)
    assert {(r.annotator, r.truth, r.given): r.rate for r in rows} == pytest.approx(rate, abs=1e-9)
    posts = spark.read.parquet(f"{session.job_dir(spark, 'annotator_reliability', directory)}/posts").collect()
    assert len(posts) == len(now)
    for row in posts:
        assert [row[s] for s in SENTIMENTS] == pytest.approx([now[row.tweet_id][s] for s in SENTIMENTS], abs=1e-9)


@FOLDERS
def test_located_posts(spark, folder):
    directory = data_dir(folder)
    rows = jobs._posts(spark, directory).select("tweet_id", "source_file", "user_id", "country").collect()
    named = defaultdict(lambda: defaultdict(set))
    for row in rows:
        if row.country is not None:
            named[row.user_id][row.country].add(row.tweet_id)
    home = {user: min((-len(posts), country) for country, posts in found.items())[1] for user, found in named.items()}
    want = Counter()
    for r in rows:
        country = home.get(r.user_id) if r.country is None else r.country
        want[r.tweet_id, r.source_file, r.user_id, country, "post" if r.country is not None else "author" if country is not None else None] += 1
    assert Counter(map(tuple, jobs.located_posts(spark, directory).collect())) == want
