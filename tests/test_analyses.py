"""Whole analyses on a small made-up dump, checked against plain-Python counts.

The dump is written as JSON lines to a scratch folder and read back through
the dump reader, so the reader, the time parse and the analyses are tested
together.  Every post below is invented for the tests; odd rows (no text,
bad time, no place, repeated lines, a line that is not JSON) are included.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidewatch.operators import ranking as R
from tidewatch.operators import sketches as SK
from tidewatch.operators import tokens as TK
from tidewatch.plans import keywords, trends
from tidewatch.sinks import files
from tidewatch.sources import dumps

STOP = ("the", "a", "and", "")
SUPPLEMENTARY = re.compile("[\U00010000-\U0010FFFF]")


def _post(i, when, text, country="Spain"):
    return {
        "id": i,
        "created_at": when,
        "text": text,
        "user": {"id": 100 + i % 3, "screen_name": f"user{i % 3}"},
        "lang": "en",
        "place": None if country is None else {"country": country},
    }


DAY1 = [
    _post(1, "Mon Feb 3 08:30:00 +0000 2020", "Storm over #Bay and the #Coast asim"),
    _post(2, "Mon Feb 3 09:10:00 +0000 2020", "#Bay #Bay surge asimov asim", "Portugal"),
    _post(3, "Mon Feb 3 22:05:00 +0100 2020", "calm #Coast it's &amp x \U0001F600", None),
    _post(4, "Mon Feb 3 09:10:00 +0000 2020", "#Bay #Bay surge asimov asim", "Portugal"),
    _post(5, "garbage", "#Bay late entry"),
    _post(6, "Mon Feb 3 10:00:00 +0000 2020", None),
    _post(7, "Mon Feb 3 11:00:00 -0500 2020", "Wind #ab #abc #Asim https://x.y/z ASIM"),
]
DAY2 = [
    _post(11, "Tue Feb 4 01:00:00 +0000 2020", "#Coast #Coast #Dune quiet"),
    _post(12, "Tue Feb 4 02:00:00 +0000 2020", "#Dune   dune #Coast"),
    _post(13, "Tue Feb 4 23:59:59 +0000 2020", "#Dune end", "France"),
]


@pytest.fixture(scope="module")
def posts(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("dumps") / "English"
    os.makedirs(folder)
    for name, rows in (("Twitter-Day1.json", DAY1), ("Twitter-Day2.json", DAY2)):
        with open(folder / name, "w", encoding="utf-8") as out:
            for row in rows:
                out.write(json.dumps(row, ensure_ascii=False) + "\n")
            if name.endswith("Day1.json"):
                out.write("{not json\n")
    raw = dumps.read_dumps(spark, [str(folder / "Twitter-Day1.json"), str(folder / "Twitter-Day2.json")])
    return dumps.prepare_posts(raw).cache()


def _all_rows():
    return [(p, "Day1") for p in DAY1] + [(p, "Day2") for p in DAY2]


def _local(when):
    try:
        return datetime.strptime(when, "%a %b %d %H:%M:%S %z %Y")
    except (TypeError, ValueError):
        return None


def _utf16(s):
    return len(s) + len(SUPPLEMENTARY.findall(s))


def _is_tag(t):
    return t.startswith("#") and _utf16(t) > 3 and "https://" not in t and t.lower().strip() not in STOP


def _tags(text):
    return [t for t in (text or "").split(" ")] if text is not None else []


def test_dump_reader_keeps_every_line(posts):
    # ten posts plus one unreadable line, kept as a row of nulls
    assert posts.count() == len(DAY1) + len(DAY2) + 1
    assert sorted(r.batch for r in posts.select("batch").distinct().collect()) == ["Day1", "Day2"]
    assert posts.where(F.col("source_file") == "English/Twitter-Day2.json").count() == 3


def test_word_counts_match_brute_force(posts):
    expected = Counter()
    for p, _ in _all_rows():
        for t in _tags(p["text"]):
            if _utf16(t) > 1 and not t.startswith("&") and "'" not in t and t.lower().strip() not in STOP:
                expected[t] += 1
    got = {r.word: r["count"] for r in trends.word_counts(posts, STOP).collect()}
    assert got == dict(expected)


def test_hashtag_counts_and_top_event_span(posts):
    expected = Counter(t for p, _ in _all_rows() for t in _tags(p["text"]) if _is_tag(t))
    got = {r.hashtag: r["count"] for r in trends.hashtag_counts(posts, STOP).collect()}
    assert got == dict(expected)

    # #Bay and #Coast tie on 5; the key breaks the tie
    span = trends.top_event_span(posts, STOP).collect()
    assert [(r.hashtag, r["count"]) for r in span] == [("#Bay", 5)]
    times = [_local(p["created_at"]) for p, _ in _all_rows() if "#Bay" in _tags(p["text"])]
    times = [t.astimezone(timezone.utc).replace(tzinfo=None) for t in times if t is not None]
    first, last = span[0].first_seen, span[0].last_seen
    assert (first.astimezone(timezone.utc).replace(tzinfo=None), last.astimezone(timezone.utc).replace(tzinfo=None)) == (
        min(times),
        max(times),
    )


def test_top_words_in_hour_range(posts):
    expected = Counter()
    for p, _ in _all_rows():
        local = _local(p["created_at"])
        if local is None or not 8 <= local.hour <= 9:
            continue
        for t in _tags(p["text"]):
            if _utf16(t) > 1 and not t.startswith("&") and "'" not in t and t.lower().strip() not in STOP:
                expected[t] += 1
    want = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    got = [(r.word, r["count"]) for r in trends.top_words(posts, STOP, hours=(8, 9), k=3).collect()]
    assert got == want
    assert trends.top_words(posts, STOP, hours=(22, 2)).count() == 0


def test_keyword_by_country_counts_each_matching_word(posts):
    expected = Counter()
    for p, _ in _all_rows():
        if p["text"] is None:
            continue
        words = [w for w in p["text"].lower().rstrip(" ").split(" ") if w.strip() not in STOP]
        words = [w for w in words if not w.startswith("http://") and "https://" not in w]
        m = sum("asim" in w for w in words)
        if m:
            expected[p["place"]["country"] if p["place"] else None] += m
    got = keywords.keyword_by_country(posts, STOP, "ASIM").collect()
    assert {r.country: r["count"] for r in got} == dict(expected)
    counts = [r["count"] for r in got]
    assert counts == sorted(counts, reverse=True)


def test_keyword_cooccurrence_weights_by_matches(posts):
    expected = Counter()
    for p, _ in _all_rows():
        if p["text"] is None:
            continue
        words = [w for w in p["text"].lower().rstrip(" ").split(" ") if w.strip() not in STOP]
        words = [w for w in words if not w.startswith("http://") and "https://" not in w]
        m = sum("asim" in w for w in words)
        for w in words:
            expected[w] += m
    expected = {w: c for w, c in expected.items() if c}
    got = {r.word: r["count"] for r in keywords.keyword_cooccurrence(posts, STOP, "asim").collect()}
    assert got == expected
    texts = [r.text for r in keywords.keyword_posts(posts, STOP, "asim").collect()]
    assert Counter(texts)[DAY1[1]["text"]] == 4  # two posts of this text, two matching words each


def test_daily_profiles_and_report(posts, tmp_path):
    profiles = trends.daily_hashtag_profiles(posts, STOP, k=2)
    rows = profiles.collect()
    cells = defaultdict(lambda: [0] * 24)
    for p, batch in _all_rows():
        local = _local(p["created_at"])
        if local is None:
            continue
        label = local.strftime("%A %B").upper()
        for t in _tags(p["text"]):
            if _is_tag(t):
                cells[(batch, t, label)][local.hour] += 1
    totals = Counter()
    for (batch, tag, _), hours in cells.items():
        totals[(batch, tag)] += sum(hours)
    for batch in ("Day1", "Day2"):
        ranked = sorted((t for b, t in totals if b == batch), key=lambda t: (-totals[(batch, t)], t))[:2]
        got = sorted((r.rank, r.hashtag) for r in rows if r.batch == batch)
        assert [t for _, t in got] == ranked
    for r in rows:
        assert r.hours == cells[(r.batch, r.hashtag, r.day_label)]

    back = files.write_histogram_reports(profiles, str(tmp_path / "reports")).collect()
    assert sorted(r.batch for r in back) == ["Day1", "Day2"]
    for r in back:
        doc = json.loads(r.report)
        assert all(len(h) == 24 for labels in doc.values() for h in labels.values())


def test_cooccurrence_pairs_match_brute_force(posts):
    expected = Counter()
    for p, _ in _all_rows():
        tags = sorted(set(t for t in _tags(p["text"]) if _is_tag(t)))
        for i, a in enumerate(tags):
            for b in tags[i + 1:]:
                expected[(a, b)] += 1
    got = {(r.hashtag_a, r.hashtag_b): r.posts for r in trends.hashtag_cooccurrence_pairs(posts, STOP).collect()}
    assert got == dict(expected)


def test_ranking_ties_and_nulls(spark):
    counts = spark.createDataFrame(
        [("b", 3), ("a", 3), (None, 3), ("c", 5), ("d", 1)], "key string, count long"
    )
    assert [r.key for r in R.sort_by_count(counts, "key").collect()] == ["c", "a", "b", None, "d"]
    assert [r.key for r in R.top_k(counts, "key", 2).collect()] == ["c", "a"]
    grouped = counts.withColumn("g", F.when(F.col("key").isin("a", "b"), "x").otherwise("y"))
    top = R.top_k_per_group(grouped, ["g"], "key", 1).collect()
    assert sorted((r.g, r.key) for r in top) == [("x", "a"), ("y", "c")]


def test_restrict_to_top_keys_keeps_repeats(spark):
    occ = spark.createDataFrame([(t,) for t in ["x"] * 4 + ["y"] * 3 + ["z"] * 2 + [None] * 5], "hashtag string")
    kept = Counter(r.hashtag for r in R.restrict_to_top_keys(occ, "hashtag", 2).collect())
    assert kept == {None: 5, "x": 4}


def test_sketches_against_exact_answers(spark):
    # one hot key holding a third of the rows, plus a long tail
    rows = [("hot",)] * 3000 + [(f"k{i % 2000}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "key string").repartition(8)
    top = SK.approx_top_items(df, "key", k=3).collect()
    assert top[0].key == "hot" and top[0]["count"] == 3000
    assert {r.key for r in top[1:]} <= {f"k{i}" for i in range(2000)}
    grouped = df.withColumn("g", F.when(F.col("key") == "hot", "a").otherwise("b"))
    est = {r.g: r.distinct for r in SK.approx_distinct_by(grouped, ["g"], "key").collect()}
    assert est["a"] == 1
    assert abs(est["b"] - 2000) / 2000 < 0.05


def test_token_rows_positions(spark):
    df = spark.createDataFrame([(1, "f", "a  b"), (2, "f", None)], "tweet_id long, source_file string, text string")
    got = [(r.tweet_id, r.pos, r.token) for r in TK.token_rows(df).orderBy("tweet_id", "pos").collect()]
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b")]


def _words(text):
    if text is None:
        return []
    lowered = text.lower()
    body = lowered.rstrip(" ")
    if body == "" and lowered != "":
        return []
    return [w for w in body.split(" ") if w.strip("".join(chr(c) for c in range(0x21))) not in STOP
            and not w.startswith("http://") and "https://" not in w]


def test_top_words_if_hashtag_gates_on_exact_hashtag(posts):
    def top(texts, k):
        counts = Counter(w for t in texts for w in _words(t))
        return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]

    all_texts = [p["text"] for p, _ in _all_rows()]
    got = [(r.word, r["count"]) for r in trends.top_words_if_hashtag(posts, STOP, "#Dune", k=5).collect()]
    assert got == top(all_texts, 5)
    # hashtags match case-sensitively: '#dune' never occurs as a hashtag
    assert trends.top_words_if_hashtag(posts, STOP, "#dune", k=5).count() == 0
    tagged = [t for t in all_texts if t is not None and "#Dune" in t.split(" ")]
    got = [(r.word, r["count"]) for r in trends.top_words_if_hashtag(posts, STOP, "#Dune", k=5, scope="tagged").collect()]
    assert got == top(tagged, 5)
    assert trends.top_words_if_hashtag(posts, STOP, "#dune", scope="tagged").count() == 0


def test_user_top_hashtags_match_brute_force(posts):
    from tidewatch.plans import accounts

    posted = Counter(100 + p["id"] % 3 for p, _ in _all_rows())
    used = defaultdict(Counter)
    for p, _ in _all_rows():
        for t in _tags(p["text"]):
            if _is_tag(t):
                used[100 + p["id"] % 3][t] += 1
    for min_posts, k in ((1, 2), (5, 3)):
        want = []
        for user, counts in used.items():
            if posted[user] < min_posts:
                continue
            best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
            want += [(user, posted[user], i + 1, tag, n) for i, (tag, n) in enumerate(best)]
        got = accounts.user_top_hashtags(posts, STOP, k=k, min_posts=min_posts).collect()
        assert sorted(tuple(r) for r in got) == sorted(want)


def _day_label(local):
    return f"{local.strftime('%A').upper()} {local.strftime('%B').upper()}"


def test_hashtag_hour_anomalies_match_brute_force(posts):
    volume, carried = Counter(), Counter()
    for p, batch in _all_rows():
        local = _local(p["created_at"])
        if local is None:
            continue
        cell = (batch, _day_label(local), local.hour)
        volume[cell] += 1
        for t in {t for t in _tags(p["text"]) if _is_tag(t)}:
            carried[cell + (t,)] += 1
    day_posts, day_count = Counter(), Counter()
    for (batch, label, _), n in volume.items():
        day_posts[(batch, label)] += n
    for (batch, label, _, tag), n in carried.items():
        day_count[(batch, label, tag)] += n
    kept = []
    for min_lift, min_count in ((1.0, 1), (1.5, 1), (1.0, 2)):
        want = {}
        for (batch, label, hour, tag), n in carried.items():
            share = n / volume[(batch, label, hour)]
            usual = day_count[(batch, label, tag)] / day_posts[(batch, label)]
            if n >= min_count and share / usual >= min_lift:
                want[(batch, label, hour, tag)] = (n, volume[(batch, label, hour)], share, usual, share / usual)
        got = trends.hashtag_hour_anomalies(posts, STOP, min_lift=min_lift, min_count=min_count).collect()
        got = {(r.batch, r.day_label, r.hour, r.hashtag): (r["count"], r.posts, r.share, r.usual_share, r.lift) for r in got}
        assert got.keys() == want.keys()
        for key, row in want.items():
            assert got[key][:2] == row[:2]
            assert got[key][2:] == pytest.approx(row[2:])
        kept.append(len(want))
    # both thresholds drop some hours of these posts, and keep others
    assert kept[0] > kept[1] > 0 and kept[0] > kept[2] > 0


def test_word_substrings_match_python_slices(spark):
    words = ["asimov", "ab", "", "a\U0001F600b", "aaaa"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    for lo, hi in ((1, 3), (2, 2), (3, 10)):
        got = {r.word: sorted(r.subs) for r in df.select("word", keywords.word_substrings(F.col("word"), lo, hi).alias("subs")).collect()}
        for w in words:
            want = sorted({w[i:i + n] for i in range(len(w)) for n in range(lo, hi + 1) if i + n <= len(w)})
            assert got[w] == want, (w, lo, hi)


def test_watch_terms_equal_brute_force(spark, posts):
    terms = ("asim", "bay", "co", "zz")
    want = Counter()
    for p, _ in _all_rows():
        text = p["text"]
        if text is None:
            continue
        country = (p["place"] or {}).get("country")
        for w in _words(text):
            for t in terms:
                if t in w:
                    want[(t, country)] += 1
    listed = spark.createDataFrame([(t,) for t in terms], "term string")
    got = keywords.watch_terms_by_country(posts, STOP, listed).collect()
    assert {(r.term, r.country): r["count"] for r in got} == dict(want)
    empty = spark.createDataFrame([], "term string")
    assert keywords.watch_terms_by_country(posts, STOP, empty).count() == 0


def test_whole_day_range_keeps_exactly_the_parsed_times(posts):
    from tidewatch.functions import temporal
    from tidewatch.operators.filters import filter_hour_range

    parsed = sum(1 for p, _ in _all_rows() if _local(p["created_at"]) is not None)
    by_hour = posts.where(temporal.hour_in_range("local_ts", 0, 23))
    for lo, hi in ((0, 23), (-1, 30)):
        kept = filter_hour_range(posts, lo, hi)
        assert kept.count() == parsed == by_hour.count()
        assert sorted(r.tweet_id for r in kept.collect()) == sorted(r.tweet_id for r in by_hour.collect())
