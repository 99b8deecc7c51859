"""Cascades, threads and influence against plain-Python walks and a dense solution."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import data_dir
from tidewatch.operators.chains import chain_ends
from tidewatch.plans import jobs, spread

POSTS = "tweet_id long, user_id long, text string, ts timestamp"
LINKS = "tweet_id long, source_id long, source_user_id long"


def walk(links: dict[int, int | None], start: int) -> tuple[int, int] | None:
    """Where the links lead from ``start`` and in how many steps; None for a circle."""
    at, steps, seen = start, 0, set()
    while links.get(at) is not None:
        if at in seen:
            return None
        seen.add(at)
        at, steps = links[at], steps + 1
    return at, steps


@pytest.fixture(scope="module")
def odd_links():
    """A long chain, a star, a missing source, two circles and a tail that runs into one."""
    links: dict[int, int | None] = {i: i - 1 for i in range(1, 70)}
    links |= {i: 200 for i in range(201, 230)} | {300: None, 301: 300}
    links |= {400: 401, 401: 402, 402: 400, 403: 400, 404: 403, 500: 500}
    return links


def test_chains_equal_a_walk(spark, odd_links):
    table = spark.createDataFrame(list(odd_links.items()), "a long, b long")
    got = {r.node: r.end if r.end is None else (r.end, r.steps) for r in chain_ends(table, "a", "b").collect()}
    assert got == {a: walk(odd_links, a) for a, b in odd_links.items() if b is not None}
    assert chain_ends(table.limit(0), "a", "b").count() == 0


def spread_of(tags: dict[int, set[str]], links: dict[int, int | None]) -> dict[str, tuple]:
    found = defaultdict(list)
    for post, carried in tags.items():
        for tag in carried:
            found[tag].append((post in links, walk(links, post)))
    out = {}
    for tag, rows in found.items():
        originals = [end for _, end in rows if end]
        sizes = defaultdict(int)
        for original, _ in originals:
            sizes[original] += 1
        out[tag] = (len(rows), sum(r for r, _ in rows), len(sizes), max(sizes.values(), default=0), max((d for _, d in originals), default=0))
    return out


def test_spread_of_odd_links(spark, odd_links):
    posts = [(i, 1, f"#even{i % 2} x #all" if i != 500 else "#circle", None) for i in (*range(0, 70), *range(200, 230), 300, 301, *range(400, 405), 500)]
    frame = spark.createDataFrame(posts + posts[:9] + [(7, 1, None, None)], POSTS)
    links = spark.createDataFrame([(a, b, 1) for a, b in odd_links.items()], LINKS)
    got = {r.hashtag: tuple(r)[1:] for r in spread.hashtag_reshare_spread(frame, links, ["the"]).collect()}
    assert got == spread_of({i: {t for t in text.split() if t[0] == "#"} for i, _, text, _ in posts}, odd_links)
    assert got["#circle"] == (1, 1, 0, 0, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spread_and_threads_of_tables(spark, folder):
    directory = data_dir(folder)
    links = {kind: {r.tweet_id: r.source_id for r in jobs.tables.read_tweet_links(spark, directory, kind).collect()} for kind in ("retweet", "reply")}
    tags = defaultdict(set)
    for row in jobs.extract_hashtags(spark, directory).collect():
        tags[row.tweet_id].update(row.hashtags)
    got = {r.hashtag: tuple(r)[1:] for r in jobs.hashtag_reshare_spread(spark, directory).collect()}
    assert got == spread_of(tags, links["retweet"])

    threads = defaultdict(dict)
    for post in links["reply"]:
        if (end := walk(links["reply"], post)) and end[0] != post:
            threads[end[0]][post] = end[1]
    rows = defaultdict(list)
    for row in jobs._posts(spark, directory).select("tweet_id", "user_id", "ts").collect():
        rows[row.tweet_id].append(row)
    want = set()
    for root, posts in threads.items():
        written = [row for post in posts for row in rows[post]]
        last = max((r.ts for r in written if r.ts), default=None)
        want.add((root, len(posts), sum(d == 1 for d in posts.values()), max(posts.values()), len({r.user_id for r in written}), last))
    got = [tuple(r) for r in jobs.discussion_threads(spark, directory).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_influence_equals_a_dense_solution(spark, folder):
    directory = data_dir(folder)
    authors = {(r.tweet_id, r.user_id) for r in jobs.tables.read_posts(spark, directory).select("tweet_id", "user_id").collect()}
    sources = {r.tweet_id: r.source_user_id for r in jobs.tables.read_tweet_links(spark, directory, "retweet").collect()}
    votes = [(user, sources[post]) for post, user in authors if post in sources and sources[post] != user]
    accounts = sorted({u for _, u in authors} | {v for _, v in votes})
    at = {user: i for i, user in enumerate(accounts)}
    n = len(accounts)
    counts = np.zeros((n, n))
    for voter, account in votes:
        counts[at[account], at[voter]] += 1
    cast = counts.sum(axis=0)
    passed = np.where(cast > 0, counts / np.maximum(cast, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    got = {r.user_id: r for r in jobs.influential_accounts(spark, directory).collect()}
    assert sorted(got) == accounts
    assert {u: r.reshared for u, r in got.items()} == dict(zip(accounts, counts.sum(axis=1)))
    assert [got[u].influence for u in accounts] == pytest.approx(want, rel=1e-7)
    assert sum(r.influence for r in got.values()) == pytest.approx(1) and min(r.influence for r in got.values()) >= 0.15 / n * (1 - 1e-12)


def test_influence_without_votes(spark):
    posts = spark.createDataFrame([(1, 7, "a", None), (2, 8, "b", None), (2, 8, "b", None)], POSTS)
    rows = spread.influential_accounts(posts, spark.createDataFrame([(1, None, 7)], LINKS)).collect()
    assert sorted(tuple(r) for r in rows) == [(7, 0, 0.5), (8, 0, 0.5)]
    assert spread.influential_accounts(posts.limit(0), spark.createDataFrame([], LINKS)).count() == 0
