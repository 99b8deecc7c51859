"""Topics against ten runs of the Louvain method, and sets of hashtags against all subsets of every post."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.conftest import data_dir
from tidewatch.plans import jobs, topics

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])
LINKS = "a string, b string, weight long"


def modularity(links, group):
    ends, degree, inside = 2 * sum(w for *_, w in links), Counter(), 0
    for a, b, w in links:
        degree[group[a]] += w
        degree[group[b]] += w
        inside += 2 * w * (group[a] == group[b])
    return inside / ends - sum((d / ends) ** 2 for d in degree.values())


def louvain(links, seed):
    """The group of each node: nodes move one at a time while that raises the modularity, then groups become nodes."""
    chance, ends = random.Random(seed), 2 * sum(w for *_, w in links)
    group, near, degree = {n: n for a, b, _ in links for n in (a, b)}, defaultdict(Counter), Counter()
    for a, b, w in links:
        near[a][b] += w
        near[b][a] += w
    for node in near:
        degree[node] = near[node].total()
    while True:
        own, total, moved, order = {n: n for n in near}, Counter(degree), True, sorted(near)
        while moved:
            moved = False
            chance.shuffle(order)
            for node in order:
                weights = Counter({own[node]: 0})
                for other, w in near[node].items():
                    weights[own[other]] += w * (other != node)
                total[own[node]] -= degree[node]
                gain = {g: w - degree[node] * total[g] / ends for g, w in weights.items()}
                best = max(gain, key=gain.get)
                if gain[best] > gain[own[node]] + 1e-9:
                    own[node], moved = best, True
                total[own[node]] += degree[node]
        group = {n: own[g] for n, g in group.items()}
        if len(set(own.values())) == len(near):
            return group
        wider, sizes = defaultdict(Counter), Counter()
        for node, others in near.items():
            sizes[own[node]] += degree[node]
            for other, w in others.items():
                wider[own[node]][own[other]] += w
        near, degree = wider, sizes


@FOLDERS
def test_topics_reach_the_modularity_of_louvain(spark, folder):
    directory = data_dir(folder)
    links = sorted(tuple(r) for r in jobs.hashtag_cooccurrence_pairs(spark, directory).collect())
    counts = {r.hashtag: r["count"] for r in jobs.hashtag_counts(spark, directory).collect()}
    rows = jobs.hashtag_topics(spark, directory).collect()
    topic = {r.hashtag: r.topic for r in rows}
    assert len(rows) == len(topic) and set(topic) == {n for a, b, _ in links for n in (a, b)}
    assert all(r["count"] == counts[r.hashtag] for r in rows)
    members = defaultdict(list)
    for hashtag, name in topic.items():
        members[name].append(hashtag)
    assert all(name == min(of, key=lambda h: (-counts[h], h)) for name, of in members.items())
    assert modularity(links, topic) >= 0.95 * max(modularity(links, louvain(links, seed)) for seed in range(10))


def test_planted_groups_are_found_in_any_order(spark):
    groups = [[f"#{g}{i}" for i in range(6)] for g in "abc"]
    links = [(a, b, 5) for group in groups for a, b in combinations(group, 2)] + [("#a0", "#b0", 1), ("#b1", "#c1", 1)]
    found = []
    for _ in range(2):
        found.append({r.node: r.group for r in topics.communities(spark.createDataFrame(links, LINKS).repartition(3)).collect()})
        links.reverse()
    assert found[0] == found[1] and len(set(found[0].values())) == 3
    assert all(len({found[0][n] for n in group}) == 1 for group in groups)
    assert topics.communities(spark.createDataFrame([], LINKS)).count() == 0


def repeated_sets(baskets, least=5):
    held = Counter(s for items in baskets for n in range(3, len(set(items)) + 1) for s in combinations(sorted(set(items)), n))
    often = {frozenset(s): n for s, n in held.items() if n >= least}
    return {" ".join(sorted(s)): (len(s), n) for s, n in often.items() if not any(s < t and n == m for t, m in often.items())}


@FOLDERS
def test_sets_of_the_posts(spark, folder):
    directory = data_dir(folder)
    baskets = [r.hashtags or [] for r in jobs.extract_hashtags(spark, directory).collect()]
    got = jobs.hashtag_sets(spark, directory).collect()
    assert {r.hashtags: (r.size, r.posts) for r in got} == repeated_sets(baskets) and len({r.hashtags for r in got}) == len(got)


def test_sets_that_overlap_or_are_long(spark):
    chance = random.Random(3)
    baskets = [[f"#{chance.choice('abcdefgh')}" for _ in range(chance.randrange(9))] for _ in range(150)] + [None]
    tagged = spark.createDataFrame([(b,) for b in baskets], "hashtags array<string>")
    want = repeated_sets([b or [] for b in baskets])
    assert len(want) > 50 and {r.hashtags: (r.size, r.posts) for r in topics.hashtag_sets(tagged).collect()} == want
    # A set of 40 has a trillion subsets.
    long = [f"#{i:02}" for i in range(40)]
    copies = spark.createDataFrame([(long,)] * 5 + [(long[:3],)], "hashtags array<string>")
    assert {(r.size, r.posts) for r in topics.hashtag_sets(copies).collect()} == {(40, 5), (3, 6)}
    assert topics.hashtag_sets(tagged.limit(0)).count() == 0
