"""Ranked search against scores worked out one document at a time, on made-up rows."""

from __future__ import annotations

import math
import random
import re

import pytest

from tidewatch.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, k):
    held = [(i, plain_terms(t)) for i, t in docs]
    held = [(i, t) for i, t in held if t]
    n, total = len(held), sum(len(t) for _, t in held)
    out = []
    for item, text in items:
        scores = []
        for doc, have in held:
            m, score = 75 + 25 * len(have) * n // total, 0
            for term in plain_terms(text):
                df, tf = sum(term in t for _, t in held), have.count(term)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1_000 * tf + 12 * m))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize(("block", "at_once", "short"), [(4_096, 5_000, 0.02), (7, 3, 0.3)])
def test_ranks_equal_plain_scores(spark, monkeypatch, block, at_once, short):
    for name, value in (("BLOCK_DOCS", block), ("QUERIES_AT_ONCE", at_once), ("SHORT_LIST", short)):
        monkeypatch.setattr(search, name, value)
    rng = random.Random(0)
    words = [f"w{i}" for i in range(40)] + ["The", "the", "Ärger", "x_y", "naïve", "3"]
    odds = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, rng.choice(" ,\n-").join(rng.choices(words, odds, k=rng.randint(1, 40)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "!? .."), (203, docs[3][1]), docs[4], docs[4], (2**60 + 1, docs[3][1]), (None, docs[5][1]), (204, "w1 " * 5_000)]
    items = [(i, " ".join(rng.choices(words, k=6))) for i in range(10)] + [(20, None), (21, "unseen"), (22, "w0 w0 w1")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, query string").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(tuple(r) for r in search.search(table, queries, k=8).collect()) == expected(docs, items, 8)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs, queries).count() == 0
    assert search.search(spark.createDataFrame([(1, "a")], "doc_id long, text string"), queries.limit(0)).count() == 0
