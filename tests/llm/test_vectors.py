"""Operators on embeddings and urls against brute force, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.llm import embedding_links, neighbours, urls


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(60, 16))
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(np.concatenate([base, base[:30] + 0.03 * rng.normal(size=(30, 16)), base[:5]]))]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, base[0].tolist(), None)]
    return rows, spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, copies string")


def _cosines(rows):
    good = [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    x = np.array([r[1] for r in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return [r[0] for r in good], [r[2] for r in good], x @ x.T


def test_links_equal_brute_force(spark, vectors):
    rows, table = vectors
    ids, labels, cosines = _cosines(rows)
    near = {a: {b for j, b in enumerate(ids) if i != j and labels[i] == labels[j] is not None and cosines[i, j] >= 0.98} for i, a in enumerate(ids)}
    got = {r.vec_id: r for r in embedding_links.similar_vectors(table).collect()}
    assert {i: r.n_links for i, r in got.items()} == {r[0]: len(near.get(r[0], ())) for r in rows}
    group = {r[0]: r[0] for r in rows}
    while (new := {i: min([group[i], *(group[j] for j in near.get(i, ()))]) for i in group}) != group:
        group = new
    assert {i: r.component_id for i, r in got.items()} == group
    assert embedding_links.similar_vectors(table.limit(0)).count() == 0


def test_links_are_found_between_vectors_with_a_large_common_part(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(1_000, 32))
    turned = 0.8 * base + 0.6 * rng.normal(size=base.shape)
    x = np.concatenate([base, turned]) + 4 * np.ones(32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = int((x @ x.T >= 0.98).sum()) - len(x)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = embedding_links.similar_vectors(table).agg(F.sum("n_links")).first()[0]
    assert links > 1_000 and 0.995 * links <= found <= links


@pytest.mark.parametrize("block_rows", [neighbours.BLOCK_ROWS, 7])
def test_neighbours_equal_brute_force(vectors, monkeypatch, block_rows):
    rows, table = vectors
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 3 if block_rows == 7 else neighbours.BLOCK_QUERIES)
    ids, _, cosines = _cosines(rows)
    got = neighbours.nearest(table, F.col("vec_id") % 10 == 0, k=5, recall=1.0, leaf_sample=5 if block_rows == 7 else 50).collect()
    for at, i in enumerate(ids):
        if i % 10 == 0:
            order = sorted((-round(cosines[at, j], 12), b) for j, b in enumerate(ids) if b != i)[:5]
            mine = sorted((r for r in got if r.query_id == i), key=lambda r: r["rank"])
            assert [r.vec_id for r in mine] == [b for _, b in order]
            assert [r.score for r in mine] == pytest.approx([-c for c, _ in order])
    few = neighbours.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_rules_and_reputation_judge_urls(spark):
    pages = [(f"https://Bad.pills.example/{i}", 1) for i in range(40)] + [(f"http://good.news.example/{i}", 0) for i in range(40)]
    labelled = spark.createDataFrame(pages, "url string, bad int")
    tested = [
        "http://bad.pills.example/x?q",
        "http://good.news.example",
        "http://new.site.example/",
        "ftp://a.ok.org#top",
        "http://a.ok.org/?x",
        "http://b.ok.org/no/1?x#y",
        "no host",
        None,
    ]
    rows = spark.createDataFrame([(i, u, "r") for i, u in enumerate(tested)], "page_id int, url string, rule string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in urls.judge(rows, labelled, [("allow", "org/"), ("block", "ok.org/no/")]).orderBy("page_id").collect()]
    assert got == [
        ("bad.pills.example", "/x", None, "block"),
        ("good.news.example", "", None, "allow"),
        ("new.site.example", "/", None, "allow"),
        ("a.ok.org", "", None, "allow"),
        ("a.ok.org", "/", "org/", "allow"),
        ("b.ok.org", "/no/1", "ok.org/no/", "block"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]
