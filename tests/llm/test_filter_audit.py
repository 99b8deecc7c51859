"""The filter audit against filters applied one by one, on made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import permutations

import pytest

from tidewatch.llm import filter_audit


def plain_audit(docs, good, toxic):
    """Applies all orders to the documents themselves."""
    fails = {}
    for i, (key, text, _) in enumerate(docs):
        text = text or ""
        words = text.encode().split()
        checks = [
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            any(c in text for c in "#$%&*|"),
            any(other < key and (t or "") == text for other, t, _ in docs),
        ]
        fails[i] = {letter for letter, failed in zip("ABCDE", checks) if failed}
    want, shapley = {}, defaultdict(int)
    for part in {p or "" for _, _, p in docs}:
        for order in permutations("ABCDE"):
            left = gone = None
            left, gone = [i for i, d in enumerate(docs) if (d[2] or "") == part], []
            everything = list(left)
            for step, letter in enumerate(order, 1):
                here = [i for i in left if letter in fails[i]]
                redundant = sum(letter in fails[i] for i in gone)
                left, gone = [i for i in left if letter not in fails[i]], gone + here
                lost = [sum(docs[i][0] in kind for i in here) for kind in (good, toxic)]
                want[part, "".join(order), step] = [len(left), len(here), redundant, sum(fails[i] == {letter} for i in everything), *lost]
                shapley[part, letter] += len(here)
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in want.items()}


@pytest.mark.parametrize("trie_texts", [filter_audit.TRIE_TEXTS, 5])
def test_audit_equals_filters_applied_in_turn(spark, monkeypatch, trie_texts):
    monkeypatch.setattr(filter_audit, "TRIE_TEXTS", trie_texts)
    rng = random.Random(0)
    words = [f"word{i}" for i in range(90)]

    def text():
        chosen = rng.choices(words[: rng.choice((20, 90))], k=rng.choice((10, 60, 70)))
        return " ".join(w.upper() if rng.random() < 0.05 else w for w in chosen) + rng.choice(["", "", " #1", " é"])

    texts = [text() for _ in range(40)]
    docs = [(i, rng.choice(texts), rng.choice(["a", "b", None, ""])) for i in range(110)]
    docs += [(200, None, "a"), (201, "", "b"), (202, texts[0] + "x", "a"), (203, texts[0][:-1], "a"), (204, texts[1] * 500, "a"), docs[0]]
    good, toxic = set(range(0, 110, 3)), set(range(0, 110, 5))
    table = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, source string, id int, mask int").repartition(3)
    rows = [(i, 1 if i in good else None, int(i in toxic)) for i in range(110)] + [(0, 0, 0), (999, 1, 1)]
    got = filter_audit.audit_filters(table, spark.createDataFrame(rows, "doc_id long, quality int, toxic int")).collect()
    assert len(got) == 3 * 600
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == plain_audit(docs, good, toxic)


def test_tries_keep_the_smallest_id_of_each_text():
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 8))) for _ in range(500)]
    trie = filter_audit.TextTrie()
    for i in rng.sample(range(500), 500):
        trie.add(texts[i], i)
    assert dict(trie.ends()) == {t: texts.index(t) for t in set(texts)}
    assert trie.texts == len(set(texts))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
