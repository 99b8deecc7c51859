"""Repeated passages against a count of every string, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tidewatch.llm import repeats


def plain(texts: list[bytes], length: int) -> list[tuple[list[tuple[int, int]], bytes]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        edges = [i for i in range(len(text) + 1) if (gone[i] if i < len(text) else 0) != (gone[i - 1] if i else 0)]
        out.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, gone) if not g)))
    return out


@pytest.mark.parametrize(("length", "chunk"), [(40, repeats.CHUNK), (40, 64), (7, 50), (400, repeats.CHUNK)])
def test_removed_bytes_equal_a_count_of_every_string(spark, monkeypatch, length, chunk):
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    rng = random.Random(length)

    def noise(n):
        return "".join(rng.choices("abcdefgh é\n", k=n))

    passages = [noise(length + extra) for extra in (-1, 0, 1, length // 3, 3 * length)]
    texts = [noise(rng.randint(0, 2 * length)) + rng.choice(passages) + noise(rng.randint(0, length)) for _ in range(40)]
    texts += [texts[0], texts[0], texts[1][:-3], texts[2] + "x", "a" * 3 * length, "ab" * 2 * length, "b" * length, passages[1], None, "", "é"]
    texts += [noise(10) + passages[4] * 2 + passages[3]]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, kept string, row int").repartition(3)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, length).collect()}
    raw = [(t or "").encode() for t in texts]
    for i, (spans, kept) in enumerate(plain(raw, length)):
        assert [tuple(s) for s in got[i].removed] == spans, i
        assert (bytes(got[i].kept), got[i].n_bytes) == (kept, len(raw[i])), i


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
