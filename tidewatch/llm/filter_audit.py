"""How a chain of document filters interacts: what each filter removes in every possible order.

The filters, by letter: A fewer than 50 words; B fewer than 65 different words
in 100; C more than 5 capital letters A-Z in 100 characters; D a character used
in markup or code; E the same text as a document with a smaller id.

A document's failures are one small bit mask, worked out once.  Only counts of
masks are needed to tell what happens in any of the 120 orders, so the number of
orders never touches the documents.

Copies are found with compressed tries of whole texts, which keep the smallest
id at the end of each text.  Every task first puts its own texts in tries, so
that a text with millions of copies leaves it once; the texts that remain are
dealt by ranges of their first characters, and within ranges that many texts
share by a hash of the rest, and each task joins the texts of its range in one trie.

Defined results: a null text counts as empty, a null part as the empty string;
rows without an id rank after all others; rows that repeat an id and its text
are no copies of each other; labels that repeat an id count if any of them does.
An empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import saved

FILTERS = "ABCDE"
CAPITALS = string.ascii_uppercase.encode()
MARKS = re.compile(rb"[#$%&*|]")
#: Bytes and texts that a task's trie holds at most before it is passed on, and that one range should have.
TRIE_BYTES = 32 << 20
TRIE_TEXTS = 100_000
#: First characters that texts are dealt by.
PREFIX = 32
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def own_failures(text: str | None) -> int:
    """The filters A to D that a text fails, as bits 0 to 3."""
    raw = (text or "").encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    fails = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * capitals > 5 * len(text or ""),
        MARKS.search(raw) is not None,
    )
    return sum(failed << bit for bit, failed in enumerate(fails))


class _Node:
    __slots__ = ("label", "least", "inner")

    def __init__(self, label: str, least: int | None, inner: dict[str, _Node]):
        self.label, self.least, self.inner = label, least, inner


def _shared_length(label: str, text: str, at: int) -> int:
    """How many characters of ``label`` stand in ``text`` from ``at`` on."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A compressed trie of whole texts with the smallest id of each."""

    def __init__(self) -> None:
        self.root, self.size, self.texts = _Node("", None, {}), 0, 0

    def add(self, text: str, key: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            below = node.inner.get(text[at])
            if below is None:
                below = node.inner[text[at]] = _Node(text[at:], None, {})
                self.size += len(text) - at
                at = len(text)
            elif text.startswith(below.label, at):
                at += len(below.label)
            else:
                shared = _shared_length(below.label, text, at)
                fork = node.inner[text[at]] = _Node(below.label[:shared], None, {below.label[shared]: below})
                below.label = below.label[shared:]
                below, at = fork, at + shared
            node = below
        self.texts += node.least is None
        node.least = key if node.least is None else min(node.least, key)

    def ends(self) -> Iterator[tuple[str, int]]:
        """Every text and its smallest id."""
        waiting = [("", self.root)]
        while waiting:
            before, node = waiting.pop()
            text = before + node.label
            if node.least is not None:
                yield text, node.least
            waiting += [(text, below) for below in node.inner.values()]


def first_of_each_text(docs: DataFrame) -> DataFrame:
    """The smallest ``id`` of each different text of ``docs`` (``id``, ``text``), with a ``digest`` of the text."""

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = TextTrie()
        for batch in batches:
            for key, text in zip(batch.id, batch.text, strict=True):
                trie.add(text, key)
                if trie.size >= TRIE_BYTES or trie.texts >= TRIE_TEXTS:
                    yield from frames(trie)
                    trie = TextTrie()
        yield from frames(trie)

    def frames(trie: TextTrie) -> Iterator[pd.DataFrame]:
        texts, ids, size = [], [], 0
        for text, least in trie.ends():
            texts.append(text)
            ids.append(least)
            size += len(text)
            if size >= TRIE_BYTES // 8:
                yield pd.DataFrame({"id": ids, "text": pd.Series(texts, dtype=object)})
                texts, ids, size = [], [], 0
        if ids:
            yield pd.DataFrame({"id": ids, "text": pd.Series(texts, dtype=object)})

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = TextTrie()
        for batch in batches:
            for key, text in zip(batch.id, batch.text, strict=True):
                trie.add(text, key)
        yield from frames(trie)

    different = docs.mapInPandas(own, "id long, text string")
    size = docs.agg(F.count("*").alias("texts"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    ranges = 1 + max(size.texts // TRIE_TEXTS, size.bytes // TRIE_BYTES)
    dealt = different.repartitionByRange(ranges, F.substring("text", 1, PREFIX), F.xxhash64("text"))
    return dealt.mapInPandas(joined, "id long, text string").select("id", F.xxhash64("text").alias("digest"))


def _effects() -> tuple[list[tuple[str, int]], np.ndarray]:
    """Each order and step, and for each measure but the last two which masks count there."""
    steps, effects = [], []
    masks = np.arange(1 << len(FILTERS))
    for order in permutations(range(len(FILTERS))):
        gone = np.zeros(len(masks), bool)
        for step, bit in enumerate(order, 1):
            fails = masks >> bit & 1 == 1
            steps.append(("".join(FILTERS[b] for b in order), step))
            effects.append([~gone & ~fails, ~gone & fails, gone & fails, masks == 1 << bit])
            gone |= fails
    return steps, np.array(effects, np.int64)


def audit_filters(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source") -> DataFrame:
    """One row for each part, ``filter_order`` and ``step`` with what the step's filter does there.

    ``kept`` documents are left after it, ``removed`` go here, ``redundant`` would have but were gone, ``unique_fails``
    fail this filter alone.  ``good_lost`` and ``toxic_lost`` are those removed here that ``labels`` calls good or toxic.
    ``shapley`` sums what the filter removes over all orders.
    """
    texts = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
    )

    @F.pandas_udf("int")
    def failures(column: pd.Series) -> pd.Series:
        return pd.Series([own_failures(t) for t in column], dtype="int32")

    judged = texts.select("id", "part", F.xxhash64("text").alias("digest"), failures("text").alias("mask"))
    firsts = first_of_each_text(texts.select("id", "text")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col(id_column).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.when(F.col("first"), 0).otherwise(1 << FILTERS.index("E"))
    mask = (F.col("mask") + copy).alias("mask")
    cells = judged.join(firsts, ["id", "digest"], "left").join(known, "id", "left").groupBy("part", mask).agg(
        F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    by_part = saved(cells.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells")))  # 32 cells at most

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps, effects = _effects()
        orders, numbers = zip(*steps, strict=True)
        letters = np.array([FILTERS.index(order[step - 1]) for order, step in steps])
        for batch in batches:
            for part, found in zip(batch.part, batch.cells, strict=True):
                sizes = np.zeros((len(effects[0][0]), 3), np.int64)
                for cell in found:
                    sizes[cell["mask"]] = cell["docs"], cell["good"], cell["toxic"]
                counts, lost = effects @ sizes[:, 0], effects[:, 1] @ sizes[:, 1:]
                shapley = np.array([counts[letters == letter, 1].sum() for letter in range(len(FILTERS))])[letters]
                columns = dict(zip(MEASURES, [*counts.T, *lost.T, shapley], strict=True))
                yield pd.DataFrame({"part": part, "filter_order": orders, "step": numbers, **columns})

    return by_part.mapInPandas(expand, "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in MEASURES))
