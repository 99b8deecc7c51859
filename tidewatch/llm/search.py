"""Ranked keyword search over all documents for a set of queries, without an index kept on disk.

Each task indexes its own documents, some thousands at a time, for the queries'
terms alone: a posting list of documents and score parts for every term.  For a
query, the short lists are summed up first, term at a time, which gives one list
of partial scores.  From there on documents are the unit: one stays a candidate
only while its partial score and the greatest parts that the remaining long
lists could add reach the query's k-th best score so far, and long lists are
read at candidates alone.  Pruning is exact, ties included.

Scores are whole numbers.  A term's weight falls with the number of documents
that hold it; a document's part for a term grows with its occurrences, less so
for longer documents.

Defined results: terms are runs of ASCII letters, digits and all characters
beyond ASCII, and only A-Z are lower-cased; a null or empty text has none.
Equal scores rank by document id; rows without an id are counted but never
found; repeated rows are found each.  Columns besides id and text are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries answered in one pass over the documents; more take further passes.
QUERIES_AT_ONCE = 5_000
#: Documents indexed together, at most so many words of them.
BLOCK_DOCS = 4_096
BLOCK_WORDS = 4_000_000
#: Lists that hold at most this share of a block's documents are summed up first.
SHORT_LIST = 0.02

KEPT = bytes([*b"0123456789", *b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", *b"abcdefghijklmnopqrstuvwxyz"])
#: Lower-cases A-Z and turns every other ASCII character that isn't part of a term into a space.
TERM_BYTES = bytes(b if b >= 0x80 or b in KEPT else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split() if text else []


class TermStatistics:
    """What scoring needs to know of all documents: their number, their terms, and how many hold each query term."""

    def __init__(self, documents: int, total_terms: int, holding: np.ndarray):
        self.documents, self.total_terms = documents, total_terms
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)

    def parts(self, term: np.ndarray, occurrences: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The score part of each entry: a term's weight times how much its occurrences count in a text of that length."""
        norm = 100 - 25 + (25 * length * self.documents) // max(self.total_terms, 1)
        return self.weights[term] * ((1_000_000_000 * occurrences) // (1_000 * occurrences + 12 * norm))


class Postings:
    """Posting lists of a block of documents: ``docs[starts[t]:starts[t + 1]]`` hold term ``t``, each with its part."""

    def __init__(self, found: list[Counter], lengths: np.ndarray, statistics: TermStatistics):
        sizes = np.array([len(c) for c in found], np.int64)
        term = np.fromiter((t for c in found for t in c), np.int64, sizes.sum())
        occurrences = np.fromiter((n for c in found for n in c.values()), np.int64, sizes.sum())
        docs = np.repeat(np.arange(len(found)), sizes)
        order = np.argsort(term, kind="stable")
        self.docs, self.n_docs = docs[order], len(found)
        self.parts = statistics.parts(term, occurrences, lengths[docs])[order]
        self.starts = np.searchsorted(term[order], np.arange(len(statistics.weights) + 1))

    def best(self, query: list[tuple[int, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``least`` and more than 0, and their scores.  ``query`` has terms and their repeats."""
        lists = [(slice(self.starts[t], self.starts[t + 1]), repeats) for t, repeats in query if self.starts[t] < self.starts[t + 1]]
        scores = np.zeros(self.n_docs, np.int64)
        long = []
        for entries, repeats in lists:
            if entries.stop - entries.start <= SHORT_LIST * self.n_docs:
                scores[self.docs[entries]] += repeats * self.parts[entries]
            else:
                long.append((repeats * int(self.parts[entries].max()), entries, repeats))
        long.sort(key=lambda item: -item[0])
        to_come = sum(bound for bound, _, _ in long)
        candidates = np.flatnonzero(scores + to_come >= max(least, 1))
        for bound, entries, repeats in long:
            docs = self.docs[entries]
            at = np.minimum(np.searchsorted(docs, candidates), len(docs) - 1)
            scores[candidates] += np.where(docs[at] == candidates, repeats * self.parts[entries][at], 0)
            to_come -= bound
            candidates = candidates[scores[candidates] + to_come >= max(least, 1)]
        return candidates, scores[candidates]


def _blocks(batches: Iterator[pd.DataFrame], numbers: dict[bytes, int]) -> Iterator[tuple[np.ndarray, list[Counter], np.ndarray]]:
    """Ids, occurrences of query terms and lengths of some thousand documents at a time."""
    ids, found, lengths, words = [], [], [], 0
    for batch in batches:
        for key, text in zip(batch.id, batch.text, strict=True):
            parts = terms(text)
            if parts:
                counted = Counter(map(numbers.get, parts))
                counted.pop(None, None)
                ids.append(key)
                found.append(counted)
                lengths.append(len(parts))
                words += len(parts)
            if len(ids) >= BLOCK_DOCS or words >= BLOCK_WORDS:
                yield np.array(ids), found, np.array(lengths, np.int64)
                ids, found, lengths, words = [], [], [], 0
    if ids:
        yield np.array(ids), found, np.array(lengths, np.int64)


def _statistics(docs: DataFrame, numbers: dict[bytes, int]) -> TermStatistics:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, documents, total = np.zeros(len(numbers), np.int64), 0, 0
        for _, found, lengths in _blocks(batches, numbers):
            documents, total = documents + len(found), total + int(lengths.sum())
            holding += np.bincount(np.fromiter((t for c in found for t in c), np.int64), minlength=len(numbers))
        yield pd.DataFrame({"term": np.arange(-2, len(numbers)), "n": np.concatenate([[documents, total], holding])})

    sums = docs.mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    n = {row.term: row.n for row in sums.collect()}  # one row for each query term
    return TermStatistics(n.get(-2, 0), n.get(-1, 0), np.array([n.get(t, 0) for t in range(len(numbers))]))


def _search(docs: DataFrame, queries: list[tuple[int, str | None]], k: int) -> DataFrame:
    """``query``, ``rank``, ``id`` and ``score`` for at most ``QUERIES_AT_ONCE`` queries."""
    split = {query: Counter(terms(text)) for query, text in queries}
    numbers = {term: i for i, term in enumerate(sorted(set().union(*split.values())))}
    numbered = {query: [(numbers[t], n) for t, n in counted.items()] for query, counted in split.items()}
    shared = docs.sparkSession.sparkContext.broadcast((numbers, numbered, _statistics(docs, numbers)))  # bounded by QUERIES_AT_ONCE

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, numbered, statistics = shared.value
        best = {query: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for query in numbered}
        for ids, found, lengths in _blocks(batches, numbers):
            postings = Postings(found, lengths, statistics)
            for query, wanted in numbered.items():
                scores, docs = best[query]
                at, more = postings.best(wanted, int(scores[-1]) if len(scores) == k else 1)
                if len(at):
                    scores, docs = np.concatenate([scores, more]), np.concatenate([docs, ids[at]])
                    order = np.lexsort((docs, -scores))[:k]
                    best[query] = scores[order], docs[order]
        for query, (scores, docs) in best.items():
            if len(scores):
                yield pd.DataFrame({"query": query, "id": docs, "score": scores})

    found = docs.where("id is not null").mapInPandas(rank, "query long, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "doc_id", text_column: str = "text", query_column: str = "item_id") -> DataFrame:
    """The ``k`` documents that score highest for each query: the query's id, ``rank`` from 1, the document's id and ``score``.

    ``queries`` has ``query_column`` and ``text``.  They are sent to every task, ``QUERIES_AT_ONCE`` at a time.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    asked = queries.select(F.col(query_column).alias("key"), "text")
    passes = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    result = None
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("key", "text"), F.lit(passes)) == number).collect()
        keys = docs.sparkSession.createDataFrame([(i, row.key) for i, row in enumerate(part)], f"query long, key {asked.schema['key'].dataType.simpleString()}")
        ranked = _search(texts, [(i, row.text) for i, row in enumerate(part)], k).join(F.broadcast(keys), "query")
        ranked = ranked.select(F.col("key").alias(query_column), "rank", F.col("id").alias(id_column), "score")
        result = ranked if result is None else result.unionByName(ranked)
    return result
