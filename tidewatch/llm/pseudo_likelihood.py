"""Scores texts by how well each word is predicted from the words on both sides of it.

A small network reads two words before and two after a masked word and gives
the masked word's probability, first of its class and then within the class.
Its vocabulary comes from the word counts of all documents, and every document
takes part in training: tasks train on masked words of their own documents and
the weights are averaged after each round.  The most frequent words have ids of
their own in it; all others share ids, and the number of times that each of them
occurs in all documents gives its probability among the words of its id.  A
document's score is the sum of the conditional log-probabilities of all its words.

Defined results: a null or empty text has no words and a score of 0; repeated
rows score alike; an empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import hashes, saved, strings

CLASSES, CLASS_WORDS = 32, 64
VOCABULARY = CLASSES * CLASS_WORDS
#: Ids of the most frequent words; other words share the rest by a hash.
FREQUENT = 1_536
#: Most frequent words whose counts every task gets; those of all others are joined by word.
COMMON = 100_000
AROUND = np.array([-2, -1, 1, 2])
WIDTH, HIDDEN = 8, 16
#: Positions computed together.
POSITIONS = 8_192
#: A word's id, the log of its count if its id is shared, and whether that count is still to be joined, by the hash.
ENTRY = np.dtype([("id", "<u2"), ("log", "f8"), ("rare", "?"), ("hash", "i8")])
WORDS_AT_ONCE = 100_000
#: That of Spark's ``xxhash64``, by which counts are joined.
HASH_SEED = 42
#: Different words a task counts before it passes their counts on.
COUNTED_WORDS = 500_000


class WindowNetwork:
    """Predicts a masked word from its neighbours.  Id ``VOCABULARY`` stands for the outside of a text."""

    SHAPES = {
        "embedding": (VOCABULARY + 1, WIDTH),
        "mixing": (len(AROUND) * WIDTH, HIDDEN),
        "mixing_bias": (HIDDEN,),
        "classes": (HIDDEN, CLASSES),
        "classes_bias": (CLASSES,),
        "words": (CLASSES, HIDDEN, CLASS_WORDS),
        "words_bias": (CLASSES, CLASS_WORDS),
    }

    def __init__(self, flat: np.ndarray | None = None, seed: int = 0):
        size = sum(int(np.prod(shape)) for shape in self.SHAPES.values())
        self.flat = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32) if flat is None else flat.copy()
        self.squares = np.full(size, 1e-6, np.float32)
        self.weights = self._views(self.flat)

    def _views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        views, at = {}, 0
        for name, shape in self.SHAPES.items():
            views[name] = flat[at : at + int(np.prod(shape))].reshape(shape)
            at += int(np.prod(shape))
        return views

    def start_from(self, counts: np.ndarray) -> None:
        """Lets each id be as likely as its count says, whatever its neighbours are, until training tells more."""
        by_class = counts.reshape(CLASSES, CLASS_WORDS)
        self.weights["words_bias"][:] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        self.weights["classes_bias"][:] = np.log(by_class.sum(axis=1) / by_class.sum())

    def _forward(self, ids: np.ndarray, positions: np.ndarray, gradients: dict[str, np.ndarray] | None = None) -> np.ndarray:
        """Log-probability of the word at each position; adds to ``gradients`` if given.

        Positions are sorted by the class of their word, so that each class is a slice; from the hidden layer on, they are columns.
        """
        w, order = self.weights, np.argsort(ids[positions] // CLASS_WORDS, kind="stable")
        positions, columns = positions[order], np.arange(len(positions))
        around = ids[positions[:, None] + AROUND]
        inputs = w["embedding"][around].reshape(len(positions), -1)
        hidden = np.ascontiguousarray(np.tanh(inputs @ w["mixing"] + w["mixing_bias"]).T)
        word_class, word = np.divmod(ids[positions], CLASS_WORDS)
        edges = np.searchsorted(word_class, np.arange(CLASSES + 1))
        found, error = _softmax(w["classes"].T @ hidden + w["classes_bias"][:, None], word_class, columns)
        if gradients is not None:
            error[word_class, columns] -= 1
            gradients["classes"] += hidden @ error.T
            gradients["classes_bias"] += error.sum(axis=1)
            back = w["classes"] @ error
        for k in range(CLASSES):
            of = slice(edges[k], edges[k + 1])
            if of.start == of.stop:
                continue
            at = word[of], columns[: of.stop - of.start]
            in_class, error = _softmax(w["words"][k].T @ hidden[:, of] + w["words_bias"][k][:, None], *at)
            found[of] += in_class
            if gradients is not None:
                error[at] -= 1
                gradients["words"][k] += hidden[:, of] @ error.T
                gradients["words_bias"][k] += error.sum(axis=1)
                back[:, of] += w["words"][k] @ error
        if gradients is not None:
            back *= 1 - hidden * hidden
            gradients["mixing"] += (back @ inputs).T
            gradients["mixing_bias"] += back.sum(axis=1)
            to_inputs = (back.T @ w["mixing"].T).reshape(-1, WIDTH)
            for i in range(WIDTH):
                gradients["embedding"][:, i] += np.bincount(around.ravel(), to_inputs[:, i], VOCABULARY + 1)
        out = np.empty_like(found)
        out[order] = found
        return out

    def train(self, ids: np.ndarray, positions: np.ndarray, rate: float = 0.05) -> None:
        for first in range(0, len(positions), POSITIONS):
            some = positions[first : first + POSITIONS]
            flat = np.zeros_like(self.flat)
            self._forward(ids, some, self._views(flat))
            flat /= len(some)
            self.squares += flat * flat
            self.flat -= rate * flat / np.sqrt(self.squares)

    def log_probabilities(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        parts = [self._forward(ids, positions[i : i + POSITIONS]) for i in range(0, len(positions), POSITIONS)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)


def _softmax(x: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-probabilities at the given places, and all probabilities; those of each column sum to 1."""
    x -= x.max(axis=0)
    wanted = x[rows, columns]
    np.exp(x, out=x)
    total = x.sum(axis=0)
    x /= total
    return wanted - np.log(total), x


def _joined(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts with the outside between them, the positions of words, and the words in each text."""
    outside = np.full(2, VOCABULARY, np.int32)
    each = [np.frombuffer(t, "<u2") for t in texts]
    ids = np.concatenate([outside, *(part for ids in each for part in (ids, outside))]).astype(np.int32)
    return ids, np.flatnonzero(ids != VOCABULARY), np.array([len(x) for x in each], np.int64)


def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """How often each ``word`` occurs in all texts, lower-cased."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.text.dropna():
                seen.update(text.lower().split())
                if len(seen) > COUNTED_WORDS:
                    yield pd.DataFrame({"word": strings(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": strings(seen), "n": list(seen.values())})

    counts = docs.select(F.col(text_column).alias("text")).mapInPandas(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def common_words(counts: DataFrame) -> dict[str, int]:
    """The most frequent words in order, and how often they occur: at most ``COMMON``, whatever the number of partitions.

    Words are counted by size class first, so that only whole classes are fetched.  If the top classes are too small
    or too large for that, the words of the next class are ranked on the executors.
    """
    size = F.floor(8 * F.log2("n"))
    fetched, least = 0, None
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # a few hundred at most
        if fetched + row["count"] > COMMON and fetched >= FREQUENT:
            break
        fetched, least = fetched + row["count"], row["size"]
        if fetched > COMMON:
            break
    if least is None:
        return {}
    wanted = counts.filter(size >= least)
    if fetched > COMMON:
        wanted = saved(wanted.orderBy(F.desc("n"), "word").limit(COMMON))
    rows = wanted.toArrow().to_pandas().sort_values(["n", "word"], ascending=[False, True])
    return dict(zip(rows.word, map(int, rows.n), strict=True))


def by_hash(words: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of ``words`` in order, with the rank of each word and the log of its count."""
    found = hashes(words, HASH_SEED)
    order = np.argsort(found)
    return found[order], order, np.log(np.array(list(words.values()), float))[order]


def masked_steps(number: int, rounds: int, masked_every: int) -> range:
    """The first words that a round masks; all rounds together begin at each of ``masked_every`` words."""
    return range(number % masked_every, masked_every, rounds)


def score(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rounds: int = 2, masked_every: int = 8) -> DataFrame:
    """Each row's id, ``n_words``, ``log_likelihood`` (the sum over its words) and ``per_word`` (null without words).

    Training masks one word in ``masked_every`` at a time; the rounds share these steps, so that every word is masked once.
    """
    context = docs.sparkSession.sparkContext
    counts = saved(word_counts(docs, text_column))
    common = context.broadcast(by_hash(common_words(counts)))  # bounded by COMMON

    @F.pandas_udf("ids binary, logs double, others array<long>")
    def encode(texts: pd.Series) -> pd.DataFrame:
        known, ranks, known_logs = common.value
        rows = []

        def entries(words: list[str]) -> np.ndarray:
            out = np.zeros(len(words), ENTRY)
            out["hash"] = hashes(words, HASH_SEED)
            at = np.minimum(np.searchsorted(known, out["hash"]), len(known) - 1)
            is_known = known[at] == out["hash"]
            own = is_known & (ranks[at] < FREQUENT)
            out["id"] = np.where(own, ranks[at], FREQUENT + out["hash"] % (VOCABULARY - FREQUENT))
            out["log"] = np.where(is_known & ~own, known_logs[at], 0.0)
            out["rare"] = ~is_known
            return out

        def add(texts: list[list[str]]) -> None:
            words = list(chain.from_iterable(texts))
            found = np.concatenate([np.zeros(0, ENTRY), *(entries(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE))])
            edges = np.cumsum([0, *map(len, texts)])
            ids, logs = np.ascontiguousarray(found["id"]), np.append(0.0, np.cumsum(found["log"]))
            rare = np.flatnonzero(found["rare"])
            others, own = found["hash"][rare], np.searchsorted(rare, edges)
            for i in range(len(texts)):
                rows.append((ids[edges[i] : edges[i + 1]].tobytes(), logs[edges[i + 1]] - logs[edges[i]], others[own[i] : own[i + 1]]))

        waiting, size = [], 0
        for text in texts:
            waiting.append(text.lower().split() if text else [])
            size += len(waiting[-1])
            if size >= WORDS_AT_ONCE:
                add(waiting)
                waiting, size = [], 0
        add(waiting)
        return pd.DataFrame(rows, columns=["ids", "logs", "others"])

    encoded = saved(docs.select(F.col(id_column), F.monotonically_increasing_id().alias("row"), encode(F.col(text_column)).alias("e")).select(id_column, "row", "e.*"))

    def count_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = sum((np.bincount(np.frombuffer(b"".join(batch.ids), "<u2"), minlength=VOCABULARY) for batch in batches), np.zeros(VOCABULARY, np.int64))
        yield pd.DataFrame({"id": np.arange(VOCABULARY), "n": n})

    totals = np.ones(VOCABULARY)
    for found in encoded.select("ids").mapInPandas(count_ids, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        totals[found.id] = max(found.n, 1)
    sharing = np.where(np.arange(VOCABULARY) < FREQUENT, 0.0, np.log(totals))
    network = WindowNetwork()
    network.start_from(totals)
    weights = context.broadcast(network.flat)
    for number in range(rounds):

        def train(batches: Iterator[pd.DataFrame], start=weights, steps=masked_steps(number, rounds, masked_every)) -> Iterator[pd.DataFrame]:
            network, trained = WindowNetwork(start.value), 0
            for batch in batches:
                ids, positions, _ = _joined(batch.ids)
                for first in steps:
                    masked = np.random.default_rng(first).permutation(positions[first::masked_every])
                    network.train(ids, masked)
                    trained += len(masked)
            yield pd.DataFrame({"weights": [(network.flat * np.float32(trained)).tobytes()], "trained": [trained]})

        parts = encoded.select("ids").mapInPandas(train, "weights binary, trained long").rdd
        total, trained = parts.map(lambda r: (np.frombuffer(r.weights, np.float32), r.trained)).treeReduce(
            lambda a, b: (a[0] + b[0], a[1] + b[1])
        ) if encoded.head(1) else (weights.value, 1)
        if trained:
            weights = context.broadcast(total / np.float32(trained))

    @F.pandas_udf("n_words long, log_likelihood double")
    def evaluate(texts: pd.Series) -> pd.DataFrame:
        ids, positions, lengths = _joined(texts)
        sums = np.concatenate([[0.0], np.cumsum(WindowNetwork(weights.value).log_probabilities(ids, positions) - sharing[ids[positions]], dtype=float)])
        ends = np.cumsum(lengths)
        return pd.DataFrame({"n_words": lengths, "log_likelihood": sums[ends] - sums[ends - lengths]})

    others = encoded.select("row", F.explode("others").alias("word"))
    counted = others.join(counts.select(F.xxhash64("word").alias("word"), F.log("n").alias("log")), "word")
    by_row = counted.groupBy("row").agg(F.sum("log").alias("other_logs"))
    likelihood = F.col("score.log_likelihood") + F.col("logs") + F.coalesce("other_logs", F.lit(0.0))
    scored = encoded.select(id_column, "row", "logs", evaluate("ids").alias("score")).join(by_row, "row", "left")
    return scored.select(id_column, "score.n_words", likelihood.alias("log_likelihood")).withColumn("per_word", F.expr("try_divide(log_likelihood, n_words)"))
