"""Mixing documents to target weights of domains that they belong to in part.

A classifier fitted on a labelled table gives each document its probabilities
of belonging to each domain.  Document rates (how often a document is used) are
then fitted by projected-gradient least squares, so that the expected tokens of
every domain meet their targets and no rate is negative.  Every step needs one
sum over all documents of a few numbers for each domain.

Defined results: a null or empty text has no tokens and keeps its classifier's
probabilities; repeated rows get equal rates; an empty table gives no rows.  A
domain that no document belongs to can't reach its target, and the others still do.
Without labelled rows there are no domains and every rate is one.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import Lookup, hashes, saved

#: A word tells domains apart once it occurs in this many labelled documents.
LEAST_WORD_DOCS = 5
#: Characters whose shares make a text's style.
CAPITALS = string.ascii_uppercase.encode()
LETTERS = string.ascii_letters.encode()
MARKS = b"!%$#*&|"
STEPS = 50
#: Share of the token total by which domains may miss their targets before the steps end.
TOLERANCE = 1e-4


def word_form(part: str) -> str:
    return part.lower().strip(".,;:!?\"'()")


@dataclass
class DomainModel:
    """Softmax regression on a text's style and on the words that are typical of one domain."""

    domains: list[str]
    words: np.ndarray  # hashes of typical words, sorted; the evidence has a row for each, and a last one for all others
    evidence: np.ndarray
    coefficients: np.ndarray | None = None
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    rows: Lookup = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.rows = Lookup(self._row)

    def _row(self, part: str) -> int:
        wanted = hashes([word_form(part)])[0]
        row = int(np.searchsorted(self.words, wanted))
        return row if row < len(self.words) and self.words[row] == wanted else len(self.words)

    def __reduce__(self) -> tuple:
        return DomainModel, (self.domains, self.words, self.evidence, self.coefficients, self.centre, self.scale)

    def features(self, text: str | None) -> tuple[int, np.ndarray]:
        """A text's number of words, and its features."""
        text = text or ""
        parts = text.split()
        if not parts:
            return 0, np.zeros(4 + 2 * len(self.domains))
        different = set(parts)
        evidence = self.evidence[np.fromiter(map(self.rows.__getitem__, different), np.int32, len(different))]
        evidence = np.sort(evidence, axis=0)[-3:]
        raw = text.encode()
        capitals, letters, marks = (len(raw) - len(raw.translate(None, kind)) for kind in (CAPITALS, LETTERS, MARKS))
        style = [math.log(len(parts)), len(different) / len(parts) ** 0.9, capitals / (letters + 1), math.log1p(100 * marks / len(text))]
        return len(parts), np.concatenate([style, evidence[-1], evidence.mean(axis=0)])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        if not self.domains:
            return np.zeros((len(features), 0))
        x = np.hstack([(features - self.centre) / self.scale, np.ones((len(features), 1))]) @ self.coefficients
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", sample_rows: int = 20_000) -> DataFrame:
    """``text`` and ``domain`` of about ``sample_rows`` of the documents that ``labels`` (``key``, ``domain``) name.

    Keys are matched and chosen before any text is read, so that texts are never shuffled.  Of several domains for one
    document the first by name counts.
    """
    named = labels.select(key, "domain").dropna().groupBy(key).agg(F.min("domain").alias("domain"))
    present = saved(named.join(docs.filter("text is not null").select(key), key, "left_semi"))
    share = min(1.0, sample_rows / max(1, present.count()))
    chosen = present.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000 < share)
    return saved(docs.select(key, "text").join(F.broadcast(chosen), key).select("text", "domain"))  # about sample_rows keys


def fit_domains(labelled: DataFrame, text_column: str = "text", domain_column: str = "domain", sample_rows: int = 20_000) -> DomainModel:
    """Fits the classifier on about ``sample_rows`` of the labelled rows, chosen by a hash of their text.

    One half shows which words are typical of a domain, the other how much that and a text's style count.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(domain_column).alias("domain")).dropna()
    share = min(1.0, sample_rows / max(1, rows.count()))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    for_words, for_weights = rows.filter(place < share / 2), rows.filter((place >= share / 2) & (place < share))
    sizes = {r.domain: r["count"] for r in rows.filter(place < share).groupBy("domain").count().collect()}
    domains = sorted(sizes)
    if not domains:
        return DomainModel([], np.zeros(0, np.int64), np.zeros((1, 0), np.float32))

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for domain, texts in batch.groupby("domain").text:
                yield pd.DataFrame({"word": hashes([w for t in texts for w in {word_form(p) for p in t.split()}]), "domain": domain})

    counts = for_words.mapInPandas(words, "word long, domain string").groupBy("word").pivot("domain", domains).count().fillna(0)
    every = sum((F.col(f"`{d}`") for d in domains), F.lit(0))
    frequent = counts.filter(every >= LEAST_WORD_DOCS).toArrow().to_pandas().sort_values("word")  # bounded by sample_rows
    seen, total = frequent[domains].to_numpy(float), np.array([sizes[d] / 2 for d in domains])
    inside = (seen + 0.5) / (total + 1)
    outside = (seen.sum(axis=1, keepdims=True) - seen + 0.5) / (total.sum() - total + 1)
    evidence = np.vstack([np.log(inside / outside), np.zeros(len(domains))]).astype(np.float32)
    model = DomainModel(domains, frequent.word.to_numpy(np.int64), evidence)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([model.features(t)[1] for t in texts])

    sample = for_weights.select("domain", features("text").alias("x")).toPandas()
    x = np.stack(sample.x.to_numpy()) if len(sample) else np.zeros((1, 4 + 2 * len(domains)))
    y = (sample.domain.to_numpy()[:, None] == np.array(domains)[None]).astype(float) if len(sample) else np.full((1, len(domains)), 1 / len(domains))
    model.centre, model.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    model.coefficients = np.zeros((x.shape[1] + 1, len(domains)))
    inputs = np.hstack([(x - model.centre) / model.scale, np.ones((len(x), 1))])
    step = 2 / np.linalg.norm(inputs, 2) ** 2 * len(x)
    for _ in range(1_000):
        error = model.probabilities(x) - y
        model.coefficients -= step * (inputs.T @ error / len(x) + 1e-4 * model.coefficients)
    return model


def memberships(text: Column, model: DomainModel, docs: DataFrame) -> Column:
    """A text's ``tokens`` (words) and the probability ``p`` of each domain, in the model's order."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the rows it was fitted on

    @F.pandas_udf("tokens long, p array<double>")
    def of(texts: pd.Series) -> pd.DataFrame:
        tokens, features = zip(*map(shared.value.features, texts), strict=True) if len(texts) else ((), ())
        p = shared.value.probabilities(np.stack(features)) if features else ()
        return pd.DataFrame({"tokens": tokens, "p": list(p)})

    return of(text)


def fit_rates(members: DataFrame, domains: list[str], weights: dict[str, float], kept: str | None = None) -> Column:
    """The rate of a row of ``members`` (``tokens``, ``p``) as an expression; the token total stays what it is.

    Rows that most likely belong to the domain ``kept`` have a rate of one at least; the token total grows if these rows
    hold more than the domain's share of it.

    Least squares of the domains' token totals, weighted by the inverse of how domains overlap, which makes a step of
    length one right.  Starting from a rate of one changes the documents as little as the targets allow.
    """
    if not domains:
        return F.lit(1.0)
    k = range(len(domains))
    p = [F.col("p")[i] for i in k]
    overlap = members.agg(*(F.coalesce(F.sum(F.col("tokens") * p[i] * p[j]), F.lit(0.0)).alias(f"s{i}_{j}") for i in k for j in k)).first()
    inverse = np.linalg.pinv(np.array(overlap, float).reshape(len(domains), -1))
    total = members.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    shares = np.array([weights.get(d, 0.0) for d in domains]) / (sum(weights.get(d, 0.0) for d in domains) or 1)
    least = F.lit(0.0)
    if kept in domains:
        at = domains.index(kept)
        stays = p[at] >= F.array_max("p")
        least = F.when(stays, 1.0).otherwise(0.0)
        staying = members.filter(stays).agg(F.coalesce(F.sum(F.col("tokens") * p[at]), F.lit(0.0))).first()[0]
        total = max(total, staying / shares[at]) if shares[at] else total
    target = total * shares
    rate = F.lit(1.0)
    for _ in range(STEPS):
        now = np.array(members.agg(*(F.coalesce(F.sum(rate * F.col("tokens") * p[i]), F.lit(0.0)) for i in k)).first(), float)
        if np.abs(now - target).max() <= TOLERANCE * max(total, 1):
            break
        step = inverse @ (now - target)
        rate = F.greatest(least, rate - sum((p[i] * float(step[i]) for i in k), F.lit(0.0)))
    return rate


def repeats(rate: Column, key: Column) -> Column:
    """How often to use a document: its rate, rounded up or down by a hash of its key so that sums stay right."""
    return F.floor(rate + F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000).cast("int")
