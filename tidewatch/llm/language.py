"""Language identification by known words first, then by shorter and shorter character n-grams.

A word seen in training scores by its log frequency in each language.  An
unseen word scores by its n-grams of the greatest length of which any is
known.  A text's language is the one with the greatest sum over its words.

Defined results: a null text, or one without a letter, is ``und`` with score
0; repeated rows score alike; an empty table gives no rows; without labelled
rows every text is ``und``.  Columns of any name pass through.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import TermValues, hashes, strings

UNKNOWN = "und"
#: Longest n-gram tried for an unseen word; a mark stands for each end of the word.
LONGEST_GRAM = 4
#: Parts of texts scored together.
PARTS_AT_ONCE = 100_000
#: Letters, and number signs such as those of fractions, as runs.
RUNS = re.compile(r"[^\W\d_]+")


def letter_runs(text: str) -> list[str]:
    """The longest runs of letters alone."""
    runs = RUNS.findall(text)
    if all(map(str.isalpha, runs)):
        return runs
    return "".join(c if c.isalpha() else " " for c in " ".join(runs)).split()


def grams(word: str, length: int) -> list[str]:
    marked = f"<{word}>"
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


class TermFrequencies:
    """Log frequencies of terms by language; only languages in which a term occurs take room.

    ``rows`` has a row for each term and language: ``term`` (its hash), ``language`` (its number) and ``n``.
    """

    def __init__(self, rows: pd.DataFrame, languages: int):
        rows = rows.sort_values(["term", "language"])
        self.terms, first = np.unique(rows.term.to_numpy(np.int64), return_index=True)
        self.starts = np.append(first, len(rows)).astype(np.int64)
        self.of = rows.language.to_numpy(np.int32)
        n = rows.n.to_numpy(float) + 0.5
        totals = np.bincount(self.of, n - 0.5, languages) + 0.5 * len(self.terms) + 0.5
        self.absent = np.log(0.5 / totals).astype(np.float32)
        self.above = (np.log(n / totals[self.of]) - self.absent[self.of]).astype(np.float32)

    def scores(self, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which terms are known, and each known one's log frequency in every language."""
        wanted = hashes(terms)
        at = np.minimum(np.searchsorted(self.terms, wanted), max(len(self.terms) - 1, 0))
        known = self.terms[at] == wanted if len(self.terms) else np.zeros(len(terms), bool)
        starts, ends = self.starts[at[known]], self.starts[at[known] + 1]
        out = np.tile(self.absent, (len(starts), 1))
        row = np.repeat(np.arange(len(starts)), ends - starts)
        entry = np.arange(len(row)) + np.repeat(starts - np.concatenate([[0], np.cumsum(ends - starts)[:-1]]), ends - starts) if len(row) else row
        out[row, self.of[entry]] += self.above[entry]
        return known, out


class LanguageModel:
    """The log frequencies of words and n-grams, and the scores of texts."""

    def __init__(self, languages: list[str], words: TermFrequencies | None = None, pieces: TermFrequencies | None = None):
        self.languages, self.words, self.pieces = languages, words, pieces
        self.parts = TermValues(self._part_scores)

    def __reduce__(self) -> tuple:
        return LanguageModel, (self.languages, self.words, self.pieces)

    def word_scores(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(self.languages)), np.float32)
        known, found = self.words.scores(words)
        out[known] = found
        left = np.flatnonzero(~known)
        for length in range(LONGEST_GRAM, 0, -1):
            if not len(left):
                break
            parts = [grams(words[i], length) for i in left]
            owner = np.repeat(np.arange(len(left)), [len(p) for p in parts])
            known, found = self.pieces.scores([g for p in parts for g in p])
            owner = owner[known]
            sums, n = np.zeros((len(left), len(self.languages)), np.float32), np.bincount(owner, minlength=len(left))
            np.add.at(sums, owner, found)
            out[left[n > 0]] = sums[n > 0] / n[n > 0, None]
            left = left[n == 0]
        return out

    def _part_scores(self, parts: list[str]) -> np.ndarray:
        """Each part's sum over its words by language, and its number of words."""
        words = [letter_runs(p) for p in parts]
        owner = np.repeat(np.arange(len(parts)), [len(w) for w in words])
        out = np.zeros((len(parts), len(self.languages) + 1), np.float32)
        np.add.at(out[:, :-1], owner, self.word_scores([w for found in words for w in found]))
        out[:, -1] = np.bincount(owner, minlength=len(parts))
        return out

    def predict(self, texts: Collection[str | None]) -> list[tuple[str, float]]:
        totals = np.zeros((len(texts), len(self.languages) + 1))
        parts, owners, starts = [], [], []
        for i, text in enumerate(texts if self.languages else ()):
            own = text.lower().split() if text else []
            for first in range(0, len(own), PARTS_AT_ONCE):
                owners.append(i)
                starts.append(len(parts))
                parts += own[first : first + PARTS_AT_ONCE]
                if len(parts) >= PARTS_AT_ONCE:
                    np.add.at(totals, owners, np.add.reduceat(self.parts.of(parts), starts, axis=0, dtype=float))
                    parts, owners, starts = [], [], []
        if parts:
            np.add.at(totals, owners, np.add.reduceat(self.parts.of(parts), starts, axis=0, dtype=float))
        found = []
        for *total, words in totals:
            best = int(np.argmax(total)) if words else 0
            found.append((self.languages[best], float(1 / np.exp(np.array(total) - total[best]).sum())) if words else (UNKNOWN, 0.0))
        return found


def train(docs: DataFrame, text_column: str = "text", language_column: str = "lang", rows_per_language: int = 5_000) -> LanguageModel:
    """A model of the labelled rows of ``docs``.

    ``rows_per_language`` bounds the sample of texts learned from: about so many
    for each language, chosen by a hash of the text.  All their words and n-grams
    are kept, so the model, too, is bounded by it.
    """
    labelled = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).filter("lang is not null and text is not null")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([])
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows_per_language / n))))
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    languages = sorted(sizes)
    number = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang").text:
                words = Counter(w for text in texts for w in letter_runs(text.lower()))
                pieces: Counter = Counter()
                for word, n in words.items():
                    for length in range(1, LONGEST_GRAM + 1):
                        for gram in grams(word, length):
                            pieces[gram] += n
                for is_word, found in ((True, words), (False, pieces)):
                    yield pd.DataFrame({"language": number[lang], "is_word": is_word, "term": hashes(found), "n": list(found.values())})

    counts = sample.mapInPandas(count, "language int, is_word boolean, term long, n long").groupBy("is_word", "term", "language").agg(F.sum("n").alias("n"))
    rows = counts.toArrow().to_pandas()
    return LanguageModel(languages, *(TermFrequencies(rows[rows.is_word == is_word], len(languages)) for is_word in (True, False)))


def prediction(text: Column, model: LanguageModel, docs: DataFrame) -> Column:
    """A struct of a text's predicted ``lang`` and its ``score`` from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the rows it was trained on

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = shared.value.predict(texts)
        return pd.DataFrame({"lang": strings(lang for lang, _ in found), "score": [score for _, score in found]})

    return predict(text)
