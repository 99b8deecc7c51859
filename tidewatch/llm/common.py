"""Helpers that several operators of this package share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tidewatch.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared checkpoint folder, so that a lost executor loses none of it."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Like :func:`saved`, as a Parquet table, whose size tells Spark whether a join can broadcast it."""
    path = f"{ensure_checkpoint_dir(frame.sparkSession)}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def strings(values: Iterable[str]) -> pd.Series:
    """Plain Python strings; pandas' own string type may reach Spark in several chunks, which it refuses."""
    return pd.Series(list(values), dtype=object)


def hashes(terms: Collection[str], seed: int = 0) -> np.ndarray:
    """The 64-bit hash of each term, signed as Spark's ``long``."""
    return np.fromiter(map(xxhash.xxh64_intdigest, terms, repeat(seed)), np.uint64, len(terms)).view(np.int64)


class TermValues:
    """Values of terms by ``compute``, which gets many new terms at once; starts anew when it holds ``most`` terms."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], most: int = 500_000):
        self.compute, self.most = compute, most
        self.rows: dict[str, int] = {}
        self.values: np.ndarray | None = None

    def of(self, terms: list[str]) -> np.ndarray:
        """A row for each of at most ``most`` terms."""
        rows = list(map(self.rows.get, terms))
        if None in rows:
            if len(self.rows) + len(terms) > self.most:
                self.rows.clear()
            new, first = list({t for t in terms if t not in self.rows}), len(self.rows)
            values = self.compute(new)
            if self.values is None:
                self.values = np.zeros((self.most, *values.shape[1:]), values.dtype)
            self.values[first : first + len(new)] = values
            self.rows.update(zip(new, range(first, first + len(new)), strict=True))
            rows = list(map(self.rows.__getitem__, terms))
        return self.values[rows]


class Lookup(dict):
    """Computes the value of a missing key and keeps it; starts anew when it holds ``most`` keys, about 100 MB."""

    def __init__(self, compute: Callable, most: int = 500_000):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.most:
            self.clear()
        self[key] = value
        return value
