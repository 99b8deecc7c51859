"""Passages that occur more than once anywhere in a corpus, removed byte by byte.

A byte goes if it lies in any string of ``length`` bytes that also starts at
another place, in the same text or another.  A suffix array of the whole corpus
would show that, at the cost of a sorted tuple for every byte.  Here, as in
induced sorting, only a sample of suffixes is compared first, and what holds for
all others follows from the sample:

* A suffix is sampled where the hash of its first bytes is the lowest of some
  window.  So equal strings of ``length`` bytes hold a sampled suffix at the
  same offset, and about one suffix in a hundred is sampled.
* A sampled suffix stands for a range of strings around it: their common part
  (the core) and all that they cover (the hull).  If the hull occurs twice, so
  do all of them.  If the core doesn't, none does.
* In between, the range is split and its parts are judged alike, down to single
  strings.  That happens at the edges of repeated passages only, and once for
  each different hull, however many copies it has.

All comparisons are counts of digests by Spark, which spill to disk and merge
copies before they are shuffled.  A hull counts as equal only if the 64-bit
digests of both core and hull are.

Defined results: a null text counts as empty; texts shorter than ``length`` stay
whole; rows that repeat are places of their own, so both lose what they share;
an empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import stored

#: Bytes whose hash decides which suffixes are sampled.
GRAM = 8
#: Strings of a range after each split but the last, which gives single strings.
RANGES = (26, 5)
#: Bytes of a long text that are sampled together.
CHUNK = 1 << 20
#: Ranges described together.
NODES_AT_ONCE = 200_000
#: What identifies a row: digests of its id and text.
ROW = ["row", "check"]
NODE = "row long, check long, at long, offset long, core long, hull long, start long, stop long"


def sampled_suffixes(raw: bytes, length: int) -> np.ndarray:
    """The sampled suffixes of a text: for each string of ``length`` bytes, the one with the first lowest hash in its first half.

    Columns: where the suffix starts, and the least and greatest offset to it from the strings that chose it.
    """
    half, found = length // 2, [np.zeros((0, 3), np.int64)]
    span = length - half + 1  # starts of grams that one string chooses from
    gram = min(GRAM, half)
    for first in range(0, len(raw) - length + 1, CHUNK):
        last = min(first + CHUNK, len(raw) - length + 1)  # strings that start before it
        part = np.frombuffer(raw, np.uint8, last - first + span - 1 + gram - 1, first).astype(np.uint64)
        n = last - first + span - 1
        mixed = part[:n].copy()
        for i in range(1, gram):
            mixed = (mixed << np.uint64(8)) | part[i : i + n]
        mixed = (mixed + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        # The hash above, the place below: the lowest is the first of equal hashes.
        keys = (mixed & ~np.uint64(0xFFFFFFFF)) | np.arange(n, dtype=np.uint64)
        rows = -(-n // span)
        padded = np.full(rows * span, np.iinfo(np.uint64).max, np.uint64)
        padded[:n] = keys
        blocks = padded.reshape(rows, span)
        up = np.minimum.accumulate(blocks, axis=1).ravel()
        down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        lowest = np.minimum(down[: n - span + 1], up[span - 1 : n]) & np.uint64(0xFFFFFFFF)
        edges = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1], [True]]))
        at = lowest[edges[:-1]].astype(np.int64)
        found.append(np.stack([first + at, at - edges[1:] + 1, at - edges[:-1]], axis=1))
    found = np.concatenate(found)
    new = np.append(True, found[1:, 0] != found[:-1, 0])[: len(found)]  # chunks may end between strings that share a suffix
    return np.stack([found[new, 0], found[np.append(new[1:], True)[: len(found)], 1], found[new, 2]], axis=1)


def _digests(raws: list[bytes], of: np.ndarray, starts: np.ndarray, stops: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    places = zip(of.tolist(), starts.tolist(), stops.tolist(), seeds.tolist(), strict=True)
    return np.fromiter((digest(raws[i][a:b], seed) for i, a, b, seed in places), np.uint64, len(of)).view(np.int64)


def _nodes(texts: pd.DataFrame, of: np.ndarray, at: np.ndarray, low, high, least, most, length: int) -> pd.DataFrame:
    """A row of ``NODE`` for each range of offsets, ``low`` to ``high``, from a string's start to the sampled suffix at ``at``.

    The core belongs to the whole range, the hull to its offsets from ``least`` to ``most``, as far as the text reaches.
    ``of`` numbers the row of ``texts`` (``ROW``, ``raw``, ``before``, ``size``), which holds a text of ``size`` bytes from
    byte ``before`` on.
    """
    raws, size, before = texts.raw.tolist(), texts["size"].to_numpy(np.int64), texts.before.to_numpy(np.int64)
    least, most = np.maximum(least, at + length - size[of]), np.minimum(most, at)
    of, at, low, high, least, most = (x[least <= most] for x in (of, at, low, high, least, most))
    shift, start, stop = before[of], at - most, at - least + length
    core = _digests(raws, of, at - low - shift, at - high + length - shift, low)
    # The offsets take part, so that a place never counts twice for one hull.
    hull = core if (low == high).all() else _digests(raws, of, start - shift, stop - shift, most << 20 | least)
    rows = {c: texts[c].to_numpy(np.int64)[of] for c in ROW}
    return pd.DataFrame({**rows, "at": at, "offset": low, "core": core, "hull": hull, "start": start, "stop": stop})


def _shared(nodes: DataFrame) -> DataFrame:
    """The nodes whose core another one has too."""
    return nodes.join(stored(nodes.groupBy("core").count().where("count > 1").select("core")), "core", "left_semi")


def _judged(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where hulls lie that occur again, and one node of each different hull of cores that have several."""
    shared = stored(_shared(nodes))
    one = [F.first(c).alias(c) for c in (*ROW, "at", "offset", "start", "stop")]  # all from the same node
    classes = stored(shared.groupBy("core", "hull").agg(F.count("*").alias("n"), *one))
    repeated = shared.join(classes.where("n > 1").select("core", "hull"), ["core", "hull"], "left_semi")
    return repeated.select(*ROW, "start", "stop"), _shared(classes)


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``start`` and ``stop`` of strings that cover all repeated bytes of ``texts`` (``ROW`` and ``raw``); they may overlap."""
    widest = length - length // 2

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["before"], batch["size"] = 0, batch.raw.map(len)
            places = [sampled_suffixes(raw, length) for raw in batch.raw]
            of, places = np.repeat(np.arange(len(batch)), list(map(len, places))), np.concatenate([np.zeros((0, 3), np.int64), *places])
            for i in range(0, len(of), NODES_AT_ONCE):
                at, least, most = places[i : i + NODES_AT_ONCE].T
                low = np.zeros(len(at), np.int64)
                yield _nodes(batch, of[i : i + NODES_AT_ONCE], at, low, low + widest, least, most, length)

    def around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for *row, raw, places in zip(batch.row, batch.check, batch.raw, batch.places, strict=True):
                for place in places:
                    at, least, most = place["at"], place["at"] + length - place["stop"], place["at"] - place["start"]
                    before = max(0, at - widest)
                    rows.append((*row, at, least, most, before, len(raw), raw[before : at + length]))
                if len(rows) > NODES_AT_ONCE // 10:
                    yield pd.DataFrame(rows, columns=[*ROW, "at", "least", "most", "before", "size", "raw"])
                    rows = []
            yield pd.DataFrame(rows, columns=[*ROW, "at", "least", "most", "before", "size", "raw"])

    def split(width: int, step: int):
        """Splits ranges of ``width`` offsets, given by their lowest one, into ranges of ``step``."""

        def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            steps = np.arange(0, width, step)
            for batch in batches:
                for i in range(0, len(batch), NODES_AT_ONCE // len(steps)):
                    some = batch[i : i + NODES_AT_ONCE // len(steps)]
                    of, last = np.repeat(np.arange(len(some)), len(steps)), np.minimum(some.offset.to_numpy(np.int64) + width - 1, widest)
                    low = some.offset.to_numpy(np.int64)[of] + np.tile(steps, len(some))
                    high = np.minimum(low + step - 1, last[of])
                    # Only ranges with offsets of the suffix's own strings; others have a suffix of theirs.
                    own = (low <= high) & (low <= some.most.to_numpy(np.int64)[of]) & (high >= some.least.to_numpy(np.int64)[of])
                    of, low, high = of[own], low[own], high[own]
                    yield _nodes(some, of, some["at"].to_numpy(np.int64)[of], low, high, low, high, length)

        return each

    long_enough = texts.where(F.length("raw") >= length)
    whole, undecided = _judged(stored(long_enough.mapInPandas(sample, NODE)))
    places = stored(undecided.groupBy(*ROW).agg(F.collect_list(F.struct("at", "start", "stop")).alias("places")))
    context = "row long, check long, at long, least long, most long, before long, size long, raw binary"
    near = stored(long_enough.join(places, ROW).select(*ROW, "raw", "places").mapInPandas(around, context))
    found, wanted, width = [whole], near.withColumn("offset", F.lit(0)), widest + 1
    for step in RANGES:
        repeated, undecided = _judged(stored(wanted.mapInPandas(split(width, step), NODE)))
        found.append(repeated)
        wanted, width = near.join(undecided.select(*ROW, "at", "offset"), [*ROW, "at"]), step
    single = stored(wanted.mapInPandas(split(width, 1), NODE).select(*ROW, "core", "start", "stop"))
    return reduce(DataFrame.unionByName, found, _shared(single).drop("core"))


def _merged(starts: np.ndarray, stops: np.ndarray) -> list[dict[str, int]]:
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    first = np.append(True, starts[1:] > stops[:-1])
    return [{"start": a, "stop": b} for a, b in zip(starts[first].tolist(), stops[np.append(first[1:], True)].tolist(), strict=True)]


def remove_repeats(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, ``n_bytes``, the ``removed`` runs of bytes (``start``, ``stop``) in order, and the ``kept`` bytes.

    Kept bytes are binary, as a run may begin or end inside a character.
    """
    key, text = F.col(id_column), F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(key.alias("key"), F.xxhash64(key, text).alias("row"), F.xxhash64(text, key).alias("check"), text.cast("binary").alias("raw"))
    spans = repeated_spans(texts.drop("key"), length)

    @F.pandas_udf("array<struct<start:long,stop:long>>")
    def runs(starts: pd.Series, stops: pd.Series) -> pd.Series:
        return pd.Series([_merged(np.asarray(a), np.asarray(b)) for a, b in zip(starts, stops, strict=True)])

    by_row = spans.groupBy(*ROW).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    removed = stored(by_row.select(*ROW, runs("spans.start", "spans.stop").alias("removed")))

    @F.pandas_udf("binary")
    def without(raws: pd.Series, removed: pd.Series) -> pd.Series:
        kept = []
        for raw, found in zip(raws, removed, strict=True):
            edges = [0, *(edge for run in found for edge in (run["start"], run["stop"])), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        return pd.Series(kept, dtype=object)

    none = F.array().cast("array<struct<start:long,stop:long>>")
    found = texts.join(removed, ROW, "left").withColumn("removed", F.coalesce("removed", none))
    return found.select(F.col("key").alias(id_column), F.length("raw").cast("long").alias("n_bytes"), "removed", without("raw", "removed").alias("kept"))
