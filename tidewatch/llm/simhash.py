"""SimHash near-duplicates, found through deletion variants of fingerprint segments.

Two fingerprints that differ in at most ``max_bits`` bits, cut into
``max_bits // 2 + 1`` segments, have a segment in which they differ in at most
one bit.  Each segment is therefore indexed once for every one of its bits with
that bit blanked; fingerprints that share a blanked segment are compared in
full.  Only different fingerprints are indexed, so copies cost nothing.

Defined results: a null text or one without words has fingerprint zero and is
linked like any other; repeated rows share their component; an empty table
gives no rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import saved
from tidewatch.llm.components import components

#: Shingles whose bits are counted at once, which bounds the memory for one long text.
SHINGLES_AT_ONCE = 1 << 16
HASH_SEED = 42


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included."""
    words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space alone
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    starts = starts.tolist()
    n = max(1, len(words) - shingle_words + 1)
    ends = starts[min(shingle_words, len(words)) :]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for first in range(0, n, SHINGLES_AT_ONCE):
        last = min(n, first + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts[first:last], ends[first:last])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _variant_masks(max_bits: int) -> list[list[int]]:
    """For each segment its bits."""
    segments = max_bits // 2 + 1
    edges = [round(64 * i / segments) for i in range(segments + 1)]
    return [list(range(a, b)) for a, b in zip(edges, edges[1:])]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """All pairs ``(a, b)`` of ids whose fingerprints differ in 1 to ``max_bits`` bits, each once.

    ``fingerprints`` has one row ``(id, fingerprint)`` for each different fingerprint.  A variant is the fingerprint and
    the number of its blanked bit; what two must share follows from these.  One shuffle serves both sides of the join.
    """
    segments = _variant_masks(max_bits)
    masks = [sum(1 << bit for bit in bits) for bits in segments]
    kept = F.array(*(F.lit(_signed(mask & ~(1 << bit))) for bits, mask in zip(segments, masks) for bit in bits))
    index = fingerprints.select("id", "fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("blank"))
    a, b = index.alias("a"), index.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    within = [F.bit_count(differing.bitwiseAND(F.lit(_signed(mask)))) for mask in masks]
    # A pair counts in the first segment that finds it; equal segments share all their variants and count in the first.
    first_found = F.lit(False)
    for i, bits in reversed(list(enumerate(segments))):
        found = ((within[i] == 1) | (F.col("a.blank") == bits[0])) & reduce(Column.__and__, [w > 1 for w in within[:i]], F.lit(True))
        first_found = F.when(F.col("a.blank") <= bits[-1], found).otherwise(first_found)
    return a.join(
        b,
        (F.col("a.blank") == F.col("b.blank"))
        & (F.col("a.fingerprint").bitwiseAND(F.get(kept, F.col("a.blank"))) == F.col("b.fingerprint").bitwiseAND(F.get(kept, F.col("b.blank"))))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (F.bit_count(differing) <= max_bits)
        & first_found,
    ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Each row's id, ``fingerprint`` and ``component_id``: the smallest id reachable through links, its own included."""
    hashed = saved(docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")))
    different = saved(hashed.groupBy("fingerprint").agg(F.min("id").alias("id")))
    roots = components(fingerprint_links(different, max_bits))
    groups = different.join(roots, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return hashed.join(groups, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
