"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learned from a bounded sample turns each vector into balanced bits,
which are cut into tables: vectors that share a table's bits meet in one of
its buckets, where the original vectors are compared.  Bucket width follows the
number of vectors and the number of tables follows the width, so that a pair at
the similarity limit meets with the wanted recall.  Large buckets are compared
block by block, and only sums and a spanning link for each vector leave a task.

Defined results: a vector that is null, zero or holds a null or non-finite
component, or whose label is null, has no links; equal vectors are compared
once and linked with each other; an empty table gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import saved
from tidewatch.llm.components import components
from tidewatch.llm.vectors import matrix, unit, usable

#: Vectors of a bucket that one task compares with as many others.
BLOCK_ROWS = 2_000


def learn_rotations(sample: np.ndarray, bits: int, rounds: int = 50, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The mean to take off, and directions whose signs are the codes, ``bits`` of them.

    Alternates between the nearest binary codes and the rotation that best
    maps the vectors on them; further rotations start elsewhere.
    """
    mean = sample.mean(axis=0)
    centred, width = sample - mean, sample.shape[1]
    rng, found = np.random.default_rng(seed), []
    while sum(r.shape[1] for r in found) < bits:
        rotation = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
            rotation = u @ v
        found.append(rotation)
    return mean, np.hstack(found)[:, :bits]


def table_shape(vectors: int, least_cosine: float, recall: float, norms: np.ndarray) -> tuple[int, int]:
    """Bits for each table, so that buckets stay small, and tables, so that pairs at the limit meet with the wanted recall.

    ``norms`` are lengths of unit vectors without their mean.  Taking the mean off leaves a pair's distance as it is but
    shortens both vectors, which widens the angle between them; vectors near the mean have right angles at most.
    """
    width = max(4, math.ceil(math.log2(max(vectors, 1) / BLOCK_ROWS + 1)))
    cosines = 1 - (1 - least_cosine) / np.maximum(norms**2, 1 - least_cosine)
    same_bits = (1 - np.arccos(cosines) / math.pi) ** width
    tables = 1
    while np.mean((1 - same_bits) ** tables) > 1 - recall:
        tables += 1
    return width, tables


def similar_vectors(
    table: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    least_cosine: float = 0.98,
    recall: float = 0.999,
    sample_rows: int = 20_000,
) -> DataFrame:
    """Each row's id, ``n_links`` (other vectors of its label at the cosine or above) and ``component_id``."""
    rows = table.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label"))
    valid = rows.filter(usable(F.col("vector")) & F.col("label").isNotNull())
    different = saved(valid.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    n = different.count()
    if not n:
        return table.select(id_column, F.lit(0).cast("long").alias("n_links"), F.col(id_column).alias("component_id"))
    share = min(1.0, sample_rows / n)
    sample = unit(matrix(different.filter(F.rand(seed=1) < share).select("vector").toPandas().vector)) if n > 1 else unit(matrix(different.select("vector").toPandas().vector))
    width, tables = table_shape(n, least_cosine, recall, np.linalg.norm(sample - sample.mean(axis=0), axis=1))
    mean, directions = learn_rotations(sample, width * tables)
    weights = 1 << np.arange(width)

    @F.pandas_udf("array<long>")
    def buckets(vectors: pd.Series) -> pd.Series:
        bits = (unit(matrix(vectors)) - mean) @ directions > 0
        return pd.Series(list(bits.reshape(len(vectors), tables, width) @ weights))

    coded = saved(different.withColumn("buckets", buckets("vector")))
    entries = coded.select("*", F.posexplode("buckets").alias("at", "bucket"))
    blocks = entries.groupBy("label", "at", "bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")).filter("blocks > 0")
    # A bucket's rows are dealt into blocks, and each pair of blocks is a group of its own.
    dealt = entries.join(blocks, ["label", "at", "bucket"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = dealt.withColumn("other", other).select(
        "id", "vector", "copies", "buckets", "at", "label", "bucket", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        at, i, j = int(group["at"].iloc[0]), int(group["i"].iloc[0]), int(group["j"].iloc[0])
        vectors, codes = unit(matrix(group.vector)), np.stack(group.buckets.to_numpy())
        near = vectors @ vectors.T >= least_cosine
        np.fill_diagonal(near, False)
        if i != j:  # pairs within one block belong to that block's own group
            block = group.block.to_numpy()
            near &= block[:, None] != block[None]
        a, b = np.nonzero(near)
        first = (codes[a, :at] != codes[b, :at]).all(axis=1)  # no earlier table has compared them
        a, b = a[first], b[first]
        ids, copies = group.id.to_numpy(), group.copies.to_numpy()
        links = np.bincount(a, copies[b], len(ids)).astype(np.int64)
        root = ids.copy()
        while len(a):
            lower = root.copy()
            np.minimum.at(lower, a, root[b])
            if (lower == root).all():
                break
            root = lower
        return pd.DataFrame({"id": ids, "links": links, "root": root})[links > 0]

    found = saved(met.groupBy("label", "at", "bucket", "i", "j").applyInPandas(compare, "id long, links long, root long"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = (
        different.select("id", "copies", "label", "vector")
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return rows.join(linked, ["label", "vector"], "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
