"""Approximate nearest neighbours by a hierarchical k-means tree searched best bin first.

The tree is fitted on a bounded sample and every row is put in one of its
leaves.  A query visits leaves in the order in which a priority queue of tree
nodes yields them.  How many it visits is calibrated: some queries are compared
with all rows, and visits widen until the wanted share of their true neighbours
is reached.  Neighbouring leaves share a block of rows, a large leaf has several,
and each block is searched once for all queries that visit any leaf in it.

Defined results: a vector that is null, zero or holds a null or non-finite
component neither asks nor answers; equal scores go to the smaller id; a query
gets all candidates when there are fewer than asked for.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import saved
from tidewatch.llm.vectors import matrix, unit, usable

BRANCHES = 8
#: Rows of a block, queries that one task searches it for, and queries and candidates compared at once.
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 4_096
QUERIES_AT_ONCE = 256
CANDIDATES_AT_ONCE = 65_536
#: Scores computed by matrix product are this close to the exact ones.
ROUNDING = 1e-9


class KMeansTree:
    """Centres of a tree of clusters; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, leaf_rows: int, seed: int = 0):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []  # a node's index, or -1 - leaf
        self.leaves = 0
        rng = np.random.default_rng(seed)
        self.root = self._grow(sample, leaf_rows, rng)

    def _grow(self, rows: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> int:
        if len(rows) > leaf_rows:
            centres = rows[rng.choice(len(rows), BRANCHES, replace=False)]
            for _ in range(10):
                nearest = (rows @ centres.T).argmax(axis=1)
                centres = np.stack([_direction(rows[nearest == k], centres[k]) for k in range(BRANCHES)])
            nearest = (rows @ centres.T).argmax(axis=1)
            kept = [k for k in range(BRANCHES) if (nearest == k).any()]
            if len(kept) > 1:
                node = len(self.centres)
                self.centres.append(centres[kept])
                self.children.append([])
                self.children[node] = [self._grow(rows[nearest == k], leaf_rows, rng) for k in kept]
                return node
        self.leaves += 1
        return -self.leaves

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each unit vector belongs to."""
        found = np.zeros(len(vectors), np.int32)
        waiting = [(self.root, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if node < 0:
                found[rows] = -1 - node
                continue
            nearest = (vectors[rows] @ self.centres[node].T).argmax(axis=1)
            waiting += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node]) if (nearest == k).any()]
        return found

    def visits(self, vector: np.ndarray):
        """Leaves in the order in which the nearest unopened node leads to them."""
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
            else:
                for nearness, child in zip(self.centres[node] @ vector, self.children[node], strict=True):
                    heapq.heappush(queue, (-nearness, child))


def _direction(rows: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    total = rows.sum(axis=0)
    length = np.linalg.norm(total)
    return total / length if length > 1e-12 else otherwise


def _first_copies(ids: np.ndarray, rows: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` smallest ids of each different row; no others can be among the nearest."""
    order = np.argsort(ids, kind="stable")
    seen = pd.DataFrame({"row": [row.tobytes() for row in rows[order]]}).groupby("row").cumcount()
    return order[seen.to_numpy() < most]


def best_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest rows by exact cosine, ties to the smaller id, itself left out."""
    kept = _first_copies(ids, rows, k + 1)
    ids, rows, queries = ids[kept], unit(rows[kept]), unit(queries)
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        asking, asking_ids = queries[first : first + QUERIES_AT_ONCE], query_ids[first : first + QUERIES_AT_ONCE]
        near = asking @ rows.T
        near[asking_ids[:, None] == ids] = -np.inf
        limit = np.partition(near, len(ids) - k, axis=1)[:, len(ids) - k, None] if len(ids) > k else -2.0
        query, row = np.nonzero(near >= np.maximum(limit - ROUNDING, -2.0))
        # The same sum for equal vectors, wherever they stand.
        parts = [slice(i, i + CANDIDATES_AT_ONCE) for i in range(0, len(row), CANDIDATES_AT_ONCE)]
        exact = np.concatenate([np.zeros(0), *((rows[row[p]] * asking[query[p]]).sum(axis=1) for p in parts)])
        order = np.lexsort((ids[row], -exact, query))
        query, row, exact = query[order], row[order], exact[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        out.append((asking_ids[query[best]], ids[row[best]], exact[best]))
    return pd.DataFrame(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest(
    table: DataFrame,
    is_query: Column,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.97,
    sample_rows: int = 50_000,
    leaf_sample: int = 50,
    calibration_queries: int = 200,
) -> DataFrame:
    """``query_id``, ``rank`` from 1, the neighbour's id and its ``score`` for the rows that ``is_query`` selects.

    ``sample_rows`` bounds what the tree is fitted on, ``leaf_sample`` how many of those share a leaf, and
    ``calibration_queries`` the queries compared with all rows to choose how many leaves to visit.
    """
    rows = table.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks")).filter(usable(F.col("vector")))
    n = rows.count()
    result = ["query_id", "rank", F.col("id").alias(id_column), "score"]
    found_type = "query_id long, id long, score double"
    if not n:
        return table.sparkSession.createDataFrame([], found_type).withColumn("rank", F.lit(1)).select(result)
    sample = rows.filter(F.rand(seed=1) <= min(1.0, sample_rows / n)).select("vector").toPandas()
    tree = KMeansTree(unit(matrix(sample.vector)) if len(sample) else np.zeros((0, 1)), leaf_sample)

    @F.pandas_udf("int")
    def leaf_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf(unit(matrix(vectors))))

    placed = saved(rows.withColumn("leaf", leaf_of("vector")))
    in_leaf = np.zeros(tree.leaves, np.int64)
    for row in placed.groupBy("leaf").count().collect():  # one row for each leaf
        in_leaf[row.leaf] = row["count"]
    queries = placed.filter("asks")
    trial = queries.orderBy(F.xxhash64("id"), "id").limit(calibration_queries).select("id", "vector").toPandas()
    if not len(trial):
        return table.sparkSession.createDataFrame([], found_type).withColumn("rank", F.lit(1)).select(result)
    trial_ids, trial_vectors = trial.id.to_numpy(), matrix(trial.vector)

    def compare_with_all(batches):
        for batch in batches:
            if len(batch):
                yield best_of(trial_ids, trial_vectors, batch.id.to_numpy(), matrix(batch.vector), k)

    truth = _ranked(placed.select("id", "vector").mapInPandas(compare_with_all, found_type), k)
    true_leaf = truth.join(placed.select("id", "leaf"), "id").select("query_id", "leaf").toPandas()
    order = {i: {leaf: at for at, leaf in enumerate(tree.visits(v))} for i, v in zip(trial_ids, unit(trial_vectors), strict=True)}
    needed = np.sort([order[q][leaf] + 1 for q, leaf in true_leaf.itertuples(index=False)])
    visited = int(needed[max(0, int(np.ceil(recall * len(needed))) - 1)]) if len(needed) else 1

    # Leaves are numbered so that neighbours follow one another; those that begin in the same block share it.
    parts = np.maximum(1, np.ceil(in_leaf / BLOCK_ROWS)).astype(np.int64)
    begun = (np.cumsum(in_leaf) - in_leaf) // BLOCK_ROWS
    own = np.append(True, (np.diff(begun) > 0) | (parts[1:] > 1) | (parts[:-1] > 1))  # whether a leaf begins a new block
    first_block = np.cumsum(np.where(own, np.append(1, parts[:-1]), 0)) - 1

    @F.pandas_udf("array<long>")
    def blocks_to_visit(vectors: pd.Series) -> pd.Series:
        out = []
        for vector in unit(matrix(vectors)):
            chosen, seen, leaves = set(), 0, 0
            for leaf in tree.visits(vector):
                if leaves >= visited and seen > k:  # the query itself is one of those seen
                    break
                chosen.update(range(first_block[leaf], first_block[leaf] + parts[leaf]))
                leaves, seen = leaves + 1, seen + in_leaf[leaf]
            out.append(sorted(chosen))
        return pd.Series(out)

    @F.pandas_udf("long")
    def block_of(leaf: pd.Series, ids_hash: pd.Series) -> pd.Series:
        return pd.Series(first_block[leaf] + ids_hash.to_numpy() % parts[leaf])

    asked = saved(queries.select("id", "vector", F.explode(blocks_to_visit("vector")).alias("block")))
    shares = asked.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("shares"))
    answering = placed.select("id", "vector", block_of("leaf", F.xxhash64("id")).alias("block")).join(shares, "block")
    asking = asked.join(shares, "block").select(
        *(F.col(c).alias(c) for c in ("id", "vector", "block")),  # new columns, as both sides stem from one table
        F.pmod(F.xxhash64("id"), "shares").alias("share"),
    )
    answering = answering.select("id", "vector", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"))

    def search(asking: pd.DataFrame, answering: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(answering):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        return best_of(asking.id.to_numpy(), matrix(asking.vector), answering.id.to_numpy(), matrix(answering.vector), k)

    found = asking.groupBy("block", "share").cogroup(answering.groupBy("block", "share")).applyInPandas(search, found_type)
    return _ranked(found, k).select(result)
