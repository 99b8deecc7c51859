"""Topics of hashtags (those used together share one) and the fixed sets of hashtags that posts repeat."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.session import stored


def communities(links: DataFrame, rounds: int = 8, least_gain: float = 1e-4) -> DataFrame:
    """Splits the nodes of weighted ``links`` (``a``, ``b``, ``weight``; each pair once) into groups of high modularity.

    In each round a half of the nodes, chosen by hash, moves to the group of neighbours that raises the modularity most,
    all at once; moving half of them keeps neighbours from trading places for ever.  Then each group becomes one node and
    the groups are grouped again, until the modularity stops rising.  Returns ``node`` and ``group``, the name of one of
    its nodes.  Weights are whole numbers and ties go to the first name, so the order of the rows doesn't matter.
    """
    there, back = links.select("a", "b", "weight"), links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")
    edges = stored(there.unionByName(back))
    nodes = stored(edges.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree")))
    members = nodes.select("node", F.col("node").alias("group"))
    ends = nodes.agg(F.sum("degree")).first()[0]
    best = _modularity(edges, nodes, ends) if ends else None
    first = 0
    while ends:
        grouped = nodes.withColumn("group", F.col("node"))
        idle = 0
        for number in range(first, first + rounds):
            grouped = stored(_moved(edges, grouped, ends, number))
            idle = 0 if grouped.where("moved").head(1) else idle + 1
            if idle == 3:
                break
        first += rounds  # other halves next time
        group_of = grouped.select("node", "group")
        edges = stored(
            edges.join(group_of.toDF("a", "group_a"), "a").join(group_of.toDF("b", "group_b"), "b").where("group_a <> group_b")
            .groupBy(F.col("group_a").alias("a"), F.col("group_b").alias("b")).agg(F.sum("weight").alias("weight"))
        )
        nodes = stored(grouped.groupBy(F.col("group").alias("node")).agg(F.sum("degree").alias("degree")))
        reached = _modularity(edges, nodes, ends)
        if reached < best + least_gain:
            break
        best = reached
        members = stored(members.join(group_of.toDF("group", "wider"), "group").select("node", F.col("wider").alias("group")))
    return members


def _moved(edges: DataFrame, grouped: DataFrame, ends: int, number: int) -> DataFrame:
    """``grouped`` (``node``, ``degree``, ``group``) after one round of moves, and whether each node ``moved``."""
    moving = F.pmod(F.xxhash64("node", F.lit(number)), F.lit(2)) == 0
    movers = grouped.where(moving)
    near = edges.withColumnRenamed("a", "node").where(moving).join(grouped.select(F.col("node").alias("b"), "group"), "b")
    # A node's own group is always a choice, even if none of its neighbours is in it.
    choices = near.select("node", "group", "weight").unionByName(movers.select("node", "group", F.lit(0).cast("long").alias("weight")))
    weighed = choices.groupBy("node", "group").agg(F.sum("weight").alias("weight"))
    totals = grouped.groupBy("group").agg(F.sum("degree").alias("total"))
    compared = weighed.join(totals, "group").join(movers.select("node", "degree", F.col("group").alias("own")), "node")
    leaves = F.col("group") != F.col("own")
    others = F.col("total") - F.when(leaves, 0).otherwise(F.col("degree"))
    gain = F.col("weight") - F.col("degree") * (others / F.lit(float(ends)))
    chosen = compared.groupBy("node").agg(F.min(F.struct((-gain).alias("loss"), leaves.alias("leaves"), "group")).alias("best"))
    return grouped.join(chosen, "node", "left").select(
        "node", "degree", F.coalesce("best.group", "group").alias("group"), F.coalesce("best.leaves", F.lit(False)).alias("moved")
    )


def _modularity(edges: DataFrame, nodes: DataFrame, ends: int) -> float:
    """That of a split whose groups are the nodes, with ``edges`` between different ones."""
    between = edges.agg(F.sum("weight")).first()[0] or 0
    size = F.col("degree").cast("decimal(19,0)")
    return 1 - between / ends - float(nodes.agg(F.sum(size * size)).first()[0]) / ends**2


def hashtag_topics(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Each hashtag that occurs with another, its ``topic`` and its ``count``; the most used member names a topic."""
    found = communities(pairs.select(F.col("hashtag_a").alias("a"), F.col("hashtag_b").alias("b"), F.col("posts").alias("weight")))
    counted = stored(found.withColumnRenamed("node", "hashtag").join(counts, "hashtag"))
    names = counted.groupBy("group").agg(F.min(F.struct((-F.col("count")).alias("order"), "hashtag")).alias("first"))
    return counted.join(names, "group").select("hashtag", F.col("first.hashtag").alias("topic"), "count")


def closed_sets(baskets: DataFrame, least: int) -> DataFrame:
    """Every set of items that at least ``least`` baskets hold, unless a larger one that contains it is held by as many.

    ``baskets`` has different, non-empty strings in ``items`` and the number of equal baskets in ``uses``.  Returns
    ``members``, in order, and ``posts``.

    A set grows by an item and all items that its baskets then share.  It counts only if these add no item before the
    one it grew by, so that each set is reached in one way, and subsets of a long repeated set are never listed.
    """
    none = F.array().cast("array<string>")
    held = baskets.select(none.alias("members"), F.lit("").alias("last"), "items", "uses")
    found = [held.select("members", F.col("uses").alias("posts")).limit(0)]
    while True:
        new = F.filter("items", lambda i: (i > F.col("last")) & ~F.array_contains("members", i))
        more = held.select("members", F.explode(new).alias("last"), "items", "uses")
        common = more.groupBy("members", "last").agg(F.sum("uses").alias("posts")).where(F.col("posts") >= least)
        grown = stored(more.join(common, ["members", "last"]))
        keys = ["members", "last", "posts"]
        shared = grown.select(*keys, "uses", F.explode("items").alias("item")).groupBy(*keys, "item").agg(F.sum("uses").alias("n"))
        whole = shared.where("n = posts").groupBy(*keys).agg(F.array_sort(F.collect_list("item")).alias("whole"))  # no longer than a basket
        before = [F.filter(c, lambda i: i < F.col("last")) for c in ("members", "whole")]
        reached = stored(whole.where(before[0] == before[1]))
        if not reached.head(1):
            return reduce(DataFrame.unionByName, found)
        found.append(reached.select(F.col("whole").alias("members"), "posts"))
        held = grown.join(reached, keys).select(F.col("whole").alias("members"), "last", "items", "uses")


def hashtag_sets(tagged: DataFrame, size: int = 3, least: int = 5) -> DataFrame:
    """Sets of ``size`` or more hashtags that at least ``least`` posts (with their ``hashtags``) carry together."""
    items = F.array_sort(F.array_distinct("hashtags"))
    baskets = tagged.select(items.alias("items")).where(F.size("items") >= size).groupBy("items").agg(F.count("*").alias("uses"))
    found = closed_sets(stored(baskets), least).where(F.size("members") >= size)
    return found.select(F.array_join("members", " ").alias("hashtags"), F.size("members").alias("size"), "posts")
