"""Following links from row to row, such as from a reply to the post it answers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.session import saved


def chain_ends(links: DataFrame, node: str, parent: str) -> DataFrame:
    """Where each node's chain of links ends: ``node``, ``end`` and ``steps``, the number of links to it.

    ``links`` has at most one row for each node.  Rows with a null parent lead
    nowhere: their node ends its own chain, as does any node without a row, and
    neither is in the result.  A node whose chain runs into a circle has a null
    end and null steps.

    Every pass doubles how far each open chain has been followed, so a chain of
    a million links takes 20 passes.  A pass that ends no chain leaves circles
    only: of the nodes on an open chain with an end, the ones nearest to it
    would have reached it.
    """
    open_ = saved(
        links.where(F.col(parent).isNotNull()).select(
            F.col(node).alias("node"), F.col(parent).alias("end"), F.lit(1).alias("steps"), F.lit(False).alias("ended")
        )
    )
    ended: list[DataFrame] = []
    while open_.head(1):
        known = reduce(DataFrame.unionByName, ended, open_).select(
            F.col("node").alias("end"), F.col("end").alias("next"), F.col("steps").alias("more"), F.col("ended").alias("last")
        )
        followed = saved(
            open_.drop("ended").join(known, "end", "left").select(
                "node",
                F.coalesce("next", "end").alias("end"),
                (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
                F.coalesce("last", F.lit(True)).alias("ended"),
            )
        )
        ended.append(followed.where("ended"))
        open_ = followed.where("not ended")
        if not ended[-1].head(1):
            break
    circles = open_.select("node", F.lit(None).cast(open_.schema["end"].dataType).alias("end"), F.lit(None).cast("int").alias("steps"))
    return reduce(DataFrame.unionByName, [e.select("node", "end", "steps") for e in ended], circles)
