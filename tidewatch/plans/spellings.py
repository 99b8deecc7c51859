"""Brings the spellings of one hashtag together: other case, glued punctuation, typing errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.chains import chain_ends
from tidewatch.session import saved


def more_common_neighbours(forms: DataFrame, times: int = 10) -> DataFrame:
    """For each form, the most used one that is one edit away and at least ``times`` as common: ``form`` and ``joins``.

    Every form is listed without each of its characters in turn.  Forms of one length that are an edit apart share such
    an entry at the same place; a form that lacks one character of another equals one of its entries.  Only the most
    used form of an entry can attract the others, so no two forms are compared pair by pair.
    """
    places = F.sequence(F.lit(1), F.length("form"))
    shorter = F.transform(places, lambda i: F.struct(i.alias("place"), F.concat(F.left("form", i - 1), F.substring("form", i + 1, F.length("form"))).alias("rest")))
    entries = forms.where(F.length("form") > 0).select("form", "uses", F.explode(shorter).alias("e")).select("form", "uses", "e.*")
    entries = saved(entries)
    best = F.min(F.struct((-F.col("uses")).alias("order"), F.col("form").alias("joins")))
    replaced = entries.join(entries.groupBy("place", "rest").agg(best.alias("best")), ["place", "rest"])
    one_less = entries.join(forms.select(F.col("form").alias("rest"), F.col("uses").alias("rest_uses")), "rest")
    to_shorter = one_less.select("form", "uses", F.struct((-F.col("rest_uses")).alias("order"), F.col("rest").alias("joins")).alias("best"))
    to_longer = one_less.select(F.col("rest").alias("form"), F.col("rest_uses").alias("uses"), F.struct((-F.col("uses")).alias("order"), F.col("form").alias("joins")).alias("best"))
    near = replaced.select("form", "uses", "best").unionByName(to_shorter).unionByName(to_longer)
    return near.where(-F.col("best.order") >= times * F.col("uses")).groupBy("form").agg(F.min("best")["joins"].alias("joins"))


def hashtag_spellings(counts: DataFrame) -> DataFrame:
    """Each hashtag of ``counts`` (``hashtag``, ``count``) with the spelling that stands for it and that one's total.

    Hashtags that differ in case share a form.  A form joins a far more common one that is one edit away, which may join
    another in turn; the last one stands for all.
    """
    counts = saved(counts.select("hashtag", "count", F.lower("hashtag").alias("form")))
    forms = saved(counts.groupBy("form").agg(F.sum("count").alias("uses")))
    last = chain_ends(more_common_neighbours(forms), "form", "joins").select(F.col("node").alias("form"), "end")
    joined = saved(counts.join(last, "form", "left").withColumn("end", F.coalesce("end", "form")))
    written = F.min(F.when(F.col("form") == F.col("end"), F.struct((-F.col("count")).alias("order"), F.col("hashtag").alias("spelling"))))
    groups = joined.groupBy("end").agg(written["spelling"].alias("spelling"), F.sum("count").alias("total"))
    return joined.join(groups, "end").select("hashtag", "count", "spelling", "total")
