"""How reliable annotators are, worked out from labels that disagree, without knowing which are right."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.plans.sentiment import SENTIMENTS, clean_labels
from tidewatch.session import saved


def annotator_reliability(labels: DataFrame, rounds: int = 20) -> tuple[DataFrame, DataFrame]:
    """How often each annotator gives each label to each true sentiment, and each post's probability of each sentiment.

    Expectation maximisation: the posts' probabilities give the annotators' rates, and these give new probabilities.
    Posts that the same annotators labelled alike stay alike throughout, so all rounds work on such patterns of labels,
    with the number of posts that have each.  Products are sums of logarithms, so that a post may have any number of
    labels.
    """
    cleaned = clean_labels(labels).select("tweet_id", "annotator", "label")
    by_post = cleaned.groupBy("tweet_id").agg(F.array_sort(F.collect_list(F.struct("annotator", "label"))).alias("pattern"))
    by_post = saved(by_post)
    patterns = by_post.groupBy("pattern").agg(F.count("*").alias("posts"))
    shares = [(F.size(F.filter("pattern", lambda given: given["label"] == s)) / F.size("pattern")).alias(s) for s in SENTIMENTS]
    patterns = saved(patterns.select(F.monotonically_increasing_id().alias("id"), "pattern", "posts", *shares))
    given = saved(patterns.select("id", "posts", F.explode("pattern").alias("given")).select("id", "posts", "given.*"))
    n = patterns.agg(F.sum("posts")).first()[0] or 1
    now, rates = patterns.select("id", "posts", *SENTIMENTS), None
    for _ in range(rounds):
        mean = now.agg(*(F.coalesce(F.sum(F.col("posts") * F.col(s)), F.lit(0.0)).alias(s) for s in SENTIMENTS)).first()
        weights = given.join(now.drop("posts"), "id").groupBy("annotator", "label").agg(*(F.sum(F.col("posts") * F.col(s)).alias(s) for s in SENTIMENTS))
        totals = weights.groupBy("annotator").agg(*(F.sum(s).alias(f"all_{s}") for s in SENTIMENTS))
        rate = [F.coalesce(F.try_divide(F.col(s), F.col(f"all_{s}")), F.lit(0.0)).alias(s) for s in SENTIMENTS]
        rates = saved(weights.join(totals, "annotator").select("annotator", "label", *rate))
        logs = given.select("id", "posts", "annotator", "label").join(rates, ["annotator", "label"]).groupBy("id", "posts").agg(
            *(F.when(F.min(s) > 0, F.sum(F.log(s))).alias(s) for s in SENTIMENTS)
        )
        logs = logs.select("id", "posts", *((F.col(s) + F.log(F.lit(mean[s] / n))).alias(s) for s in SENTIMENTS))
        top = F.greatest(*SENTIMENTS)
        likely = logs.select("id", "posts", *(F.coalesce(F.exp(F.col(s) - top), F.lit(0.0)).alias(s) for s in SENTIMENTS))
        total = sum((F.col(s) for s in SENTIMENTS), F.lit(0.0))
        now = saved(likely.select("id", "posts", *((F.col(s) / total).alias(s) for s in SENTIMENTS)))
    each = F.explode(F.array(*(F.struct(F.lit(s).alias("truth"), F.col(s).alias("rate")) for s in SENTIMENTS)))
    found = rates.select("annotator", F.col("label").alias("given"), each.alias("r")).select("annotator", "r.truth", "given", "r.rate")
    pairs = F.explode(F.array(*(F.struct(F.lit(t).alias("truth"), F.lit(g).alias("given")) for t in SENTIMENTS for g in SENTIMENTS)))
    every = rates.select("annotator").distinct().select("annotator", pairs.alias("p")).select("annotator", "p.*")
    every = every.join(found, ["annotator", "truth", "given"], "left").withColumn("rate", F.coalesce("rate", F.lit(0.0)))
    posts = by_post.join(patterns.select("id", "pattern"), "pattern").join(now.drop("posts"), "id").select("tweet_id", *SENTIMENTS)
    return every, posts
