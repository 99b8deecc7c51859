"""Post sentiment learnt from human labels.

Labels are noisy: a post may carry several (possibly disagreeing) labels,
with stray case and spaces.  Each post keeps its latest valid label (by
``labeled_at``, then ``label_id``).  Texts come from the posts table; when a
post's copies differ, one of them is used.  A Spark ML pipeline (tokens,
hashed term frequencies, IDF, multinomial logistic regression) is trained on
posts outside the held-out set and predicts the held-out ones; a model trained
on every current label scores the posts behind each batch's top hashtags.
Training and scoring are distributed Spark jobs; nothing is collected to the
driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch import session
from tidewatch.functions.text import EDGE_CHARS, TOKEN_SEPARATOR
from tidewatch.operators import aggregates as A
from tidewatch.operators import ranking as R
from tidewatch.operators import tokens as TK
from tidewatch.operators.filters import with_parsed_time

SENTIMENTS = ("positive", "negative", "neutral")
HOLD_OUT_MODULUS = 5
FEATURES = 1 << 16


def clean_labels(labels: DataFrame) -> DataFrame:
    """All labels that name a sentiment, as ``label``."""
    return labels.withColumn("label", F.lower(F.btrim(F.col("sentiment"), F.lit(EDGE_CHARS)))).where(F.col("label").isin(*SENTIMENTS))


def current_labels(labels: DataFrame) -> DataFrame:
    """One valid label per post: the latest by labeled_at, then label_id."""
    latest = clean_labels(labels).groupBy("tweet_id").agg(
        F.max_by("label", F.struct("labeled_at", "label_id")).alias("label")
    )
    return latest


def labelled_texts(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """tweet_id, text, label for every labelled post."""
    current = current_labels(labels)
    texts = (
        posts.join(current.select("tweet_id"), "tweet_id", "left_semi")
        .groupBy("tweet_id")
        .agg(F.max(F.coalesce(F.col("text"), F.lit(""))).alias("text"))
    )
    return texts.join(current, "tweet_id")


def held_out(tweet_id) -> F.Column:
    return F.pmod(tweet_id, F.lit(HOLD_OUT_MODULUS)) == 0


def sentiment_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc"),
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}#@']+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=FEATURES),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(
                featuresCol="features", labelCol="label_index", family="multinomial", maxIter=50, regParam=0.1
            ),
        ]
    )


def train(training: DataFrame) -> PipelineModel:
    return sentiment_pipeline().fit(training)


def stored_labelled_texts(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """labelled_texts, checkpointed under ``spark.checkpoint.dir``.

    Fitting the pipeline passes over its input once per estimator (indexer,
    IDF, then every optimiser iteration); from the checkpoint each pass reads
    the labelled texts instead of joining the posts with the labels again.
    """
    session.ensure_checkpoint_dir(posts.sparkSession)
    return labelled_texts(posts, labels).checkpoint(eager=True)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` (with a ``text`` column) plus ``predicted``, the sentiment name."""
    scored = model.transform(rows.withColumn("text", F.coalesce(F.col("text"), F.lit(""))))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=model.stages[0].labels)
    return to_label.transform(scored).select(*rows.columns, "predicted")


def classify_held_out(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on posts not held out; predict the held-out labelled posts.

    Columns: tweet_id, label, predicted.
    """
    data = stored_labelled_texts(posts, labels)
    model = train(data.where(~held_out(F.col("tweet_id"))))
    return predict(model, data.where(held_out(F.col("tweet_id"))).select("tweet_id", "text", "label")).select(
        "tweet_id", "label", "predicted"
    )


def sentiment_by_hashtag(posts: DataFrame, stop: Iterable[str], model: PipelineModel, k: int = 10) -> DataFrame:
    """Per batch, its k most used hashtags with the predicted sentiment of their occurrences.

    Columns: batch, rank, hashtag, count, positive, negative, neutral; count
    is the hashtag's occurrences in the batch and the last three split them
    by the predicted sentiment of the post they occur in.  The hashtags are
    ranked first, so that only posts carrying one of them are scored, each
    once; reading the posts a second time costs far less than scoring them all.
    """
    tagged = posts.where(F.col("batch").isNotNull() & F.col("text").contains("#")).select("batch", "text")
    used = A.count_by(TK.hashtag_rows(tagged, stop, keep=["batch"]), ["batch", "hashtag"])
    # One row of k hashtags for each collection day, so broadcasting it is safe.
    top = R.top_k_per_group(used, ["batch"], "hashtag", k).groupBy("batch").agg(F.collect_list("hashtag").alias("_top"))
    found = F.filter(F.split("text", TOKEN_SEPARATOR, -1), lambda token: F.array_contains("_top", token))
    carrying = tagged.join(F.broadcast(top), "batch").select("batch", "text", found.alias("hashtags")).where(F.size("hashtags") > 0)
    occ = predict(model, carrying).select("batch", "predicted", F.explode("hashtags").alias("hashtag"))
    counts = occ.groupBy("batch", "hashtag").agg(
        F.count(F.lit(1)).alias("count"),
        *[F.count_if(F.col("predicted") == F.lit(s)).alias(s) for s in SENTIMENTS],
    )
    return R.top_k_per_group(counts, ["batch"], "hashtag", k).select(
        "batch", "rank", "hashtag", "count", *SENTIMENTS
    )


def keyword_sentiment_by_hour(posts: DataFrame, stop: Iterable[str], model: PipelineModel, keyword: str) -> DataFrame:
    """Posts with a word that contains the keyword, by local hour (its date kept) and predicted sentiment."""
    hour = F.expr("local_ts - make_dt_interval(0, 0, minute(local_ts), second(local_ts))").alias("local_hour")
    matching = TK.keyword_weighted_posts(with_parsed_time(posts), keyword, stop, keep=["text", hour]).select("text", "local_hour")
    return predict(model, matching).groupBy("local_hour").agg(
        F.count("*").alias("posts"), *[F.count_if(F.col("predicted") == s).alias(s) for s in SENTIMENTS]
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Share of rows whose prediction equals the label (one row, column accuracy)."""
    return predictions.agg(F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"))
