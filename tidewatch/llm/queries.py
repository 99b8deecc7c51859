"""The package's jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm import (
    articles,
    embedding_links,
    filter_audit,
    language,
    mixing,
    neighbours,
    packing,
    privacy,
    pseudo_likelihood,
    repeats,
    search,
    simhash,
    urls,
)
from tidewatch.llm.common import read_table, saved


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document goes in training sequences of 2,048 tokens, with a checksum of its ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer, keep=zlib.crc32, keep_type=T.LongType())
    return pieces.select("doc_id", "start", "length", F.col("content").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them; the rest measure its accuracy."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = language.train(docs.filter("not held_out"))
    found = docs.select("doc_id", "held_out", language.prediction(F.col("text"), model, docs).alias("language"))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


#: Hosts and paths judged by hand; the longest that fits a url decides.
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow every page's url, by rule or by what the labelled pages say of its host."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").filter("quality is not null or toxic is not null")
    bad = F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False)).cast("int").alias("bad")
    outcomes = pages.join(labels, pages.page_id == labels.doc_id).select("url", bad)
    return urls.judge(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "rate", "bound")


def link_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near-identical embeddings of its label each vector has, and which one of its group to keep."""
    groups = embedding_links.similar_vectors(read_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", articles.article_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document, and of the terms that reveal it."""
    found = privacy.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    counts = [privacy.count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in privacy.KINDS]
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(privacy.written(base), 256).alias("base_sha256"), privacy.written(F.col("spans")).alias("spans"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a network trained on all documents predicts each document's words."""
    return pseudo_likelihood.score(read_table(spark, data_dir, "documents"))


#: Shares of the training tokens: mostly sound prose, with little that is poor or toxic.
DOMAIN_WEIGHTS = {"sound": 0.93, "poor": 0.05, "toxic": 0.02}


def document_domains(docs: DataFrame, labels: DataFrame) -> mixing.DomainModel:
    """The classifier of sound, poor and toxic documents, fitted on those that people have labelled."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "sound")
    return mixing.fit_domains(mixing.labelled_texts(docs, labels.select("doc_id", domain.alias("domain"))))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that sound, poor and toxic text reach their shares of the tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = document_domains(docs, read_table(spark, data_dir, "labels"))
    members = saved(docs.select("doc_id", mixing.memberships(F.col("text"), model, docs).alias("m")).select("doc_id", "m.*"))
    rate = mixing.fit_rates(members, model.domains, DOMAIN_WEIGHTS)
    shares = [F.col("p")[i].alias(f"p_{domain}") for i, domain in enumerate(model.domains)]
    return members.select("doc_id", "tokens", *shares, rate.alias("rate"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from the documents of every source, in each order of the filters."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of 400 bytes that occur more than once, and a digest of the rest."""
    cleaned = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its words."""
    return search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
