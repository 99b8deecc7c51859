"""The steps that turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept.  All but the last return the columns of the documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import language, mixing, packing, privacy, simhash
from tidewatch.llm.common import read_table, saved, stored
from tidewatch.llm.queries import DOMAIN_WEIGHTS, document_domains
from tidewatch.session import checkpoint_root


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` and all others in one struct, whose names then can't clash with those that a stage adds."""
    return docs.select(*used, F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in used)).alias("others"))


def unpacked(rows: DataFrame, columns: list[str], *used: str) -> DataFrame:
    return rows.select(*(F.col(c) if c in used else F.col("others")[c].alias(c) for c in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a language: those that hold no letter, also if no document tells its language.

    A null or empty text holds none.  Repeated rows stay repeated.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(language.prediction(F.col("text"), model, docs)["lang"] != language.UNKNOWN)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates, once if its row is repeated.

    Texts without words form a group.  Only the ids to drop and those that occur more than once are joined with the
    texts, as tables of their own whose true size Spark knows, so texts travel only if these are too many to broadcast.
    """
    groups = saved(simhash.near_duplicates(docs).groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("rows")))
    dropped = stored(groups.filter("doc_id <> first or rows > 1").select("doc_id"))
    repeated = stored(groups.filter("doc_id = first and rows > 1").select("doc_id"))
    once = docs.join(dropped, "doc_id", "left_anti")
    again = docs.join(repeated, "doc_id", "left_semi")
    return once.unionByName(again.dropDuplicates(["doc_id"])).select(*(F.col(f"`{c}`") for c in docs.columns))


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts the kind of data in the place of all personal data and the terms that reveal it.

    Every document stays; a null text stays null.
    """
    found = privacy.find_personal_data(packed(docs, "doc_id", "text", "n_chars"))
    text = privacy.without_spans(F.col("text"), F.col("spans"))
    cleaned = found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return unpacked(cleaned, docs.columns, "doc_id", "text", "n_chars")


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each domain gets its share of the tokens.

    Documents that are most likely sound have a rate of one or more, so each of them stays.  Repeated rows are used
    equally often; without labelled rows every document is used once.
    """
    model = document_domains(docs, read_table(spark, data_dir, "labels"))
    members = mixing.memberships(F.col("text"), model, docs).alias("m")
    rate = mixing.fit_rates(saved(docs.select(members).select("m.*")), model.domains, DOMAIN_WEIGHTS, kept="sound")
    # Judging each text once more costs less than shuffling all texts to join them with their rates.
    times = F.array_repeat(F.lit(0), mixing.repeats(rate, F.col("doc_id")))
    judged = packed(docs, "doc_id", "text").select("*", members).select("doc_id", "text", "others", "m.*")
    return unpacked(judged.select("*", F.explode(times)), docs.columns, "doc_id", "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2,048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", remove_personal_data),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is a Parquet table in the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
