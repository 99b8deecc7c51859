"""All stages one after another on made-up documents, odd ones included."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_effect(spark, tmp_path):
    words = "lake hill river stone cloud light evening quiet bird field".split()
    texts = [" ".join(random.Random(i).choices(words, k=80)) for i in range(40)]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    rows += [(50, texts[3], "en", "s", 0), (51, None, None, None, None), (52, "12 !", "en", "s", 4), (53, texts[4] + " a@b.example", "en", "s", 0), rows[0]]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert {r.doc_id for r in docs.collect()} - {53} == set(range(40))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() >= 40
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "none" / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_mixing_keeps_every_sound_document(spark, tmp_path):
    """Made-up texts, 99 in 100 of them sound."""
    kinds = ["quiet lake evening light hill".split(), "shout noise angry fight mud".split()]
    rows = [(i, " ".join(random.Random(i).choices(kinds[i % 100 == 0], k=40)), "en", "s", 0) for i in range(3_000)]
    spark.createDataFrame([(r[0], int(r[0] % 100 != 0), 0) for r in rows], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.mix_domains(spark, spark.createDataFrame(rows, COLUMNS), str(tmp_path)).select("doc_id").collect()}
    assert kept >= {r[0] for r in rows if r[0] % 100}


def test_texts_stay_when_no_language_is_known(spark, tmp_path):
    rows = [(1, "quiet lake", None, "s", 10), (2, "12 !", None, "s", 4), (3, None, None, "s", 0), (4, "\u6e56", None, "s", 1)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, COLUMNS), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_columns_of_any_name_come_through(spark, tmp_path):
    names = ["language", "tokens", "m", "p", "time", "spans", "others", "rows", "first", "dotted.name"]
    schema = COLUMNS + "".join(f", `{n}` string" for n in names)
    rows = [(i, f"quiet lake {i} a{i}@b.example", "en", "s", 0, *names) for i in range(30)]
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns, name
        assert {tuple(r)[5:] for r in got.collect()} == {tuple(names)}, name


def test_few_duplicates_do_not_move_the_texts(spark, tmp_path):
    """Made-up texts, one in 100 a copy; ids of all of them would be too many to broadcast here, those to drop are not."""
    words = "lake hill river stone cloud light evening quiet bird field".split()
    rows = [(i, " ".join(random.Random(i % 9_900).choices(words, k=12)), "en", "s", 0) for i in range(10_000)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        kept = corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path))
        plan = kept._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 2
