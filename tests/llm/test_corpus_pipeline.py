"""The whole pipeline on made-up documents with planted faults."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from arclake.llm.mixing import word_count
from arclake.sources.tables import load


def test_each_stage_takes_effect(spark, tmp_path, sf001):
    real = load(spark, sf001, "documents").where("length(text) > 400 and lang is not null")
    texts = [(r.text, r.lang) for r in real.orderBy("doc_id").limit(60).collect()]
    rng = random.Random(3)
    item = " ".join("".join(rng.choices("abdeginorst", k=6)) for _ in range(30))
    rows = [(i, t, lang, f"src{i % 3}", len(t), "x") for i, (t, lang) in enumerate(texts)]
    key = "token = 'A1b2C3d4E5'"  # made up for this test
    rows += [
        (100, texts[0][0], texts[0][1], "src0", 1, "x"), (101, "123 456", None, None, 7, None), (102, None, None, None, None, None),
        (103, f"{texts[1][0][::-1]} {item}", "en", "src1", 1, "x"), (104, f"{texts[2][0][::-1]} {key}", "en", None, 1, "x"),
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, kept_id int, copy int, copy_number_of_row int"
    rows = [(*row, 1, 1, 1) for row in rows]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = load(spark, str(tmp_path), "documents")
    left = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name != "mixture":
            assert docs.columns == [column.split()[0] for column in schema.split(", ")]
    assert {101, 102} & left[0] == set() and 100 in left[0]
    assert left[0] - left[1] >= {100} and 0 in left[1]
    assert left[1] - left[2] >= {103} and 104 in left[2]
    assert left[3] == left[2]
    assert not docs.where("text like '%A1b2C3d4E5%'").count()
    assert docs.count() and left[4] <= left[3]


def test_documents_without_any_label_stay(spark):
    rows = [(1, "Some words.", None), (2, "日本", None), (3, "123 456", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 2}


def test_missing_languages_are_noted(spark, sf001):
    docs = load(spark, sf001, "documents")
    unknown = docs.where("lang = 'de'").orderBy("doc_id").limit(5).withColumn("lang", F.lit(None).cast("string"))
    got = corpus_pipeline.identify_language(spark, docs.where("lang is not null").unionByName(unknown), "")
    assert got.where("lang is null").count() == 0
    assert got.join(unknown.select("doc_id"), "doc_id").where("lang = 'de'").count() >= 10


def test_a_run_goes_on_after_its_last_stage(spark, sf001, tmp_path, monkeypatch):
    calls = []

    def stage(name, broken=False):
        def run(spark, docs, sf_dir):
            calls.append(name)
            if broken:
                raise RuntimeError("lost")
            return docs.limit(10)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b"), stage("c", broken=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, sf001, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b"), stage("c")])
    for _ in range(2):
        assert corpus_pipeline.run(spark, sf001, str(tmp_path)).count() == 10
    assert calls == ["a", "b", "c", "c"]


def test_run_over_tables(spark, sf001):
    mixture = corpus_pipeline.run(spark, sf001)
    assert mixture.count() > 300
    assert mixture.where(F.col("words") != word_count(F.col("text"))).count() == 0
