"""Held-out accuracy of the trained models, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from arclake.llm import language_mix, quality_votes
from arclake.llm.language_mix import fit_languages, identify_languages, keep_identified
from arclake.llm.quality_votes import fit_quality, score_quality
from arclake.sources.tables import load


def test_languages_of_held_out_texts(spark, sf001):
    docs = load(spark, sf001, "documents").select("doc_id", "lang").toPandas()
    got = language_mix.language_job(spark, sf001).toPandas().merge(docs, on="doc_id")
    assert len(got) == len(docs)
    tested = got[got.held_out & got.lang.notna()]
    assert len(tested) > 100 and (tested.lang == tested.lang_pred).mean() > 0.97


def test_two_languages_in_one_text(spark, sf001):
    docs = load(spark, sf001, "documents")
    model = fit_languages(docs)
    texts = docs.where("lang in ('de', 'es') and length(text) > 2000").toPandas().groupby("lang").text.first()
    mixed = model.proportions(texts["de"][:1800] + "\n" + texts["es"][:600])
    assert sorted(mixed) == ["de", "es"] and mixed["de"] == pytest.approx(0.75, abs=0.1)
    assert list(model.proportions(texts["de"])) == ["de"]


def test_odd_rows(spark, sf001):
    rows = [(1, None, "en"), (1, None, "en"), (2, "", None), (3, "12 ½ ² ① Ⅷ %%", None), (None, "the and " * 30_000, "en"), (5, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("score", F.lit("x"))
    train = load(spark, sf001, "documents")
    model = fit_languages(train)
    got = sorted(((r.doc_id or 0, r.lang_pred) for r in identify_languages(docs, model).collect()))
    assert [x[1] for x in got[:1]] == ["en"] and [x[1] for x in got[1:5]] == ["und"] * 4
    assert keep_identified(docs, model).count() == 2
    nothing = fit_languages(train.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
    labels = load(spark, sf001, "labels").select("doc_id", "quality")
    for given in (labels, labels.limit(0)):
        scores = [r.score for r in score_quality(docs, fit_quality(train, given)).collect()]
        assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)


def test_quality_of_held_out_texts(spark, sf001):
    labels = load(spark, sf001, "labels").toPandas()
    got = quality_votes.quality_job(spark, sf001).toPandas().merge(labels, on="doc_id")
    tested = got[got.held_out]
    good, bad = tested[tested.quality == 1].score.to_numpy(), tested[tested.quality == 0].score.to_numpy()
    assert np.mean(good[:, None] > bad[None, :]) > 0.9
