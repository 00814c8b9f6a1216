"""Learned models on held-out rows and odd texts."""

import os

import numpy as np
import pytest

from folio.llm.language import ByteTagger, document_languages, identify_languages
from folio.llm.quality import document_quality, isotonic
from folio.sources.tables import read_table


@pytest.fixture
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_quality_of_held_out_documents(spark, tables):
    scored = document_quality(spark, tables)
    assert scored.count() == read_table(spark, tables, "documents").count()
    rows = scored.join(read_table(spark, tables, "labels"), "doc_id").where("held_out AND quality IS NOT NULL").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.95


def test_isotonic_pools_violators():
    x, share = isotonic(np.arange(4.0), np.full(4, 100.0), np.array([0.0, 60.0, 40.0, 100.0]))
    assert x.tolist() == [0, 1.5, 3] and (np.diff(share) > 0).all()


def test_languages_of_held_out_documents(spark, tables):
    langs = {r.doc_id: r.lang for r in read_table(spark, tables, "documents").collect()}
    rows = document_languages(spark, tables).where("held_out").collect()
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in rows]) >= 0.97


def test_texts_without_letters_have_no_language(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "12 — 😀!")], "doc_id long, text string")
    assert {r.lang_pred for r in identify_languages(df, None).collect()} == {"und"}


def test_gradients_equal_differences():
    tagger = ByteTagger(3, 4)
    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    x, y = np.random.default_rng(0).integers(97, 100, (5, 6)), np.array([0, 1, 2, 1, 0])
    _, gradients = tagger.gradients(x, y)
    for name, at in (("into", (0, 97, 2)), ("into", (1, 98, 9)), ("over", (1, 2, 10)), ("out", (5, 1)), ("bias", (2,))):
        losses = []
        for step in (1e-3, -2e-3):
            tagger.weights[name][at] += step
            losses.append(tagger.gradients(x, y)[0])
        tagger.weights[name][at] += 1e-3
        assert abs((losses[0] - losses[1]) / 2e-3 - gradients[name][at]) < 1e-4


def test_calibration_never_falls():
    for sizes, good in (([1000, 1000, 1], [0, 900, 1]), ([3, 1, 500, 1, 1], [0, 1, 499, 1, 0])):
        _, share = isotonic(np.arange(len(sizes)), np.array(sizes, float), np.array(good, float))
        assert (np.diff(share) > 0).all() and 0 < share[0] and share[-1] < 1
