from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import language_id as li


def by_hand(text):
    """N-grams of the letters, words apart by one space, with as many spaces before the text as they need."""
    spaced = "".join(c if c.isalpha() else " " for c in text.lower())
    spaced = " ".join(spaced.split()) + (" " if not text[-1:].isalpha() else "")
    padded = "  " + spaced
    return Counter(padded[i - n:i] for n in (1, 2, 3) for i in range(3, len(padded) + 1))


def test_ngrams_are_those_of_the_whole_text(monkeypatch):
    """Made-up texts; hashed n-grams may share a feature, so their counts are compared as a whole."""
    for text in ("Das ist -- ein Haus!", "a", "été 12 日本 x", "ab cd " * 30):
        whole = li.ngram_counts(text)
        assert whole.sum() == sum(by_hand(text).values())
        assert sorted(whole[whole > 0]) == sorted(by_hand(text).values())
        with monkeypatch.context() as m:
            m.setattr(li, "_PART", 5)
            assert (li.ngram_counts(text) == whole).all()
    assert li.ngram_counts("12 -- !") is None and li.ngram_counts("") is None


def test_held_out_documents(spark, sf01):
    found = li.document_languages(spark, sf01)
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 200 and found.count() == truth.count()
    right = np.array([r.lang == r.lang_pred for r in rows])
    scores = np.array([r.score for r in rows])
    assert right.mean() > 0.97
    assert ((0 <= scores) & (scores <= 1)).all() and abs(scores.mean() - right.mean()) < 0.05


def test_most_weights_are_zero(spark, sf01):
    model = li.train(spark.read.parquet(f"{sf01}/documents.parquet"))
    assert 0 < (model.weights != 0).mean() < 0.2


def test_odd_rows(spark):
    """Nulls, texts without letters, repeated rows, a rare language and clashing columns; made up for the test."""
    rows = [("the house and the garden", "en")] * 30 + [("das Haus und der Garten", "de")] * 30 + [
        ("la maison et le jardin", "fr"), (None, "en"), ("12 !", "de"), ("unlabelled", None)]
    model = li.train(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["de", "en", "fr"]
    asked = ["the garden", "der Garten", None, "", "3 + 4", "x " * 1_000_000]
    docs = spark.createDataFrame([(t,) for t in asked], "text string").withColumns({"score": F.lit("kept?"), "at": F.lit(1)})
    got = li.identify(docs, model)
    assert got.columns == ["text", "at", "lang_pred", "score"]
    found = {r.text: (r.lang_pred, r.score) for r in got.collect()}
    assert [found[t][0] for t in asked[:2]] == ["en", "de"]
    assert all(found[t] == ("und", 0.0) for t in (None, "", "3 + 4"))
    assert found[asked[-1]][0] in model.languages


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = li.train(empty)
    some = spark.createDataFrame([("a text",)], "text string")
    assert [tuple(r) for r in li.identify(some, model).collect()] == [("a text", "und", 0.0)]
    assert li.identify(empty, model).collect() == []
