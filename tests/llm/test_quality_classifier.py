"""The learned grade on invented texts and its accuracy on held-out ratings."""

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import quality_classifier as q


def test_gradient_fits_ordered_grades():
    rng = np.random.default_rng(0)
    grades = rng.integers(0, 3, 600)
    buckets = np.where(rng.random(600) < 0.9, grades, rng.integers(0, 3, 600)) + 7
    model = q.fit(buckets, np.arange(601), grades)
    chances = model.probabilities(model.table(), np.array([7, 8, 9]), np.arange(4))
    assert np.allclose(chances.sum(1), 1) and (np.diff(model.thresholds) > 0).all()
    assert chances.argmax(1).tolist() == [0, 1, 2]


def test_grades(spark):
    rng = random.Random(1)
    prose = lambda: " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "of", "the"]) for _ in range(40))
    # made-up stand-ins for insults and for symbol junk
    texts = {0: lambda: prose() + " grumblefrotz, snarkblat", 1: lambda: prose().replace(" ", "### "), 2: prose}
    rows = [(i, texts[i % 3](), "x") for i in range(600)] + [(1000, None, "x"), (1001, "", "x")]
    labels = [(i, int(i % 3 == 2), int(i % 3 == 0)) for i in range(300)] + [(301, None, 0), (302, 1, None), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = q.train(docs, labels)
    found = {r.doc_id: r for r in q.grade_documents(docs, model).collect()}
    assert len(found) == len(rows)
    assert all(found[i].kept == (i % 3 == 2) for i in range(300, 600))
    assert all(abs(found[i].expected_grade - i % 3) < 0.5 for i in range(300, 600))
    untrained = q.train(docs, labels.limit(0))
    assert q.grade_documents(docs, untrained).where(F.col("good_chance").isNull()).count() == 0
    assert q.grade_documents(docs.limit(0), model).count() == 0


def test_held_out_ratings(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/../sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(3)) == 0
    model = q.train(docs, labels.where(~held_out))
    rated = q.grade_documents(docs, model).join(q.graded(labels.where(held_out)), "doc_id")
    kept = {r.grade: r.kept for r in rated.groupBy("grade").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[2] > 0.95 and kept[1] < 0.4 and kept[0] < 0.35
