import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import lexical_search as ls
from ledgerlens.session import run_folder

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {i: i + 32 for i in range(65, 91)}


def by_hand(docs, items, top):
    """Score every document for every item from the formula."""
    counts = {d: Counter(TERM.findall((t or "").translate(UPPER))) for d, t in docs}
    sizes = {d: sum(c.values()) for d, c in counts.items()}
    n_docs, total = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    having = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in items:
        scores = Counter()
        for term in TERM.findall((text or "").translate(UPPER)):
            w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[term] + 1)))
            for d, c in counts.items():
                if c[term]:
                    m = 75 + (25 * sizes[d] * n_docs) // total
                    scores[d] += w * ((10**9 * c[term]) // (1000 * c[term] + 12 * m))
        ordered = sorted((-s, d) for d, s in scores.items() if s > 0)[:top]
        rows += [(item, i + 1, d, -s) for i, (s, d) in enumerate(ordered)]
    return sorted(rows)


def texts(spark, folder, name, key):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]


@pytest.mark.parametrize("terms,cells", [(ls.QUERY_TERMS, ls.SEGMENT_CELLS), (300, 100_000)])
def test_equals_scoring_every_document(spark, sf01, monkeypatch, terms, cells):
    monkeypatch.setattr(ls, "SEGMENT_CELLS", cells)
    docs, items = (spark.read.parquet(f"{sf01}/{x}.parquet") for x in ("documents", "benchmark"))
    got = ls.search(docs, items, run_folder(spark, "search-test"), query_terms=terms)
    assert sorted(map(tuple, got.collect())) == by_hand(
        texts(spark, sf01, "documents", "doc_id"), texts(spark, sf01, "benchmark", "item_id"), ls.TOP)


def test_odd_rows(spark):
    """Nulls, ties, repeated texts and terms, other columns, letters beyond ASCII; made up for the test."""
    docs = [(5, "Red red BLUE"), (3, "red red blue"), (9, None), (4, ""), (7, "--- !!"), (8, "ÄPFEL äpfel x1 x_1"),
            (10, "blue " * 30_000), (11, "red"), (12, "green")]
    items = [(1, "RED red?"), (2, None), (3, "Äpfel"), (4, "blue, green"), (5, "absent"), (6, "ÄPFEL x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"score": F.lit("x"), "n": F.lit(1)})
    unnamed = spark.createDataFrame([(None, "red green")], "doc_id long, text string").withColumns({"score": F.lit("x"), "n": F.lit(1)})
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit(0))
    got = ls.search(frame.union(unnamed), asked, run_folder(spark, "search-test"), top=2)
    assert sorted(map(tuple, got.collect())) == by_hand(docs, items, 2)


def test_long_texts_in_parts(monkeypatch):
    text = "one two-three fourfivesix  seven é" * 20
    whole = [t for part in ls.terms(text) for t in part]
    monkeypatch.setattr(ls, "_PART", 7)
    assert [t for part in ls.terms(text) for t in part] == whole == [t.encode() for t in TERM.findall(text)]


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{k} long, text string") for k in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ls.search(docs, items, run_folder(spark, "search-test")).collect() == []
    assert ls.search(docs, some, run_folder(spark, "search-test")).collect() == []
