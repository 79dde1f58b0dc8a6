"""The whole pipeline on invented documents: each kind of unwanted text goes, the rest stays."""

import random

import corpus_pipeline
from ledgerlens.session import run_folder


def test_pipeline(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join(f"word{rng.randrange(3000)}" for _ in range(n))
    item, passage = prose(30), prose(80)
    docs = [(i, prose(60), "en") for i in range(200)]
    docs += [(i, prose(60).replace(" ", " snarkblat, "), "en") for i in range(200, 260)]  # a made-up insult
    docs += [(300, docs[5][1].upper(), "en"), (301, f"{prose(40)} {item} {prose(40)}", "en"),
             (302, f"{prose(90)} {passage}", "en"), (303, f"{passage} {prose(90)}", None)]
    folder = run_folder(spark, "test")
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 200)) for i in [*range(0, 200, 2), *range(200, 230)]],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {*range(200), 302, 303}
    assert all(r.restored for r in found.values())
    assert found[303].n_pieces < 0.8 * found[302].n_pieces


def test_odd_documents_pass_or_go_without_a_crash(spark):
    """Null and empty texts, missing ids, repeated rows and columns with names that stages use; made up for the test."""
    rng = random.Random(4)
    prose = lambda n: " ".join(f"word{rng.randrange(3000)}" for _ in range(n))
    schema = "doc_id long, text string, _spans int, gaps string, kept boolean, component_id string, score double, start int"
    docs = [(i, prose(60)) for i in range(60)] + [(70, None), (71, ""), (72, " \n"), (73, "word"), (None, prose(50)), (74, "x " * 200_000)]
    docs += docs[:1]
    labels = "doc_id long, quality int, toxic int"
    for rows in (docs, []):
        folder = run_folder(spark, "test")
        spark.createDataFrame([(*r, 1, "g", True, "c", 0.5, 2) for r in rows], schema).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(i, int(i % 9 > 0), 0) for i in range(60) if rows], labels).write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([(1, prose(30)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        found = [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()]
        assert set(found) <= {r[0] for r in rows} and len(found) <= len(rows)
        assert not rows or len(set(found) & set(range(60))) > 30
