"""Shards follow the keys and weights alone; slots have no gaps."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerlens.llm import sharding as s
from ledgerlens.session import run_folder


def test_shards_and_slots(spark):
    rows = [(i, f"text é {i}", "x") for i in range(3000)] + [(5, None, "x"), (5, "", "x"), (None, "a", "x"), (None, "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = s.assign_shards(docs, run_folder(spark, "test")).collect()
    assert len(found) == len(rows)
    slots, shards = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        shards[r.doc_id].add(r.shard)
        assert r.grown_shard in (r.shard, s.SHARDS)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert set(slots) == set(range(s.SHARDS)) and all(len(x) == 1 for x in shards.values())
    texts = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == texts
    assert 20 < sum(r.grown_shard == s.SHARDS for r in found) < 150
    small = s.with_slots(docs.drop("shard").withColumn("shard", F.lit(1)), "doc_id", rows_per_task=100)
    assert sorted(r.slot for r in small.collect()) == list(range(len(rows)))
    assert s.assign_shards(docs.limit(0), run_folder(spark, "test")).count() == 0


def test_shares_follow_the_weights(spark):
    counts = spark.range(20_000).select(s.shard_of(F.col("id"), [1.0, 3.0]).alias("shard")).groupBy("shard").count()
    assert abs({r.shard: r["count"] for r in counts.collect()}[1] - 15_000) < 400


def test_written_shards_hold_every_record(spark):
    path = run_folder(spark, "test") + "/shards"
    s.write_shards(spark.range(500).withColumn("text", F.lit("x")), path, "id", [1.0] * 4, files_per_shard=2)
    back = spark.read.parquet(path)
    assert sorted(r.id for r in back.collect()) == list(range(500))
    assert back.where(F.col("shard") != s.shard_of(F.col("id"), [1.0] * 4)).count() == 0
