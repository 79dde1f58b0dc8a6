import glob
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.plans import ingest as P
from ledgerlens.sources.topics import stream_envelope_files
from ledgerlens.streaming import ingest
from ledgerlens.plans.messages import FIRST_COPIES_SQL
from ledgerlens.streaming import dedup
from tests.oracle import assert_same, normalize

CASES = [
    (P.land_transactions_stream, P.LANDED_TRANSACTIONS_SQL),
    (P.resume_ingest_after_stop, P.LANDED_TRANSACTIONS_SQL),
    (P.fan_out_topics_full, P.FAN_OUT_FULL_SQL),
    (P.fan_out_topics_narrow, P.FAN_OUT_NARROW_SQL),
    (P.stream_flag_fixed_threshold, P.STREAM_FLAGGED_SQL),
    (P.screen_from_topics_end_to_end, P.END_TO_END_FLAGGED_SQL),
    (P.deduplicate_redelivered_messages_stream, FIRST_COPIES_SQL),
    (P.current_records_from_topics, P.CURRENT_RECORDS_SQL),
    (P.flag_with_recomputed_threshold_per_day, P.DAILY_FLAGGED_SQL),
    (P.late_accounts_join_stream, P.LIVE_WIDE_SQL),
    (P.republish_and_reland_tables, P.RELANDED_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_stop_and_resume_mid_stream(spark, sf01, scratch):
    """Messages split into several files; stop after the first batch, restart twice."""
    src = os.path.join(scratch, "messages")
    env = spark.read.parquet(os.path.join(sf01, "topic_messages.parquet"))
    env.repartition(4).write.parquet(src)
    assert len(glob.glob(os.path.join(src, "*.parquet"))) == 4
    route = ingest.Route(schemas.TRANSACTIONS_TOPIC, schemas.TRANSACTION,
                         os.path.join(scratch, "landed"), os.path.join(scratch, "landed_chk"))

    def stream():
        return stream_envelope_files(spark, src, max_files_per_trigger=1)

    q = ingest.land(stream(), route, available_now=False)
    while q.lastProgress is None or q.lastProgress["batchId"] < 0:
        q.awaitTermination(0.5)
    q.stop()
    first = spark.read.parquet(route.sink).count()
    ingest.await_all(spark, [ingest.land(stream(), route)])
    ingest.await_all(spark, [ingest.land(stream(), route)])
    landed = ingest.read_sink(spark, route.sink, route.schema)
    expected = ingest.decoded(env, schemas.TRANSACTIONS_TOPIC, schemas.TRANSACTION)
    assert 0 < first
    assert normalize(landed.collect()) == normalize(expected.collect())


def test_failure_in_one_stream_stops_the_others(spark, scratch):
    src = os.path.join(scratch, "fail-src")
    spark.createDataFrame([], schemas.ENVELOPE).write.parquet(src)
    good = stream_envelope_files(spark, src)
    bad = good.select(F.raise_error(F.lit("made-up failure for the test")).cast("string").alias("x"))
    q1 = ingest.start_sink(good.select("topic"), os.path.join(scratch, "ok"),
                           os.path.join(scratch, "ok_chk"), available_now=False)
    q2 = ingest.start_sink(bad, os.path.join(scratch, "bad"), os.path.join(scratch, "bad_chk"),
                           available_now=False)
    spark.createDataFrame([(None, b"{}", "t", 0, 0, None, 0)], schemas.ENVELOPE) \
        .write.mode("append").parquet(src)
    with pytest.raises(RuntimeError):
        ingest.await_all(spark, [q1, q2], timeout_seconds=120)
    assert not q1.isActive and not q2.isActive


def test_stream_collapse_over_several_batches_equals_batch(spark, sf01, scratch):
    """Messages split into several files and read one file per batch."""
    from ledgerlens.operators.messages import first_copies
    src = os.path.join(scratch, "dedup-src")
    env = spark.read.parquet(os.path.join(sf01, "topic_messages.parquet"))
    env.repartition(5).write.parquet(src)
    sink, chk = os.path.join(scratch, "dedup-sink"), os.path.join(scratch, "dedup-chk")
    q = dedup.start_first_copies(stream_envelope_files(spark, src, max_files_per_trigger=1),
                                 sink, chk)
    ingest.await_all(spark, [q])
    got = dedup.read_first_copies(spark, sink)
    assert normalize(got.collect()) == normalize(first_copies(env).collect())
    batches = {r.batch_id for r in spark.read.parquet(sink).select("batch_id").distinct().collect()}
    assert len(batches) == 5
