"""Tables kept up to date by streams: any order of arrival, restarts and repeats give the same rows."""

import datetime as dt
import json
import os

import pytest

from ledgerlens import schemas
from ledgerlens.plans import ingest as P
from ledgerlens.session import run_folder
from ledgerlens.sources.topics import stream_envelope_files, to_topic_messages, write_to_store
from ledgerlens.streaming import balances, current, daily, ingest
from tests.oracle import assert_same, normalize

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def message(topic, offset, minute, value):
    """A made-up message written some minutes after the start."""
    value = value if isinstance(value, bytes) or value is None else json.dumps(value).encode()
    return None, value, topic, 0, offset, START + dt.timedelta(minutes=minute), 0


def put(spark, path, rows):
    spark.createDataFrame(rows, schemas.ENVELOPE).coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("descending", [True, False])
def test_current_records_do_not_depend_on_the_order_of_reading(spark, sf01, descending):
    """Messages arrive in four batches, the last written first or last; versions are folded on the way."""
    out = run_folder(spark, "current-test")
    messages = spark.read.parquet(os.path.join(sf01, "topic_messages.parquet")).orderBy("timestamp", ascending=not descending).collect()
    topic, schema = schemas.ACCOUNTS_TOPIC, schemas.ACCOUNT
    for part in range(4):
        put(spark, f"{out}/in", messages[part * len(messages) // 4:(part + 1) * len(messages) // 4])
        query = current.start_current(stream_envelope_files(spark, f"{out}/in"), topic, schema, "account_id",
                                      f"{out}/accounts", f"{out}/checkpoint", fold_every=2)
        ingest.await_all(spark, [query])
    got = current.read_current(spark, f"{out}/accounts", schema)
    expected = f"SELECT record_id, {', '.join(schema.fieldNames())} FROM ({P.CURRENT_RECORDS_SQL}) WHERE sink = 'accounts'"
    assert assert_same(got, sf01, expected) > 0
    assert spark.read.parquet(f"{out}/accounts/snapshots").count() == 2 + 4  # two folds, and a mark at each start


def test_a_redelivered_copy_does_not_bring_an_old_version_back(spark):
    out = run_folder(spark, "current-test")
    topic, old, new = schemas.CUSTOMERS_TOPIC, {"customer_id": "c", "name": "Old", "email": "e"}, {"customer_id": "c", "name": "New"}
    for rows in ([message(topic, 2, 5, new), message(topic, 3, 9, old)], [message(topic, 1, 1, old)], [message(topic, 4, 10, b"{")],
                 [message(topic, 5, 11, {"name": "No key"}), message(topic, 6, 12, None)]):
        put(spark, f"{out}/in", rows)
        query = current.start_current(stream_envelope_files(spark, f"{out}/in"), topic, schemas.CUSTOMER, "customer_id",
                                      f"{out}/customers", f"{out}/checkpoint")
        ingest.await_all(spark, [query])
    rows = current.read_current(spark, f"{out}/customers", schemas.CUSTOMER).collect()
    assert [(r.record_id, r.name, r.email) for r in rows] == [("c", "New", None)]


def test_late_messages_screen_only_their_own_day_again(spark):
    out, topic = run_folder(spark, "daily-test"), schemas.TRANSACTIONS_TOPIC

    def sent(offset, day, amount):
        return message(topic, offset, offset, {"transaction_id": f"t{offset}", "timestamp": day, "amount": amount})

    first = [sent(i, "2026-01-01T10:00:00", float(i)) for i in range(20)] + [sent(i, "2026-01-02 10:00:00", 7.0) for i in range(20, 30)]
    late = [sent(i, "2026-01-01T23:59:59Z", 100.0) for i in range(30, 35)] + [sent(35, "at noon", 9e9), sent(36, "2026-01-03T00:00:00", 1.0)]
    for run, rows in enumerate([first, late, []]):
        if rows:
            put(spark, f"{out}/in", rows)
        ingest.await_all(spark, [daily.land_by_day(stream_envelope_files(spark, f"{out}/in"), out)])
        daily.screen_days(spark, out, run, closed_before=dt.date(2026, 1, 3))
        if run == 0:
            assert [r.offset for r in daily.read_flagged(spark, out).collect()] == [19]
    screened = spark.read.parquet(f"{out}/screened").collect()
    assert sorted((r.run, r.day.day, r.messages) for r in screened) == [(0, 1, 20), (0, 2, 10), (1, 1, 25)]
    assert daily.read_flagged(spark, out).collect() == []  # the fifth-largest amount is now the threshold itself
    assert spark.read.parquet(f"{out}/landed").where("day is null").count() == 1


def test_live_join_holds_transactions_until_their_partners_arrive(spark):
    """Transactions first, then customers, then accounts, one of them twice; a restart in between."""
    out = run_folder(spark, "join-test")
    transactions = [message(schemas.TRANSACTIONS_TOPIC, i, i, {"transaction_id": f"t{i}", "account_id": a})
                    for i, a in enumerate(["a", "a", "b", None, "gone"])]
    customers = [message(schemas.CUSTOMERS_TOPIC, 9, 9, {"customer_id": "c"})]
    accounts = [message(schemas.ACCOUNTS_TOPIC, i, i, {"account_id": a, "customer_id": "c"}) for i, a in enumerate("aab")]
    seen = []
    for rows in (transactions, customers, accounts[:1], accounts[1:]):
        put(spark, f"{out}/in", rows)
        ingest.await_all(spark, [P.start_live_join(stream_envelope_files(spark, f"{out}/in"), out)])
        wide = ingest.read_sink(spark, f"{out}/wide", schemas.WIDE)
        seen.append(sorted(r.transaction_id for r in wide.collect()))
    assert seen == [[], [], ["t0", "t1"], ["t0", "t0", "t1", "t1", "t2"]]


def test_republished_text_keeps_its_characters_and_lands_once(spark):
    """Made-up rows with line breaks, quotes, empty strings, nulls and special numbers."""
    out, topic = run_folder(spark, "store-test"), schemas.ACCOUNTS_TOPIC
    rows = [("a\n\"b\"\\", "日本 é", "", None, "\t", float("nan")), (None,) * 6, (None,) * 6, ("1", "2", "3", "4", "5", -0.1)]
    accounts = spark.createDataFrame(rows, schemas.ACCOUNT)
    write_to_store(to_topic_messages(accounts, topic), f"{out}/store")
    route = ingest.Route(topic, schemas.ACCOUNT, f"{out}/accounts", f"{out}/checkpoint")
    for _ in range(2):
        ingest.await_all(spark, [ingest.land(stream_envelope_files(spark, f"{out}/store"), route)])
        assert normalize(ingest.read_sink(spark, route.sink, route.schema).collect()) == normalize(rows)


@pytest.mark.parametrize("descending", [True, False])
def test_live_balances_do_not_depend_on_the_order_of_reading(spark, sf001, descending):
    """Three batches with a restart before each; read backwards, every batch corrects the balances after it."""
    out = run_folder(spark, "balances-test")
    messages = spark.read.parquet(os.path.join(sf001, "topic_messages.parquet")).orderBy("timestamp", ascending=not descending).collect()
    for part in range(3):
        put(spark, f"{out}/in", messages[part * len(messages) // 3:(part + 1) * len(messages) // 3])
        ingest.await_all(spark, balances.start_balances(stream_envelope_files(spark, f"{out}/in"), f"{out}/kept", ranges=3))
    assert assert_same(balances.read_balances(spark, f"{out}/kept"), sf001, P.LIVE_BALANCES_SQL) > 0


def test_live_balances_follow_late_messages_and_earlier_copies(spark):
    """Made-up messages over several days: a copy of a known one turns up that was written days earlier."""
    out, day = run_folder(spark, "balances-test"), 24 * 60

    def spent(offset, minute, amount, name=None, kind="purchase"):
        record = {"transaction_id": name or f"t{offset}", "account_id": "a", "amount": amount, "transaction_type": kind}
        return message(schemas.TRANSACTIONS_TOPIC, offset, minute, record)

    opened = message(schemas.ACCOUNTS_TOPIC, 0, 9 * day, {"account_id": "a", "balance": 100.0})
    reopened = message(schemas.ACCOUNTS_TOPIC, 1, 10 * day, {"account_id": "a", "balance": 5.0})
    steps = [
        ([spent(1, 2 * day, 10.0), spent(2, 5 * day, 20.0, "moved"), spent(3, 7 * day, 1.0)], {}),
        ([opened, reopened], {1: 90.0, 2: 70.0, 3: 69.0}),
        ([spent(4, day, 20.0, "moved")], {4: 80.0, 1: 70.0, 3: 69.0}),
        ([spent(9, 4 * day, 0.5)], {4: 80.0, 1: 70.0, 9: 69.5, 3: 68.5}),
        ([spent(5, 6 * day, 0.1), spent(6, 8 * day, 20.0, "moved")], {4: 80.0, 1: 70.0, 9: 69.5, 5: 69.4, 3: 68.4}),
        ([spent(7, 3 * day, None), spent(8, 3 * day, 7.0, kind="deposit")],
         {4: 80.0, 1: 70.0, 7: 70.0, 8: 70.0, 9: 69.5, 5: 69.4, 3: 68.4}),
    ]
    for rows, expected in steps:
        put(spark, f"{out}/in", rows)
        ingest.await_all(spark, balances.start_balances(stream_envelope_files(spark, f"{out}/in"), f"{out}/kept"))
        got = balances.read_balances(spark, f"{out}/kept").collect()
        assert {r.offset: r.closing_balance for r in got} == expected and len(got) == len(expected)
    assert {r.offset: r.opening_balance for r in got}[8] == 63.0
