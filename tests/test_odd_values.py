"""Values and layouts that real feeds contain now and then. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.json_codec import decode_frame
from ledgerlens.functions.timestamps import parse_date, parse_wallclock
from ledgerlens.operators import ledger
from ledgerlens.operators.quantiles import exact_quantile, exact_quantiles_by
from ledgerlens.plans import ingest
from ledgerlens.session import run_folder
from ledgerlens.sources.topics import kafka_envelope_stream, write_to_kafka


def test_streams_read_a_folder_of_part_files(spark, sf001):
    folder = run_folder(spark, "test")
    messages = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    messages.repartition(3).write.parquet(f"{folder}/topic_messages.parquet")
    expected = messages.where(F.col("topic") == schemas.TRANSACTIONS_TOPIC).count()
    assert expected == ingest.land_transactions_stream(spark, folder).count()
    assert expected == ingest.resume_ingest_after_stop(spark, folder).count()


def test_infinite_amounts_count_in_percentiles(spark):
    values = [float("-inf"), 1.0, 2.0, 3.0, float("inf"), float("inf"), float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "amount double")
    assert [exact_quantile(df, "amount", q) for q in (0.0, 0.2, 0.5, 1.0)] == [float("-inf"), 1.0, 2.5, float("inf")]


def test_percentiles_of_many_groups(spark):
    df = spark.range(240_000).select((F.col("id") % 120_000).cast("string").alias("g"),
                                     F.col("id").cast("double").alias("v"), F.lit(1).alias("n"))
    found = exact_quantiles_by(df, "v", [0.5, 1.0], "g", "n")
    wrong = found.where((F.col("quantiles")[0] != F.col("g").cast("double") + 60_000)
                        | (F.col("quantiles")[1] != F.col("g").cast("double") + 120_000))
    assert (found.count(), wrong.count()) == (120_000, 0)


@pytest.mark.parametrize("text, value", [
    ('{"account_id":"a"}', "a"), (' {"account_id":"a"}\n', "a"), ('{"account_id":"a"} trailing', None),
    ('{"account_id":"a"}{"account_id":"b"}', None), ('{"account_id":"a"},{"account_id":"b"}', None),
    ("{'account_id':'a'}", None), ('[{"account_id":"a"}]', None), ("null", None), ("5", None), ("", None)])
def test_only_one_json_object_decodes(spark, text, value):
    df = spark.createDataFrame([(text,)], "value string")
    assert decode_frame(df, "value", schemas.ACCOUNT, binary=False).first().account_id == value


def test_times_with_a_line_break_are_unreadable(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:00Z", "2024-01-01"), ("2024-01-01T00:00:00\n", "2024-01-01\n")], "t string, d string")
    found = df.select(parse_wallclock("t"), parse_date("d")).collect()
    assert [tuple(r) for r in found] == [(dt.datetime(2024, 1, 1), dt.date(2024, 1, 1)), (None, None)]


class Recorder:
    """Stands in for Spark's stream reader or batch writer and notes what it is told."""

    def __init__(self):
        self.told, self.readStream = {}, self

    def format(self, name):
        self.told["format"] = name
        return self

    def option(self, key, value):
        self.told[key] = value
        return self

    def load(self):
        return self.told

    save = load


def test_kafka_options(spark, monkeypatch):
    told = kafka_envelope_stream(Recorder(), "host:9092", ["a", "b"], max_offsets_per_trigger=5)
    assert told == {"format": "kafka", "kafka.bootstrap.servers": "host:9092", "subscribe": "a,b",
                    "startingOffsets": "earliest", "failOnDataLoss": "true", "maxOffsetsPerTrigger": "5"}
    recorder, written = Recorder(), []
    df = spark.createDataFrame([("t", None, "{}", 1)], "topic string, key binary, value string, more int")
    monkeypatch.setattr(type(df), "write", property(lambda self: written.append(self.dtypes) or recorder))
    write_to_kafka(df, "host:9092")
    assert written == [[("topic", "string"), ("key", "binary"), ("value", "binary")]]
    assert recorder.told == {"format": "kafka", "kafka.bootstrap.servers": "host:9092"}


@pytest.mark.parametrize("hot_rows", [1, 1_000_000])
def test_huge_amounts_keep_their_balances(spark, hot_rows):
    txn = spark.createDataFrame(
        [{"transaction_id": str(i), "account_id": "a", "amount": amount, "transaction_type": "purchase",
          "timestamp": f"2026-01-0{i}T00:00:00"} for i, amount in enumerate([1e20, 2.5, -1e20], 1)], schemas.TRANSACTION)
    accounts = spark.createDataFrame([{"account_id": "a", "balance": 100.0}] * 2, schemas.ACCOUNT)
    rows = ledger.running_balances(txn, accounts, hot_rows=hot_rows).orderBy("timestamp").collect()
    assert [r["closing_balance"] for r in rows] == [-1e20] * 4 + [97.5] * 2
    assert ledger.latest_balances(txn, accounts).select("transactions", "closing_balance").collect() == [(3, 97.5)]
