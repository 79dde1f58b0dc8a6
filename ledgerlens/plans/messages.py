"""Jobs over the captured topic messages (``topic_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas
from ledgerlens.operators import messages as M
from ledgerlens.session import materialize, run_folder
from ledgerlens.sources.landed import read_landed, read_messages


def decode_transaction_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every transactions_topic message decoded into typed columns."""
    return M.decode_topic(read_messages(spark, folder), schemas.TRANSACTIONS_TOPIC,
                          schemas.TRANSACTION)


def decode_customer_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every customers_topic message decoded into typed columns."""
    return M.decode_topic(read_messages(spark, folder), schemas.CUSTOMERS_TOPIC, schemas.CUSTOMER)


def decode_account_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every accounts_topic message decoded into typed columns."""
    return M.decode_topic(read_messages(spark, folder), schemas.ACCOUNTS_TOPIC, schemas.ACCOUNT)


def quarantine_malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose payload does not decode cleanly, written to their own table.

    The clean messages of each known topic are landed beside it, decoded.
    """
    out = run_folder(spark, "quarantine")
    triaged = materialize(M.triage(read_messages(spark, folder)), f"{out}/triaged")
    for topic in schemas.TOPIC_SCHEMAS:
        M.landed_rows(triaged, topic).write.parquet(f"{out}/{schemas.SINK_NAMES[topic]}")
    return materialize(M.quarantined(triaged), f"{out}/quarantine")


def unknown_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages on topics that no route serves."""
    return M.unknown_topics(read_messages(spark, folder))


def topic_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: message, null, empty, non-JSON and distinct payload counts, write span."""
    return M.topic_counts(read_messages(spark, folder))


def deduplicate_redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered copies of a payload on a topic collapsed to the first copy."""
    return M.first_copies(read_messages(spark, folder))


def transaction_message_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds between each transaction's event time and the writing of its message."""
    return M.lateness(spark, read_messages(spark, folder))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The landed tables published as JSON messages, one per row, on their topics.

    Without a broker configured the messages go to an outbox table of
    envelopes; :func:`ledgerlens.sources.topics.write_to_kafka` publishes the
    same rows to Kafka.
    """
    t = read_landed(spark, folder)
    messages = M.encode_tables(t.customers, t.accounts, t.transactions)
    outbox = materialize(
        messages.select("topic", "key", F.encode("value", "UTF-8").alias("value")),
        f"{run_folder(spark, 'outbox')}/messages")
    return outbox.select("topic", F.col("value").cast("string").alias("value"))


# Reference SQL (DuckDB dialect) over views named after the landed tables.

def _field_sql(f: T.StructField, doc: str = "j") -> str:
    path = f"'$.\"{f.name}\"'"
    if isinstance(f.dataType, T.DoubleType):
        return (f"CASE WHEN json_type({doc}, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
                f"THEN CAST(json_extract({doc}, {path}) AS DOUBLE) END")
    if isinstance(f.dataType, T.BooleanType):
        return (f"CASE WHEN json_type({doc}, {path}) = 'BOOLEAN' "
                f"THEN CAST(json_extract({doc}, {path}) AS BOOLEAN) END")
    return (f"CASE WHEN json_type({doc}, {path}) = 'VARCHAR' THEN json_extract_string({doc}, {path}) "
            f"WHEN json_type({doc}, {path}) IN ('NULL') THEN NULL "
            f"ELSE CAST(json_extract({doc}, {path}) AS VARCHAR) END")


def _decode_sql(topic: str, schema: T.StructType) -> str:
    fields = ",\n  ".join(f"{_field_sql(f)} AS \"{f.name}\"" for f in schema.fields)
    return f"""
WITH m AS (SELECT "partition", "offset",
             CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                  THEN CAST(decode(value) AS JSON) END AS j
           FROM topic_messages WHERE topic = '{topic}')
SELECT "partition", "offset",
  {fields}
FROM m
"""


DECODED_TRANSACTIONS_SQL = _decode_sql(schemas.TRANSACTIONS_TOPIC, schemas.TRANSACTION)
DECODED_CUSTOMERS_SQL = _decode_sql(schemas.CUSTOMERS_TOPIC, schemas.CUSTOMER)
DECODED_ACCOUNTS_SQL = _decode_sql(schemas.ACCOUNTS_TOPIC, schemas.ACCOUNT)

UNKNOWN_TOPIC_MESSAGES_SQL = """
SELECT topic, "partition", "offset", "timestamp", decode(value) AS value FROM topic_messages
WHERE topic NOT IN ('customers_topic', 'accounts_topic', 'transactions_topic')
"""

FIRST_COPIES_SQL = """
SELECT topic, arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min("offset", ("timestamp", "partition", "offset")) AS "offset",
       min("timestamp") AS "timestamp", count(*) AS copies
FROM topic_messages WHERE value IS NOT NULL GROUP BY topic, value
"""

_TXN_TS = r"""CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
       THEN try_cast(regexp_replace(ts_text, 'Z$', '') AS TIMESTAMP) END"""

MESSAGE_LATENESS_SQL = f"""
WITH d AS (
  SELECT "partition", "offset", "timestamp" AS written_at,
    CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
         THEN CAST(decode(value) AS JSON) END AS j
  FROM topic_messages WHERE topic = 'transactions_topic'),
e AS (SELECT "partition", "offset", written_at,
        CASE WHEN json_type(j, '$.transaction_id') = 'VARCHAR'
             THEN json_extract_string(j, '$.transaction_id') END AS transaction_id,
        CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
             THEN json_extract_string(j, '$.timestamp') END AS ts_text
      FROM d),
t AS (SELECT *, {_TXN_TS} AS event_time, timezone('UTC', written_at) AS written FROM e)
SELECT "partition", "offset", transaction_id, event_time, written,
       (epoch_us(written) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM t WHERE event_time IS NOT NULL
"""
