"""Streaming jobs over the captured topic messages.

The messages are read as a file stream from the folder holding
``topic_messages.parquet``, from the earliest file; a Kafka subscription
(:func:`ledgerlens.sources.topics.kafka_envelope_stream`) plugs into the
same routes. Each job runs bounded (``availableNow``): it lands everything
available, stops, and returns the landed tables read as a batch. Sinks and
checkpoints sit side by side in a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.operators import enrich
from ledgerlens.operators import rules as R
from ledgerlens.plans import messages, screening
from ledgerlens.session import run_folder
from ledgerlens.sources.landed import LandedTables, read_landed
from ledgerlens.sources.topics import (
    kafka_envelope_stream, stream_envelope_files, to_topic_messages, write_to_kafka, write_to_store,
)
from ledgerlens.streaming import balances, current, daily, dedup, ingest
from ledgerlens.streaming.screening import flag_stream

# A pattern, because a stream over a plain path takes a file for a missing folder.
MESSAGES = "topic_messages.parque[t]"


def message_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """The captured messages as a stream, whether the table is one file or a folder of part files."""
    return stream_envelope_files(spark, f"{folder}/{MESSAGES}", max_files_per_trigger=max_files_per_trigger)


def _route(out: str, topic: str, schema) -> ingest.Route:
    name = schemas.SINK_NAMES[topic]
    return ingest.Route(topic, schema, f"{out}/{name}", f"{out}/{name}_checkpoint")


def land_topic(spark: SparkSession, folder: str, out: str,
               topic: str = schemas.TRANSACTIONS_TOPIC) -> DataFrame:
    """Land one topic (a bounded run) into ``out`` and return the landed table."""
    route = _route(out, topic, schemas.TOPIC_SCHEMAS[topic])
    ingest.await_all(spark, [ingest.land(message_stream(spark, folder), route)])
    return ingest.read_sink(spark, route.sink, route.schema)


def land_transactions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Land transactions_topic as an append-only Parquet table of the 14 fields."""
    return land_topic(spark, folder, run_folder(spark, "land"))


def resume_ingest_after_stop(spark: SparkSession, folder: str, restarts: int = 2) -> DataFrame:
    """Run the transaction ingest, stop it, and restart it on the same checkpoint.

    The first run takes one file per batch and is stopped as soon as a batch
    has committed. Each restart continues after the last committed batch, so
    the landed table ends up with every message exactly once.
    """
    out = run_folder(spark, "resume")
    topic = schemas.TRANSACTIONS_TOPIC
    query = ingest.land(message_stream(spark, folder, 1), _route(out, topic, schemas.TOPIC_SCHEMAS[topic]))
    while not query.recentProgress and not query.awaitTermination(0.1):
        pass
    query.stop()
    for _ in range(restarts):
        landed = land_topic(spark, folder, out)
    return landed


_FULL_COLUMNS = []
for _schema in (schemas.CUSTOMER, schemas.ACCOUNT, schemas.TRANSACTION):
    for _f in _schema.fields:
        if _f.name not in [c for c, _ in _FULL_COLUMNS]:
            _FULL_COLUMNS.append((_f.name, _f.dataType))

_NARROW_COLUMNS = []
for _schema in (schemas.CUSTOMER_NARROW, schemas.ACCOUNT_NARROW, schemas.TRANSACTION_NARROW):
    for _f in _schema.fields:
        if _f.name not in [c for c, _ in _NARROW_COLUMNS]:
            _NARROW_COLUMNS.append((_f.name, _f.dataType))


def fan_out(spark: SparkSession, folder: str, out: str, narrow: bool = False) -> dict[str, DataFrame]:
    """Split one subscription to the three topics into three landed tables."""
    topic_schemas = schemas.TOPIC_NARROW_SCHEMAS if narrow else schemas.TOPIC_SCHEMAS
    routes = [_route(out, t, s) for t, s in topic_schemas.items()]
    envelope = message_stream(spark, folder)
    ingest.await_all(spark, ingest.fan_out(envelope, routes))
    return {schemas.SINK_NAMES[r.topic]: ingest.read_sink(spark, r.sink, r.schema)
            for r in routes}


def fan_out_topics_full(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, accounts and transactions landed with their full schemas."""
    tables = fan_out(spark, folder, run_folder(spark, "fan-out-full"))
    return ingest.union_sinks(tables, _FULL_COLUMNS)


def fan_out_topics_narrow(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, accounts and transactions landed with their narrow schemas."""
    tables = fan_out(spark, folder, run_folder(spark, "fan-out-narrow"), narrow=True)
    return ingest.union_sinks(tables, _NARROW_COLUMNS)


def stream_flag_fixed_threshold(spark: SparkSession, folder: str,
                                threshold: float = R.DEFAULT_FIXED_THRESHOLD) -> DataFrame:
    """Screen transaction messages as they arrive, with a fixed amount threshold."""
    out = run_folder(spark, "stream-flag")
    flagged = flag_stream(message_stream(spark, folder), threshold)
    query = ingest.start_sink(flagged, f"{out}/flagged", f"{out}/flagged_checkpoint")
    ingest.await_all(spark, [query])
    return ingest.read_sink(spark, f"{out}/flagged", flagged.schema)


def deduplicate_redelivered_messages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered copies collapsed to the first copy while the messages stream in."""
    out = run_folder(spark, "dedup-stream")
    query = dedup.start_first_copies(message_stream(spark, folder), f"{out}/first_copies",
                                     f"{out}/first_copies_checkpoint")
    ingest.await_all(spark, [query])
    return dedup.read_first_copies(spark, f"{out}/first_copies")


def screen_from_topics_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """From raw topic messages to flagged transactions: land, join, screen."""
    out = run_folder(spark, "end-to-end")
    tables = fan_out(spark, folder, out)
    landed = LandedTables(customers=tables["customers"], accounts=tables["accounts"],
                          transactions=tables["transactions"])
    inp = screening.prepare(spark, folder, "end-to-end-screen", tables=landed)
    flagged = screening.flag_wide(inp)
    flagged.write.mode("overwrite").parquet(f"{out}/flagged")
    return spark.read.parquet(f"{out}/flagged")


RECORD_KEYS = {schemas.CUSTOMERS_TOPIC: "customer_id", schemas.ACCOUNTS_TOPIC: "account_id",
               schemas.TRANSACTIONS_TOPIC: "transaction_id"}


def keep_current_records(spark: SparkSession, envelope: DataFrame, out: str) -> dict[str, DataFrame]:
    """Bring the current customers, accounts and transactions below ``out`` up to date, and return them."""
    ingest.await_all(spark, [
        current.start_current(envelope, topic, schema, RECORD_KEYS[topic], f"{out}/{schemas.SINK_NAMES[topic]}",
                              f"{out}/{schemas.SINK_NAMES[topic]}_checkpoint")
        for topic, schema in schemas.TOPIC_SCHEMAS.items()])
    return {schemas.SINK_NAMES[topic]: current.read_current(spark, f"{out}/{schemas.SINK_NAMES[topic]}", schema)
            for topic, schema in schemas.TOPIC_SCHEMAS.items()}


def current_records_from_topics(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per customer, account and transaction; re-sent records replace older ones."""
    tables = keep_current_records(spark, message_stream(spark, folder), run_folder(spark, "current"))
    return ingest.union_sinks(tables, [("record_id", schemas.S), *_FULL_COLUMNS])


def flag_with_recomputed_threshold_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction messages above their own day's 95th percentile, each day screened after it has closed."""
    out = run_folder(spark, "daily")
    ingest.await_all(spark, [daily.land_by_day(message_stream(spark, folder), out)])
    daily.screen_days(spark, out, run=0)
    return daily.read_flagged(spark, out)


def start_live_join(envelope: DataFrame, out: str, available_now: bool = True):
    """Append wide rows to ``out/wide`` as soon as a transaction, its account and its customer have all arrived.

    The join keeps every row it has read in its state, because a partner may
    arrive at any time later.
    """
    tables = [ingest.decoded(envelope, t, schemas.TOPIC_SCHEMAS[t])
              for t in (schemas.TRANSACTIONS_TOPIC, schemas.ACCOUNTS_TOPIC, schemas.CUSTOMERS_TOPIC)]
    return ingest.start_sink(enrich.denormalize(*tables), f"{out}/wide", f"{out}/wide_checkpoint", available_now)


def late_accounts_join_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table built live from the topics, however late accounts and customers arrive."""
    out = run_folder(spark, "live-join")
    ingest.await_all(spark, [start_live_join(message_stream(spark, folder), out)])
    return ingest.read_sink(spark, f"{out}/wide", schemas.WIDE)


def live_balances_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction message with the balance before and after it, kept while the messages stream in."""
    out = run_folder(spark, "live-balances")
    ingest.await_all(spark, balances.start_balances(message_stream(spark, folder), out))
    return balances.read_balances(spark, out)


def republish_and_reland_tables(spark: SparkSession, folder: str, bootstrap_servers: str = "localhost:9092",
                                topics: dict[str, str] | None = None, use_broker: bool = False) -> DataFrame:
    """Publish the three landed tables to their topics and land them again from there.

    ``topics`` gives the topic of ``customers``, ``accounts`` and
    ``transactions``. Without ``use_broker`` the messages go through a folder
    of files instead of the Kafka server at ``bootstrap_servers``.
    """
    out = run_folder(spark, "republish")
    names = {**{sink: topic for topic, sink in schemas.SINK_NAMES.items()}, **(topics or {})}
    landed = read_landed(spark, folder)
    for sink, topic in names.items():
        rows = to_topic_messages(getattr(landed, sink), topic)
        if use_broker:
            write_to_kafka(rows, bootstrap_servers)
        else:
            write_to_store(rows, f"{out}/store")
    envelope = (kafka_envelope_stream(spark, bootstrap_servers, names.values()) if use_broker
                else stream_envelope_files(spark, f"{out}/store"))
    kinds = {sink: schemas.TOPIC_SCHEMAS[topic] for topic, sink in schemas.SINK_NAMES.items()}
    routes = [ingest.Route(names[sink], kinds[sink], f"{out}/{sink}", f"{out}/{sink}_checkpoint") for sink in names]
    ingest.await_all(spark, ingest.fan_out(envelope, routes))
    return ingest.union_sinks({sink: ingest.read_sink(spark, r.sink, r.schema) for sink, r in zip(names, routes)}, _FULL_COLUMNS)


# Reference SQL (DuckDB dialect) over views named after the landed tables:
# the final landed or flagged tables equal these batch statements.

def _decoded_sql(topic: str, schema, sink: str | None = None) -> str:
    from ledgerlens.plans.messages import _field_sql
    fields = ",\n  ".join(f'{_field_sql(f)} AS "{f.name}"' for f in schema.fields)
    sink_col = f"'{sink}' AS sink,\n  " if sink else ""
    return f"""
SELECT {sink_col}{fields}
FROM (SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                  THEN CAST(decode(value) AS JSON) END AS j
      FROM topic_messages WHERE topic = '{topic}')
"""


def _fan_out_sql(topic_schemas, columns) -> str:
    parts = []
    for topic, schema in topic_schemas.items():
        sink = schemas.SINK_NAMES[topic]
        inner = _decoded_sql(topic, schema, sink)
        present = set(schema.fieldNames())
        cols = ", ".join(f'"{c}"' if c in present else f'CAST(NULL AS {_duck_type(t)}) AS "{c}"'
                         for c, t in columns)
        parts.append(f"SELECT sink, {cols} FROM ({inner})")
    return "\nUNION ALL\n".join(parts)


def _duck_type(t) -> str:
    return {"string": "VARCHAR", "double": "DOUBLE", "boolean": "BOOLEAN"}[t.simpleString()]


LANDED_TRANSACTIONS_SQL = _decoded_sql(schemas.TRANSACTIONS_TOPIC, schemas.TRANSACTION)
FAN_OUT_FULL_SQL = _fan_out_sql(schemas.TOPIC_SCHEMAS, _FULL_COLUMNS)
FAN_OUT_NARROW_SQL = _fan_out_sql(schemas.TOPIC_NARROW_SCHEMAS, _NARROW_COLUMNS)

STREAM_FLAGGED_SQL = f"""
WITH t AS ({LANDED_TRANSACTIONS_SQL}),
f AS (SELECT t.*,
  coalesce(CASE WHEN isnan(closing_balance) THEN NULL ELSE closing_balance END < 1000, false) AS f1,
  coalesce(merchant IN ('Vision Corp', 'Pinnacle Ltd', 'Omega LLC'), false) AS f2,
  coalesce(location IN ('Lakeview', 'Springfield', 'Newport'), false) AS f3,
  coalesce(CASE WHEN isnan(amount) THEN NULL ELSE amount END > 5000, false) AS f4,
  coalesce(is_foreign AND is_high_risk_country, false) AS f5,
  coalesce(account_type = 'credit' AND transaction_type IN ('withdrawal', 'payment')
           AND CASE WHEN isnan(amount) THEN NULL ELSE amount END > 3000, false) AS f6
  FROM t)
SELECT {", ".join(f'"{c}"' for c in schemas.TRANSACTION.fieldNames())},
  concat_ws('; ',
    CASE WHEN f1 THEN 'Closing balance < ₹1000' END,
    CASE WHEN f2 THEN 'Blacklisted merchant' END,
    CASE WHEN f3 THEN 'Blacklisted location' END,
    CASE WHEN f4 THEN 'High transaction amount (>95th percentile)' END,
    CASE WHEN f5 THEN 'Foreign + High-risk country' END,
    CASE WHEN f6 THEN 'Unusual withdrawal on credit account' END) AS reason
FROM f WHERE f1 OR f2 OR f3 OR f4 OR f5 OR f6
"""


def _end_to_end_sql() -> str:
    views = (f"WITH bank_transactions AS ({_decoded_sql(schemas.TRANSACTIONS_TOPIC, schemas.TRANSACTION)}),\n"
             f"bank_accounts AS ({_decoded_sql(schemas.ACCOUNTS_TOPIC, schemas.ACCOUNT)}),\n"
             f"bank_customers AS ({_decoded_sql(schemas.CUSTOMERS_TOPIC, schemas.CUSTOMER)}),\n"
             f"flagged AS ({screening.FLAGGED_TRANSACTIONS_SQL})\n")
    return views + "SELECT * FROM flagged"


END_TO_END_FLAGGED_SQL = _end_to_end_sql()


def _current_sql() -> str:
    parts = []
    for topic, schema in schemas.TOPIC_SCHEMAS.items():
        fields, key = ", ".join(f'{messages._field_sql(f)} AS "{f.name}"' for f in schema.fields), RECORD_KEYS[topic]
        parts.append(f"""
SELECT '{schemas.SINK_NAMES[topic]}' AS sink, {key} AS record_id, {_all_columns_sql(schema)}
FROM (SELECT first_written, {fields}
      FROM (SELECT min(("timestamp", "partition", "offset")) AS first_written,
              CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                   THEN CAST(decode(value) AS JSON) END AS j
            FROM topic_messages WHERE topic = '{topic}' GROUP BY value))
WHERE {key} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY first_written DESC) = 1
""")
    return "UNION ALL".join(parts)


def _all_columns_sql(schema) -> str:
    return ", ".join(f'"{c}"' if c in schema.fieldNames() else f'CAST(NULL AS {_duck_type(t)}) AS "{c}"'
                     for c, t in _FULL_COLUMNS)


def _relanded_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{schemas.SINK_NAMES[topic]}' AS sink, {_all_columns_sql(schema)} FROM bank_{schemas.SINK_NAMES[topic]}"
        for topic, schema in schemas.TOPIC_SCHEMAS.items())


CURRENT_RECORDS_SQL = _current_sql()
RELANDED_TABLES_SQL = _relanded_sql()

DAILY_FLAGGED_SQL = f"""
WITH d AS (SELECT *, "timestamp" AS ts_text FROM ({messages.DECODED_TRANSACTIONS_SQL})),
t AS (SELECT *, CAST({messages._TXN_TS} AS DATE) AS day, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a FROM d),
q AS (SELECT day, quantile_cont(a, 0.95) AS threshold FROM t WHERE day IS NOT NULL GROUP BY day)
SELECT "partition", "offset", transaction_id, account_id, day, amount, threshold FROM t JOIN q USING (day) WHERE a > threshold
"""

LIVE_WIDE_SQL = f"""
WITH bank_transactions AS ({_decoded_sql(schemas.TRANSACTIONS_TOPIC, schemas.TRANSACTION)}),
bank_accounts AS ({_decoded_sql(schemas.ACCOUNTS_TOPIC, schemas.ACCOUNT)}),
bank_customers AS ({_decoded_sql(schemas.CUSTOMERS_TOPIC, schemas.CUSTOMER)}),
wide AS ({screening.WIDE_ROWS_SQL})
SELECT * FROM wide
"""

LIVE_BALANCES_SQL = f"""
WITH firsts AS (SELECT * FROM topic_messages WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, value ORDER BY "timestamp", "partition", "offset") = 1),
j AS (SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                     THEN CAST(decode(value) AS JSON) END AS j FROM firsts),
a AS (SELECT "timestamp" AS w, "partition" AS p, "offset" AS o, {messages._field_sql(schemas.ACCOUNT["account_id"])} AS account_id,
        {messages._field_sql(schemas.ACCOUNT["balance"])} AS balance FROM j WHERE topic = '{schemas.ACCOUNTS_TOPIC}'),
s AS (SELECT account_id, CASE WHEN isfinite(balance) THEN CAST(round(balance * 100) AS HUGEINT) END AS start
      FROM a WHERE account_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY w, p, o) = 1),
t AS (SELECT "timestamp" AS w, "partition", "offset",
        {", ".join(f'{messages._field_sql(schemas.TRANSACTION[c])} AS {c}' for c in ("transaction_id", "account_id", "amount", "transaction_type"))}
      FROM j WHERE topic = '{schemas.TRANSACTIONS_TOPIC}'),
c AS (SELECT *, CASE WHEN isfinite(amount) THEN CAST(round(amount * 100) AS HUGEINT) ELSE 0 END AS c,
        coalesce(transaction_type IN ('deposit', 'payment'), false) AS credit FROM t JOIN s USING (account_id)),
b AS (SELECT *, start - sum(CASE WHEN credit THEN 0 ELSE c END) OVER (PARTITION BY account_id ORDER BY w, "partition", "offset") AS closing FROM c)
SELECT "partition", "offset", transaction_id, account_id, amount, transaction_type,
  CAST(CASE WHEN credit THEN closing - c ELSE closing + c END AS DOUBLE) / 100 AS opening_balance,
  CAST(closing AS DOUBLE) / 100 AS closing_balance FROM b
"""
