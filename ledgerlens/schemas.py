"""Declared schemas of every table the jobs read or write.

Landed tables are all-nullable, with identifiers, text, dates and timestamps
kept as strings exactly as the producers sent them. Each schema is declared
once here and passed to every reader, so no job relies on inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, B = T.StringType(), T.DoubleType(), T.BooleanType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMER = _struct([
    ("customer_id", S), ("name", S), ("email", S), ("phone", S),
    ("address", S), ("dob", S), ("created_at", S),
])

ACCOUNT = _struct([
    ("account_id", S), ("customer_id", S), ("account_type", S),
    ("account_number", S), ("created_at", S), ("balance", D),
])

TRANSACTION = _struct([
    ("transaction_id", S), ("account_id", S), ("account_type", S),
    ("timestamp", S), ("amount", D), ("transaction_type", S),
    ("merchant", S), ("location", S), ("is_foreign", B),
    ("is_high_risk_country", B), ("opening_balance", D),
    ("closing_balance", D), ("is_fraud", B), ("fraud_reasons", S),
])

# The narrow variants a lightweight ingest keeps per topic.
CUSTOMER_NARROW = _struct([("customer_id", S), ("name", S), ("email", S)])
ACCOUNT_NARROW = _struct([("account_id", S), ("customer_id", S), ("balance", D)])
TRANSACTION_NARROW = _struct([
    ("transaction_id", S), ("account_id", S), ("amount", D), ("timestamp", S),
])

# The envelope of a message read from a topic, as a Kafka source yields it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", S, True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# The denormalised table: transaction, account and customer fields, with the
# clashing names renamed after their source.
WIDE_COLUMNS = [
    "transaction_id", "timestamp", "amount", "transaction_type",
    "merchant", "location", "is_foreign", "is_high_risk_country",
    "opening_balance", "closing_balance",
    "account_id", "account_type_txn", "account_type_acct", "account_number",
    "balance", "created_at_acct",
    "customer_id", "name", "email", "phone", "address", "dob", "created_at_cust",
    "is_fraud", "fraud_reasons",
]

_WIDE_TYPES = {
    "amount": D, "opening_balance": D, "closing_balance": D, "balance": D,
    "is_foreign": B, "is_high_risk_country": B, "is_fraud": B,
}

WIDE = _struct([(name, _WIDE_TYPES.get(name, S)) for name in WIDE_COLUMNS])

FLAGGED = _struct([(f.name, f.dataType) for f in WIDE.fields] + [("reason", S)])

# Topic names and the entity each carries.
CUSTOMERS_TOPIC = "customers_topic"
ACCOUNTS_TOPIC = "accounts_topic"
TRANSACTIONS_TOPIC = "transactions_topic"

TOPIC_SCHEMAS = {
    CUSTOMERS_TOPIC: CUSTOMER,
    ACCOUNTS_TOPIC: ACCOUNT,
    TRANSACTIONS_TOPIC: TRANSACTION,
}

TOPIC_NARROW_SCHEMAS = {
    CUSTOMERS_TOPIC: CUSTOMER_NARROW,
    ACCOUNTS_TOPIC: ACCOUNT_NARROW,
    TRANSACTIONS_TOPIC: TRANSACTION_NARROW,
}

# Sink names used when a stream is fanned out per topic.
SINK_NAMES = {
    CUSTOMERS_TOPIC: "customers",
    ACCOUNTS_TOPIC: "accounts",
    TRANSACTIONS_TOPIC: "transactions",
}


def ddl(schema: T.StructType) -> str:
    """Spark DDL text of a schema, for readers that take a string."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
