"""Operators on topic envelopes: routing, decoding, quarantine and statistics.

An envelope is any DataFrame with the columns a Kafka source yields
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``), batch
or streaming. Routing matches topic names exactly (case-sensitive); messages
on any other topic reach no route and are reported separately, so none is
lost silently.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas
from ledgerlens.functions import json_codec
from ledgerlens.functions.timestamps import parse_wallclock

KNOWN_TOPICS = tuple(schemas.TOPIC_SCHEMAS)


def route(envelope: DataFrame, topic: str) -> DataFrame:
    """Messages on exactly ``topic``."""
    return envelope.where(F.col("topic") == F.lit(topic))


def decode_topic(envelope: DataFrame, topic: str, schema: T.StructType,
                 keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Messages on ``topic`` decoded with ``schema``; ``keep`` envelope columns first."""
    return json_codec.decode_frame(route(envelope, topic), "value", schema, keep)


def is_blank(value: Column) -> Column:
    """Zero bytes, or only JSON white space."""
    return (F.length(value) == 0) | F.coalesce(
        json_codec.payload_text(value).rlike(r"^[ \t\r\n]*$"), F.lit(False))


def _string_holds_structure(p: json_codec.Parsed) -> Column:
    """True when some string field of the object holds an object or an array.

    Checked only when a string field's text starts like one, with a
    variant parse that tells structures from strings that merely look like them.
    """
    string_fields = [f.name for f in p.schema.fields if isinstance(f.dataType, T.StringType)]
    if not string_fields:
        return F.lit(False)
    looks = F.lit(False)
    for name in string_fields:
        looks = looks | F.coalesce(F.col(p.loose)[name].rlike(r"^[\[{]"), F.lit(False))
    v = F.try_parse_json(F.col(p.text))
    holds = F.lit(False)
    for name in string_fields:
        path = f"$['{name}']"
        holds = holds | F.try_variant_get(v, path, "map<string,variant>").isNotNull() \
            | F.try_variant_get(v, path, "array<variant>").isNotNull()
    return F.when(looks, F.coalesce(holds, F.lit(False))).otherwise(F.lit(False))


def payload_problem(value: Column, p: json_codec.Parsed) -> Column:
    """Why a payload does not decode cleanly under its schema, or null when it does.

    ``p`` names the parse columns added by :meth:`Parsed.add`. The first that
    holds of: ``null``; ``empty`` (zero bytes or white space); ``not_json``
    (not one JSON object, or not UTF-8); ``type_mismatch`` (a double field
    holding a non-number, a boolean field a non-boolean, or a string field an
    object or array). JSON null, missing and extra keys are not problems.
    """
    return (F.when(value.isNull(), F.lit("null"))
            .when(is_blank(value), F.lit("empty"))
            .when(F.col(p.text).isNull() | ~p.is_json_object(), F.lit("not_json"))
            .when(p.has_type_mismatch() | _string_holds_structure(p), F.lit("type_mismatch")))


def quarantine(envelope: DataFrame,
               topic_schemas: Mapping[str, T.StructType] = schemas.TOPIC_SCHEMAS) -> DataFrame:
    """Messages on the known topics whose payload does not decode cleanly."""
    return quarantined(triage(envelope, topic_schemas))


def triage(envelope: DataFrame,
           topic_schemas: Mapping[str, T.StructType] = schemas.TOPIC_SCHEMAS) -> DataFrame:
    """Messages on the known topics with their ``problem`` (null when clean) and,
    for clean ones, the decoded row in a column ``_row_<topic>``.

    Each payload is parsed once, with its own topic's schema; the quarantine
    table and the landed tables are then filters of this one frame.
    """
    df = envelope.where(F.col("topic").isin(list(topic_schemas)))
    parsed = {}
    for i, (topic, schema) in enumerate(topic_schemas.items()):
        p = json_codec.Parsed(schema, name=f"_json{i}")
        on_topic = F.col("topic") == F.lit(topic)
        df = p.add(df, F.when(on_topic, F.col("value")))
        parsed[topic] = p
    problem = F.lit(None).cast("string")
    for topic, p in reversed(list(parsed.items())):
        problem = F.when(F.col("topic") == topic, payload_problem(F.col("value"), p)) \
            .otherwise(problem)
    rows = {f"_row_{topic}": F.when(F.col("topic") == topic, p.struct())
            for topic, p in parsed.items()}
    extra = [c for p in parsed.values() for c in p.columns()]
    return df.withColumn("problem", problem).withColumns(rows).drop(*extra)


def quarantined(triaged: DataFrame) -> DataFrame:
    return (triaged.where(F.col("problem").isNotNull())
            .select("topic", "partition", "offset", "problem",
                    json_codec.payload_display("value").alias("value")))


def landed_rows(triaged: DataFrame, topic: str) -> DataFrame:
    return (triaged.where((F.col("topic") == topic) & F.col("problem").isNull())
            .select(f"_row_{topic}.*"))


def unknown_topics(envelope: DataFrame, known: tuple[str, ...] = KNOWN_TOPICS) -> DataFrame:
    """Messages on topics that no route serves."""
    return (envelope.where(~F.col("topic").isin(list(known)) | F.col("topic").isNull())
            .select("topic", "partition", "offset", "timestamp",
                    json_codec.payload_display("value").alias("value")))


def topic_counts(envelope: DataFrame) -> DataFrame:
    """Per topic: messages, null, empty and non-JSON payloads, distinct payloads, write span."""
    value = F.col("value")
    p = json_codec.Parsed(T.StructType([]), name="_probe")
    probed = p.add(envelope, value)
    blank = is_blank(value)
    not_json = value.isNotNull() & ~blank & (F.col(p.text).isNull() | ~p.is_json_object())
    return (probed.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(value.isNull(), 1)).alias("null_values"),
                 F.count(F.when(value.isNotNull() & blank, 1)).alias("empty_values"),
                 F.count(F.when(not_json, 1)).alias("not_json"),
                 F.count_distinct(value).alias("distinct_values"),
                 F.min("timestamp").alias("first_written"),
                 F.max("timestamp").alias("last_written")))


def first_copies(envelope: DataFrame) -> DataFrame:
    """One row per distinct (topic, payload): the earliest copy and the number of copies.

    The earliest is the least (timestamp, partition, offset). A partial
    aggregation keeps one candidate per task, so a payload redelivered many
    times costs no more than one delivered once.
    """
    first = F.min_by(F.struct("partition", "offset", "timestamp"),
                     F.struct("timestamp", "partition", "offset"))
    return (envelope.where(F.col("value").isNotNull())
            .groupBy("topic", "value")
            .agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
            .select("topic", "_f.partition", "_f.offset", "_f.timestamp", "copies"))


def utc_wallclock(spark: SparkSession, ts: Column) -> Column:
    """An instant (``timestamp``) as UTC wall-clock time (``timestamp_ntz``)."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ts.cast("timestamp_ntz"))


def lateness(spark: SparkSession, envelope: DataFrame,
             topic: str = schemas.TRANSACTIONS_TOPIC) -> DataFrame:
    """How long after its event time each transaction message was written, in seconds."""
    msg = json_codec.decode_frame(
        route(envelope, topic).withColumnRenamed("timestamp", "_written_at"), "value",
        schemas.TRANSACTION, keep=("partition", "offset", "_written_at"))
    return (msg.select("partition", "offset", "transaction_id",
                       parse_wallclock(F.col("timestamp")).alias("event_time"),
                       utc_wallclock(spark, F.col("_written_at")).alias("written"))
            .where(F.col("event_time").isNotNull())
            .withColumn("lateness_seconds",
                        F.expr("timestampdiff(MICROSECOND, event_time, written)") / 1e6))


def encode_tables(customers: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every row of the three tables as a ``(topic, key, value)`` message."""
    from ledgerlens.sources.topics import to_topic_messages
    return (to_topic_messages(customers, schemas.CUSTOMERS_TOPIC)
            .unionByName(to_topic_messages(accounts, schemas.ACCOUNTS_TOPIC))
            .unionByName(to_topic_messages(transactions, schemas.TRANSACTIONS_TOPIC)))
