"""Topic envelopes: messages as a Kafka source yields them.

An envelope row carries ``key``, ``value`` (the JSON payload as bytes),
``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestampType``.
Every ingest operator takes an envelope DataFrame, batch or streaming, so the
same code runs on a Kafka subscription, on a folder of captured messages, or
on a table of them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions import json_codec


def read_envelope(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of a Parquet table of captured messages."""
    return spark.read.schema(schemas.ENVELOPE).parquet(path)


def stream_envelope_files(spark: SparkSession, folder: str, glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured messages in a folder of Parquet files, read as a stream.

    Files already present are read first, then new files as they arrive; the
    checkpoint of the consuming query remembers which files were committed.
    ``glob`` keeps only the file names that match.
    """
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_envelope_stream(spark: SparkSession, bootstrap_servers: str,
                          topics: str | Iterable[str], starting_offsets: str = "earliest",
                          max_offsets_per_trigger: int | None = None,
                          options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to one or more Kafka topics from ``starting_offsets``.

    Several topics are one subscription; routing by topic then happens in the
    query. Needs the Spark Kafka connector on the classpath.
    """
    if not isinstance(topics, str):
        topics = ",".join(topics)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def to_topic_messages(df: DataFrame, topic: str, key_column: str | None = None) -> DataFrame:
    """Rows of a landed table as ``(topic, key, value)`` messages.

    ``value`` is one UTF-8 JSON object holding every column of the row, with
    nulls written out (see :func:`ledgerlens.functions.json_codec.encode`).
    """
    schema = df.schema
    key = (F.col(key_column).cast("binary") if key_column
           else F.lit(None).cast("binary"))
    return df.select(
        F.lit(topic).alias("topic"),
        key.alias("key"),
        json_codec.encode(schema).alias("value"),
    )


def write_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Publish ``(topic, key, value)`` rows to Kafka in one batch job.

    Each task's producer flushes before the task commits, so every message has
    been sent when the job returns. Needs the Spark Kafka connector.
    """
    (messages.select("topic", "key", F.col("value").cast("binary").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .save())


def write_to_store(messages: DataFrame, path: str) -> None:
    """Publish ``(topic, key, value)`` rows to a folder of files that :func:`stream_envelope_files` reads.

    The folder stands in for a broker: it keeps every message, can be read from
    the start any number of times, and takes more messages later.
    """
    have = {"topic": F.col("topic"), "key": F.col("key"), "value": F.col("value").cast("binary")}
    (messages.select(*[have.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.ENVELOPE.fields])
     .write.mode("append").parquet(path))
