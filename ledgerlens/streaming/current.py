"""One current record per key, kept while messages stream in.

Each micro-batch appends the record versions it holds: per key and distinct
payload, the first copy written. Which version is current follows from all
versions together, whatever order they arrived in, so a batch that runs twice
after a failure changes nothing. Now and then all versions are folded into one
snapshot, after which readers need only the snapshot and what came later.

A version is remembered for good, since a copy written earlier may still arrive
and change which version was written last.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.json_codec import decode_frame
from ledgerlens.operators.messages import route

_WRITTEN = ("_time", "_partition", "_offset")
VERSION_FIELDS = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("payload", T.BinaryType()),
    T.StructField("first", T.StructType([T.StructField("_time", T.TimestampType()), T.StructField("_partition", T.IntegerType()),
                                         T.StructField("_offset", T.LongType())]))])
_PLACE = [T.StructField("snapshot", T.BooleanType()), T.StructField("batch", T.LongType())]


def record_versions(envelope: DataFrame, topic: str, schema: T.StructType, key: str) -> DataFrame:
    """``key``, ``payload`` (a digest), ``first`` (when and where it was first written) and ``record`` of each message.

    Messages without a key are left out.
    """
    named = route(envelope, topic).select(
        *[F.col(c).alias(n) for c, n in zip(("timestamp", "partition", "offset"), _WRITTEN)],
        F.unhex(F.sha2("value", 256)).alias("_payload"), "value")
    rows = decode_frame(named, "value", schema, keep=(*_WRITTEN, "_payload"))
    return rows.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col("_payload").alias("payload"), F.struct(*_WRITTEN).alias("first"),
        F.struct(*schema.fieldNames()).alias("record"))


def first_of_each(versions: DataFrame) -> DataFrame:
    """Each distinct payload of a key once, with its first copy."""
    return versions.groupBy("key", "payload").agg(F.min("first").alias("first"), F.any_value("record").alias("record"))


def start_current(envelope: DataFrame, topic: str, schema: T.StructType, key: str, path: str, checkpoint: str,
                  available_now: bool = True, fold_every: int = 100) -> StreamingQuery:
    """Keep the current records of ``topic`` below ``path``; a restart on the same checkpoint goes on where it stopped."""
    spark = envelope.sparkSession

    def write(versions: DataFrame, batch: int, snapshot: bool) -> None:
        versions.write.mode("append").parquet(
            f"{path}/versions/snapshot={str(snapshot).lower()}/batch={batch}/attempt={uuid.uuid4().hex}")

    def list_snapshot(batch: int) -> None:
        spark.range(1).select(F.lit(batch).cast("long").alias("batch")).write.mode("append").parquet(f"{path}/snapshots")

    def add(batch: DataFrame, number: int) -> None:
        write(first_of_each(record_versions(batch, topic, schema, key)), number, False)
        if number % fold_every == fold_every - 1:
            write(_versions(spark, path, schema), number, True)
            list_snapshot(number)  # readers use a snapshot once it is listed, after all of it is written

    list_snapshot(-1)
    writer = envelope.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All versions: those of the last listed snapshot and of the batches after it."""
    fields = T.StructType([*VERSION_FIELDS.fields, T.StructField("record", schema), *_PLACE])
    last = spark.read.schema("batch long").parquet(f"{path}/snapshots").agg(F.max("batch")).first()[0]
    rows = spark.read.schema(fields).parquet(f"{path}/versions")
    chosen = rows.where((F.col("snapshot") & (F.col("batch") == last)) | (~F.col("snapshot") & (F.col("batch") > last)))
    return first_of_each(chosen)


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """``record_id`` and the fields of the version of each record that was written last."""
    latest = _versions(spark, path, schema).groupBy("key").agg(F.max_by("record", "first").alias("record"))
    return latest.select(F.col("key").alias("record_id"), "record.*")
