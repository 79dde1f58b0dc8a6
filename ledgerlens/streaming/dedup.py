"""Collapsing redelivered messages while they stream in.

A streaming aggregation keeps, per (topic, payload), the earliest copy so far
(least timestamp, then partition, then offset) and the number of copies. In
update mode each micro-batch emits the keys it touched with their state so
far; the batch is appended to the sink in a folder of its own
(``batch_id=<n>/attempt=<id>``), so a replayed batch adds an identical copy
instead of rewriting files. The collapsed table is then, per key, the row of
the latest batch that touched it, which equals the batch collapse over all
messages read.

The state holds one entry per distinct payload, as an exact collapse must, but
only the payload's digest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _state(envelope: DataFrame) -> DataFrame:
    first = F.min_by(F.struct("partition", "offset", "timestamp"),
                     F.struct("timestamp", "partition", "offset"))
    return (envelope.where(F.col("value").isNotNull())
            .groupBy("topic", F.unhex(F.sha2("value", 256)).alias("payload"))
            .agg(first.alias("_f"), F.count(F.lit(1)).alias("copies")))


def start_first_copies(envelope: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start collapsing a stream of envelopes into ``sink``."""
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select("topic", "payload", "_f.partition", "_f.offset", "_f.timestamp", "copies")
         .write.mode("append")
         .parquet(f"{sink}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"))

    writer = (_state(envelope).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(append_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_first_copies(spark: SparkSession, sink: str) -> DataFrame:
    """The collapsed table: per (topic, payload), its state in the latest batch."""
    parts = spark.read.parquet(sink)
    latest = F.max_by(F.struct("partition", "offset", "timestamp", "copies"), F.col("batch_id"))
    return (parts.groupBy("topic", "payload").agg(latest.alias("_s"))
            .select("topic", "_s.partition", "_s.offset", "_s.timestamp", "_s.copies"))
