"""Landing topic streams as append-only Parquet tables.

A route takes the messages of one topic from an envelope stream, decodes
them with a declared schema and appends the rows to its own Parquet sink
with its own checkpoint. The file sink commits each micro-batch in its
metadata log after the checkpoint records the batch's offsets, so a query
restarted on the same checkpoint continues after the last committed batch
and never appends a batch twice.

Several routes over one subscription run as separate queries. They are
waited on together: when any fails, the others are stopped and the error is
raised, instead of a failure going unnoticed while the job waits on another
query.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.messages import decode_topic


@dataclass(frozen=True)
class Route:
    """One topic's way to its landed table."""

    topic: str
    schema: T.StructType
    sink: str
    checkpoint: str
    name: str | None = None


def decoded(envelope: DataFrame, topic: str, schema: T.StructType) -> DataFrame:
    """The decoded rows of ``topic``, in schema order, without envelope columns."""
    return decode_topic(envelope, topic, schema, keep=())


def start_sink(rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None, query_name: str | None = None,
               partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append a stream's rows to a Parquet table with a checkpoint.

    ``available_now`` processes everything available and then stops (a
    bounded run); otherwise the query runs until stopped, triggered every
    ``processing_time`` or as soon as the previous batch ends.
    """
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(sink)


def land(envelope: DataFrame, route: Route, available_now: bool = True) -> StreamingQuery:
    """Start landing one topic."""
    return start_sink(decoded(envelope, route.topic, route.schema), route.sink,
                      route.checkpoint, available_now, query_name=route.name)


def fan_out(envelope: DataFrame, routes: Sequence[Route],
            available_now: bool = True) -> list[StreamingQuery]:
    """Start one landing query per route over the same envelope stream."""
    return [land(envelope, r, available_now) for r in routes]


def await_all(spark: SparkSession, queries: Sequence[StreamingQuery],
              timeout_seconds: float | None = None) -> None:
    """Wait until every query has stopped; if one fails, stop the rest and raise."""
    manager = spark.streams
    pending = list(queries)
    while pending:
        error: Exception | None = None
        try:
            manager.awaitAnyTermination(timeout_seconds)
        except Exception as exc:
            error = exc
        manager.resetTerminated()
        still = [q for q in pending if q.isActive]
        failed = [q for q in pending if q not in still and q.exception() is not None]
        if failed or error is not None:
            for q in pending:
                if q.isActive:
                    q.stop()
            culprit = failed[0] if failed else None
            name = (culprit.name or culprit.id) if culprit else "a stream"
            raise RuntimeError(f"{name} failed: "
                               f"{culprit.exception() if culprit else error}") from error
        if len(still) == len(pending) and timeout_seconds is not None:
            for q in pending:
                q.stop()
            raise TimeoutError("streams did not finish in time")
        pending = still


def read_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """A landed table as a batch DataFrame (only committed files are read)."""
    return spark.read.schema(schema).parquet(sink)


def union_sinks(frames: dict[str, DataFrame], columns: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    """Landed tables stacked with a ``sink`` column; columns a table lacks are null."""
    out = None
    for sink, df in frames.items():
        cols = [F.lit(sink).alias("sink")]
        present = set(df.columns)
        for name, dtype in columns:
            cols.append(F.col(name) if name in present else F.lit(None).cast(dtype).alias(name))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out
