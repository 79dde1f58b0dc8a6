"""Readers and writers at the edges of the jobs."""
from ledgerlens.sources.landed import LandedTables, read_landed, read_table
from ledgerlens.sources.topics import (
    kafka_envelope_stream, read_envelope, stream_envelope_files, to_topic_messages,
    write_to_kafka,
)

__all__ = [
    "LandedTables", "kafka_envelope_stream", "read_envelope",
    "read_landed", "read_table", "stream_envelope_files", "to_topic_messages",
    "write_to_kafka",
]
