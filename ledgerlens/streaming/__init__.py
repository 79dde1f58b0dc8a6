"""Structured Streaming ingest and screening over topic envelopes."""
