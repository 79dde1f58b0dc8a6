"""Screening transactions as they arrive.

The high-amount rule needs a percentile over the whole table, which an
append-only stream cannot know, so the stream uses a fixed threshold; the
other five rules are row-local. Each micro-batch is decoded, screened and
its flagged rows appended to a Parquet sink with its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens import schemas
from ledgerlens.operators import rules as R
from ledgerlens.streaming.ingest import decoded


def flag_stream(envelope: DataFrame, threshold: float = R.DEFAULT_FIXED_THRESHOLD,
                topic: str = schemas.TRANSACTIONS_TOPIC) -> DataFrame:
    """Decoded transaction messages on which a rule fires, with their reason.

    The transaction's own ``account_type`` stands in for the account's.
    """
    rows = decoded(envelope, topic, schemas.TRANSACTION)
    rules = R.default_rules(threshold, account_type="account_type")
    return R.screen(rows, rules)
