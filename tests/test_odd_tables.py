"""Every job with reference SQL, on the small dirty copy of the tables.

The copy holds all-null rows, repeated rows, repeated keys with changed
values, NaN amounts and unreadable timestamps.
"""

import os

import pytest

from ledgerlens.plans import (
    ingest, messages, screening,
)
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def test_stream_collapse_on_odd_tables(spark, odd):
    assert_same(ingest.deduplicate_redelivered_messages_stream(spark, odd), odd,
                messages.FIRST_COPIES_SQL)


def test_hot_key_split_on_odd_tables(spark, odd):
    from ledgerlens.operators.enrich import denormalize
    from ledgerlens.sources.landed import read_landed
    t = read_landed(spark, odd)
    assert_same(denormalize(t.transactions, t.accounts, t.customers, hot_rows=20), odd,
                screening.WIDE_ROWS_SQL)
