"""Buckets of locality-sensitive hashing, safe for keys of any frequency."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from ledgerlens.session import materialize


def bands_for(recall: float, similarity: float, rows: int) -> int:
    """Bands of ``rows`` values each that two sets of ``similarity`` need to share one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def shared_buckets(keyed: DataFrame, folder: str) -> DataFrame:
    """The rows of ``keyed`` whose ``bucket`` occurs more than once, written below ``folder``.

    Bucket sizes are counted with a partial aggregation, and the join back
    deals rows of a frequent bucket over several tasks, so no bucket has to fit
    in one task.
    """
    shared = keyed.groupBy("bucket").count().where("count > 1").select("bucket")
    return materialize(keyed.join(materialize(shared, f"{folder}/shared"), "bucket", "left_semi"),
                       f"{folder}/members")


def with_hubs(members: DataFrame, member: str) -> DataFrame:
    """Add ``hub``, the smallest ``member`` of the row's bucket."""
    return members.join(members.groupBy("bucket").agg(F.min(member).alias("hub")), "bucket")
