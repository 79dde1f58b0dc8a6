"""Running totals within keys of any size.

Rows are dealt into ranges of their sorted order, so a busy key, or a burst
within it, covers several ranges. Each range is summed on its own; only keys
that cross from one range to the next, at most one per range, need the totals
of their earlier ranges added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def running_totals(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], folder: str,
                   sums: dict[str, Column], highest: dict[str, Column] | None = None,
                   ranges: int | None = None) -> DataFrame:
    """Add running sums and maxima in the given order within ``keys``, which are never null.

    Each of ``sums`` covers the rows before a row and the row itself, each of
    ``highest`` only the rows before it. ``order`` must tell the rows of a key
    apart for the result to be the same on every run. The sorted ranges
    (``ranges``, by default as many as a shuffle has partitions) are written
    below ``folder``, a fresh folder that all executors share.
    """
    highest = highest or {}
    by = [*map(F.col, keys), *order]
    dealt = rows.repartitionByRange(ranges, *by) if ranges else rows.repartitionByRange(*by)
    rows = materialize(dealt.withColumn("_range", F.spark_partition_id()), f"{folder}/ranges")
    part = Window.partitionBy(*keys, "_range").orderBy(*order)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, "_range").agg(
        *[F.sum(c).alias(f"_all_{n}") for n, c in sums.items()], *[F.max(c).alias(f"_all_{n}") for n, c in highest.items()])
    carried = (totals.select(
        *keys, "_range", F.lag(F.lit(True)).over(Window.partitionBy(*keys).orderBy("_range")).alias("_more"),
        *[F.sum(f"_all_{n}").over(earlier).alias(f"_before_{n}") for n in sums],
        *[F.max(f"_all_{n}").over(earlier).alias(f"_before_{n}") for n in highest]).where("_more").drop("_more"))
    within = part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ran = rows.withColumns({**{n: F.sum(c).over(within) for n, c in sums.items()},
                            **{n: F.max(c).over(part.rowsBetween(Window.unboundedPreceding, -1)) for n, c in highest.items()}})
    joined = ran.join(F.broadcast(carried), [*keys, "_range"], "left")
    return joined.withColumns({
        **{n: F.coalesce(F.col(n), F.lit(0)) + F.coalesce(F.col(f"_before_{n}"), F.lit(0)) for n in sums},
        **{n: F.greatest(n, f"_before_{n}") for n in highest},
    }).drop("_range", *[f"_before_{n}" for n in [*sums, *highest]])
