"""Exact-size sampling by a seeded hash of the key.

Rows are ranked by ``(h, key)`` where ``h`` is the hex MD5 of
``"<seed>:<key>"``, and the first ``k = floor(n * rate)`` are taken. The
result does not depend on partitioning or row order, and rows with equal keys
share ``h`` and tie.

``df.sample`` cannot give an exact size, and ``orderBy(h).limit(k)`` would
gather ``k`` rows into one task. Instead the ``k``-th key is found by prefix
histograms: ``h`` is uniform over hex digits, so counting rows per leading
digits (a partial aggregation returning at most ``16 ** step`` counts) finds
the prefix that holds rank ``k``; that prefix is refined until it holds few
enough rows to rank exactly. The sample is then a filter, ``(h, key) <``
the boundary, plus as many rows equal to the boundary as are still needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.hashing import seeded_md5

# Sorts after every lowercase hex digest, so rows without a key rank last.
_NO_HASH = "g" * 32


@dataclass(frozen=True)
class Boundary:
    """The key of the k-th row, and how many rows lie strictly before it."""

    h: str
    key: str | None
    before: int


def hash_column(key: str, seed: int | str) -> Column:
    return F.coalesce(seeded_md5(key, seed), F.lit(_NO_HASH))


def sample_size(n: int, rate: float) -> int:
    return int(math.floor(n * rate))


def _less(h: Column, key: Column, b: Boundary) -> Column:
    bh = F.lit(b.h)
    if b.key is None:
        return (h < bh) | ((h == bh) & key.isNotNull())
    return (h < bh) | ((h == bh) & key.isNotNull() & (key < F.lit(b.key)))


def _equal(h: Column, key: Column, b: Boundary) -> Column:
    same_key = key.isNull() if b.key is None else (key == F.lit(b.key))
    return (h == F.lit(b.h)) & same_key


def kth_boundary(df: DataFrame, k: int | None = None, h: str = "_h",
                 key: str = "transaction_id", step: int = 3, collect_limit: int = 50_000,
                 rate: float | None = None) -> tuple[Boundary | None, int, int]:
    """The key of the ``k``-th smallest row (1-based) by ``(h, key)``, nulls last.

    Pass ``rate`` instead of ``k`` to take ``k = floor(n * rate)``; ``n`` comes
    from the first histogram pass. Returns the boundary (None when k is 0),
    ``k`` and ``n``.
    """
    parent, before, length = "", 0, step
    n_rows = None
    while True:
        scope = df.where(F.col(h).startswith(parent)) if parent else df
        counts = sorted((r["_p"], r["_n"]) for r in
                        scope.groupBy(F.substring(h, 1, length).alias("_p"))
                        .agg(F.count(F.lit(1)).alias("_n")).collect())
        if n_rows is None:
            n_rows = sum(c for _, c in counts)
            if k is None:
                k = sample_size(n_rows, rate)
            if k <= 0:
                return None, 0, n_rows
            if k > n_rows:
                raise ValueError("k exceeds the number of rows")
        rank = k - 1
        for prefix, n in counts:
            if before + n > rank:
                parent = prefix
                bucket_rows = n
                break
            before += n
        else:
            raise RuntimeError("rank not found; the input changed between passes")
        if bucket_rows <= collect_limit or length >= 32:
            keys = (df.where(F.col(h).startswith(parent))
                    .groupBy(h, key).agg(F.count(F.lit(1)).alias("_n")).collect())
            ordered = sorted(keys, key=lambda r: (r[h], r[key] is None, r[key] or ""))
            for r in ordered:
                if before + r["_n"] > rank:
                    return Boundary(r[h], r[key], before), k, n_rows
                before += r["_n"]
            raise RuntimeError("rank not found; the input changed between passes")
        length += step


def mark_first(df: DataFrame, rate: float, h: str = "_h", key: str = "transaction_id",
               mark: str = "_marked") -> DataFrame:
    """``df`` with a boolean ``mark`` on exactly its first ``floor(n * rate)`` rows
    by ``(h, key)``.

    Rows tied with the boundary key are marked in an arbitrary order until
    the count is reached.
    """
    b, k, _ = kth_boundary(df, h=h, key=key, rate=rate)
    if b is None:
        return df.withColumn(mark, F.lit(False))
    need = k - b.before
    hc, kc = F.col(h), F.col(key)
    rest = df.where(~_equal(hc, kc, b)).withColumn(mark, _less(hc, kc, b))
    tied = _first_n(df.where(_equal(hc, kc, b)), need, mark).select(*rest.columns)
    return rest.unionByName(tied)


def _first_n(df: DataFrame, n: int, mark: str) -> DataFrame:
    """``df`` with ``mark`` true on exactly ``n`` of its rows, in no particular order.

    Each row's position is its partition's offset plus its index within the
    partition; the offsets come from one count per partition, so however
    many rows there are, no task sees more than its own partition.
    """
    _PART_BITS = 33
    numbered = df.withColumn("_id", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_id"), _PART_BITS)
    local = F.col("_id").bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0))
                           .alias("_offset"))
    return (numbered.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(mark, (F.col("_offset") + local) < F.lit(n))
            .drop("_id", "_part", "_offset"))


def exact_sample(df: DataFrame, key: str, rate: float, seed: int | str = 42) -> DataFrame:
    """Exactly ``floor(n * rate)`` rows with a non-null ``key``: ``key`` and ``h``.

    Rows with equal keys are identical in the output, so the tied rows at the
    boundary are produced as copies of the boundary key.
    """
    keyed = (df.where(F.col(key).isNotNull())
             .select(F.col(key).alias("_key"), seeded_md5(key, seed).alias("h")))
    spark = df.sparkSession
    b, k, _ = kth_boundary(keyed, h="h", key="_key", rate=rate)
    if b is None:
        return keyed.where(F.lit(False)).select(F.col("_key").alias(key), "h")
    below = keyed.where(_less(F.col("h"), F.col("_key"), b)).select(F.col("_key").alias(key), "h")
    copies = spark.range(k - b.before).select(F.lit(b.key).alias(key), F.lit(b.h).alias("h"))
    return below.unionByName(copies)
