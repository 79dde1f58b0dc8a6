"""Exact and approximate quantiles that scale to any number of rows.

Exact quantiles use linear interpolation: over ``n`` sorted values, quantile
``q`` is the value at zero-based position ``q * (n - 1)``, interpolated
between its two neighbours. Null and NaN values are skipped.

Spark's ``percentile`` aggregate is exact but merges every distinct value in
a single task. :func:`exact_quantiles` instead finds the needed order
statistics by histogram refinement, a distributed selection:

1. one pass counts the values per group into sixteen buckets per power of
   two (a monotone function of the value, so buckets are ordered like the
   values), which also gives each group's count;
2. each further pass histograms only the values inside the bucket holding
   each sought rank into ``buckets`` equal-width buckets (a partial
   aggregation, so every task ships at most one small histogram), and the
   bucket holding the rank becomes the next range;
3. a range holding a single distinct value resolves its rank; a range with
   few enough rows is resolved by counting its distinct values.

Each pass scans one column and returns at most ``buckets`` rows per sought
rank to the driver, whatever the table size. Heavy repeated values collapse
in the partial aggregation, so a value held by a third of all rows costs no
more than any other. Money-like data resolves in two passes.

:func:`approx_quantiles` wraps Spark's ``percentile_approx`` (a mergeable
sketch of bounded size) with an accuracy chosen from the allowed rank error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def valid_number(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


@dataclass
class _Target:
    group: tuple
    rank: int
    lo: float
    hi: float
    below: int
    rows: int
    value: float | None = None


@dataclass
class QuantileResult:
    """Per-group count of values and the requested quantiles, in order."""

    counts: dict[tuple, int] = field(default_factory=dict)
    values: dict[tuple, list[float | None]] = field(default_factory=dict)


def _positions(n: int, q: float) -> tuple[int, int, float]:
    pos = (n - 1) * q
    lo = math.floor(pos)
    hi = min(lo + 1, n - 1)
    return lo, hi, pos - lo


_OCTAVE_STEPS = 16
_LOG_OFFSET = 1 << 20


def _log_bucket(v: Column) -> Column:
    """A monotone bucket of a double: sixteen buckets per power of two, by sign.

    Needs no knowledge of the data's range, so the first pass can count the
    values and histogram them at once. Monotone because ``log2`` is.
    """
    mag = F.floor(F.log2(F.abs(v)) * _OCTAVE_STEPS).cast("bigint")
    infinite = F.lit(2 * _LOG_OFFSET).cast("bigint")
    return (F.when(v == float("inf"), infinite)
            .when(v == float("-inf"), -infinite)
            .when(v > 0, mag + _LOG_OFFSET)
            .when(v < 0, -(mag + _LOG_OFFSET))
            .otherwise(F.lit(0).cast("bigint")))


def _probe_columns(probes: list[tuple], key_names: list[str], grouped: bool) -> dict[str, Column]:
    """Columns naming the probe a value falls in, and that probe's range and mode."""
    pid = None
    for group, pnum, lo, hi, _exact in probes:
        cond = F.col("_v").between(F.lit(lo), F.lit(hi))
        if grouped:
            for name, g in zip(key_names, group):
                cond = cond & (F.col(name).isNull() if g is None else F.col(name) == F.lit(g))
        pid = (F.when(cond, F.lit(pnum)) if pid is None else pid.when(cond, F.lit(pnum)))
    pick = F.col("_pid") + 1
    return {
        "_pid": pid,
        "_a": F.element_at(F.array(*[F.lit(float(p[2])) for p in probes]), pick),
        "_b": F.element_at(F.array(*[F.lit(float(p[3])) for p in probes]), pick),
        "_exact": F.element_at(F.array(*[F.lit(p[4]) for p in probes]), pick),
    }


def _resolve(t: _Target, entries: list) -> None:
    seen = t.below
    for r in sorted(entries, key=lambda r: r["_k"]):
        if seen + r["_c"] > t.rank:
            if r["_mn"] == r["_mx"]:
                t.value = r["_mn"]
            else:
                t.lo, t.hi, t.below, t.rows = r["_mn"], r["_mx"], seen, r["_c"]
            return
        seen += r["_c"]
    raise RuntimeError("rank not found; the input changed between passes")


def exact_quantiles(df: DataFrame, value: str | Column, qs: Sequence[float],
                    by: Sequence[str] = (), buckets: int = 4096,
                    collect_limit: int = 20_000, max_passes: int = 64, max_inline_probes: int = 64,
                    weight: str | None = None) -> QuantileResult:
    """Exact linearly interpolated quantiles of ``value`` per group of ``by``.

    Returns counts of non-null, non-NaN values and the quantiles for every
    group that has at least one row (null for a group whose values are all
    missing). Per-group results travel to the driver, so this suits the whole
    table or a few groups; :func:`exact_quantiles_by` takes any number. ``weight`` names a column of
    non-negative whole counts: each row then stands for that many copies of
    its value, so a pre-aggregated ``(value, copies)`` table gives the same
    result as the expanded one.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    grouped = bool(by)
    keys = [F.col(b).alias(f"_g{i}") for i, b in enumerate(by)] or [F.lit(0).alias("_g0")]
    key_names = [f"_g{i}" for i in range(max(len(by), 1))]
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    base = df.select(*keys, value_col.cast("double").alias("_v"), w.alias("_w"))
    if weight:
        base = base.where(F.col("_w") > 0)
    valid = valid_number(F.col("_v"))
    copies = F.sum("_w")

    first = (base.groupBy(*key_names, F.when(valid, _log_bucket(F.col("_v"))).alias("_k"))
             .agg(copies.alias("_c"), F.min("_v").alias("_mn"),
                  F.max("_v").alias("_mx")).collect())
    per_group: dict[tuple, list] = {}
    for r in first:
        per_group.setdefault(tuple(r[k] for k in key_names), []).append(r)

    result = QuantileResult()
    targets: dict[tuple, _Target] = {}
    plan: dict[tuple, list[tuple[int, int, float]]] = {}
    for group, entries in per_group.items():
        entries = [r for r in entries if r["_k"] is not None]
        n = sum(r["_c"] for r in entries)
        result.counts[group] = n
        if n == 0:
            continue
        plan[group] = [_positions(n, q) for q in qs]
        for lo_rank, hi_rank, _ in plan[group]:
            for rank in (lo_rank, hi_rank):
                if (group, rank) not in targets:
                    t = _Target(group, rank, 0.0, 0.0, 0, n)
                    _resolve(t, entries)
                    targets[(group, rank)] = t

    spark = df.sparkSession
    valid_rows = base.where(valid)
    for _ in range(max_passes):
        active = [t for t in targets.values() if t.value is None]
        if not active:
            break
        probes: dict[tuple, int] = {}
        probe_rows = []
        for t in active:
            pkey = (t.group, t.lo, t.hi)
            if pkey not in probes:
                probes[pkey] = len(probes)
                probe_rows.append((t.group, probes[pkey], t.lo, t.hi, t.rows <= collect_limit))
        if len(probe_rows) <= max_inline_probes:
            inside = (valid_rows.withColumns(_probe_columns(probe_rows, key_names, grouped))
                      .where(F.col("_pid").isNotNull()))
        else:
            probe_schema = T.StructType(
                [T.StructField(k, f.dataType, True) for k, f in
                 zip(key_names, base.select(*key_names).schema.fields)]
                + [T.StructField("_pid", T.IntegerType()), T.StructField("_a", T.DoubleType()),
                   T.StructField("_b", T.DoubleType()), T.StructField("_exact", T.BooleanType())])
            probe_df = spark.createDataFrame(
                [(*g, pid, lo, hi, ex) for g, pid, lo, hi, ex in probe_rows], probe_schema)
            cond = [valid_rows[k].eqNullSafe(probe_df[k]) for k in key_names]
            cond.append(valid_rows["_v"].between(probe_df["_a"], probe_df["_b"]))
            inside = valid_rows.join(F.broadcast(probe_df), cond, "inner")
        half_width = F.col("_b") / 2 - F.col("_a") / 2
        bucket = F.least(
            F.floor((F.col("_v") / 2 - F.col("_a") / 2) / half_width * buckets),
            F.lit(buckets - 1)).cast("double")
        sort_key = F.when(F.col("_exact") | (half_width == 0), F.col("_v")).otherwise(bucket)
        hist = (inside.groupBy("_pid", sort_key.alias("_k"))
                .agg(copies.alias("_c"), F.min("_v").alias("_mn"),
                     F.max("_v").alias("_mx"))
                .collect())
        per_probe: dict[int, list] = {}
        for r in hist:
            per_probe.setdefault(r["_pid"], []).append(r)
        for t in active:
            _resolve(t, per_probe.get(probes[(t.group, t.lo, t.hi)], []))
    else:
        raise RuntimeError("exact quantile selection did not converge")

    for group, positions in plan.items():
        out = []
        for lo_rank, hi_rank, frac in positions:
            a = targets[(group, lo_rank)].value
            b = targets[(group, hi_rank)].value
            out.append(a if frac == 0 or a == b or math.isinf(a) else a + (b - a) * frac)
        result.values[group] = out
    for group, n in result.counts.items():
        if n == 0:
            result.values[group] = [None] * len(qs)
    return result


def exact_quantiles_by(df: DataFrame, value: str, qs: Sequence[float], by: str, weight: str) -> DataFrame:
    """Exact quantiles of ``value`` for any number of groups, as a table.

    Returns ``by`` and ``quantiles``, one element per element of ``qs``, for
    every group with a value. Each row of ``df`` stands for ``weight`` copies.
    The values are counted by bucket first; only the buckets that hold a sought
    rank are sorted, each on its own, so a large group is spread over tasks.
    """
    rows = (df.select(F.col(by).alias("_g"), F.col(value).cast("double").alias("_v"), F.col(weight).alias("_w"))
            .where(valid_number(F.col("_v")) & (F.col("_w") > 0)).withColumn("_k", _log_bucket(F.col("_v"))))
    before, whole = Window.partitionBy("_g").orderBy("_k"), Window.partitionBy("_g")
    ranks = F.flatten(F.array(*[F.transform(F.array(F.floor(F.col("_at")[i]), F.ceil(F.col("_at")[i])), lambda r: F.struct(
        r.alias("rank"), F.lit(i).alias("i"))) for i in range(len(qs))]))
    sought = (rows.groupBy("_g", "_k").agg(F.sum("_w").alias("_n"))
              .withColumns({"_below": F.sum("_n").over(before) - F.col("_n"), "_total": F.sum("_n").over(whole)})
              .withColumn("_at", F.array(*[(F.col("_total") - 1) * F.lit(float(q)) for q in qs]))
              .withColumn("_ranks", F.filter(F.array_distinct(ranks), lambda r: (r["rank"] >= F.col("_below"))
                                             & (r["rank"] < F.col("_below") + F.col("_n"))))
              .where(F.size("_ranks") > 0).select(F.col("_g").alias("_sg"), F.col("_k").alias("_sk"), "_below", "_at", "_ranks"))
    within = Window.partitionBy("_g", "_k").orderBy("_v")
    found = (rows.groupBy("_g", "_k", "_v").agg(F.sum("_w").alias("_w"))
             .join(sought, F.col("_g").eqNullSafe(F.col("_sg")) & (F.col("_k") == F.col("_sk")))
             .withColumn("_from", F.col("_below") + F.sum("_w").over(within) - F.col("_w"))
             .withColumn("_r", F.explode("_ranks"))
             .where((F.col("_r.rank") >= F.col("_from")) & (F.col("_r.rank") < F.col("_from") + F.col("_w"))))
    ends = found.groupBy("_g", F.col("_r.i").alias("_i")).agg(
        F.min("_v").alias("_a"), F.max("_v").alias("_b"), F.first("_at").alias("_at"))
    part = F.get("_at", F.col("_i")) - F.floor(F.get("_at", F.col("_i")))
    between = F.when((F.col("_a") == F.col("_b")) | (F.col("_a") == float("-inf")), F.col("_a")).otherwise(
        F.col("_a") + (F.col("_b") - F.col("_a")) * part)
    return (ends.groupBy(F.col("_g").alias(by)).agg(F.sort_array(F.collect_list(F.struct("_i", between.alias("v")))).alias("_q"))
            .select(by, F.col("_q.v").alias("quantiles")))


def exact_quantile(df: DataFrame, value: str | Column, q: float) -> float | None:
    """One exact quantile over the whole table; None when no value is present."""
    res = exact_quantiles(df, value, [q])
    if not res.values:
        return None
    return next(iter(res.values.values()))[0]


def exact_quantile_count(df: DataFrame, value: str | Column, q: float,
                         weight: str | None = None) -> tuple[float | None, int]:
    """One exact quantile and the number of values it was taken over."""
    res = exact_quantiles(df, value, [q], weight=weight)
    if not res.values:
        return None, 0
    group = next(iter(res.values))
    return res.values[group][0], res.counts[group]


def accuracy_for(rank_error: float) -> int:
    """``percentile_approx`` accuracy that keeps the rank error within ``rank_error``."""
    return max(100, int(math.ceil(1.0 / rank_error)) * 2)


def approx_quantiles(df: DataFrame, value: str | Column, qs: Sequence[float],
                     by: Sequence[str] = (), rank_error: float = 0.001) -> DataFrame:
    """Approximate quantiles per group with a bounded sketch.

    Returns one row per group: the ``by`` columns, ``amounts`` (exact count of
    non-null, non-NaN values) and one column ``p<k>`` per quantile, each a
    value of the input within ``rank_error * n`` ranks of the exact one.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    v = F.when(valid_number(value_col), value_col.cast("double"))
    acc = accuracy_for(rank_error)
    aggs = [F.count(v).alias("amounts")]
    for q in qs:
        name = "p" + (f"{q * 100:g}").replace(".", "_")
        aggs.append(F.percentile_approx(v, q, acc).alias(name))
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(*aggs)
