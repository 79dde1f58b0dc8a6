"""Flagged transactions gathered into one case per spell of suspicious activity.

A spell ends where a customer has no flagged transaction for longer than a
pause. Time is cut into cells as long as the pause, so a longer gap can only lie
between cells: the first and last event of each cell are enough to find the
spells, and no task has to hold all rows of a busy customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import cents, from_cents
from ledgerlens.functions.timestamps import micros, parse_wallclock
from ledgerlens.operators.rules import MESSAGES

PAUSE_SECONDS = 7 * 24 * 3600


def investigation_cases(flagged: DataFrame, pause_seconds: int = PAUSE_SECONDS,
                        messages: Sequence[str] = tuple(MESSAGES[k] for k in sorted(MESSAGES))) -> DataFrame:
    """One row per case of each customer, from flagged wide rows with a ``reason``.

    Rows without a readable time form one further case per customer, with null
    ``first_event`` and ``last_event``. ``amount_total`` adds each transaction's
    distinct amounts once, so repeated rows change nothing. ``reason`` holds
    every rule that fired in the case, in the order of ``messages``. Rows
    without a customer belong to one case like those of any other.
    """
    t = parse_wallclock("timestamp")
    fired = F.split("reason", "; ")
    rows = flagged.select(
        "customer_id", "transaction_id", "account_id", t.alias("_t"), cents("amount").alias("_cents"),
        F.floor(micros(t) / F.lit(pause_seconds * 1_000_000)).alias("_cell"),
        F.aggregate(F.array(*[F.when(F.array_contains(fired, m), F.lit(1 << i)).otherwise(F.lit(0)) for i, m in enumerate(messages)]),
                    F.lit(0), lambda a, b: a.bitwiseOR(b)).alias("_rules"))
    cells = rows.groupBy("customer_id", "_cell").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    order = Window.partitionBy("customer_id", F.col("_cell").isNull()).orderBy("_cell")
    gap = micros(F.col("_first")) - micros(F.lag("_last").over(order))
    case = F.sum(F.when(gap > pause_seconds * 1_000_000, 1).otherwise(0)).over(order)
    numbered = cells.withColumn("_case", F.when(F.col("_cell").isNotNull(), case).otherwise(F.lit(-1)))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ("customer_id", "_cell")]
    key = ["customer_id", "_case"]
    in_case = rows.alias("r").join(numbered.select("customer_id", "_cell", "_case").alias("n"), same).select("r.*", "_case")
    # each transaction once per amount, then once altogether: no distinct set has to fit in one task
    amounts = in_case.groupBy(*key, "transaction_id", "account_id", "_cents").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.bit_or("_rules").alias("_rules"))
    totals = amounts.groupBy(*key, "transaction_id", "_cents").agg(F.lit(1)).groupBy(*key).agg(F.sum("_cents").alias("_total"))
    summary = amounts.groupBy(*key).agg(
        F.min("_first").alias("first_event"), F.max("_last").alias("last_event"),
        F.count_distinct("transaction_id").alias("transactions"), F.count_distinct("account_id").alias("accounts"),
        F.bit_or("_rules").alias("_rules"))
    reason = F.concat_ws("; ", *[F.when(F.col("_rules").bitwiseAND(1 << i) != 0, F.lit(m)) for i, m in enumerate(messages)])
    both = [F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in key]
    return summary.alias("s").join(totals.alias("t"), both).select(
        "s.customer_id", "first_event", "last_event", "transactions", "accounts",
        F.coalesce(from_cents("_total"), F.lit(0.0)).alias("amount_total"), reason.alias("reason"))
