"""Every transaction set against its account's earlier activity.

All figures follow from running totals over an account's points in time. A
second point a day before each transaction picks up the totals to subtract for
the last 24 hours, so no transaction is compared with others in pairs, and a
busy account is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import cents, from_cents
from ledgerlens.functions.timestamps import micros, parse_wallclock
from ledgerlens.operators.running_totals import running_totals
from ledgerlens.session import materialize

DAY = 24 * 3600 * 1_000_000


def _first_seen(rows: DataFrame, name: str) -> DataFrame:
    """When each account first had each value of the column ``name``."""
    return rows.where(F.col(name).isNotNull()).groupBy("account_id", name).agg(F.min("_at").alias(f"_first_{name}"))


def against_history(transactions: DataFrame, folder: str, ranges: int | None = None) -> DataFrame:
    """Compare every transaction with those of the same account at strictly earlier times.

    Rows without an account or a readable time are left out. Rows at the same
    time do not count for each other. Returns ``earlier`` (rows before),
    ``mean_before`` (their mean amount), ``day_count`` and ``day_total`` (rows
    and amounts of the 24 hours before, the instant they begin included),
    ``seconds_since`` (the time since the last of them), and whether the
    merchant and the location are new to the account. Missing and infinite
    amounts are skipped. Intermediate tables are written below ``folder``, a
    fresh folder that all executors share; ``ranges`` sets how many tasks the
    running totals are spread over.
    """
    rows = transactions.withColumn("event_time", parse_wallclock("timestamp")).where(
        "account_id is not null and event_time is not null")
    rows = materialize(rows.select("transaction_id", "account_id", "event_time", "amount", "merchant", "location",
                                   micros("event_time").alias("_at")), f"{folder}/rows")
    moments = rows.groupBy("account_id", "_at").agg(
        F.count(F.lit(1)).alias("_n"), F.count(cents("amount")).alias("_amounts"),
        F.coalesce(F.sum(cents("amount")), F.lit(0)).alias("_cents"))
    none = F.lit(0)
    points = F.array(
        F.struct(F.col("_at").alias("when"), F.lit(1).alias("counts"), "_n", "_amounts", "_cents"),
        F.struct((F.col("_at") - DAY).alias("when"), none.alias("counts"), none.cast("bigint").alias("_n"),
                 none.cast("bigint").alias("_amounts"), none.cast("decimal(38,0)").alias("_cents")))
    timeline = moments.select("account_id", "_at", F.explode(points).alias("p")).select("account_id", "_at", "p.*")
    ran = running_totals(
        timeline, ["account_id"], [F.col("when"), F.col("counts")], f"{folder}/totals",
        {"n": F.col("_n"), "amounts": F.col("_amounts"), "total": F.col("_cents")},
        {"last": F.when(F.col("counts") == 1, F.col("when"))}, ranges)
    own, day_ago = F.col("counts") == 1, F.col("counts") == 0
    before = ran.groupBy("account_id", "_at").agg(
        F.max(F.when(own, F.col("n") - F.col("_n"))).alias("earlier"),
        F.max(F.when(own, F.col("amounts") - F.col("_amounts"))).alias("_amounts"),
        F.max(F.when(own, F.col("total") - F.col("_cents"))).alias("_total"),
        F.max(F.when(own, F.col("last"))).alias("_last"),
        F.max(F.when(day_ago, F.col("n"))).alias("_n_then"), F.max(F.when(day_ago, F.col("total"))).alias("_total_then"))
    seen = (rows.join(before, ["account_id", "_at"])
            .join(_first_seen(rows, "merchant"), ["account_id", "merchant"], "left")
            .join(_first_seen(rows, "location"), ["account_id", "location"], "left"))
    return seen.select(
        "transaction_id", "account_id", "event_time", "amount", "earlier",
        F.when(F.col("_amounts") > 0, from_cents("_total") / F.col("_amounts")).alias("mean_before"),
        (F.col("earlier") - F.col("_n_then")).alias("day_count"),
        from_cents(F.col("_total") - F.col("_total_then")).cast("double").alias("day_total"),
        ((F.col("_at") - F.col("_last")) / F.lit(1e6)).alias("seconds_since"),
        (F.col("_first_merchant") == F.col("_at")).alias("new_merchant"),
        (F.col("_first_location") == F.col("_at")).alias("new_location"))
