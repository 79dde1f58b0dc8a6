"""Merchants where account data may have been stolen.

When data is stolen at a merchant, unusually many of the accounts that were
used there see fraud later. Rows collapse to one per account and merchant
before anything is compared, so busy accounts and merchants stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.timestamps import parse_wallclock
from ledgerlens.session import materialize


def common_points(transactions: DataFrame, folder: str) -> DataFrame:
    """How many ``accounts`` used each merchant, how many were ``defrauded`` later, and how unusual that is.

    Only use before an account's first fraud counts; fraud without a readable
    time is not placed, and rows without an account, merchant or time are left
    out. ``lift`` compares a merchant's share of defrauded accounts with that
    of all accounts counted. The pairs of accounts and merchants are written to
    ``folder``, a fresh folder that all executors share.
    """
    rows = transactions.select("account_id", "merchant", "is_fraud", parse_wallclock("timestamp").alias("_t")).where(
        "account_id is not null and _t is not null")
    frauds = rows.where("is_fraud").groupBy("account_id").agg(F.min("_t").alias("_fraud"))
    used = rows.where("merchant is not null").groupBy("account_id", "merchant").agg(F.min("_t").alias("_used"))
    pairs = materialize(
        used.join(frauds, "account_id", "left").where("_fraud is null or _used < _fraud").select(
            "account_id", "merchant", F.col("_fraud").isNotNull().alias("_defrauded")), folder)
    everyone = pairs.groupBy("account_id").agg(F.max("_defrauded").alias("_defrauded")).agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("_defrauded").alias("defrauded")).first()
    usual = everyone.defrauded / everyone.accounts if everyone.defrauded else None
    share = F.col("defrauded") / F.col("accounts")
    return (pairs.groupBy("merchant").agg(F.count(F.lit(1)).alias("accounts"), F.count_if("_defrauded").alias("defrauded"))
            .withColumns({"share": share, "lift": share / F.lit(usual).cast("double")}))
