"""Gaps in the balances that an account's transactions report.

A transaction starts from the balance that another one left, or from the one
the account was opened with. A start that nothing accounts for shows that a
transaction in between was lost or altered. The senders' own order is not
recorded, so a start is matched with any balance of the account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import cents, from_cents
from ledgerlens.operators.ledger import is_credit


def balance_gaps(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """``account_id``, the unexplained ``balance_before`` and how many ``transactions`` start from it.

    Accounts without a usable starting balance are left out, and missing or
    infinite balances are ignored. Deposits and payments leave a balance as it
    is, so they start from the closing balance they report and explain no other.
    """
    credit = is_credit("transaction_type")
    starts = (transactions.select("account_id", "transaction_id", cents(
                  F.when(credit, F.col("closing_balance")).otherwise(F.col("opening_balance"))).alias("_start"))
              .where("account_id is not null and _start is not null")
              .groupBy("account_id", "_start").agg(F.count_distinct("transaction_id").alias("transactions")))
    opened = accounts.select("account_id", cents("balance").alias("_start")).where("_start is not null")
    left = transactions.where(~credit & ~cents("closing_balance").eqNullSafe(cents("opening_balance"))).select(
        "account_id", cents("closing_balance").alias("_start"))
    return (starts.join(opened.select("account_id"), "account_id", "left_semi")
            .join(opened.union(left).distinct(), ["account_id", "_start"], "left_anti")
            .select("account_id", from_cents("_start").cast("double").alias("balance_before"), "transactions"))
