"""Denormalising: transactions joined to their accounts and customers.

The wide table has one row per (transaction row, account row, customer row)
with equal keys. Keys compare as exact strings; null keys match nothing;
unmatched rows drop out and repeated keys multiply rows, as an inner join
does. Column pruning reaches the Parquet scans, so a job that reads a few
wide columns scans only those.

At scale the dimension tables are too large to broadcast blindly. The joins
carry no hints: adaptive execution broadcasts a side only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold``, and otherwise keeps a
sort-merge join whose skewed partitions (one very busy account, or the
customer owning it) are split across tasks by the skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import WIDE_COLUMNS


def rename_for_join(transactions: DataFrame, accounts: DataFrame, customers: DataFrame
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rename the clashing columns after the table they come from."""
    txn = transactions.withColumnsRenamed({"account_type": "account_type_txn"})
    acct = accounts.withColumnsRenamed({"account_type": "account_type_acct",
                                        "created_at": "created_at_acct"})
    cust = customers.withColumnsRenamed({"created_at": "created_at_cust"})
    return txn, acct, cust


def split_join(big: DataFrame, small: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """Inner equi-join that handles hot keys of ``big`` without a skewed shuffle.

    A partial count finds the keys held by more than ``hot_rows`` rows of
    ``big``; there are at most ``n / hot_rows`` of them, so they are
    broadcast. Their rows of ``small`` (a few per key) are broadcast too and
    joined map-side with the hot rows; every other row takes the ordinary
    shuffle join. The result equals ``big.join(small, key)``.
    """
    hot = (big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > F.lit(hot_rows)).select(key))
    hot_small = small.join(F.broadcast(hot), key, "left_semi")
    hot_part = big.join(F.broadcast(hot), key, "left_semi").join(F.broadcast(hot_small), key)
    cold_part = big.join(F.broadcast(hot), key, "left_anti").join(small, key)
    return hot_part.unionByName(cold_part)


def denormalize(transactions: DataFrame, accounts: DataFrame, customers: DataFrame,
                hot_rows: int | None = None) -> DataFrame:
    """The 25-column wide table, columns in their fixed order.

    With adaptive execution on, skewed join partitions are split at run time.
    Without it, or when ``hot_rows`` is given, keys held by more than
    ``hot_rows`` transactions are split out explicitly (:func:`split_join`).
    """
    txn, acct, cust = rename_for_join(transactions, accounts, customers)
    spark = transactions.sparkSession
    if hot_rows is None and spark.conf.get("spark.sql.adaptive.enabled", "true") != "true":
        hot_rows = HOT_KEY_ROWS
    if hot_rows is None:
        joined = (txn.join(acct, on="account_id", how="inner")
                     .join(cust, on="customer_id", how="inner"))
    else:
        joined = split_join(split_join(txn, acct, "account_id", hot_rows),
                            cust, "customer_id", hot_rows)
    return joined.select(*WIDE_COLUMNS)


HOT_KEY_ROWS = 1_000_000


def join_multiplicity(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per account id, how many wide rows one transaction on it yields.

    That is the number of (account row, customer row) pairs the two joins
    match for the id. Computed from the dimension tables alone, so a
    table-wide statistic of the wide rows (a count, a percentile) can be
    taken over the transactions weighted by it, without building the wide
    table.
    """
    per_customer = (customers.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_customer_rows")))
    return (accounts.where(F.col("account_id").isNotNull())
            .join(per_customer, "customer_id")
            .groupBy("account_id").agg(F.sum("_customer_rows").alias("copies")))


def wide_amounts(transactions: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """The multiset of wide-table amounts as ``(amount, copies)`` rows.

    Transactions are joined to the per-account multiplicity and aggregated by
    amount, so repeated amounts (and a busy account's many rows) collapse
    into one row each before any shuffle.
    """
    weighted = (transactions.select("account_id", "amount")
                .join(join_multiplicity(accounts, customers), "account_id"))
    return (weighted.groupBy("amount")
            .agg(F.sum("copies").alias("copies")))
