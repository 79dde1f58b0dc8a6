"""Data-quality operators: typing, de-duplication and join-loss accounting.

Landed tables are dirty: repeated rows, re-sent keys with changed values,
orphans on either side of a join, unreadable timestamps. These operators
make each of those visible rather than letting the inner joins drop rows
unnoticed. Keys compare as exact strings, without trimming or case folding.

Every operator is a grouped aggregation or an equi-join on the key, so each
runs in parallel; repeated rows collapse in partial aggregation before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import amount_or_null
from ledgerlens.functions.text import one_line
from ledgerlens.functions.timestamps import parse_date, parse_wallclock
from ledgerlens.operators.ledger import CREDIT_TYPES
from ledgerlens.operators.quantiles import valid_number


def typed_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions with ``event_time`` as ``timestamp_ntz`` and NaN amounts as null."""
    cols = []
    for c in transactions.columns:
        if c == "timestamp":
            cols.append(parse_wallclock("timestamp").alias("event_time"))
        elif c == "amount":
            cols.append(amount_or_null("amount").alias("amount"))
        else:
            cols.append(F.col(c))
    return transactions.select(*cols)


def unreadable_timestamps(transactions: DataFrame) -> DataFrame:
    """Rows whose timestamp is present but cannot be read, kept as landed."""
    return transactions.where(F.col("timestamp").isNotNull()
                              & parse_wallclock("timestamp").isNull())


def normalize_customers(customers: DataFrame) -> DataFrame:
    """Addresses on one line, birth dates as dates, creation times as timestamps."""
    return customers.select(
        "customer_id", "name", "email", "phone",
        one_line("address").alias("address"),
        parse_date("dob").alias("dob"),
        parse_wallclock("created_at").alias("created_at"))


def deduplicate(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns: null equals null and NaN equals NaN."""
    return df.dropDuplicates()


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Non-null key values held by more than one row, with their distinct row count.

    ``distinct_rows`` of 1 means exact repeats only; more means conflicting
    versions of the same key.
    """
    per_version = (df.where(F.col(key).isNotNull())
                   .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")))
    return (per_version.groupBy(key)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table_name).alias("table_name"),
                    F.col(key).alias("key_value"), "rows", "distinct_rows"))


def account_status(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per account id: whether some account row's customer exists, and how many
    wide rows one transaction on it would yield."""
    cust = (customers.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_cust_rows")))
    return (accounts.where(F.col("account_id").isNotNull())
            .join(cust, "customer_id", "left")
            .groupBy("account_id")
            .agg(F.max(F.col("_cust_rows").isNotNull()).alias("has_customer"),
                 F.coalesce(F.sum("_cust_rows"), F.lit(0)).alias("wide_per_transaction")))


def _cause(status_known: Column) -> Column:
    return (F.when(F.col("account_id").isNull(), F.lit("null_account"))
            .when(status_known.isNull(), F.lit("unknown_account"))
            .when(~status_known, F.lit("unknown_customer")))


def classify_transactions(transactions: DataFrame, accounts: DataFrame,
                          customers: DataFrame) -> DataFrame:
    """Each transaction row with the ``cause`` its joins drop it for (null if kept)
    and the number of wide rows it yields."""
    status = account_status(accounts, customers)
    joined = transactions.join(status, "account_id", "left")
    return joined.withColumns({
        "cause": _cause(F.col("has_customer")),
        "wide_rows": F.coalesce(F.col("wide_per_transaction"), F.lit(0)),
    })


def orphan_transactions(transactions: DataFrame, accounts: DataFrame,
                        customers: DataFrame) -> DataFrame:
    """Transaction rows that yield no wide row, with the cause."""
    return (classify_transactions(transactions, accounts, customers)
            .where(F.col("cause").isNotNull())
            .select("transaction_id", "account_id", "cause"))


def join_loss(transactions: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """One row accounting for every transaction row: dropped per cause, joined, wide."""
    c = classify_transactions(transactions, accounts, customers)
    return c.agg(
        F.count(F.lit(1)).alias("transaction_rows"),
        F.count(F.when(F.col("cause") == "null_account", 1)).alias("null_account"),
        F.count(F.when(F.col("cause") == "unknown_account", 1)).alias("unknown_account"),
        F.count(F.when(F.col("cause") == "unknown_customer", 1)).alias("unknown_customer"),
        F.count(F.when(F.col("cause").isNull(), 1)).alias("joined_rows"),
        F.sum("wide_rows").cast("bigint").alias("wide_rows"))


def orphan_accounts(transactions: DataFrame, accounts: DataFrame,
                    customers: DataFrame) -> DataFrame:
    """Account rows whose customer is missing, with the transactions they would carry."""
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    orphans = accounts.join(known, "customer_id", "left_anti")
    per_account = (transactions.where(F.col("account_id").isNotNull())
                   .groupBy("account_id").agg(F.count(F.lit(1)).alias("_n")))
    return (orphans.join(per_account, "account_id", "left")
            .select("account_id", "customer_id",
                    F.coalesce("_n", F.lit(0)).alias("transactions")))


def customers_without_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customer ids that no account row names, with their row count."""
    owners = accounts.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return (customers.where(F.col("customer_id").isNotNull())
            .join(owners, "customer_id", "left_anti")
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows")))


def account_type_mismatches(wide: DataFrame) -> DataFrame:
    """Wide rows whose transaction-side and account-side account types differ."""
    return (wide.where(~F.col("account_type_txn").eqNullSafe(F.col("account_type_acct")))
            .select("transaction_id", "account_id", "account_type_txn", "account_type_acct"))


def accounts_predating_customers(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Pairs of an account row and its customer row where the account is older."""
    a = accounts.select("account_id", "customer_id",
                        F.col("created_at").alias("account_created_at"))
    c = customers.select("customer_id", F.col("created_at").alias("customer_created_at"))
    return (a.join(c, "customer_id")
            .where(parse_wallclock("account_created_at") < parse_wallclock("customer_created_at"))
            .select("account_id", "customer_id", "account_created_at", "customer_created_at"))


def balance_identity_violations(transactions: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Rows whose own opening, closing and amount do not fit together.

    For deposits and payments the gap is (closing - opening) - amount; for any
    other type (opening - closing) - amount.
    """
    credit = F.coalesce(F.col("transaction_type").isin(list(CREDIT_TYPES)), F.lit(False))
    opening, closing, amount = F.col("opening_balance"), F.col("closing_balance"), F.col("amount")
    gap = F.when(credit, (closing - opening) - amount).otherwise((opening - closing) - amount)
    complete = valid_number(amount) & valid_number(opening) & valid_number(closing)
    return (transactions.where(complete)
            .withColumn("gap", gap)
            .where(F.abs(F.col("gap")) > F.lit(tolerance))
            .select("transaction_id", "account_id", "transaction_type", "amount",
                    "opening_balance", "closing_balance", "gap"))
