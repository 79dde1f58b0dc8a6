"""Screening jobs: from the landed tables to flagged transactions.

The plan of the main job is: take the exact 95th percentile of ``amount``
over all wide rows, then join the landed tables into the wide table, apply
the six rules, keep the rows where any fires, explain each, and export the
result.

The percentile needs no wide table: a wide row's amount is its transaction's
amount, repeated once per (account row, customer row) pair the joins match.
That multiplicity comes from the dimension tables, so the transactions are
joined to it on the account id, aggregated into ``(amount, copies)`` rows and
written; the exact selection then runs over that small table. The wide
table itself stays a lazy plan, and each report reads only the columns it
needs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import rules as R
from ledgerlens.operators.enrich import denormalize, wide_amounts
from ledgerlens.operators.quantiles import exact_quantile_count, valid_number
from ledgerlens.session import materialize, run_folder
from ledgerlens.sources.csv_io import read_csv, write_csv
from ledgerlens.sources.landed import LandedTables, read_landed

log = logging.getLogger(__name__)


def wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table of the landed tables in ``folder``, as a lazy plan."""
    t = read_landed(spark, folder)
    return denormalize(t.transactions, t.accounts, t.customers)


@dataclass
class ScreeningInput:
    """The wide rows to screen and the high-amount threshold over all of them."""

    wide: DataFrame
    threshold: float | None
    amounts: int
    folder: str

    def rules(self) -> list[R.Rule]:
        return R.default_rules(self.threshold)


def prepare(spark: SparkSession, folder: str, label: str = "screen",
            wide: DataFrame | None = None,
            tables: LandedTables | None = None) -> ScreeningInput:
    """The wide rows and the threshold over all their amounts.

    Without ``wide``, the wide rows are the join of the landed tables (or of
    ``tables``), and the threshold comes from the weighted amounts. With
    ``wide`` (rows read back from an export, or with rewritten values), the
    threshold is taken over its own amounts, aggregated in one pass into
    ``(amount, copies)`` rows, unless ``tables`` says the amounts are those of
    the landed join.
    """
    out = run_folder(spark, label)
    if wide is None or tables is not None:
        t = tables or read_landed(spark, folder)
        if wide is None:
            wide = denormalize(t.transactions, t.accounts, t.customers)
        amounts = materialize(wide_amounts(t.transactions, t.accounts, t.customers),
                              f"{out}/amounts")
        threshold, n = exact_quantile_count(amounts, "amount", R.HIGH_AMOUNT_QUANTILE,
                                            weight="copies")
    else:
        amounts = materialize(wide.groupBy("amount").agg(F.count(F.lit(1)).alias("copies")),
                              f"{out}/amounts")
        threshold, n = exact_quantile_count(amounts, "amount", R.HIGH_AMOUNT_QUANTILE,
                                            weight="copies")
    return ScreeningInput(wide, threshold, n, out)


def flag_wide(inp: ScreeningInput) -> DataFrame:
    """Flagged rows of a prepared input: the 25 wide columns and ``reason``."""
    return R.screen(inp.wide, inp.rules()).select(*schemas.FLAGGED.fieldNames())


def denormalize_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Join the landed tables into the wide table, write it, and export it as CSV."""
    out = run_folder(spark, "wide")
    written = materialize(wide_table(spark, folder), f"{out}/wide")
    write_csv(written, f"{out}/wide_csv", mode="overwrite")
    return written


def amount_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The exact 95th percentile of ``amount`` over all wide rows, with the count."""
    inp = prepare(spark, folder, "threshold")
    amounts = spark.read.parquet(f"{inp.folder}/amounts")
    return (amounts.agg(F.coalesce(F.sum(F.when(valid_number(F.col("amount")), F.col("copies"))),
                                   F.lit(0)).cast("bigint").alias("amounts"))
            .select(F.lit(inp.threshold).cast("double").alias("threshold"), "amounts"))


def flag_suspicious_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Flag wide rows that break any rule, explain them, and export them as CSV."""
    inp = prepare(spark, folder, "flag")
    flagged = materialize(flag_wide(inp), f"{inp.folder}/flagged")
    write_csv(flagged, f"{inp.folder}/flagged_csv", mode="overwrite")
    log.info("%d suspicious transactions written to %s/flagged_csv",
             flagged.count(), inp.folder)
    return flagged


def flag_from_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Screen the wide table as exported to CSV, read back with its declared schema."""
    out = run_folder(spark, "flag-csv")
    write_csv(wide_table(spark, folder), f"{out}/wide_csv", mode="overwrite")
    from_csv = read_csv(spark, f"{out}/wide_csv", schemas.WIDE)
    inp = prepare(spark, folder, "flag-csv", wide=from_csv)
    flagged = materialize(flag_wide(inp), f"{inp.folder}/flagged")
    write_csv(flagged, f"{inp.folder}/flagged_csv", mode="overwrite")
    return flagged


def _rule_listing(spark: SparkSession, folder: str, number: int, columns: list[str],
                  with_threshold: bool = False) -> DataFrame:
    if with_threshold:
        inp = prepare(spark, folder, f"rule{number}")
        wide, threshold = inp.wide, inp.threshold
    else:
        wide, threshold = wide_table(spark, folder), None
    rule = R.default_rules(threshold)[number - 1]
    out = wide.where(rule.prefilter).where(rule.flag())
    cols = ["transaction_id", "account_id", "customer_id"] + columns
    if with_threshold:
        out = out.withColumn("threshold", F.lit(threshold).cast("double"))
        cols.append("threshold")
    return out.select(*cols)


def rule_low_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rows whose closing balance is under 1000."""
    return _rule_listing(spark, folder, 1, ["closing_balance"])


def rule_blacklisted_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rows paid to a blacklisted merchant."""
    return _rule_listing(spark, folder, 2, ["merchant"])


def rule_blacklisted_location(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rows made at a blacklisted location."""
    return _rule_listing(spark, folder, 3, ["location"])


def rule_high_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rows whose amount is above the exact 95th percentile of all wide amounts."""
    return _rule_listing(spark, folder, 4, ["amount"], with_threshold=True)


def rule_high_risk_foreign(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rows both foreign and in a high-risk country."""
    return _rule_listing(spark, folder, 5, ["location"])


def rule_credit_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    """Large withdrawals and payments on credit accounts."""
    return _rule_listing(spark, folder, 6, ["transaction_type", "amount"])


# Reference SQL (DuckDB dialect) over views named after the landed tables,
# stating what the jobs above return.

WIDE_ROWS_SQL = """
SELECT t.transaction_id, t."timestamp", t.amount, t.transaction_type, t.merchant,
       t.location, t.is_foreign, t.is_high_risk_country, t.opening_balance,
       t.closing_balance, t.account_id, t.account_type AS account_type_txn,
       a.account_type AS account_type_acct, a.account_number, a.balance,
       a.created_at AS created_at_acct, c.customer_id, c.name, c.email, c.phone,
       c.address, c.dob, c.created_at AS created_at_cust, t.is_fraud, t.fraud_reasons
FROM bank_transactions t
JOIN bank_accounts a ON t.account_id = a.account_id
JOIN bank_customers c ON a.customer_id = c.customer_id
"""

HIGH_AMOUNT_THRESHOLD_SQL = f"""
WITH wide AS ({WIDE_ROWS_SQL})
SELECT quantile_cont(amount, 0.95) FILTER (WHERE NOT isnan(amount)) AS threshold,
       count(*) FILTER (WHERE NOT isnan(amount)) AS amounts
FROM wide
"""

# The wide rows with one boolean column per rule (f1 .. f6).
RULE_FLAGS_SQL = f"""
WITH wide AS ({WIDE_ROWS_SQL}),
th AS (SELECT quantile_cont(amount, 0.95) FILTER (WHERE NOT isnan(amount)) AS t FROM wide),
w AS (SELECT wide.*, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
             CASE WHEN isnan(closing_balance) THEN NULL ELSE closing_balance END AS cb,
             th.t AS threshold
      FROM wide, th)
SELECT w.*,
  coalesce(cb < 1000, false) AS f1,
  coalesce(merchant IN ('Vision Corp', 'Pinnacle Ltd', 'Omega LLC'), false) AS f2,
  coalesce(location IN ('Lakeview', 'Springfield', 'Newport'), false) AS f3,
  coalesce(amt > threshold, false) AS f4,
  coalesce(is_foreign AND is_high_risk_country, false) AS f5,
  coalesce(account_type_txn = 'credit' AND transaction_type IN ('withdrawal', 'payment')
           AND amt > 3000, false) AS f6
FROM w
"""

WIDE_COLUMN_LIST = ", ".join(f'"{c}"' for c in schemas.WIDE_COLUMNS)

FLAGGED_TRANSACTIONS_SQL = f"""
WITH r AS ({RULE_FLAGS_SQL})
SELECT {WIDE_COLUMN_LIST},
  concat_ws('; ',
    CASE WHEN f1 THEN 'Closing balance < ₹1000' END,
    CASE WHEN f2 THEN 'Blacklisted merchant' END,
    CASE WHEN f3 THEN 'Blacklisted location' END,
    CASE WHEN f4 THEN 'High transaction amount (>95th percentile)' END,
    CASE WHEN f5 THEN 'Foreign + High-risk country' END,
    CASE WHEN f6 THEN 'Unusual withdrawal on credit account' END) AS reason
FROM r WHERE f1 OR f2 OR f3 OR f4 OR f5 OR f6
"""

LOW_BALANCE_ROWS_SQL = f"""
WITH r AS ({RULE_FLAGS_SQL})
SELECT transaction_id, account_id, customer_id, closing_balance FROM r WHERE f1
"""

BLACKLISTED_MERCHANT_ROWS_SQL = f"""
WITH r AS ({RULE_FLAGS_SQL})
SELECT transaction_id, account_id, customer_id, merchant FROM r WHERE f2
"""

BLACKLISTED_LOCATION_ROWS_SQL = f"""
WITH r AS ({RULE_FLAGS_SQL})
SELECT transaction_id, account_id, customer_id, location FROM r WHERE f3
"""

HIGH_AMOUNT_ROWS_SQL = f"""
WITH r AS ({RULE_FLAGS_SQL})
SELECT transaction_id, account_id, customer_id, amount, threshold FROM r WHERE f4
"""

HIGH_RISK_FOREIGN_ROWS_SQL = f"""
WITH r AS ({RULE_FLAGS_SQL})
SELECT transaction_id, account_id, customer_id, location FROM r WHERE f5
"""

CREDIT_WITHDRAWAL_ROWS_SQL = f"""
WITH r AS ({RULE_FLAGS_SQL})
SELECT transaction_id, account_id, customer_id, transaction_type, amount FROM r WHERE f6
"""
