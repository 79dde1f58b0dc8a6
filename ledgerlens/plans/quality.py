"""Data-quality jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import quality
from ledgerlens.plans import screening
from ledgerlens.session import materialize, run_folder
from ledgerlens.sources.landed import read_landed


def typed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with real types; rows with unreadable timestamps are also quarantined."""
    txn = read_landed(spark, folder).transactions
    out = run_folder(spark, "typed")
    quality.unreadable_timestamps(txn).write.mode("overwrite").parquet(f"{out}/quarantine")
    return quality.typed_transactions(txn)


def normalize_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with one-line addresses and typed dates."""
    return quality.normalize_customers(read_landed(spark, folder).customers)


def deduplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Landed transactions without exact repeats, written as a table."""
    txn = read_landed(spark, folder).transactions
    return materialize(quality.deduplicate(txn), f"{run_folder(spark, 'dedup')}/transactions")


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys landed more than once in the three tables, repeats told from conflicts."""
    t = read_landed(spark, folder)
    return (quality.duplicate_keys(t.customers, "bank_customers", "customer_id")
            .unionByName(quality.duplicate_keys(t.accounts, "bank_accounts", "account_id"))
            .unionByName(quality.duplicate_keys(t.transactions, "bank_transactions",
                                                "transaction_id")))


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction rows the joins drop, with the cause."""
    t = read_landed(spark, folder)
    return quality.orphan_transactions(t.transactions, t.accounts, t.customers)


def orphan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows whose customer is missing."""
    t = read_landed(spark, folder)
    return quality.orphan_accounts(t.transactions, t.accounts, t.customers)


def customers_without_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that own no account."""
    t = read_landed(spark, folder)
    return quality.customers_without_accounts(t.customers, t.accounts)


def join_loss_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed transaction row accounted for: dropped per cause, joined, wide rows."""
    t = read_landed(spark, folder)
    return quality.join_loss(t.transactions, t.accounts, t.customers)


def account_type_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rows whose transaction and account disagree on the account type."""
    return quality.account_type_mismatches(screening.wide_table(spark, folder))


def accounts_predating_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts opened before their customer was created."""
    t = read_landed(spark, folder)
    return quality.accounts_predating_customers(t.accounts, t.customers)


def balance_identity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose own opening, closing and amount do not fit together."""
    return quality.balance_identity_violations(read_landed(spark, folder).transactions)


# Reference SQL (DuckDB dialect) over views named after the landed tables.

_TS = r"""CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?Z?')
       THEN try_cast(regexp_replace({c}, 'Z$', '') AS TIMESTAMP) END"""

TYPED_TRANSACTIONS_SQL = f"""
SELECT transaction_id, account_id, account_type, {_TS.format(c='"timestamp"')} AS event_time,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, transaction_type, merchant,
       location, is_foreign, is_high_risk_country, opening_balance, closing_balance, is_fraud,
       fraud_reasons
FROM bank_transactions
"""

NORMALIZED_CUSTOMERS_SQL = rf"""
SELECT customer_id, name, email, phone, regexp_replace(address, '\r?\n', ', ', 'g') AS address,
       CASE WHEN regexp_full_match(dob, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_cast(dob AS DATE) END AS dob,
       {_TS.format(c='created_at')} AS created_at
FROM bank_customers
"""

DISTINCT_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM bank_transactions"

DUPLICATE_KEYS_SQL = """
SELECT 'bank_customers' AS table_name, customer_id AS key_value, sum(n) AS rows,
       count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM bank_customers WHERE customer_id IS NOT NULL GROUP BY ALL)
GROUP BY customer_id HAVING sum(n) > 1
UNION ALL
SELECT 'bank_accounts', account_id, sum(n), count(*)
FROM (SELECT *, count(*) AS n FROM bank_accounts WHERE account_id IS NOT NULL GROUP BY ALL)
GROUP BY account_id HAVING sum(n) > 1
UNION ALL
SELECT 'bank_transactions', transaction_id, sum(n), count(*)
FROM (SELECT *, count(*) AS n FROM bank_transactions WHERE transaction_id IS NOT NULL GROUP BY ALL)
GROUP BY transaction_id HAVING sum(n) > 1
"""

_STATUS = """
WITH cc AS (SELECT customer_id, count(*) AS n FROM bank_customers
            WHERE customer_id IS NOT NULL GROUP BY 1),
st AS (SELECT a.account_id, bool_or(cc.n IS NOT NULL) AS has_customer,
              coalesce(sum(cc.n), 0) AS per_txn
       FROM bank_accounts a LEFT JOIN cc ON a.customer_id = cc.customer_id
       WHERE a.account_id IS NOT NULL GROUP BY 1),
cl AS (SELECT t.transaction_id, t.account_id, coalesce(st.per_txn, 0) AS wide,
         CASE WHEN t.account_id IS NULL THEN 'null_account'
              WHEN st.account_id IS NULL THEN 'unknown_account'
              WHEN NOT st.has_customer THEN 'unknown_customer' END AS cause
       FROM bank_transactions t LEFT JOIN st ON t.account_id = st.account_id)
"""

ORPHAN_TRANSACTIONS_SQL = _STATUS + """
SELECT transaction_id, account_id, cause FROM cl WHERE cause IS NOT NULL
"""

JOIN_LOSS_SQL = _STATUS + """
SELECT count(*) AS transaction_rows,
       count(*) FILTER (WHERE cause = 'null_account') AS null_account,
       count(*) FILTER (WHERE cause = 'unknown_account') AS unknown_account,
       count(*) FILTER (WHERE cause = 'unknown_customer') AS unknown_customer,
       count(*) FILTER (WHERE cause IS NULL) AS joined_rows,
       sum(wide)::BIGINT AS wide_rows
FROM cl
"""

ORPHAN_ACCOUNTS_SQL = """
WITH n AS (SELECT account_id, count(*) AS c FROM bank_transactions
           WHERE account_id IS NOT NULL GROUP BY 1)
SELECT a.account_id, a.customer_id, coalesce(n.c, 0) AS transactions
FROM bank_accounts a LEFT JOIN n ON a.account_id = n.account_id
WHERE a.customer_id IS NULL
   OR a.customer_id NOT IN (SELECT customer_id FROM bank_customers WHERE customer_id IS NOT NULL)
"""

CUSTOMERS_WITHOUT_ACCOUNTS_SQL = """
SELECT customer_id, count(*) AS rows FROM bank_customers
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM bank_accounts WHERE customer_id IS NOT NULL)
GROUP BY 1
"""

ACCOUNT_TYPE_MISMATCH_SQL = f"""
WITH w AS ({screening.WIDE_ROWS_SQL})
SELECT transaction_id, account_id, account_type_txn, account_type_acct FROM w
WHERE account_type_txn IS DISTINCT FROM account_type_acct
"""

ACCOUNTS_PREDATING_CUSTOMERS_SQL = f"""
SELECT a.account_id, a.customer_id, a.created_at AS account_created_at,
       c.created_at AS customer_created_at
FROM bank_accounts a JOIN bank_customers c ON a.customer_id = c.customer_id
WHERE {_TS.format(c='a.created_at')} < {_TS.format(c='c.created_at')}
"""

BALANCE_IDENTITY_SQL = """
WITH g AS (SELECT *, CASE WHEN coalesce(transaction_type IN ('deposit', 'payment'), false)
                          THEN (closing_balance - opening_balance) - amount
                          ELSE (opening_balance - closing_balance) - amount END AS gap
           FROM bank_transactions
           WHERE NOT isnan(amount) AND NOT isnan(opening_balance) AND NOT isnan(closing_balance))
SELECT transaction_id, account_id, transaction_type, amount, opening_balance, closing_balance, gap
FROM g WHERE abs(gap) > 0.005
"""
