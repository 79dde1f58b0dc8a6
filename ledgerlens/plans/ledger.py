"""Balance jobs: running balances, reconciliation, latest balances, overdrafts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.operators import ledger
from ledgerlens.operators import rules as R
from ledgerlens.plans import screening
from ledgerlens.sources.landed import read_landed


def running_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each transaction's balances from its account's starting balance."""
    t = read_landed(spark, folder)
    return ledger.running_balances(t.transactions, t.accounts)


def running_balances_credits_add(spark: SparkSession, folder: str) -> DataFrame:
    """Running balances where deposits and payments raise the balance."""
    t = read_landed(spark, folder)
    return ledger.running_balances(t.transactions, t.accounts, credits_add=True)


def balance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose reported balances disagree with the recomputed ones."""
    t = read_landed(spark, folder)
    return ledger.reconcile(t.transactions, t.accounts)


def latest_balance_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's balance after its last transaction."""
    t = read_landed(spark, folder)
    return ledger.latest_balances(t.transactions, t.accounts)


def overdrawn_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose recomputed balance goes negative, and where it first does."""
    t = read_landed(spark, folder)
    return ledger.first_overdraft(t.transactions, t.accounts)


def reconciliation_summary_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per account run: rows, rows disagreeing with the recomputed balances, largest gap."""
    t = read_landed(spark, folder)
    return ledger.reconciliation_by_account(t.transactions, t.accounts)


def recomputed_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table with recomputed instead of reported balances."""
    t = read_landed(spark, folder)
    runs = ledger.balance_runs(t.transactions, t.accounts)
    cust = t.customers.withColumnsRenamed({"created_at": "created_at_cust"})
    return runs.join(cust, "customer_id").select(*schemas.WIDE_COLUMNS)


def screen_with_recomputed_balances(spark: SparkSession, folder: str) -> DataFrame:
    """The six rules over the wide table, reading recomputed balances."""
    inp = screening.prepare(spark, folder, "screen-recomputed",
                            wide=recomputed_wide(spark, folder),
                            tables=read_landed(spark, folder))
    return R.screen(inp.wide, inp.rules()).select(*schemas.FLAGGED.fieldNames())


# Reference SQL (DuckDB dialect) over views named after the landed tables.

TYPED_TRANSACTIONS_CTE = r"""
SELECT *,
  CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
       THEN try_cast(regexp_replace("timestamp", 'Z$', '') AS TIMESTAMP) END AS ts,
  coalesce(CASE WHEN NOT isnan(amount) AND NOT isinf(amount)
                THEN round(amount * 100)::BIGINT END, 0) AS ac,
  coalesce(transaction_type IN ('deposit', 'payment'), false) AS cr
FROM bank_transactions WHERE account_id IS NOT NULL
"""


def _runs_sql(credits_add: bool) -> str:
    credit_change = "ac" if credits_add else "0"
    return f"""
WITH t AS ({TYPED_TRANSACTIONS_CTE}),
runs AS (SELECT DISTINCT account_id, balance FROM bank_accounts WHERE account_id IS NOT NULL),
m AS (
  SELECT t.*, r.balance AS start,
    CASE WHEN isnan(r.balance) THEN NULL ELSE round(r.balance * 100)::BIGINT END
      + sum(CASE WHEN cr THEN {credit_change} ELSE -ac END) OVER (
          PARTITION BY t.account_id, r.balance
          ORDER BY ts NULLS LAST, transaction_id NULLS LAST, amount NULLS LAST,
                   transaction_type NULLS LAST, "timestamp" NULLS LAST,
                   opening_balance NULLS LAST, closing_balance NULLS LAST,
                   merchant NULLS LAST, location NULLS LAST, account_type NULLS LAST,
                   is_foreign NULLS LAST, is_high_risk_country NULLS LAST,
                   is_fraud NULLS LAST, fraud_reasons NULLS LAST
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_c,
    row_number() OVER (
          PARTITION BY t.account_id, r.balance
          ORDER BY ts NULLS LAST, transaction_id NULLS LAST, amount NULLS LAST,
                   transaction_type NULLS LAST, "timestamp" NULLS LAST,
                   opening_balance NULLS LAST, closing_balance NULLS LAST,
                   merchant NULLS LAST, location NULLS LAST, account_type NULLS LAST,
                   is_foreign NULLS LAST, is_high_risk_country NULLS LAST,
                   is_fraud NULLS LAST, fraud_reasons NULLS LAST) - 1 AS seq
  FROM t JOIN runs r ON t.account_id = r.account_id)
SELECT m.*, a.account_type AS account_type_acct, a.customer_id AS acct_customer_id,
  a.account_number, a.created_at AS created_at_acct, a.balance AS acct_balance,
  (CASE WHEN cr THEN close_c - ac ELSE close_c + ac END) / 100.0 AS re_opening,
  close_c / 100.0 AS re_closing
FROM m JOIN bank_accounts a
  ON a.account_id = m.account_id AND a.balance IS NOT DISTINCT FROM m.start
"""


BALANCE_RUNS_SQL = _runs_sql(False)
BALANCE_RUNS_CREDITS_ADD_SQL = _runs_sql(True)

RUNNING_BALANCES_SQL = f"""
WITH r AS ({BALANCE_RUNS_SQL})
SELECT transaction_id, account_id, account_type_acct AS account_type, "timestamp", amount,
       transaction_type, re_opening AS opening_balance, re_closing AS closing_balance
FROM r
"""

RUNNING_BALANCES_CREDITS_ADD_SQL = f"""
WITH r AS ({BALANCE_RUNS_CREDITS_ADD_SQL})
SELECT transaction_id, account_id, account_type_acct AS account_type, "timestamp", amount,
       transaction_type, re_opening AS opening_balance, re_closing AS closing_balance
FROM r
"""

BALANCE_MISMATCHES_SQL = f"""
WITH r AS ({BALANCE_RUNS_SQL}),
d AS (SELECT *,
  CASE WHEN opening_balance IS NULL AND re_opening IS NULL THEN false
       WHEN opening_balance IS NULL OR re_opening IS NULL THEN true
       WHEN isnan(opening_balance) THEN true
       ELSE abs(opening_balance - re_opening) > 0.005 END AS bad_open,
  CASE WHEN closing_balance IS NULL AND re_closing IS NULL THEN false
       WHEN closing_balance IS NULL OR re_closing IS NULL THEN true
       WHEN isnan(closing_balance) THEN true
       ELSE abs(closing_balance - re_closing) > 0.005 END AS bad_close
  FROM r)
SELECT transaction_id, account_id, opening_balance AS reported_opening,
       closing_balance AS reported_closing, re_opening AS recomputed_opening,
       re_closing AS recomputed_closing
FROM d WHERE bad_open OR bad_close
"""

LATEST_BALANCES_SQL = f"""
WITH r AS ({BALANCE_RUNS_SQL}),
k AS (SELECT DISTINCT account_id, start, transaction_id, seq, "timestamp", re_closing FROM r),
last AS (SELECT account_id, start, max(seq) AS mx, count(*) AS n FROM k GROUP BY ALL)
SELECT k.account_id, k.start AS balance, last.n AS transactions,
       k."timestamp" AS last_timestamp, k.re_closing AS closing_balance
FROM k JOIN last ON k.account_id = last.account_id
  AND k.start IS NOT DISTINCT FROM last.start AND k.seq = last.mx
"""

FIRST_OVERDRAFTS_SQL = f"""
WITH r AS ({BALANCE_RUNS_SQL}),
k AS (SELECT DISTINCT account_id, start, transaction_id, seq, "timestamp", re_closing FROM r
      WHERE re_closing < 0),
f AS (SELECT account_id, start, min(seq) AS mn FROM k GROUP BY ALL)
SELECT k.account_id, k.start AS balance, k.transaction_id, k."timestamp",
       k.re_closing AS closing_balance, k.seq AS rows_before
FROM k JOIN f ON k.account_id = f.account_id AND k.start IS NOT DISTINCT FROM f.start
  AND k.seq = f.mn
"""

RECOMPUTED_FLAGGED_SQL = f"""
WITH r AS ({BALANCE_RUNS_SQL}),
wide AS (
  SELECT r.transaction_id, r."timestamp", r.amount, r.transaction_type, r.merchant, r.location,
    r.is_foreign, r.is_high_risk_country, r.re_opening AS opening_balance,
    r.re_closing AS closing_balance, r.account_id, r.account_type AS account_type_txn,
    r.account_type_acct, r.account_number, r.acct_balance AS balance, r.created_at_acct,
    c.customer_id, c.name, c.email, c.phone, c.address, c.dob, c.created_at AS created_at_cust,
    r.is_fraud, r.fraud_reasons
  FROM r JOIN bank_customers c ON r.acct_customer_id = c.customer_id),
th AS (SELECT quantile_cont(amount, 0.95) FILTER (WHERE NOT isnan(amount)) AS t FROM wide),
w AS (SELECT wide.*, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
             CASE WHEN isnan(closing_balance) THEN NULL ELSE closing_balance END AS cb, th.t
      FROM wide, th),
f AS (SELECT w.*,
  coalesce(cb < 1000, false) AS f1,
  coalesce(merchant IN ('Vision Corp', 'Pinnacle Ltd', 'Omega LLC'), false) AS f2,
  coalesce(location IN ('Lakeview', 'Springfield', 'Newport'), false) AS f3,
  coalesce(amt > t, false) AS f4,
  coalesce(is_foreign AND is_high_risk_country, false) AS f5,
  coalesce(account_type_txn = 'credit' AND transaction_type IN ('withdrawal', 'payment')
           AND amt > 3000, false) AS f6
  FROM w)
SELECT {screening.WIDE_COLUMN_LIST},
  concat_ws('; ',
    CASE WHEN f1 THEN 'Closing balance < ₹1000' END,
    CASE WHEN f2 THEN 'Blacklisted merchant' END,
    CASE WHEN f3 THEN 'Blacklisted location' END,
    CASE WHEN f4 THEN 'High transaction amount (>95th percentile)' END,
    CASE WHEN f5 THEN 'Foreign + High-risk country' END,
    CASE WHEN f6 THEN 'Unusual withdrawal on credit account' END) AS reason
FROM f WHERE f1 OR f2 OR f3 OR f4 OR f5 OR f6
"""



RECONCILIATION_BY_ACCOUNT_SQL = f"""
WITH r AS ({BALANCE_RUNS_SQL}),
d AS (SELECT *,
  CASE WHEN opening_balance IS NULL AND re_opening IS NULL THEN false
       WHEN opening_balance IS NULL OR re_opening IS NULL THEN true
       WHEN isnan(opening_balance) THEN true
       ELSE abs(opening_balance - re_opening) > 0.005 END
  OR CASE WHEN closing_balance IS NULL AND re_closing IS NULL THEN false
       WHEN closing_balance IS NULL OR re_closing IS NULL THEN true
       WHEN isnan(closing_balance) THEN true
       ELSE abs(closing_balance - re_closing) > 0.005 END AS bad,
  CASE WHEN closing_balance IS NOT NULL AND NOT isnan(closing_balance) AND re_closing IS NOT NULL
       THEN abs(closing_balance - re_closing) END AS gap
  FROM r)
SELECT account_id, acct_balance AS balance, count(*) AS rows,
       count(*) FILTER (WHERE bad) AS mismatched_rows, max(gap) AS max_closing_gap
FROM d GROUP BY account_id, acct_balance
"""
