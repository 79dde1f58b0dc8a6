"""Jobs for analysts who look into flagged customers and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import balance_gaps, cases, compromise, contacts, history, lookalikes, quality
from ledgerlens.operators.rules import BLACKLISTED_LOCATIONS, BLACKLISTED_MERCHANTS
from ledgerlens.plans import screening
from ledgerlens.session import materialize, run_folder
from ledgerlens.sources.landed import read_landed


def transactions_against_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction beside its account's earlier activity: bursts, unusual amounts, new merchants and places."""
    transactions = quality.deduplicate(read_landed(spark, folder).transactions)
    return history.against_history(transactions, run_folder(spark, "history"))


def investigation_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's flagged transactions as cases, one per spell without a week's pause, written as a table."""
    out = run_folder(spark, "cases")
    flagged = materialize(screening.flag_wide(screening.prepare(spark, folder, "cases-screen")), f"{out}/flagged")
    return materialize(cases.investigation_cases(flagged), f"{out}/cases")


def linked_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of customers who share e-mail addresses or phone numbers, directly or through others."""
    return contacts.linked_customers(read_landed(spark, folder).customers, run_folder(spark, "linked-customers"))


def lost_transaction_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Balances that transactions start from though nothing on the account left them: signs of lost or altered ones."""
    tables = read_landed(spark, folder)
    return balance_gaps.balance_gaps(tables.transactions, tables.accounts)


def common_points_of_compromise(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant, how many of the accounts used there were defrauded later, and how unusual that share is."""
    return compromise.common_points(read_landed(spark, folder).transactions, f"{run_folder(spark, 'compromise')}/pairs")


def disguised_blacklist_names(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants and places that slip past the exact blacklist rules by case, spacing, accents or one wrong letter."""
    return lookalikes.lookalikes(read_landed(spark, folder).transactions,
                                 {"merchant": BLACKLISTED_MERCHANTS, "location": BLACKLISTED_LOCATIONS})


# Reference SQL (DuckDB dialect) over views named after the landed tables.

_TIME = r"""CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
       THEN try_cast(regexp_replace("timestamp", 'Z$', '') AS TIMESTAMP) END"""
_CENTS = "CASE WHEN isfinite(amount) THEN CAST(round(amount * 100) AS HUGEINT) END"

TRANSACTION_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM bank_transactions),
b AS (SELECT *, {_TIME} AS t, {_CENTS} AS c FROM r),
d AS (SELECT * FROM b WHERE account_id IS NOT NULL AND t IS NOT NULL)
SELECT transaction_id, account_id, t AS event_time, amount,
  count(*) OVER past AS earlier,
  CASE WHEN count(c) OVER past > 0 THEN CAST(sum(c) OVER past AS DOUBLE) / 100 / count(c) OVER past END AS mean_before,
  count(*) OVER day AS day_count,
  coalesce(CAST(sum(c) OVER day AS DOUBLE), 0) / 100 AS day_total,
  (epoch_us(t) - epoch_us(max(t) OVER past)) / 1e6 AS seconds_since,
  CASE WHEN merchant IS NOT NULL THEN min(t) OVER (PARTITION BY account_id, merchant) = t END AS new_merchant,
  CASE WHEN location IS NOT NULL THEN min(t) OVER (PARTITION BY account_id, location) = t END AS new_location
FROM d
WINDOW past AS (PARTITION BY account_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       day AS (PARTITION BY account_id ORDER BY t RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

INVESTIGATION_CASES_SQL = f"""
WITH f AS ({screening.FLAGGED_TRANSACTIONS_SQL}),
r AS (SELECT *, {_TIME} AS t, {_CENTS} AS c FROM f),
g AS (SELECT *, CASE WHEN t IS NOT NULL AND t > lag(t) OVER o + INTERVAL 7 DAYS THEN 1 ELSE 0 END AS starts
      FROM r WINDOW o AS (PARTITION BY customer_id, t IS NULL ORDER BY t)),
n AS (SELECT *, CASE WHEN t IS NULL THEN -1 ELSE sum(starts) OVER (PARTITION BY customer_id, t IS NULL ORDER BY t) END AS spell FROM g),
a AS (SELECT customer_id, spell, CAST(coalesce(sum(c), 0) AS DOUBLE) / 100 AS amount_total
      FROM (SELECT DISTINCT customer_id, spell, transaction_id, c FROM n) GROUP BY ALL)
SELECT n.customer_id, min(t) AS first_event, max(t) AS last_event, count(DISTINCT transaction_id) AS transactions,
  count(DISTINCT account_id) AS accounts, any_value(amount_total) AS amount_total,
  concat_ws('; ',
    CASE WHEN bool_or(contains(reason, 'Closing balance < ₹1000')) THEN 'Closing balance < ₹1000' END,
    CASE WHEN bool_or(contains(reason, 'Blacklisted merchant')) THEN 'Blacklisted merchant' END,
    CASE WHEN bool_or(contains(reason, 'Blacklisted location')) THEN 'Blacklisted location' END,
    CASE WHEN bool_or(contains(reason, 'High transaction amount')) THEN 'High transaction amount (>95th percentile)' END,
    CASE WHEN bool_or(contains(reason, 'Foreign + High-risk')) THEN 'Foreign + High-risk country' END,
    CASE WHEN bool_or(contains(reason, 'Unusual withdrawal')) THEN 'Unusual withdrawal on credit account' END) AS reason
FROM n JOIN a ON n.customer_id = a.customer_id AND n.spell = a.spell GROUP BY n.customer_id, n.spell
"""

LINKED_CUSTOMERS_SQL = r"""
WITH RECURSIVE c AS (
  SELECT DISTINCT customer_id, 'e' || lower(trim(email, E' \t\n\r')) AS contact FROM bank_customers
  WHERE customer_id IS NOT NULL AND contains(email, '@')
  UNION SELECT customer_id, 'p' || right(regexp_replace(regexp_replace(phone, '[xX].*', '', 's'), '[^0-9]', '', 'g'), 10)
  FROM bank_customers WHERE customer_id IS NOT NULL
    AND length(regexp_replace(regexp_replace(phone, '[xX].*', '', 's'), '[^0-9]', '', 'g')) >= 10),
l AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM c a JOIN c b USING (contact)),
reached(a, b) AS (
  SELECT DISTINCT customer_id, customer_id FROM bank_customers WHERE customer_id IS NOT NULL
  UNION SELECT reached.a, l.b FROM reached JOIN l ON reached.b = l.a)
SELECT a AS customer_id, min(b) AS group_id, count(*) AS customers FROM reached GROUP BY a
"""

BALANCE_GAPS_SQL = """
WITH a AS (SELECT account_id, CAST(round(balance * 100) AS HUGEINT) AS c FROM bank_accounts WHERE account_id IS NOT NULL AND isfinite(balance)),
t AS (SELECT transaction_id, account_id, coalesce(transaction_type IN ('deposit', 'payment'), false) AS credit,
        CASE WHEN isfinite(opening_balance) THEN CAST(round(opening_balance * 100) AS HUGEINT) END AS o,
        CASE WHEN isfinite(closing_balance) THEN CAST(round(closing_balance * 100) AS HUGEINT) END AS c
      FROM bank_transactions WHERE account_id IN (SELECT account_id FROM a)),
s AS (SELECT account_id, transaction_id, CASE WHEN credit THEN c ELSE o END AS start FROM t),
known AS (SELECT * FROM a UNION SELECT account_id, c FROM t WHERE NOT credit AND c IS NOT NULL AND c IS DISTINCT FROM o)
SELECT account_id, CAST(start AS DOUBLE) / 100 AS balance_before, count(DISTINCT transaction_id) AS transactions
FROM s WHERE start IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.account_id = s.account_id AND k.c = s.start)
GROUP BY account_id, start
"""

COMPROMISE_SQL = f"""
WITH r AS (SELECT *, {_TIME} AS t FROM bank_transactions WHERE account_id IS NOT NULL),
f AS (SELECT account_id, min(t) AS fraud FROM r WHERE is_fraud GROUP BY account_id),
c AS (SELECT account_id, merchant, fraud FROM r LEFT JOIN f USING (account_id)
      WHERE merchant IS NOT NULL AND t IS NOT NULL AND (fraud IS NULL OR t < fraud)),
n AS (SELECT count(DISTINCT account_id) FILTER (fraud IS NOT NULL) / count(DISTINCT account_id) AS usual FROM c)
SELECT merchant, count(DISTINCT account_id) AS accounts, count(DISTINCT account_id) FILTER (fraud IS NOT NULL) AS defrauded,
  count(DISTINCT account_id) FILTER (fraud IS NOT NULL) / count(DISTINCT account_id) AS share,
  count(DISTINCT account_id) FILTER (fraud IS NOT NULL) / count(DISTINCT account_id) / nullif(any_value(usual), 0) AS lift
FROM c, n GROUP BY merchant
"""

# strip_accents stands in for full compatibility forms, which the engine lacks
LOOKALIKES_SQL = f"""
WITH e(field, entry) AS (VALUES {", ".join(f"('{f}', '{e}')" for f, es in (("merchant", BLACKLISTED_MERCHANTS), ("location", BLACKLISTED_LOCATIONS)) for e in es)}),
s AS (SELECT 'merchant' AS field, merchant AS name, {_CENTS} AS c FROM bank_transactions
      UNION ALL SELECT 'location', location, {_CENTS} FROM bank_transactions),
n AS (SELECT field, name, count(*) AS "rows", CAST(coalesce(sum(c), 0) AS DOUBLE) / 100 AS amount_total FROM s
      WHERE name IS NOT NULL AND (field, name) NOT IN (SELECT (field, entry) FROM e) GROUP BY field, name),
d AS (SELECT n.*, entry, levenshtein(regexp_replace(lower(strip_accents(name)), '[^\\p{{L}}\\p{{Nd}}]', '', 'g'),
                                     regexp_replace(lower(entry), '[^a-z]', '', 'g')) AS distance FROM n JOIN e USING (field))
SELECT field, name, entry, distance, "rows", amount_total FROM d WHERE distance <= 1
"""
