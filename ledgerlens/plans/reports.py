"""Report jobs: rule statistics, risk summaries, activity and exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.money import amount_or_null
from ledgerlens.operators import summaries
from ledgerlens.operators.quantiles import approx_quantiles, exact_quantiles_by, valid_number
from ledgerlens.plans import screening
from ledgerlens.session import materialize, run_folder
from ledgerlens.sources.landed import read_landed


def daily_transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of event time: wide rows, amount total, flagged and labelled rows."""
    inp = screening.prepare(spark, folder, "daily")
    return summaries.daily_summary(inp.wide, inp.rules())


def top_flagged_accounts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten accounts with the most flagged transactions."""
    inp = screening.prepare(spark, folder, "top-accounts")
    return summaries.top_accounts(screening.flag_wide(inp), k)


def merchant_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant: transactions, labelled anomalies, amount total, blacklisted."""
    return summaries.merchant_summary(read_landed(spark, folder).transactions)


def location_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per location: transactions, foreign and high-risk foreign ones, blacklisted."""
    return summaries.location_summary(read_landed(spark, folder).transactions)


def per_account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: counts, debit and credit totals, event span, distinct merchants."""
    return summaries.account_activity(read_landed(spark, folder).transactions)


def customer_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: accounts, their starting balances, and their transactions."""
    t = read_landed(spark, folder)
    return summaries.customer_exposure(t.transactions, t.accounts, t.customers)


def account_day_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and day: transaction count, amount total and largest amount."""
    return summaries.account_day_velocity(read_landed(spark, folder).transactions)


def rule_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each of the six rules, the wide rows it fires on."""
    inp = screening.prepare(spark, folder, "rule-hits")
    return summaries.rule_hits(inp.wide, inp.rules())


def flagged_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged rows per exact combination of reasons."""
    inp = screening.prepare(spark, folder, "reasons")
    return (screening.flag_wide(inp).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rows")))


def rule_overlap_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rows on which each pair of rules fires together."""
    inp = screening.prepare(spark, folder, "overlaps")
    return summaries.rule_overlaps(inp.wide, inp.rules())


def rule_recall_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Per labelled anomaly reason, the rows each rule and any rule catch."""
    inp = screening.prepare(spark, folder, "recall")
    return summaries.rule_recall(inp.wide, inp.rules())


def label_rule_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud label crossed with the rule verdict."""
    inp = screening.prepare(spark, folder, "confusion")
    return summaries.label_confusion(inp.wide, inp.rules())


def flag_rate_by_account_type(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged and labelled rows per account type."""
    inp = screening.prepare(spark, folder, "flag-rate")
    return summaries.flag_rate_by(inp.wide, inp.rules())


def rule_precision_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule, the rows it fires on and how many of them carry the fraud label."""
    inp = screening.prepare(spark, folder, "precision")
    return summaries.rule_precision(inp.wide, inp.rules())


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The run's totals: landed and labelled transactions, wide and flagged rows, threshold."""
    t = read_landed(spark, folder)
    inp = screening.prepare(spark, folder, "summary")
    flagged = screening.flag_wide(inp)
    landed = t.transactions.agg(F.count(F.lit(1)).alias("transactions"),
                                F.count(F.when(F.col("is_fraud"), 1)).alias("labelled_fraud"))
    amounts = spark.read.parquet(f"{inp.folder}/amounts")
    return landed.select(
        "transactions", "labelled_fraud",
        amounts.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint")).scalar()
        .alias("wide_rows"),
        flagged.agg(F.count(F.lit(1))).scalar().alias("flagged_rows"),
        F.lit(inp.threshold).cast("double").alias("threshold"))


def amount_percentiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median, 95th and 99th percentile of amount per transaction type."""
    txn = read_landed(spark, folder).transactions
    qs = [0.5, 0.95, 0.99]
    copies = materialize(txn.groupBy("transaction_type", "amount")
                         .agg(F.count(F.lit(1)).alias("copies")),
                         f"{run_folder(spark, 'percentiles')}/amounts")
    found = exact_quantiles_by(copies, "amount", qs, "transaction_type", "copies").select(
        F.col("transaction_type").alias("_type"),
        *[F.col("quantiles")[i].alias(name) for i, name in enumerate(("p50", "p95", "p99"))])
    counts = (copies.groupBy("transaction_type")
              .agg(F.coalesce(F.sum(F.when(valid_number(F.col("amount")), F.col("copies"))),
                              F.lit(0)).cast("bigint").alias("amounts")))
    joined = counts.join(found, counts["transaction_type"].eqNullSafe(found["_type"]), "left")
    return joined.select("transaction_type", "amounts", "p50", "p95", "p99")


def approx_amount_threshold(spark: SparkSession, folder: str,
                            rank_error: float = 0.001) -> DataFrame:
    """Approximate 95th percentile of wide amounts, and the rows above it."""
    wide = screening.wide_table(spark, folder)
    est = materialize(approx_quantiles(wide, "amount", [0.95], rank_error=rank_error),
                      f"{run_folder(spark, 'approximate')}/threshold")
    threshold = est.select("p95").scalar()
    above = wide.agg(F.count(F.when(amount_or_null(F.col("amount")) > threshold, 1))
                     .alias("flagged_high"))
    return est.select("amounts", F.col("p95").alias("threshold"),
                      above.scalar().alias("flagged_high"))


def approx_percentiles_by_account_type(spark: SparkSession, folder: str,
                                       rank_error: float = 0.001) -> DataFrame:
    """Approximate median, 95th and 99th percentile of wide amounts per account type."""
    wide = screening.wide_table(spark, folder)
    est = approx_quantiles(wide, "amount", [0.5, 0.95, 0.99], by=["account_type_acct"],
                           rank_error=rank_error)
    return est.select("account_type_acct", "amounts", "p50", "p95", "p99")


# Reference SQL (DuckDB dialect) over views named after the landed tables.

_TS = r"""CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
       THEN try_cast(regexp_replace("timestamp", 'Z$', '') AS TIMESTAMP) END"""
_AMT = "CASE WHEN NOT isnan(amount) THEN amount END"
_FLAGGED = "(f1 OR f2 OR f3 OR f4 OR f5 OR f6)"

DAILY_SUMMARY_SQL = f"""
WITH r AS ({screening.RULE_FLAGS_SQL})
SELECT CAST({_TS} AS DATE) AS day, count(*) AS rows, sum({_AMT}) AS amount_total,
       count(*) FILTER (WHERE {_FLAGGED}) AS flagged,
       count(*) FILTER (WHERE is_fraud) AS labelled
FROM r GROUP BY 1
"""

TOP_FLAGGED_ACCOUNTS_SQL = f"""
WITH r AS ({screening.RULE_FLAGS_SQL}),
c AS (SELECT account_id, count(*) AS flagged_rows FROM r
      WHERE {_FLAGGED} AND account_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY flagged_rows DESC, account_id) AS INTEGER) AS rank,
       account_id, flagged_rows
FROM c ORDER BY flagged_rows DESC, account_id LIMIT 10
"""

MERCHANT_SUMMARY_SQL = f"""
SELECT merchant, count(*) AS rows, count(*) FILTER (WHERE is_fraud) AS labelled,
       sum({_AMT}) AS amount_total,
       coalesce(merchant IN ('Vision Corp', 'Pinnacle Ltd', 'Omega LLC'), false) AS blacklisted
FROM bank_transactions GROUP BY merchant
"""

LOCATION_SUMMARY_SQL = """
SELECT location, count(*) AS rows, count(*) FILTER (WHERE is_foreign) AS "foreign",
       count(*) FILTER (WHERE is_foreign AND is_high_risk_country) AS high_risk,
       coalesce(location IN ('Lakeview', 'Springfield', 'Newport'), false) AS blacklisted
FROM bank_transactions GROUP BY location
"""

ACCOUNT_ACTIVITY_SQL = f"""
WITH t AS (SELECT *, {_TS} AS ts,
             CASE WHEN NOT isnan(amount) AND NOT isinf(amount) THEN round(amount * 100)::BIGINT END AS ac,
             coalesce(transaction_type IN ('deposit', 'payment'), false) AS cr
           FROM bank_transactions WHERE account_id IS NOT NULL)
SELECT account_id, count(*) AS rows,
       coalesce(sum(ac) FILTER (WHERE NOT cr), 0) / 100.0 AS debit_total,
       coalesce(sum(ac) FILTER (WHERE cr), 0) / 100.0 AS credit_total,
       min(ts) AS first_event, max(ts) AS last_event, count(DISTINCT merchant) AS merchants
FROM t GROUP BY account_id
"""

CUSTOMER_EXPOSURE_SQL = """
WITH ids AS (SELECT DISTINCT customer_id FROM bank_customers WHERE customer_id IS NOT NULL),
owned AS (SELECT DISTINCT customer_id, account_id, balance FROM bank_accounts
          WHERE customer_id IS NOT NULL),
pc AS (SELECT customer_id, count(DISTINCT account_id) AS accounts,
              sum(balance) AS starting_balance_total FROM owned GROUP BY 1),
links AS (SELECT DISTINCT customer_id, account_id FROM owned WHERE account_id IS NOT NULL),
tc AS (SELECT l.customer_id, count(*) AS transactions FROM links l
       JOIN bank_transactions t ON t.account_id = l.account_id GROUP BY 1)
SELECT ids.customer_id, coalesce(pc.accounts, 0) AS accounts,
       coalesce(pc.starting_balance_total, 0.0) AS starting_balance_total,
       coalesce(tc.transactions, 0) AS transactions
FROM ids LEFT JOIN pc USING (customer_id) LEFT JOIN tc USING (customer_id)
"""

ACCOUNT_DAY_VELOCITY_SQL = f"""
WITH t AS (SELECT *, {_TS} AS ts FROM bank_transactions WHERE account_id IS NOT NULL)
SELECT account_id, CAST(ts AS DATE) AS day, count(*) AS rows, sum({_AMT}) AS amount_total,
       max({_AMT}) AS max_amount
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
"""

RULE_HIT_COUNTS_SQL = f"""
WITH r AS ({screening.RULE_FLAGS_SQL}),
s AS (SELECT count(*) FILTER (WHERE f1) AS c1, count(*) FILTER (WHERE f2) AS c2,
             count(*) FILTER (WHERE f3) AS c3, count(*) FILTER (WHERE f4) AS c4,
             count(*) FILTER (WHERE f5) AS c5, count(*) FILTER (WHERE f6) AS c6 FROM r)
SELECT 1 AS rule, 'Closing balance < ₹1000' AS message, c1 AS rows FROM s
UNION ALL SELECT 2, 'Blacklisted merchant', c2 FROM s
UNION ALL SELECT 3, 'Blacklisted location', c3 FROM s
UNION ALL SELECT 4, 'High transaction amount (>95th percentile)', c4 FROM s
UNION ALL SELECT 5, 'Foreign + High-risk country', c5 FROM s
UNION ALL SELECT 6, 'Unusual withdrawal on credit account', c6 FROM s
"""

FLAGGED_REASON_COUNTS_SQL = f"""
WITH f AS ({screening.FLAGGED_TRANSACTIONS_SQL})
SELECT reason, count(*) AS rows FROM f GROUP BY reason
"""

RULE_OVERLAP_COUNTS_SQL = f"""
WITH r AS ({screening.RULE_FLAGS_SQL}),
l AS (SELECT unnest([f1, f2, f3, f4, f5, f6]) AS fa,
             unnest([1, 2, 3, 4, 5, 6]) AS a, f1, f2, f3, f4, f5, f6 FROM r),
p AS (SELECT a, unnest([f1, f2, f3, f4, f5, f6]) AS fb, unnest([1, 2, 3, 4, 5, 6]) AS b, fa FROM l)
SELECT a AS rule_a, b AS rule_b, count(*) FILTER (WHERE fa AND fb) AS rows
FROM p WHERE a <= b GROUP BY 1, 2
"""

RULE_RECALL_SQL = f"""
WITH r AS ({screening.RULE_FLAGS_SQL})
SELECT fraud_reasons, count(*) AS rows,
       count(*) FILTER (WHERE f1) AS r1, count(*) FILTER (WHERE f2) AS r2,
       count(*) FILTER (WHERE f3) AS r3, count(*) FILTER (WHERE f4) AS r4,
       count(*) FILTER (WHERE f5) AS r5, count(*) FILTER (WHERE f6) AS r6,
       count(*) FILTER (WHERE {_FLAGGED}) AS any_rule
FROM r GROUP BY fraud_reasons
"""

LABEL_RULE_CONFUSION_SQL = f"""
WITH r AS ({screening.RULE_FLAGS_SQL})
SELECT is_fraud, {_FLAGGED} AS flagged, count(*) AS rows FROM r GROUP BY 1, 2
"""

FLAG_RATE_BY_ACCOUNT_TYPE_SQL = f"""
WITH r AS ({screening.RULE_FLAGS_SQL})
SELECT account_type_acct, count(*) AS rows, count(*) FILTER (WHERE {_FLAGGED}) AS flagged,
       count(*) FILTER (WHERE is_fraud) AS labelled
FROM r GROUP BY 1
"""

RUN_TOTALS_SQL = f"""
WITH r AS ({screening.RULE_FLAGS_SQL})
SELECT (SELECT count(*) FROM bank_transactions) AS transactions,
       (SELECT count(*) FILTER (WHERE is_fraud) FROM bank_transactions) AS labelled_fraud,
       (SELECT count(*) FROM r) AS wide_rows,
       (SELECT count(*) FILTER (WHERE {_FLAGGED}) FROM r) AS flagged_rows,
       (SELECT any_value(threshold) FROM r) AS threshold
"""

AMOUNT_PERCENTILES_BY_TYPE_SQL = """
SELECT transaction_type, count(*) FILTER (WHERE NOT isnan(amount)) AS amounts,
       quantile_cont(amount, 0.5) FILTER (WHERE NOT isnan(amount)) AS p50,
       quantile_cont(amount, 0.95) FILTER (WHERE NOT isnan(amount)) AS p95,
       quantile_cont(amount, 0.99) FILTER (WHERE NOT isnan(amount)) AS p99
FROM bank_transactions GROUP BY transaction_type
"""

RULE_PRECISION_SQL = f"""
WITH r AS ({screening.RULE_FLAGS_SQL}),
l AS (SELECT unnest([1, 2, 3, 4, 5, 6]) AS rule,
             unnest([f1, f2, f3, f4, f5, f6]) AS fired,
             coalesce(is_fraud, false) AS labelled FROM r),
m AS (SELECT * FROM (VALUES (1, 'Closing balance < ₹1000'), (2, 'Blacklisted merchant'),
  (3, 'Blacklisted location'), (4, 'High transaction amount (>95th percentile)'),
  (5, 'Foreign + High-risk country'), (6, 'Unusual withdrawal on credit account')) v(rule, message))
SELECT m.rule::INTEGER AS rule, m.message,
       count(*) FILTER (WHERE fired) AS fired,
       count(*) FILTER (WHERE fired AND labelled) AS labelled,
       CASE WHEN count(*) FILTER (WHERE fired) > 0
            THEN (count(*) FILTER (WHERE fired AND labelled))::DOUBLE
                 / count(*) FILTER (WHERE fired) END AS precision
FROM m LEFT JOIN l ON l.rule = m.rule GROUP BY 1, 2
"""
