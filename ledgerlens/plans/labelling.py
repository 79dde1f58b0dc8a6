"""Backtest jobs: exact hash sampling, anomaly labelling, and rule recall on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas
from ledgerlens.operators import labelling, sampling, summaries
from ledgerlens.plans import screening
from ledgerlens.session import materialize, run_folder
from ledgerlens.sources.landed import read_landed

RATE = labelling.DEFAULT_RATE
SEED = labelling.DEFAULT_SEED


def exact_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly floor(n * 0.05) transaction rows, chosen by a seeded hash of the id."""
    txn = read_landed(spark, folder).transactions
    return sampling.exact_sample(txn, "transaction_id", RATE, SEED)


def anomaly_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The sampled rows counted by the anomaly kind each would be rewritten to."""
    sample = exact_sample(spark, folder)
    counts = (sample.groupBy(labelling.kind_of(F.col("h")).alias("kind"))
              .agg(F.count(F.lit(1)).alias("rows")))
    kinds = spark.createDataFrame(list(enumerate(labelling.KIND_NAMES)),
                                  T.StructType([T.StructField("kind", T.IntegerType()),
                                                T.StructField("name", T.StringType())]))
    return (kinds.join(counts, "kind", "left")
            .select("kind", "name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def _labelled(spark: SparkSession, folder: str, credits_add: bool = False) -> DataFrame:
    t = read_landed(spark, folder)
    return labelling.label(t.transactions, t.accounts, run_folder(spark, "labelled"), RATE, SEED,
                           credits_add=credits_add)


def labelled_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """A hash-chosen 5% of transactions rewritten into known anomalies, balances recomputed."""
    return _labelled(spark, folder).select(*schemas.TRANSACTION.fieldNames())


def labelled_transactions_credits_add(spark: SparkSession, folder: str) -> DataFrame:
    """The same labelling, with balances where deposits and payments raise them."""
    return _labelled(spark, folder, credits_add=True).select(*schemas.TRANSACTION.fieldNames())


def labelled_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled rows joined to their customers, in the wide table's columns."""
    cust = read_landed(spark, folder).customers.withColumnsRenamed(
        {"created_at": "created_at_cust"})
    rows = _labelled(spark, folder).withColumns({
        "account_type_txn": F.col("account_type"),
        "account_type_acct": F.col("account_type"),
    })
    return rows.join(cust, "customer_id").select(*schemas.WIDE_COLUMNS)


def backtest_rules_on_injected(spark: SparkSession, folder: str) -> DataFrame:
    """Per injected anomaly kind, how many labelled wide rows each rule catches."""
    out = run_folder(spark, "backtest")
    wide = materialize(labelled_wide(spark, folder), f"{out}/labelled_wide")
    inp = screening.prepare(spark, folder, "backtest", wide=wide)
    return summaries.rule_recall(inp.wide, inp.rules())


# Reference SQL (DuckDB dialect) over views named after the landed tables.

SAMPLE_SQL = """
WITH k AS (SELECT floor(count(*) * 0.05)::BIGINT AS k FROM bank_transactions
           WHERE transaction_id IS NOT NULL),
r AS (SELECT transaction_id, md5('42:' || transaction_id) AS h FROM bank_transactions
      WHERE transaction_id IS NOT NULL)
SELECT transaction_id, h FROM r ORDER BY h, transaction_id LIMIT (SELECT k FROM k)
"""

KIND_COUNTS_SQL = f"""
WITH s AS ({SAMPLE_SQL}),
c AS (SELECT (CAST(('0x' || substr(h, 9, 4)) AS BIGINT) % 5)::INTEGER AS kind, count(*) AS rows
      FROM s GROUP BY 1),
kinds AS (SELECT * FROM (VALUES (0, 'simulated_high_amount'), (1, 'simulated_high_risk_country'),
  (2, 'simulated_account_draining'), (3, 'simulated_unusual_type'),
  (4, 'simulated_blacklisted_merchant')) v(kind, name))
SELECT kinds.kind::INTEGER AS kind, name, coalesce(rows, 0) AS rows
FROM kinds LEFT JOIN c ON kinds.kind = c.kind
"""
