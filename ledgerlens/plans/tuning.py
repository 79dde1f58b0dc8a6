"""Jobs that improve the screening rules from labelled transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import rule_tuning
from ledgerlens.operators import rules as R
from ledgerlens.operators.enrich import join_multiplicity
from ledgerlens.plans import screening
from ledgerlens.session import run_folder
from ledgerlens.sources.landed import read_landed


def best_rule_limits(spark: SparkSession, folder: str) -> DataFrame:
    """The limits at which the three rules with a numeric limit best separate labelled fraud from the rest."""
    tables = read_landed(spark, folder)
    threshold = screening.prepare(spark, folder, "limits-screen", tables=tables).threshold
    # the rules read nothing but the transaction, which counts once for each wide row it gives
    weighted = tables.transactions.join(join_multiplicity(tables.accounts, tables.customers), "account_id")
    return rule_tuning.best_limits(weighted, threshold, run_folder(spark, "limits"))


def suggest_screening_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Value patterns that mark fraud among the labelled transactions that all six rules miss."""
    wide = screening.prepare(spark, folder, "patterns-screen")
    return rule_tuning.fraud_patterns(wide.wide.where(~R.flagged_marker(wide.rules())), run_folder(spark, "patterns"))


# Reference SQL (DuckDB dialect) over views named after the landed tables.

def _limits_sql() -> str:
    credit = "account_type_txn = 'credit' AND transaction_type IN ('withdrawal', 'payment')"
    parts = [f"""
SELECT {rule} AS rule, l AS best_limit, fired, caught, CASE WHEN fired > 0 THEN caught / fired ELSE 0 END AS precision,
  CASE WHEN frauds > 0 THEN caught / frauds ELSE 0 END AS recall, CASE WHEN fired + frauds > 0 THEN 2 * caught / (fired + frauds) ELSE 0 END AS f1,
  (SELECT CASE WHEN count(*) FILTER (f{rule}) + any_value(frauds) > 0
               THEN 2 * count(*) FILTER (f{rule} AND is_fraud) / (count(*) FILTER (f{rule}) + any_value(frauds)) ELSE 0 END FROM r, n) AS current_f1
FROM (SELECT l, count(r.{value}) AS fired, count(r.{value}) FILTER (r.is_fraud) AS caught
      FROM (SELECT DISTINCT {value} AS l FROM r WHERE isfinite({value})) v LEFT JOIN r ON {value} {sign} l AND {condition} GROUP BY l), n
QUALIFY row_number() OVER (ORDER BY f1 DESC, fired, l) = 1
""" for rule, value, sign, condition in ((1, "cb", "<", "true"), (4, "amt", ">", "true"), (6, "amt", ">", credit))]
    return (f"WITH r AS MATERIALIZED (SELECT * FROM ({screening.RULE_FLAGS_SQL}) WHERE is_fraud IS NOT NULL),\n"
            "n AS (SELECT count(*) FILTER (is_fraud) AS frauds FROM r)\n" + "UNION ALL".join(f"(SELECT * FROM ({p}))" for p in parts))


def _patterns_sql() -> str:
    columns = rule_tuning.PATTERN_COLUMNS
    asked = " + ".join(f"(1 - grouping({c}))" for c in columns)
    # an asked condition never has a null value
    whole = " AND ".join(f"(grouping({c}) = 1 OR {c} IS NOT NULL)" for c in columns)
    part = " AND ".join(f"(p.{c} IS NULL OR p.{c} IS NOT DISTINCT FROM q.{c})" for c in columns)
    return f"""
WITH r AS ({screening.RULE_FLAGS_SQL}),
m AS (SELECT * FROM r WHERE is_fraud IS NOT NULL AND NOT (f1 OR f2 OR f3 OR f4 OR f5 OR f6)),
q AS MATERIALIZED (
  SELECT {", ".join(columns)}, {asked} AS conditions, count(DISTINCT transaction_id) AS transactions,
    count(DISTINCT transaction_id) FILTER (is_fraud) AS fraud
  FROM m GROUP BY CUBE ({", ".join(columns)})
  HAVING {asked} BETWEEN 1 AND 3 AND {whole} AND fraud >= 5 AND fraud >= 0.5 * transactions)
SELECT {", ".join(columns)}, transactions, fraud, fraud / transactions AS precision FROM q
WHERE NOT EXISTS (SELECT 1 FROM q p WHERE p.conditions < q.conditions AND {part})
"""


BEST_LIMITS_SQL = _limits_sql()
FRAUD_PATTERNS_SQL = _patterns_sql()
