"""A learned fraud score over wide rows, trained with Spark ML.

Features are native expressions over the wide columns (no labels among them):
the amount and its size relative to the reported opening balance, the
transaction type, blacklisted merchants and locations, high-risk-country
locations, the foreign flags and the balances. A random forest is fitted
with Spark ML, which grows all trees together, one pass over the data per
tree level; the score is the forest's predicted probability of fraud, and a
fixed seed makes equal rows get equal scores on every run.

Rows are split by a seeded hash of the transaction id, so the split is
reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.hashing import seeded_md5
from ledgerlens.functions.money import amount_or_null
from ledgerlens.operators.labelling import HIGH_RISK_COUNTRIES
from ledgerlens.operators.rules import BLACKLISTED_LOCATIONS, BLACKLISTED_MERCHANTS

HOLD_OUT_DIGITS = ("c", "d", "e", "f")

_TYPES = ("purchase", "transfer", "withdrawal", "deposit", "payment",
          "ATM Withdrawal", "Unusual Transaction")


def held_out(seed: int | str = 42) -> Column:
    """Rows whose hashed id starts with one of the hold-out digits (null ids included)."""
    first = F.substring(seeded_md5("transaction_id", seed), 1, 1)
    return F.coalesce(first.isin(list(HOLD_OUT_DIGITS)), F.lit(True))


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False)).cast("double")


def features(wide: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric feature columns derived from the wide columns."""
    amount = F.coalesce(amount_or_null(F.col("amount")), F.lit(0.0))
    opening = F.coalesce(amount_or_null(F.col("opening_balance")), F.lit(0.0))
    closing = F.coalesce(amount_or_null(F.col("closing_balance")), F.lit(0.0))
    start = F.coalesce(amount_or_null(F.col("balance")), F.lit(0.0))
    share = F.when(F.abs(opening) >= 1, amount / F.abs(opening)).otherwise(F.lit(0.0))
    cols = {
        "f_amount_log": F.log1p(F.abs(amount)),
        "f_amount_huge": (amount >= 50000).cast("double"),
        "f_amount_missing": F.col("amount").isNull().cast("double")
        + F.coalesce(F.isnan(F.col("amount")).cast("double"), F.lit(0.0)),
        "f_share": F.least(F.greatest(share, F.lit(-5.0)), F.lit(5.0)),
        "f_share_drain": ((share >= 0.85) & (share <= 1.05)).cast("double"),
        "f_closing_neg": (closing < 0).cast("double"),
        "f_closing_log": F.signum(closing) * F.log1p(F.abs(closing)),
        "f_start_log": F.log1p(F.abs(start)),
        "f_foreign": _flag(F.col("is_foreign")),
        "f_high_risk": _flag(F.col("is_high_risk_country")),
        "f_risky_country": _flag(F.col("location").isin(list(HIGH_RISK_COUNTRIES))),
        "f_bad_merchant": _flag(F.col("merchant").isin(list(BLACKLISTED_MERCHANTS))),
        "f_bad_location": _flag(F.col("location").isin(list(BLACKLISTED_LOCATIONS))),
        "f_credit_account": _flag(F.col("account_type_acct") == "credit"),
    }
    for t in _TYPES:
        cols["f_type_" + t.replace(" ", "_").lower()] = _flag(F.col("transaction_type") == t)
    cols["f_type_other"] = _flag(~F.col("transaction_type").isin(list(_TYPES)))
    return wide.withColumns(cols), list(cols)


def fit(train: DataFrame, feature_names: list[str], trees: int = 30, depth: int = 6,
        seed: int = 42) -> PipelineModel:
    """Fit the forest on rows with a known label."""
    labelled = train.where(F.col("is_fraud").isNotNull()).withColumn(
        "label", F.col("is_fraud").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feature_names, outputCol="features", handleInvalid="keep"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees,
                               maxDepth=depth, seed=seed),
    ])
    return pipeline.fit(labelled)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``score``, the predicted probability of fraud; 0 if no training row had the label."""
    scored = model.transform(rows)
    return scored.withColumn(
        "score", F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)))


def feature_table(wide: DataFrame, seed: int | str = 42) -> tuple[DataFrame, list[str]]:
    """The narrow table the model reads: id, label, split and feature columns."""
    with_features, names = features(wide)
    return (with_features.select("transaction_id", "is_fraud", held_out(seed).alias("_held_out"),
                                 *names), names)


def train_and_score(table: DataFrame, names: list[str]) -> DataFrame:
    """Fit on the training split of a feature table and score every held-out row.

    ``table`` is best a written table: fitting reads it several times.
    """
    model = fit(table.where(~F.col("_held_out")), names)
    return score(model, table.where(F.col("_held_out"))).select("transaction_id", "score")
