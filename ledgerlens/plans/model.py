"""A learned fraud score, trained on the labelled wide rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import model
from ledgerlens.plans import screening
from ledgerlens.session import materialize, run_folder


def fraud_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the hash-chosen training rows and score the held-out ones.

    The feature table is written once, so the fit's several passes read a
    narrow table instead of repeating the joins.
    """
    table, names = model.feature_table(screening.wide_table(spark, folder))
    written = materialize(table, f"{run_folder(spark, 'model')}/features")
    return model.train_and_score(written, names)
