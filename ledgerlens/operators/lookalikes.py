"""Names that are nearly those of a blacklist.

The blacklist rules compare exact strings, so another case, an accent, a space
or one wrong letter slips past them. Each distinct name is reduced to its plain
letters and digits and compared with the few entries of its list.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.money import cents, from_cents


def plain(text: str) -> str:
    """Lower-case letters and digits only, without accents and typographic variants."""
    return "".join(c for c in unicodedata.normalize("NFKD", text).lower() if unicodedata.category(c)[0] == "L"
                   or unicodedata.category(c) == "Nd")


@F.pandas_udf(T.StringType())
def _plain(texts: pd.Series) -> pd.Series:
    return texts.map(plain)


def lookalikes(transactions: DataFrame, blacklists: dict[str, Sequence[str]]) -> DataFrame:
    """Names at most one letter away from an entry in plain form, without being that entry or another one exactly.

    ``blacklists`` gives the entries for each column to search. Returns the
    column as ``field``, the ``name`` as it stands, the ``entry``, their
    ``distance`` (0 or 1), and the ``rows`` and ``amount_total`` of the name.
    Missing names are left out; missing and infinite amounts are skipped.
    """
    # one pass counts the names of all columns
    names = F.explode(F.array(*[F.struct(F.lit(field).alias("field"), F.col(field).alias("name")) for field in blacklists]))
    totals = (transactions.select(names.alias("_n"), cents("amount").alias("_cents")).where("_n.name is not null")
              .groupBy("_n.field", "_n.name").agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("_cents"), F.lit(0)).alias("_cents")))
    entries = F.create_map(*[c for field, listed in blacklists.items() for c in (
        F.lit(field), F.array(*[F.struct(F.lit(e).alias("entry"), F.lit(plain(e)).alias("plain")) for e in listed]))])
    listed = F.exists(F.col("_entries"), lambda e: e["entry"] == F.col("name"))
    compared = (totals.withColumn("_entries", entries[F.col("field")]).where(~listed)
                .withColumn("_plain", _plain("name")).withColumn("_e", F.explode("_entries"))
                .withColumn("distance", F.levenshtein("_plain", "_e.plain", 1)))
    return compared.where("distance >= 0").select(
        "field", "name", "_e.entry", "distance", "rows", from_cents("_cents").cast("double").alias("amount_total"))
