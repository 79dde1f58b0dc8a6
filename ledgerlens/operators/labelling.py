"""Labelling an existing table with known anomaly patterns, for rule backtests.

A hash-chosen 5% of the (transaction row, account row) matches are rewritten
into one of five anomaly kinds and labelled, and the balances are then
recomputed, so a user can measure which known patterns the rules catch. No
row is created or removed. Every draw is a function of the transaction id and
the seed: ``h`` is the hex MD5 of ``"<seed>:<transaction_id>"``; its hex
digits 9-12 (from 1) modulo 5 give the kind and digits 13-16 give ``u``.

Rewrites (money in integer cents, integer division truncating toward zero):

0. ``simulated_high_amount``: amount = 5000000 + u * 5000000 / 65536 cents;
1. ``simulated_high_risk_country``: both flags true, location a high-risk
   country chosen by u mod 3;
2. ``simulated_account_draining``: a withdrawal of c * (9000 + u mod 1001) /
   10000 cents, where c is the balance just before the row after all earlier
   rewrites;
3. ``simulated_unusual_type``: type ``ATM Withdrawal`` on credit accounts,
   ``Unusual Transaction`` otherwise;
4. ``simulated_blacklisted_merchant``: merchant a blacklisted name chosen by
   u mod 3.

Kinds 0, 1, 3 and 4 are row-local. A drain depends on the balance before it,
which depends on earlier drains of the same account run, so drains are
resolved in three steps: a running balance with every drain at zero gives,
for each drain, the balance before it excluding earlier drains; a fold over
the drain rows of each run (only those rows, about 1% of the table), hash
partitioned by run and sorted by position, then subtracts the earlier drains
in order while streaming batch by batch; finally the balances are recomputed
over the rewritten rows.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.hashing import hex_slice_value
from ledgerlens.functions.money import cents, from_cents
from ledgerlens.operators import ledger
from ledgerlens.operators.rules import BLACKLISTED_MERCHANTS
from ledgerlens.operators.sampling import hash_column, mark_first
from ledgerlens.session import materialize

# Anomaly kinds, by number, as written to ``fraud_reasons``.
KIND_NAMES = (
    "simulated_high_amount",
    "simulated_high_risk_country",
    "simulated_account_draining",
    "simulated_unusual_type",
    "simulated_blacklisted_merchant",
)

# Countries a high-risk-country anomaly moves a transaction to.
HIGH_RISK_COUNTRIES = ("North Korea", "Syria", "Iran")

DEFAULT_RATE = 0.05
DEFAULT_SEED = 42


def kind_of(h: Column) -> Column:
    return (hex_slice_value(h, 9, 4) % 5).cast("int")


def draw_of(h: Column) -> Column:
    return hex_slice_value(h, 13, 4)


def kind_name(kind: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in KIND_NAMES]), kind + 1)


def _pick(values: tuple[str, ...], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index % len(values)).cast("int") + 1)


def _drain_schema(run_keys: list[str], key_types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(k, key_types[k], True) for k in run_keys]
                        + [T.StructField("seq", T.LongType(), True),
                           T.StructField("_drain_c", T.DecimalType(38, 0), True)])


def _fold_drains(run_keys: list[str]):
    """A fold over drain rows sorted by run and position, batch by batch.

    Each drain takes its share of the balance left after the drains before
    it in the same run. The running total is carried across Arrow batches,
    so memory stays bounded by one batch however many drains a run has.
    """
    def fold(batches):
        current, earlier = None, 0
        for pdf in batches:
            keys = list(zip(*[pdf[k].tolist() for k in run_keys]))
            out = np.empty(len(pdf), dtype=object)
            for i, (key, before, share) in enumerate(
                    zip(keys, pdf["_before_c"].tolist(), pdf["_share"].tolist())):
                if key != current:
                    current, earlier = key, 0
                if before is None or pd.isna(before):
                    out[i] = None
                    continue
                product = (int(before) - earlier) * int(share)
                d = abs(product) // 10000 * (1 if product >= 0 else -1)
                out[i] = Decimal(d)
                earlier += d
            yield pdf.assign(_drain_c=out).drop(
                columns=["_before_c", "_share"])
    return fold


def label(transactions: DataFrame, accounts: DataFrame, work: str,
          rate: float = DEFAULT_RATE, seed: int | str = DEFAULT_SEED,
          credits_add: bool = False) -> DataFrame:
    """Rewrite a hash-chosen ``rate`` of the matches into anomalies and relabel them.

    Returns one row per (transaction row, account row) match: the 14
    transaction fields (``account_type`` being the account's), plus the
    account's ``customer_id``, ``account_number``, ``balance`` and
    ``created_at_acct`` for joining onwards. ``work`` is a folder for the
    intermediate table. ``credits_add`` runs the balances in the mode where
    deposits and payments raise them.
    """
    matches = ledger.matches_per_account_row(transactions, accounts)
    run_keys = ["account_id", "_run"]
    base = materialize(matches.withColumn("_h", hash_column("transaction_id", seed)),
                       f"{work}/matches")
    hot = ledger.hot_runs(base, run_keys)
    marked = mark_first(base, rate, "_h", "transaction_id")

    h = F.col("_h")
    kind = F.when(F.col("_marked"), kind_of(h))
    u = draw_of(h)
    is_kind = {i: F.coalesce(kind == i, F.lit(False)) for i in range(5)}
    high_amount_c = F.lit(5000000) + F.floor(u * 5000000 / 65536).cast("bigint")
    unusual = F.when(F.col("account_type_acct") == "credit", F.lit("ATM Withdrawal")) \
        .otherwise(F.lit("Unusual Transaction"))
    rewritten = marked.withColumns({
        "_kind": kind,
        "_u": u,
        "_new_c": F.when(is_kind[0], high_amount_c).otherwise(cents("amount")),
        "transaction_type": F.when(is_kind[2], F.lit("withdrawal"))
                             .when(is_kind[3], unusual).otherwise(F.col("transaction_type")),
        "is_foreign": F.when(is_kind[1], F.lit(True)).otherwise(F.col("is_foreign")),
        "is_high_risk_country": F.when(is_kind[1], F.lit(True))
                                 .otherwise(F.col("is_high_risk_country")),
        "location": F.when(is_kind[1], _pick(HIGH_RISK_COUNTRIES, u)).otherwise(F.col("location")),
        "merchant": F.when(is_kind[4], _pick(BLACKLISTED_MERCHANTS, u)).otherwise(F.col("merchant")),
        "is_fraud": F.col("_marked"),
        "fraud_reasons": F.when(F.col("_marked"), kind_name(kind)).otherwise(F.lit("")),
    })

    credit = F.coalesce(F.col("transaction_type").isin(list(ledger.CREDIT_TYPES)), F.lit(False))
    amount_c = F.coalesce(F.col("_new_c"), F.lit(0).cast("bigint"))
    drain = F.coalesce(F.col("_kind") == 2, F.lit(False))
    high = F.coalesce(F.col("_kind") == 0, F.lit(False))
    zero = F.lit(0).cast("bigint")
    # Balances with every drain at zero: for a drain row, the balance before
    # it, short of the earlier drains.
    before_drains = ledger.with_balances(ledger.running(
        rewritten.withColumns({
            "_credit": credit,
            "_amt": F.when(drain, zero).otherwise(amount_c),
            "_delta": F.when(drain, zero)
                       .when(credit, amount_c if credits_add else zero).otherwise(-amount_c),
        }), run_keys, hot), F.col("balance"))
    drains_in = (before_drains.where(drain)
                 .select(*run_keys, "seq",
                         cents("closing_balance").alias("_before_c"),
                         (F.lit(9000) + F.col("_u") % 1001).alias("_share")))
    key_types = {f.name: f.dataType for f in drains_in.schema.fields}
    # only the drains themselves, about a hundredth of the rows, are written
    drains = materialize(drains_in.repartition(*run_keys).sortWithinPartitions(*run_keys, "seq")
                         .mapInPandas(_fold_drains(run_keys), _drain_schema(run_keys, key_types)), f"{work}/drains")

    with_drains = (before_drains.join(drains, [*run_keys, "seq"], "left")
                   .withColumn("_final_c", F.when(drain, F.col("_drain_c")).otherwise(F.col("_new_c")))
                   .withColumn("amount", F.when(drain | high, from_cents("_final_c"))
                               .otherwise(F.col("amount"))))
    final_c = F.coalesce(F.col("_final_c"), zero)
    final = ledger.with_balances(ledger.running(
        with_drains.drop("_rel", "seq", "opening_balance", "closing_balance").withColumns({
            "_credit": credit,
            "_amt": final_c,
            "_delta": F.when(credit, final_c if credits_add else zero).otherwise(-final_c),
        }), run_keys, hot), F.col("balance"))
    return final.select(
        "transaction_id", "account_id", F.col("account_type_acct").alias("account_type"),
        "timestamp", "amount", "transaction_type", "merchant", "location", "is_foreign",
        "is_high_risk_country", "opening_balance", "closing_balance", "is_fraud",
        "fraud_reasons", "customer_id", "account_number", "balance", "created_at_acct")
