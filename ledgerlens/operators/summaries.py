"""Aggregate reports over the landed and wide tables.

Every report is one or two grouped aggregations. Spark aggregates partially
inside each task before shuffling, so a merchant, location or account that
holds a large share of the rows costs one partial row per task rather than a
hot reducer. Rule statistics over the wide table are computed in a single
pass that sums one indicator per rule (or pair of rules) and unpivots the
sums afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import cents, from_cents
from ledgerlens.functions.timestamps import parse_wallclock
from ledgerlens.operators.ledger import CREDIT_TYPES
from ledgerlens.operators.quantiles import valid_number
from ledgerlens.operators.rules import (
    BLACKLISTED_LOCATIONS, BLACKLISTED_MERCHANTS, Rule, flagged_marker,
)


def _valid_amount() -> Column:
    return F.when(valid_number(F.col("amount")), F.col("amount"))


def _count_true(c: Column) -> Column:
    return F.count(F.when(c, F.lit(1)))


def daily_summary(wide: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per day of event time: wide rows, amount total, flagged and labelled rows."""
    return (wide.groupBy(F.to_date(parse_wallclock("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(_valid_amount()).alias("amount_total"),
                 _count_true(flagged_marker(rules)).alias("flagged"),
                 _count_true(F.col("is_fraud")).alias("labelled")))


def top_accounts(flagged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most flagged rows, ties broken by account id.

    The ordering runs as a top-k: each task keeps its best ``k`` and only
    those are merged.
    """
    counts = (flagged.where(F.col("account_id").isNotNull())
              .groupBy("account_id").agg(F.count(F.lit(1)).alias("flagged_rows")))
    top = counts.orderBy(F.col("flagged_rows").desc(), F.col("account_id").asc()).limit(k)
    ranked = Window.orderBy(F.col("flagged_rows").desc(), F.col("account_id").asc())
    return top.select(F.row_number().over(ranked).alias("rank"), "account_id", "flagged_rows")


def merchant_summary(transactions: DataFrame,
                     blacklist: Sequence[str] = BLACKLISTED_MERCHANTS) -> DataFrame:
    """Per exact merchant string: rows, labelled rows, amount total, blacklisted."""
    return (transactions.groupBy("merchant")
            .agg(F.count(F.lit(1)).alias("rows"),
                 _count_true(F.col("is_fraud")).alias("labelled"),
                 F.sum(_valid_amount()).alias("amount_total"))
            .withColumn("blacklisted",
                        F.coalesce(F.col("merchant").isin(list(blacklist)), F.lit(False))))


def location_summary(transactions: DataFrame,
                     blacklist: Sequence[str] = BLACKLISTED_LOCATIONS) -> DataFrame:
    """Per exact location: rows, foreign rows, high-risk foreign rows, blacklisted."""
    return (transactions.groupBy("location")
            .agg(F.count(F.lit(1)).alias("rows"),
                 _count_true(F.col("is_foreign")).alias("foreign"),
                 _count_true(F.col("is_foreign") & F.col("is_high_risk_country")).alias("high_risk"))
            .withColumn("blacklisted",
                        F.coalesce(F.col("location").isin(list(blacklist)), F.lit(False))))


def account_activity(transactions: DataFrame) -> DataFrame:
    """Per non-null account id: rows, debit and credit totals, event span, merchants."""
    credit = F.coalesce(F.col("transaction_type").isin(list(CREDIT_TYPES)), F.lit(False))
    amount_c = cents("amount")
    t = parse_wallclock("timestamp")
    return (transactions.where(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum(F.when(~credit, amount_c)), F.lit(0)).alias("_debit"),
                 F.coalesce(F.sum(F.when(credit, amount_c)), F.lit(0)).alias("_credit"),
                 F.min(t).alias("first_event"), F.max(t).alias("last_event"),
                 F.count_distinct("merchant").alias("merchants"))
            .select("account_id", "rows", from_cents("_debit").alias("debit_total"),
                    from_cents("_credit").alias("credit_total"),
                    "first_event", "last_event", "merchants"))


def customer_exposure(transactions: DataFrame, accounts: DataFrame,
                      customers: DataFrame) -> DataFrame:
    """Per customer: distinct accounts, their starting balances, their transactions."""
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    owned = (accounts.where(F.col("customer_id").isNotNull())
             .select("customer_id", "account_id", "balance").distinct())
    per_customer = (owned.groupBy("customer_id")
                    .agg(F.count_distinct("account_id").alias("accounts"),
                         F.sum("balance").alias("starting_balance_total")))
    per_account = (transactions.where(F.col("account_id").isNotNull())
                   .groupBy("account_id").agg(F.count(F.lit(1)).alias("_n")))
    links = owned.where(F.col("account_id").isNotNull()).select("customer_id", "account_id").distinct()
    txn_per_customer = (links.join(per_account, "account_id")
                        .groupBy("customer_id").agg(F.sum("_n").alias("transactions")))
    return (ids.join(per_customer, "customer_id", "left")
            .join(txn_per_customer, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("accounts", F.lit(0)).alias("accounts"),
                    F.coalesce("starting_balance_total", F.lit(0.0)).alias("starting_balance_total"),
                    F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions")))


def account_day_velocity(transactions: DataFrame) -> DataFrame:
    """Per account and calendar day of event time: rows, amount total, largest amount."""
    t = parse_wallclock("timestamp")
    return (transactions.where(F.col("account_id").isNotNull() & t.isNotNull())
            .groupBy("account_id", F.to_date(t).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(_valid_amount()).alias("amount_total"),
                 F.max(_valid_amount()).alias("max_amount")))


def rule_hits(wide: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: its number, message and the wide rows it fires on."""
    sums = wide.agg(*[_count_true(r.flag()).alias(f"_r{r.number}") for r in rules])
    entries = [F.struct(F.lit(r.number).alias("rule"), F.lit(r.message).alias("message"),
                        F.col(f"_r{r.number}").alias("rows")) for r in rules]
    return sums.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def rule_overlaps(wide: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows on which each pair of rules (a <= b) fires together; a = b counts one rule."""
    flags = wide.select(*[r.flag().alias(f"_f{r.number}") for r in rules])
    pairs = [(a.number, b.number) for i, a in enumerate(rules) for b in rules[i:]]
    sums = flags.agg(*[_count_true(F.col(f"_f{a}") & F.col(f"_f{b}")).alias(f"_p{a}_{b}")
                       for a, b in pairs])
    entries = [F.struct(F.lit(a).alias("rule_a"), F.lit(b).alias("rule_b"),
                        F.col(f"_p{a}_{b}").alias("rows")) for a, b in pairs]
    return sums.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def rule_recall(wide: DataFrame, rules: Sequence[Rule], by: str = "fraud_reasons") -> DataFrame:
    """Per value of ``by``: rows, rows each rule catches, rows any rule catches."""
    return (wide.groupBy(by)
            .agg(F.count(F.lit(1)).alias("rows"),
                 *[_count_true(r.flag()).alias(f"r{r.number}") for r in rules],
                 _count_true(flagged_marker(rules)).alias("any_rule")))


def label_confusion(wide: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows per combination of the fraud label and the rule verdict."""
    return (wide.groupBy("is_fraud", flagged_marker(rules).alias("flagged"))
            .agg(F.count(F.lit(1)).alias("rows")))


def flag_rate_by(wide: DataFrame, rules: Sequence[Rule], by: str = "account_type_acct") -> DataFrame:
    """Per value of ``by``: rows, flagged rows, labelled rows."""
    return (wide.groupBy(by)
            .agg(F.count(F.lit(1)).alias("rows"),
                 _count_true(flagged_marker(rules)).alias("flagged"),
                 _count_true(F.col("is_fraud")).alias("labelled")))


def rule_precision(wide: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per rule: the rows it fires on, the labelled rows among them, and their share.

    ``precision`` is labelled over fired, null when the rule fires on no row.
    Together with :func:`rule_recall` this measures the rules against the
    injected labels. One pass sums two indicators per rule.
    """
    label = F.coalesce(F.col("is_fraud"), F.lit(False))
    sums = wide.agg(*[c for r in rules for c in (
        _count_true(r.flag()).alias(f"_f{r.number}"),
        _count_true(r.flag() & label).alias(f"_l{r.number}"))])
    entries = [F.struct(F.lit(r.number).alias("rule"), F.lit(r.message).alias("message"),
                        F.col(f"_f{r.number}").alias("fired"),
                        F.col(f"_l{r.number}").alias("labelled")) for r in rules]
    return (sums.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
            .withColumn("precision", F.when(F.col("fired") > 0,
                                            F.col("labelled") / F.col("fired"))))
