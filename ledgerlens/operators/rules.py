"""Screening rules: predicates over a wide row, with a message each.

A rule is data: a number, a name, the message shown when it fires, and a
predicate ``Column``. Comparisons are strict and string matches exact (case
and spaces count). A missing operand makes a rule false: NaN amounts are
turned into null first (Spark orders NaN above every number), and every
predicate is wrapped in ``coalesce(..., false)``.

All rules are row-local except the high-amount rule, whose threshold is a
table-wide percentile; callers compute it once (see
:mod:`ledgerlens.operators.quantiles`) or supply a fixed one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import amount_or_null

# Merchants and places screened by rules 2 and 3, as exact strings.
BLACKLISTED_MERCHANTS = ("Vision Corp", "Pinnacle Ltd", "Omega LLC")
BLACKLISTED_LOCATIONS = ("Lakeview", "Springfield", "Newport")

LOW_BALANCE_LIMIT = 1000.0
CREDIT_WITHDRAWAL_LIMIT = 3000.0
CREDIT_WITHDRAWAL_TYPES = ("withdrawal", "payment")
HIGH_AMOUNT_QUANTILE = 0.95
DEFAULT_FIXED_THRESHOLD = 5000.0

# The reason text of each rule, in rule order; these are output data.
MESSAGES = {
    1: "Closing balance < ₹1000",
    2: "Blacklisted merchant",
    3: "Blacklisted location",
    4: "High transaction amount (>95th percentile)",
    5: "Foreign + High-risk country",
    6: "Unusual withdrawal on credit account",
}

FLAG_COLUMNS = {
    1: "flag_low_balance",
    2: "flag_blacklisted_merchant",
    3: "flag_blacklisted_location",
    4: "flag_high_amount",
    5: "flag_high_risk_foreign",
    6: "flag_credit_withdrawal",
}


@dataclass(frozen=True)
class Rule:
    """One screening rule.

    ``predicate`` is the exact rule; ``prefilter`` a plain comparison that
    holds whenever the rule does, written so Spark can push it into the
    Parquet scan and skip row groups before the exact rule is evaluated.
    """

    number: int
    name: str
    message: str
    predicate: Column
    prefilter: Column

    def flag(self) -> Column:
        """The predicate with a missing operand read as false."""
        return F.coalesce(self.predicate, F.lit(False))


def default_rules(threshold: float | None, account_type: str = "account_type_txn",
                  merchants: Sequence[str] = BLACKLISTED_MERCHANTS,
                  locations: Sequence[str] = BLACKLISTED_LOCATIONS,
                  low_balance: float = LOW_BALANCE_LIMIT,
                  credit_limit: float = CREDIT_WITHDRAWAL_LIMIT) -> list[Rule]:
    """The six screening rules; ``threshold`` is the high-amount limit.

    A null threshold (no amounts at all) makes the high-amount rule false.
    ``account_type`` names the column holding the account type the credit
    rule reads.
    """
    amount = amount_or_null(F.col("amount"))
    closing = amount_or_null(F.col("closing_balance"))
    limit = F.lit(threshold).cast("double")
    merchant = F.col("merchant").isin(list(merchants))
    location = F.col("location").isin(list(locations))
    foreign = (F.col("is_foreign") == F.lit(True)) & (F.col("is_high_risk_country") == F.lit(True))
    credit = ((F.col(account_type) == F.lit("credit"))
              & F.col("transaction_type").isin(list(CREDIT_WITHDRAWAL_TYPES)))
    return [
        Rule(1, FLAG_COLUMNS[1], MESSAGES[1], closing < F.lit(low_balance),
             F.col("closing_balance") < F.lit(low_balance)),
        Rule(2, FLAG_COLUMNS[2], MESSAGES[2], merchant, merchant),
        Rule(3, FLAG_COLUMNS[3], MESSAGES[3], location, location),
        Rule(4, FLAG_COLUMNS[4], MESSAGES[4], amount > limit,
             F.col("amount") > limit if threshold is not None else F.lit(False)),
        Rule(5, FLAG_COLUMNS[5], MESSAGES[5], foreign, foreign),
        Rule(6, FLAG_COLUMNS[6], MESSAGES[6], credit & (amount > F.lit(credit_limit)),
             credit & (F.col("amount") > F.lit(credit_limit))),
    ]


def with_flags(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add one boolean column per rule, named after the rule."""
    return df.withColumns({r.name: r.flag() for r in rules})


def any_flag(rules: Sequence[Rule]) -> Column:
    out = F.lit(False)
    for r in rules:
        out = out | F.col(r.name)
    return out


def reason(rules: Sequence[Rule]) -> Column:
    """Messages of the fired rules, in rule order, joined by ``"; "``."""
    return F.concat_ws("; ", *[F.when(F.col(r.name), F.lit(r.message)) for r in rules])


def any_prefilter(rules: Sequence[Rule]) -> Column:
    out = F.lit(False)
    for r in rules:
        out = out | r.prefilter
    return out


def screen(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows on which any rule fires, with a ``reason``; the flag columns dropped.

    The rules' plain conditions are applied first, so they reach the scan.
    """
    flagged = with_flags(df.where(any_prefilter(rules)), rules)
    names = [r.name for r in rules]
    return (flagged.where(any_flag(rules))
            .withColumn("reason", reason(rules))
            .drop(*names))


def flagged_marker(rules: Sequence[Rule]) -> Column:
    """True when some rule fires, evaluated inline without helper columns."""
    out = F.lit(False)
    for r in rules:
        out = out | r.flag()
    return out
