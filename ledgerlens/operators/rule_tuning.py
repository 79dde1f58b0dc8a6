"""Better limits for the screening rules, and candidates for new ones, from labelled transactions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import amount_or_null, is_finite
from ledgerlens.operators import rules as R
from ledgerlens.operators.running_totals import running_totals
from ledgerlens.session import materialize

PATTERN_COLUMNS = ("transaction_type", "account_type_acct", "merchant", "location", "is_foreign", "is_high_risk_country")


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def best_limits(labelled: DataFrame, threshold: float | None, folder: str, weight: str = "copies",
                ranges: int | None = None) -> DataFrame:
    """The limit at which each rule with a numeric limit has the best F1 score against the fraud label.

    Every value that occurs is tried as a limit. ``labelled`` holds transactions
    that count ``weight`` times each; those without a label are left out.
    ``threshold`` is the present limit of the high-amount rule. Between equal
    scores, the limit that fires least wins, then the lowest. The rows collapse
    to one per value, whose running totals say what each limit catches; they
    are written below ``folder``, a fresh folder that all executors share.
    """
    closing, amount = amount_or_null("closing_balance"), amount_or_null("amount")
    credit = F.coalesce((F.col("account_type") == "credit") & F.col("transaction_type").isin(list(R.CREDIT_WITHDRAWAL_TYPES)), F.lit(False))
    # a rule fires on the values before its limit: the lower balances, the higher amounts
    tried = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), value.alias("at"), applies.alias("applies"))
        for rule, value, applies in ((1, closing, F.lit(True)), (4, -amount, F.lit(True)), (6, -amount, credit))]))
    rows = labelled.where("is_fraud is not null").select(tried.alias("_r"), "is_fraud", F.col(weight).alias("_w")).select("_r.*", "is_fraud", "_w")
    fires, none = F.col("applies") & F.col("at").isNotNull(), F.lit(0)
    values = materialize(rows.groupBy("rule", "at").agg(
        F.sum(F.when(fires, F.col("_w")).otherwise(none)).alias("_n"),
        F.sum(F.when(fires & F.col("is_fraud"), F.col("_w")).otherwise(none)).alias("_f"),
        F.sum(F.when(F.col("is_fraud"), F.col("_w")).otherwise(none)).alias("_frauds")), f"{folder}/values")
    present = F.when(F.col("rule") == 1, F.lit(R.LOW_BALANCE_LIMIT)).when(
        F.col("rule") == 4, -F.lit(threshold).cast("double")).otherwise(F.lit(-R.CREDIT_WITHDRAWAL_LIMIT))
    now = F.coalesce(F.col("at") < present, F.lit(False))
    overall = values.groupBy("rule").agg(
        F.sum("_frauds").alias("_all"), F.sum(F.when(now, F.col("_n")).otherwise(none)).alias("_fired_now"),
        F.sum(F.when(now, F.col("_f")).otherwise(none)).alias("_caught_now"))
    ran = running_totals(values.where("at is not null"), ["rule"], [F.col("at")], f"{folder}/totals",
                         {"_fired": F.col("_n"), "_caught": F.col("_f")}, ranges=ranges)
    scored = (ran.where(is_finite("at")).join(F.broadcast(overall), "rule")
              .withColumns({"fired": F.col("_fired") - F.col("_n"), "caught": F.col("_caught") - F.col("_f"),
                            "best_limit": F.when(F.col("rule") == 1, F.col("at")).otherwise(-F.col("at")) + F.lit(0.0)})
              .withColumn("f1", _ratio(2 * F.col("caught"), F.col("fired") + F.col("_all"))))
    kept = F.struct("best_limit", "fired", "caught", "f1", "_all", "_fired_now", "_caught_now")
    best = scored.groupBy("rule").agg(F.max_by(kept, F.struct("f1", -F.col("fired"), -F.col("best_limit"))).alias("_b")).select("rule", "_b.*")
    return best.select(
        "rule", "best_limit", "fired", "caught", _ratio(F.col("caught"), F.col("fired")).alias("precision"),
        _ratio(F.col("caught"), F.col("_all")).alias("recall"), "f1",
        _ratio(2 * F.col("_caught_now"), F.col("_fired_now") + F.col("_all")).alias("current_f1"))


def _pattern(columns: Sequence[str], asked: Sequence[str], source: str = "") -> Column:
    """A pattern that asks for the values of ``asked`` and leaves the other columns open (null)."""
    dtype = {"is_foreign": "boolean", "is_high_risk_country": "boolean"}
    return F.struct(*[(F.col(source + c) if c in asked else F.lit(None).cast(dtype.get(c, "string"))).alias(c) for c in columns])


def _patterns(columns: Sequence[str], longest: int, source: str = "") -> Column:
    """All patterns of up to ``longest`` conditions that a row matches; a missing value is no condition."""
    subsets = [s for n in range(1, longest + 1) for s in combinations(columns, n)]
    return F.array_compact(F.array(*[
        F.when(F.forall(F.array(*[F.col(source + c).isNotNull() for c in s]), lambda there: there), _pattern(columns, s, source))
        for s in subsets]))


def fraud_patterns(missed: DataFrame, folder: str, least_fraud: int = 5, least_precision: float = 0.5,
                   longest: int = 3, columns: Sequence[str] = PATTERN_COLUMNS) -> DataFrame:
    """The shortest combinations of exact values that mark fraud among labelled rows that no rule catches.

    A pattern qualifies with at least ``least_fraud`` fraudulent transactions
    that make up at least ``least_precision`` of those it matches. Longer ones
    are left out when a part of them qualifies by itself. Transactions are
    counted by id, each once. Nearly all ids have one row, so these are counted
    per set of values before patterns are formed; only ids with several rows
    are followed one by one. Most patterns never occur in enough frauds, so
    these are looked for among the frauds alone and only the others are counted
    over all rows: a task holds counts of patterns that may qualify, not of all
    that its rows match. Intermediate tables are written below ``folder``, a
    fresh folder that all executors share.
    """
    rows = materialize(missed.where("transaction_id is not null and is_fraud is not null").select(
        *columns, "transaction_id", F.col("is_fraud").alias("_fraud")), f"{folder}/rows")
    matches = F.explode(_patterns(columns, longest)).alias("pattern")
    # rows are at least as many as ids, so no pattern that qualifies is missing here
    possible = materialize(
        rows.where("_fraud").groupBy(*columns).agg(F.count(F.lit(1)).alias("f")).select(matches, "f")
        .groupBy("pattern").agg(F.sum("f").alias("f")).where(F.col("f") >= least_fraud).select("pattern"), f"{folder}/possible")
    several = materialize(rows.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("transaction_id"),
                          f"{folder}/several")
    single = (rows.join(several, "transaction_id", "left_anti").groupBy(*columns)
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("_fraud").alias("f")).select(matches, "n", "f")
              .join(possible, "pattern", "left_semi"))
    followed = (rows.join(several, "transaction_id", "left_semi").select(matches, "transaction_id", "_fraud")
                .join(possible, "pattern", "left_semi")
                .groupBy("pattern", "transaction_id").agg(F.max("_fraud").alias("_fraud"))
                .select("pattern", F.lit(1).cast("bigint").alias("n"), F.col("_fraud").cast("bigint").alias("f")))
    counted = single.unionByName(followed).groupBy("pattern").agg(F.sum("n").alias("transactions"), F.sum("f").alias("fraud"))
    good = materialize(counted.where((F.col("fraud") >= least_fraud) & (F.col("fraud") >= least_precision * F.col("transactions"))),
                       f"{folder}/qualifying")
    parts = good.select(F.col("pattern").alias("_whole"), F.explode(_patterns(columns, longest - 1, "pattern.")).alias("pattern")).where(
        "pattern != _whole")
    longer = parts.join(good.select("pattern"), "pattern", "left_semi").select(F.col("_whole").alias("pattern")).distinct()
    return good.join(longer, "pattern", "left_anti").select(
        "pattern.*", "transactions", "fraud", (F.col("fraud") / F.col("transactions")).alias("precision"))
