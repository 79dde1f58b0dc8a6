"""Running balances per account, recomputed from the starting balance.

Each transaction row is matched with every account row of equal
``account_id``; each distinct (account_id, starting balance) runs its own
balance over its matched rows in event-time order: ``t`` (nulls last), then
``transaction_id``, then ``amount`` (nulls last). Money is carried in exact
whole cents.

Two modes:

* default: ``deposit`` and ``payment`` leave the balance unchanged and the
  opening is back-computed as closing minus amount; every other type, null
  included, subtracts the amount;
* ``credits_add``: deposits and payments add the amount.

In both, opening = closing - amount for deposits and payments and
closing + amount otherwise. A null or NaN amount counts as 0; a null
starting balance makes both balances null.

**Scale.** A running sum is a window ordered within an account, and one
account may hold a large share of all rows. Accounts with more than a bound of
rows are found by a partial count, and their rows are summed in sorted ranges
instead (:mod:`ledgerlens.operators.running_totals`), so even a burst within one
minute is spread over several tasks. The changes to a balance do not depend on
where it starts, so the sums run once per account id over the transactions
alone, before the join with the account rows; each matching account row then
adds its own starting balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import cents, from_cents
from ledgerlens.functions.timestamps import parse_wallclock
from ledgerlens.operators.running_totals import running_totals
from ledgerlens.session import materialize, run_folder

CREDIT_TYPES = ("deposit", "payment")


# Rows of a run are ordered by event time, transaction id and amount; rows
# still tied are put in a fixed order by the remaining landed fields, so a
# re-run (or another engine) gives the same balances.
ORDER = ["_t", "transaction_id", "amount", "transaction_type", "timestamp",
         "reported_opening", "reported_closing", "merchant", "location", "account_type_txn",
         "is_foreign", "is_high_risk_country", "is_fraud", "fraud_reasons"]


def order_columns() -> list[Column]:
    """The order of rows within an account run, as sort expressions (nulls last)."""
    return [F.col(c).asc_nulls_last() for c in ORDER]


def order_key() -> Column:
    """A struct that sorts like :func:`order_columns`, for ``min_by``/``max_by``."""
    parts = []
    for c in ORDER:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


_REPORTED = {"opening_balance": "reported_opening", "closing_balance": "reported_closing",
             "account_type": "account_type_txn"}


def is_credit(transaction_type: str) -> Column:
    """Whether the type is a deposit or payment; a missing type is not."""
    return F.coalesce(F.col(transaction_type).isin(list(CREDIT_TYPES)), F.lit(False))


def prepare_transactions(transactions: DataFrame, credits_add: bool = False) -> DataFrame:
    """Transactions with parsed time, amount in cents and the signed balance change."""
    amount_c = F.coalesce(cents("amount"), F.lit(0))
    credit = is_credit("transaction_type")
    change = F.when(credit, amount_c if credits_add else F.lit(0)).otherwise(-amount_c)
    return (transactions.where(F.col("account_id").isNotNull())
            .withColumns({"_t": parse_wallclock("timestamp"), "_amt": amount_c,
                          "_credit": credit, "_delta": change}))


HOT_RUN_ROWS = 1_000_000


def hot_runs(rows: DataFrame, run_keys: list[str], hot_rows: int = HOT_RUN_ROWS) -> DataFrame | None:
    """The keys of runs with more than ``hot_rows`` rows, at most ``n / hot_rows`` of them; None if there are none."""
    keys = materialize(rows.groupBy(*run_keys).agg(F.count(F.lit(1)).alias("_run_rows"))
                       .where(F.col("_run_rows") > hot_rows).select(*run_keys),
                       f"{run_folder(rows.sparkSession, 'running')}/hot-runs")
    return None if keys.isEmpty() else keys


def running(rows: DataFrame, run_keys: list[str], hot: DataFrame | None, ranges: int | None = None) -> DataFrame:
    """Running sums of ``_delta`` within each run, in event-time order.

    ``rows`` carries the run key columns and those that order a run (see
    :func:`prepare_transactions`). Adds ``_rel`` (the sum of changes up to and
    including the row, in cents) and ``seq`` (the row's zero-based position in
    its run). The runs that ``hot`` lists (see :func:`hot_runs`) are spread over
    sorted ranges.
    """
    cold, busy = _running_parts(rows, run_keys, hot, ranges)
    return cold if busy is None else cold.unionByName(busy)


def _running_parts(rows: DataFrame, run_keys: list[str], hot: DataFrame | None, ranges: int | None
                   ) -> tuple[DataFrame, DataFrame | None]:
    """The running sums of ordinary runs, and those of hot runs, if any."""
    cold = rows if hot is None else rows.join(F.broadcast(hot), run_keys, "left_anti")
    whole = (Window.partitionBy(*run_keys).orderBy(*order_columns())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cold_ran = cold.withColumns({"_rel": F.sum("_delta").over(whole),
                                 "seq": (F.row_number().over(whole) - 1).cast("bigint")})
    if hot is None:
        return cold_ran, None
    busy = running_totals(rows.join(F.broadcast(hot), run_keys, "left_semi"), run_keys, order_columns(),
                          run_folder(rows.sparkSession, "running"), {"_rel": F.col("_delta"), "_place": F.lit(1)}, ranges=ranges)
    return cold_ran, busy.withColumn("seq", (F.col("_place") - 1).cast("bigint")).drop("_place")


def with_balances(rows: DataFrame, start: Column) -> DataFrame:
    """Recomputed balances from a starting balance (double) and the running ``_rel``.

    A null or NaN start gives null balances.
    """
    closing_c = cents(start) + F.col("_rel")
    opening_c = F.when(F.col("_credit"), closing_c - F.col("_amt")).otherwise(closing_c + F.col("_amt"))
    return rows.withColumns({
        "opening_balance": from_cents(opening_c),
        "closing_balance": from_cents(closing_c),
    })


def balance_runs(transactions: DataFrame, accounts: DataFrame, credits_add: bool = False,
                 hot_rows: int = HOT_RUN_ROWS, ranges: int | None = None) -> DataFrame:
    """Every (transaction row, account row) match with recomputed balances.

    Returns the transaction columns (reported balances renamed
    ``reported_opening`` and ``reported_closing``, ``account_type`` renamed
    ``account_type_txn``), the account row's columns (``account_type`` as
    ``account_type_acct``, ``created_at`` as ``created_at_acct``), the
    recomputed ``opening_balance`` and ``closing_balance``, and ``seq``, the
    row's zero-based position in its account run.

    The changes to a balance do not depend on where it starts, so the running
    sums are computed once per account id, straight from the transactions,
    and each matching account row then adds its own starting balance. The few
    account rows of hot accounts are broadcast, so that the rows of a hot
    account stay spread over tasks.
    """
    txn = prepare_transactions(transactions.withColumnsRenamed(_REPORTED), credits_add)
    hot_keys = hot_runs(transactions.where("account_id is not null"), ["account_id"], hot_rows)
    cold, hot = _running_parts(txn, ["account_id"], hot_keys, ranges)
    acct_fields = [c for c in accounts.columns if c != "account_id"]
    starts = accounts.select("account_id", F.struct(*acct_fields).alias("_acct"))
    matched = cold.join(starts, "account_id")
    if hot is not None:
        hot_starts = starts.join(F.broadcast(hot_keys), "account_id", "left_semi")
        matched = matched.unionByName(hot.join(F.broadcast(hot_starts), "account_id"))
    renames = {"account_type": "account_type_acct", "created_at": "created_at_acct"}
    out = with_balances(matched, F.col("_acct.balance"))
    return out.select(
        *[c for c in txn.columns if not c.startswith("_")], "_t",
        *[F.col(f"_acct.{c}").alias(renames.get(c, c)) for c in acct_fields],
        "opening_balance", "closing_balance", "seq")


def matches_per_account_row(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every (transaction row, account row) match, each account row its own run.

    Adds ``_run`` (the account row's number among the rows of its account id),
    so a caller can change one run without touching its twin.
    """
    cols = [c for c in accounts.columns if c != "account_id"]
    place = Window.partitionBy("account_id").orderBy(*cols)
    numbered = accounts.where(F.col("account_id").isNotNull()).select(
        "account_id", (F.row_number().over(place) - 1).alias("_run"), F.struct(*cols).alias("_acct"))
    txn = prepare_transactions(transactions.withColumnsRenamed(_REPORTED))
    renames = {"account_type": "account_type_acct", "created_at": "created_at_acct"}
    return txn.join(numbered, "account_id").select(
        *[c for c in txn.columns], "_run",
        *[F.col(f"_acct.{c}").alias(renames.get(c, c)) for c in cols])


def running_balances(transactions: DataFrame, accounts: DataFrame,
                     credits_add: bool = False, hot_rows: int = HOT_RUN_ROWS) -> DataFrame:
    """One row per match: the transaction with its recomputed balances."""
    runs = balance_runs(transactions, accounts, credits_add, hot_rows=hot_rows)
    return runs.select("transaction_id", "account_id",
                       F.col("account_type_acct").alias("account_type"),
                       "timestamp", "amount", "transaction_type",
                       "opening_balance", "closing_balance")


def _differs(reported: Column, recomputed: Column) -> Column:
    return (F.when(reported.isNull() & recomputed.isNull(), F.lit(False))
            .when(reported.isNull() | recomputed.isNull(), F.lit(True))
            .when(F.isnan(reported) | F.isnan(recomputed), F.lit(True))
            .otherwise(F.abs(reported - recomputed) > F.lit(0.005)))


def reconcile(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Matches whose reported balances disagree with the recomputed ones by over half a cent."""
    runs = balance_runs(transactions, accounts)
    bad = (_differs(F.col("reported_opening"), F.col("opening_balance"))
           | _differs(F.col("reported_closing"), F.col("closing_balance")))
    return runs.where(bad).select(
        "transaction_id", "account_id",
        "reported_opening", "reported_closing",
        F.col("opening_balance").alias("recomputed_opening"),
        F.col("closing_balance").alias("recomputed_closing"))


def latest_balances(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each (account_id, balance) run's balance after its last transaction.

    The closing balance of the last row is the start plus the sum of all
    changes, so no window is needed. Transactions are aggregated per account
    before the join, partially on the map side, so a busy account sends only a
    few rows to its task.
    """
    txn = prepare_transactions(transactions.withColumnsRenamed(_REPORTED))
    runs = (accounts.where(F.col("account_id").isNotNull())
            .select("account_id", "balance").distinct())
    totals = (txn.groupBy("account_id")
              .agg(F.count(F.lit(1)).alias("transactions"),
                   F.sum("_delta").alias("_total"),
                   F.max_by("timestamp", order_key()).alias("last_timestamp")))
    return totals.join(runs, "account_id").select("account_id", "balance", "transactions", "last_timestamp",
                      from_cents(cents("balance") + F.col("_total")).alias("closing_balance"))


def first_overdraft(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per (account_id, balance) run that goes negative, the first row where it does."""
    runs = balance_runs(transactions, accounts)
    neg = runs.where(F.col("closing_balance") < 0)
    first = (neg.groupBy("account_id", "balance")
             .agg(F.min_by(F.struct("transaction_id", "timestamp", "closing_balance", "seq"),
                           F.col("seq")).alias("_f")))
    return first.select("account_id", "balance", "_f.transaction_id", "_f.timestamp",
                        "_f.closing_balance", F.col("_f.seq").alias("rows_before"))


def reconciliation_by_account(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per (account_id, balance) run: rows, rows whose reported balances disagree
    with the recomputed ones, and the largest closing-balance gap.

    The gap is taken over rows where both closing balances are numbers.
    """
    runs = balance_runs(transactions, accounts)
    bad = (_differs(F.col("reported_opening"), F.col("opening_balance"))
           | _differs(F.col("reported_closing"), F.col("closing_balance")))
    both = (F.col("reported_closing").isNotNull() & ~F.isnan("reported_closing")
            & F.col("closing_balance").isNotNull())
    gap = F.when(both, F.abs(F.col("reported_closing") - F.col("closing_balance")))
    return (runs.groupBy("account_id", "balance")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(bad, 1)).alias("mismatched_rows"),
                 F.max(gap).alias("max_closing_gap")))
