"""Boundary cases of the rules, the percentile and the balances, plus plan checks."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import ledger, rules
from ledgerlens.operators.quantiles import exact_quantile, exact_quantiles
from ledgerlens.plans import ledger as ledger_jobs
from ledgerlens.plans import screening

RULE_COLUMNS = ("id int, account_type_txn string, transaction_type string, amount double, "
                "closing_balance double, merchant string, location string, "
                "is_foreign boolean, is_high_risk_country boolean")

# Made-up rows, each sitting on one edge of a rule, with the high-amount limit at 5000.
RULE_CASES = [
    (1, "savings", "purchase", 100.0, 1000.00, "Shop", "Town", False, False, set()),
    (2, "savings", "purchase", 100.0, 999.99, "Shop", "Town", False, False, {1}),
    (3, "savings", "purchase", 100.0, 5000.0, "Omega LLC", "Town", False, False, {2}),
    (4, "savings", "purchase", 100.0, 5000.0, "Shop", "Newport", False, False, {3}),
    (5, "savings", "purchase", 100.0, 5000.0, "omega llc", "East Newport", False, False, set()),
    (6, "savings", "withdrawal", 5000.00, 5000.0, "Shop", "Town", False, False, set()),
    (7, "savings", "withdrawal", 5000.01, 5000.0, "Shop", "Town", False, False, {4}),
    (8, "savings", "purchase", 100.0, 5000.0, "Shop", "Iran", True, False, set()),
    (9, "savings", "purchase", 100.0, 5000.0, "Shop", "Town", True, True, {5}),
    (10, "credit", "payment", 3000.00, 5000.0, "Shop", "Town", False, False, set()),
    (11, "credit", "payment", 3000.01, 5000.0, "Shop", "Town", False, False, {6}),
    (12, "credit", "ATM Withdrawal", 4000.0, 5000.0, "Shop", "Town", False, False, set()),
    (13, "credit", "withdrawal", 9000.0, -50.0, "Vision Corp", "Lakeview", True, True,
     {1, 2, 3, 4, 5, 6}),
    (14, None, None, None, None, None, None, None, None, set()),
    (15, None, None, None, 10.0, None, None, None, None, {1}),
    (16, "credit", "withdrawal", float("nan"), 5000.0, "Shop", "Town", False, False, set()),
    (17, "savings", "purchase", 100.0, float("nan"), "Vision Corp ", "newport", False, None, set()),
]


def test_rule_edges(spark):
    df = spark.createDataFrame([c[:-1] for c in RULE_CASES], RULE_COLUMNS)
    rs = rules.default_rules(5000.0)
    got = {r.id: {n for n in range(1, 7) if r[rules.FLAG_COLUMNS[n]]}
           for r in rules.with_flags(df, rs).collect()}
    assert got == {c[0]: c[-1] for c in RULE_CASES}


def test_reason_lists_fired_rules_in_order(spark):
    df = spark.createDataFrame([c[:-1] for c in RULE_CASES], RULE_COLUMNS)
    out = {r.id: r.reason for r in rules.screen(df, rules.default_rules(5000.0)).collect()}
    expected = {c[0]: "; ".join(rules.MESSAGES[n] for n in sorted(c[-1]))
                for c in RULE_CASES if c[-1]}
    assert out == expected
    assert all(out.values())


@pytest.mark.parametrize("values,threshold", [
    (list(range(1, 11)), 9.55),
    ([7, 7, 7], 7.0),
    ([42], 42.0),
    ([1, 2, None, float("nan")], 1.95),
    ([], None),
])
def test_percentile_edges(spark, values, threshold):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "amount double")
    got = exact_quantile(df, "amount", 0.95)
    if threshold is None:
        assert got is None
    else:
        assert math.isclose(got, threshold, rel_tol=1e-12)


def test_percentile_with_a_dominant_value_and_extremes(spark):
    # made-up values: one value held by a third of the rows, plus extreme magnitudes
    values = [100.0] * 3000 + [float(i) for i in range(6000)] + [-1e300, 1e300, 5e-324, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "amount double")
    res = exact_quantiles(df, "amount", [0.0, 0.25, 0.5, 0.95, 1.0])
    ordered = sorted(values)
    n = len(ordered)
    for q, got in zip([0.0, 0.25, 0.5, 0.95, 1.0], next(iter(res.values.values()))):
        pos = (n - 1) * q
        lo, hi = math.floor(pos), min(math.floor(pos) + 1, n - 1)
        want = ordered[lo] + (ordered[hi] - ordered[lo]) * (pos - lo)
        assert got == want or math.isclose(got, want, rel_tol=1e-12)


def test_grouped_percentiles_keep_null_and_empty_groups(spark):
    rows = [("a", 1.0), ("a", 3.0), (None, 5.0), ("b", None), ("b", float("nan"))]
    df = spark.createDataFrame(rows, "g string, amount double")
    res = exact_quantiles(df, "amount", [0.5], by=["g"])
    assert res.counts == {("a",): 2, (None,): 1, ("b",): 0}
    assert res.values[("a",)] == [2.0] and res.values[(None,)] == [5.0]
    assert res.values[("b",)] == [None]


BALANCE_ROWS = [  # made-up account history starting at 5000
    ("T1", "purchase", 100.0), ("T2", "deposit", 500.0), ("T3", "payment", 200.0),
    ("T4", "withdrawal", 4000.0), ("T5", "ATM Withdrawal", 1000.0),
]


@pytest.mark.parametrize("credits_add,expected", [
    (False, [(5000, 4900), (4400, 4900), (4700, 4900), (4900, 900), (900, -100)]),
    (True, [(5000, 4900), (4900, 5400), (5400, 5600), (5600, 1600), (1600, 600)]),
])
def test_balance_example(spark, credits_add, expected):
    txn = spark.createDataFrame(
        [(tid, "A", None, f"2026-01-0{i + 1}T10:00:00", amt, typ, None, None, None, None,
          None, None, False, "") for i, (tid, typ, amt) in enumerate(BALANCE_ROWS)],
        schemas.TRANSACTION)
    acct = spark.createDataFrame([("A", "C", "savings", "ACCT1", "2025-01-01", 5000.0)],
                                 schemas.ACCOUNT)
    got = sorted((r.transaction_id, r.opening_balance, r.closing_balance)
                 for r in ledger.running_balances(txn, acct, credits_add).collect())
    assert [(o, c) for _, o, c in got] == [(float(o), float(c)) for o, c in expected]


@pytest.mark.parametrize("ranges,hot_rows", [(1, 0), (7, 0), (40, 0), (None, 5)])
def test_balances_split_across_ranges_match_one_window(spark, sf01, ranges, hot_rows):
    # accounts whose rows are summed in sorted ranges equal one window per account
    from ledgerlens.sources.landed import read_landed
    t = read_landed(spark, sf01)
    txn = ledger.prepare_transactions(t.transactions.withColumnsRenamed(ledger._REPORTED))
    chunked = ledger.running(txn, ["account_id"], ledger.hot_runs(txn, ["account_id"], hot_rows), ranges)
    whole = ledger.running(txn, ["account_id"], None)
    a = sorted(chunked.select("transaction_id", "account_id", "seq", "_rel").collect())
    b = sorted(whole.select("transaction_id", "account_id", "seq", "_rel").collect())
    assert a == b


def test_a_burst_within_one_minute_is_spread_over_tasks(spark):
    """500 made-up rows of one account within a minute, many at the same instant."""
    from ledgerlens.operators.running_totals import running_totals
    from ledgerlens.session import run_folder
    rows = [(f"t{i:03}", "A", None, f"2026-01-01T10:00:{i % 7:02}", 1.0) for i in range(500)]
    txn = ledger.prepare_transactions(spark.createDataFrame(
        [r + (None,) * 9 for r in rows], schemas.TRANSACTION).withColumnsRenamed(ledger._REPORTED))
    folder = run_folder(spark, "burst-test")
    ran = running_totals(txn, ["account_id"], ledger.order_columns(), folder, {"_rel": F.col("_delta")}, ranges=8)
    order = sorted(rows, key=lambda r: (r[3], r[0]))
    assert {r.transaction_id: r._rel for r in ran.collect()} == {r[0]: -100 * (i + 1) for i, r in enumerate(order)}
    sizes = [r["count"] for r in spark.read.parquet(f"{folder}/ranges").groupBy("_range").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 130


def test_hot_and_cold_accounts_together_match_the_reference(spark, sf01):
    # a low bound sends the busiest accounts down the chunked path, the rest not
    from tests.oracle import assert_same
    from ledgerlens.sources.landed import read_landed
    t = read_landed(spark, sf01)
    out = ledger.running_balances(t.transactions, t.accounts, hot_rows=50)
    assert_same(out, sf01, ledger_jobs.RUNNING_BALANCES_SQL)


def test_results_survive_repartitioning(spark, sf01):
    from ledgerlens.operators.enrich import denormalize
    from ledgerlens.sources.landed import read_landed
    t = read_landed(spark, sf01)
    a = denormalize(t.transactions, t.accounts, t.customers)
    b = denormalize(t.transactions.repartition(13), t.accounts.repartition(3), t.customers)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [screening.flag_suspicious_transactions,
                                 ledger_jobs.running_balances,
                                 ledger_jobs.screen_with_recomputed_balances])
def test_plans_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_no_unpartitioned_window_over_transactions(spark, sf001):
    df = ledger_jobs.running_balances(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(account_id" in line, line


def test_weighted_quantile_equals_expanded(spark):
    # made-up (value, copies) pairs, including a value repeated many times
    pairs = [(5.0, 1), (1.0, 3), (7.5, 1000), (2.25, 2), (float("nan"), 4), (None, 2), (9.0, 0)]
    weighted = spark.createDataFrame(pairs, "amount double, copies bigint")
    expanded = spark.createDataFrame([(v,) for v, c in pairs for _ in range(c)], "amount double")
    qs = [0.0, 0.1, 0.5, 0.95, 0.999, 1.0]
    a = exact_quantiles(weighted, "amount", qs, weight="copies")
    b = exact_quantiles(expanded, "amount", qs)
    assert a.counts == b.counts and a.values == b.values


def test_wide_amounts_match_the_join(spark, sf01):
    from ledgerlens.operators.enrich import denormalize, wide_amounts
    from ledgerlens.sources.landed import read_landed
    t = read_landed(spark, sf01)
    direct = (denormalize(t.transactions, t.accounts, t.customers)
              .groupBy("amount").agg(F.count(F.lit(1)).alias("copies")))
    weighted = wide_amounts(t.transactions, t.accounts, t.customers)
    assert direct.exceptAll(weighted).count() == 0 and weighted.exceptAll(direct).count() == 0
