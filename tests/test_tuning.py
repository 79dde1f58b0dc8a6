import itertools
import random

import pytest

from ledgerlens import schemas
from ledgerlens.operators import rule_tuning
from ledgerlens.plans import tuning as P
from ledgerlens.session import run_folder
from tests.oracle import assert_same, normalize

CASES = [(P.best_rule_limits, P.BEST_LIMITS_SQL), (P.suggest_screening_rules, P.FRAUD_PATTERNS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert assert_same(job(spark, sf01), sf01, sql) > 0


def test_best_limits_equal_trying_every_value(spark):
    """Few distinct values, so that scores tie; infinite, missing and repeated ones among them; made up for the test."""
    draw = random.Random(2)
    values = [1.0, 2.0, 3.0, 4.5, 0.0, -7.0, None, float("nan"), float("inf"), float("-inf")]
    rows = [(draw.choice(values), draw.choice(values), draw.choice(["credit", "debit", None]), draw.choice(["payment", "deposit"]),
             draw.choice([True, False, False, None]), draw.randrange(1, 4)) for _ in range(120)]
    df = spark.createDataFrame(rows, "amount double, closing_balance double, account_type string, transaction_type string, "
                                     "is_fraud boolean, copies long")
    rows = [r for r in rows for _ in range(r[5]) if r[4] is not None]
    frauds = sum(r[4] for r in rows)
    holds = {1: lambda r, limit: r[1] is not None and r[1] < limit, 4: lambda r, limit: r[0] is not None and r[0] > limit,
             6: lambda r, limit: r[0] is not None and r[0] > limit and r[2:4] == ("credit", "payment")}

    def score(rule, limit):
        fired = [r for r in rows if holds[rule](r, limit)]
        caught = sum(r[4] for r in fired)
        return 2 * caught / (len(fired) + frauds), -len(fired), -limit, caught

    expected = []
    for rule, present in ((1, 1000.0), (4, 2.5), (6, 3000.0)):
        f1, fired, limit, caught = max(score(rule, v) for v in values[:6])
        expected.append((rule, -limit, -fired, caught, caught / -fired if fired else 0.0, caught / frauds, f1, score(rule, present)[0]))
    got = rule_tuning.best_limits(df, 2.5, run_folder(spark, "limits-test"), ranges=4)
    assert normalize(got.collect()) == normalize(expected)
    assert rule_tuning.best_limits(df.limit(0), None, run_folder(spark, "limits-test")).collect() == []


def test_patterns_are_the_shortest_that_qualify(spark):
    """Random labelled rows with repeated ids that change their values; compared with trying every pattern."""
    draw = random.Random(5)
    columns = rule_tuning.PATTERN_COLUMNS
    fields = [schemas.WIDE[c] for c in ("transaction_id", *columns, "is_fraud")]
    rows = []
    for _ in range(400):
        values = (draw.choice(["a", "b", None]), draw.choice("xy"), draw.choice("mnop"), draw.choice(["u", "v", "w "]),
                  draw.choice([True, False, None]), draw.choice([True, False]))
        odds = 0.9 if values[2] == "m" or values[0::3] == ("a", True) or values[1:4] == ("x", "n", "u") else 0.3
        rows.append((draw.choice([None, *map(str, range(300))]), *values, draw.choice([None, *[draw.random() < odds] * 9])))
    matching, frauds = {}, {}
    for tid, *values, fraud in rows:
        if tid is None or fraud is None:
            continue
        for n in (1, 2, 3):
            for asked in itertools.combinations([i for i in range(6) if values[i] is not None], n):
                pattern = frozenset((i, values[i]) for i in asked)
                matching.setdefault(pattern, set()).add(tid)
                if fraud:
                    frauds.setdefault(pattern, set()).add(tid)
    good = {p for p, ids in frauds.items() if len(ids) >= 5 and 2 * len(ids) >= len(matching[p])}
    expected = [(*[dict(p).get(i) for i in range(6)], len(matching[p]), len(frauds[p]), len(frauds[p]) / len(matching[p]))
                for p in good if not any(q < p for q in good)]
    df = spark.createDataFrame(rows, schemas.T.StructType(fields))
    got = rule_tuning.fraud_patterns(df, run_folder(spark, "patterns-test"))
    assert len(expected) > 5 and normalize(got.collect()) == normalize(expected)


def test_only_patterns_of_enough_frauds_are_counted(spark):
    """Most rows have a merchant and a place of their own, whose patterns must not pile up while counting."""
    columns = rule_tuning.PATTERN_COLUMNS
    fields = [schemas.WIDE[c] for c in ("transaction_id", *columns, "is_fraud")]
    rows = [(f"t{i}", "payment", "savings", f"m{i}", f"p{i}", False, False, i % 50 == 0) for i in range(500)]
    rows += [(f"f{i}", "payment", "savings", "m", "p", False, False, True) for i in range(6)]
    folder = run_folder(spark, "patterns-test")
    got = rule_tuning.fraud_patterns(spark.createDataFrame(rows, schemas.T.StructType(fields)), folder)
    assert {(r.merchant, r.location, r.transactions, r.fraud) for r in got.collect()} == {("m", None, 6, 6), (None, "p", 6, 6)}
    # one, two or three conditions on six columns
    assert spark.read.parquet(f"{folder}/possible").count() == 6 + 15 + 20
