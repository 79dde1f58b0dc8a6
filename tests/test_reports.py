import pytest

from ledgerlens.plans import reports as P
from tests.oracle import assert_same, duck_rows
from ledgerlens.plans.screening import WIDE_ROWS_SQL

CASES = [
    (P.daily_transaction_summary, P.DAILY_SUMMARY_SQL),
    (P.top_flagged_accounts, P.TOP_FLAGGED_ACCOUNTS_SQL),
    (P.merchant_risk_summary, P.MERCHANT_SUMMARY_SQL),
    (P.location_risk_summary, P.LOCATION_SUMMARY_SQL),
    (P.per_account_activity, P.ACCOUNT_ACTIVITY_SQL),
    (P.customer_exposure, P.CUSTOMER_EXPOSURE_SQL),
    (P.account_day_velocity, P.ACCOUNT_DAY_VELOCITY_SQL),
    (P.rule_hit_counts, P.RULE_HIT_COUNTS_SQL),
    (P.flagged_reason_counts, P.FLAGGED_REASON_COUNTS_SQL),
    (P.rule_overlap_counts, P.RULE_OVERLAP_COUNTS_SQL),
    (P.rule_recall_by_reason, P.RULE_RECALL_SQL),
    (P.label_rule_confusion, P.LABEL_RULE_CONFUSION_SQL),
    (P.flag_rate_by_account_type, P.FLAG_RATE_BY_ACCOUNT_TYPE_SQL),
    (P.run_summary, P.RUN_TOTALS_SQL),
    (P.amount_percentiles_by_type, P.AMOUNT_PERCENTILES_BY_TYPE_SQL),
    (P.rule_precision_by_rule, P.RULE_PRECISION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def _within_rank(values, v, q, err):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= (q + err) * n and at_or_below >= (q - err) * n


def test_approx_threshold_rank_error(spark, sf01):
    row = P.approx_amount_threshold(spark, sf01).collect()[0]
    _, rows = duck_rows(sf01, f"SELECT amount FROM ({WIDE_ROWS_SQL}) WHERE NOT isnan(amount)")
    values = [r[0] for r in rows]
    assert row.amounts == len(values)
    assert _within_rank(values, row.threshold, 0.95, 0.001)
    assert row.flagged_high == sum(1 for x in values if x > row.threshold)


def test_approx_percentiles_by_account_type(spark, sf01):
    got = {r.account_type_acct: r for r in P.approx_percentiles_by_account_type(spark, sf01).collect()}
    _, rows = duck_rows(sf01, f"SELECT account_type_acct, amount FROM ({WIDE_ROWS_SQL})")
    groups = {}
    for k, a in rows:
        groups.setdefault(k, [])
        if a is not None and a == a:
            groups[k].append(a)
    assert set(got) == set(groups)
    for k, values in groups.items():
        r = got[k]
        assert r.amounts == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            if values:
                assert _within_rank(values, v, q, 0.01)
            else:
                assert v is None
