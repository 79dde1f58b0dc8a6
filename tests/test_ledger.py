import pytest

from ledgerlens.plans import ledger as L
from tests.oracle import assert_same

CASES = [
    (L.running_balances, L.RUNNING_BALANCES_SQL),
    (L.running_balances_credits_add, L.RUNNING_BALANCES_CREDITS_ADD_SQL),
    (L.balance_reconciliation, L.BALANCE_MISMATCHES_SQL),
    (L.latest_balance_per_account, L.LATEST_BALANCES_SQL),
    (L.overdrawn_accounts, L.FIRST_OVERDRAFTS_SQL),
    (L.screen_with_recomputed_balances, L.RECOMPUTED_FLAGGED_SQL),
    (L.reconciliation_summary_by_account, L.RECONCILIATION_BY_ACCOUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)
