import pytest

from ledgerlens.plans import quality as Q
from tests.oracle import assert_same

CASES = [
    (Q.typed_transactions, Q.TYPED_TRANSACTIONS_SQL),
    (Q.normalize_customers, Q.NORMALIZED_CUSTOMERS_SQL),
    (Q.deduplicate_transactions, Q.DISTINCT_TRANSACTIONS_SQL),
    (Q.duplicate_key_report, Q.DUPLICATE_KEYS_SQL),
    (Q.orphan_transactions, Q.ORPHAN_TRANSACTIONS_SQL),
    (Q.orphan_accounts, Q.ORPHAN_ACCOUNTS_SQL),
    (Q.customers_without_accounts, Q.CUSTOMERS_WITHOUT_ACCOUNTS_SQL),
    (Q.join_loss_summary, Q.JOIN_LOSS_SQL),
    (Q.account_type_mismatch, Q.ACCOUNT_TYPE_MISMATCH_SQL),
    (Q.accounts_predating_customers, Q.ACCOUNTS_PREDATING_CUSTOMERS_SQL),
    (Q.balance_identity_violations, Q.BALANCE_IDENTITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_join_loss_laws(spark, sf01):
    r = Q.join_loss_summary(spark, sf01).collect()[0]
    assert r.transaction_rows == r.null_account + r.unknown_account + r.unknown_customer + r.joined_rows
    assert r.wide_rows >= r.joined_rows


def test_deduplicated_rows_are_distinct_and_from_input(spark, sf01):
    out = Q.deduplicate_transactions(spark, sf01)
    assert out.count() == out.distinct().count()
    from ledgerlens.sources.landed import read_landed
    assert out.exceptAll(read_landed(spark, sf01).transactions).count() == 0
