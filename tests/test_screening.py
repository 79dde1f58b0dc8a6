import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import screening as S
from ledgerlens.session import run_folder
from tests.oracle import assert_same

CASES = [
    (S.amount_threshold, S.HIGH_AMOUNT_THRESHOLD_SQL),
    (S.flag_suspicious_transactions, S.FLAGGED_TRANSACTIONS_SQL),
    (S.rule_low_balance, S.LOW_BALANCE_ROWS_SQL),
    (S.rule_blacklisted_merchant, S.BLACKLISTED_MERCHANT_ROWS_SQL),
    (S.rule_blacklisted_location, S.BLACKLISTED_LOCATION_ROWS_SQL),
    (S.rule_high_amount, S.HIGH_AMOUNT_ROWS_SQL),
    (S.rule_high_risk_foreign, S.HIGH_RISK_FOREIGN_ROWS_SQL),
    (S.rule_credit_withdrawal, S.CREDIT_WITHDRAWAL_ROWS_SQL),
    (S.denormalize_transactions, S.WIDE_ROWS_SQL),
    (S.flag_from_csv_export, S.FLAGGED_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_explicit_hot_key_split_gives_the_same_wide_rows(spark, sf01):
    from ledgerlens.operators.enrich import denormalize
    from ledgerlens.sources.landed import read_landed
    t = read_landed(spark, sf01)
    # a low bound sends the busiest accounts and customers down the broadcast side
    assert_same(denormalize(t.transactions, t.accounts, t.customers, hot_rows=50), sf01,
                S.WIDE_ROWS_SQL)


def test_export_of_one_task_is_screened_by_several(spark, scratch):
    path = f"{scratch}/one-task"
    S.write_csv(spark.range(0, 450_000, 1, 1).selectExpr("cast(id as double) as amount"), path)
    read = S.read_csv(spark, path, S.schemas.T.StructType([S.schemas.WIDE["amount"]]))
    assert read.rdd.getNumPartitions() == 3 and read.count() == 450_000


def test_busy_account_is_exported_in_several_parts(spark, monkeypatch):
    landed, made = run_folder(spark, "test"), []
    # one account made up for the test, whose rows one task joins and exports
    known = {"account_id": F.lit("a"), "customer_id": F.lit("c"), "closing_balance": F.lit(1.0)}
    for name, schema, rows in (("transactions", S.schemas.TRANSACTION, 210_000), ("accounts", S.schemas.ACCOUNT, 1),
                               ("customers", S.schemas.CUSTOMER, 1)):
        columns = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
        spark.range(0, rows, 1, 1).select(columns).write.parquet(f"{landed}/bank_{name}.parquet")
    monkeypatch.setattr(S, "run_folder", lambda *of: made.append(run_folder(*of)) or made[-1])
    assert S.flag_from_csv_export(spark, landed).count() == 210_000
    parts = spark.read.text(f"{made[0]}/wide_csv").groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in parts) == [10_001, 200_001]
