import hashlib
import math
import re
from collections import Counter
from datetime import datetime

import duckdb
import numpy as np
import pytest

from ledgerlens.operators.labelling import HIGH_RISK_COUNTRIES, KIND_NAMES
from ledgerlens.operators.rules import BLACKLISTED_MERCHANTS
from ledgerlens.plans import labelling as P
from tests.oracle import assert_same, normalize

TS = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$")


def test_exact_sample_matches_sql(spark, sf01):
    n = assert_same(P.exact_sample(spark, sf01), sf01, P.SAMPLE_SQL)
    assert n > 0


def test_kind_counts_match_sql(spark, sf01):
    assert_same(P.anomaly_kind_counts(spark, sf01), sf01, P.KIND_COUNTS_SQL)


def test_sample_independent_of_partitioning(spark, sf01):
    from ledgerlens.operators.sampling import exact_sample
    from ledgerlens.sources.landed import read_landed
    txn = read_landed(spark, sf01).transactions
    a = exact_sample(txn, "transaction_id", 0.05).collect()
    b = exact_sample(txn.repartition(7, "amount"), "transaction_id", 0.05).collect()
    assert normalize(a) == normalize(b)


def _t(s):
    if s is None or not TS.match(s):
        return None
    try:
        return datetime.fromisoformat(s.rstrip("Z").replace(" ", "T"))
    except ValueError:
        return None


def _cents(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    return int(math.floor(abs(x) * 100 + 0.5)) * (1 if x >= 0 else -1)


def _order(row, amount):
    t = _t(row["timestamp"])
    tid = row["transaction_id"]
    def num(x):
        nan = x is not None and math.isnan(x)
        return (x is None, nan, 0.0 if x is None or nan else x)

    def text(x):
        return (x is None, x or "")

    def flag(x):
        return (x is None, bool(x))
    return (t is None, t or datetime.min, *text(tid), *num(amount),
            *text(row["transaction_type"]), *text(row["timestamp"]),
            *num(row["_rep_open"]), *num(row["_rep_close"]),
            *text(row["merchant"]), *text(row["location"]), *text(row["_type_txn"]),
            *flag(row["is_foreign"]), *flag(row["is_high_risk_country"]),
            *flag(row["is_fraud"]), *text(row["fraud_reasons"]))


def brute_force_labels(folder, rate=0.05, seed=42, credits_add=False):
    """Plain-Python statement of the labelling rules, run on the whole table."""
    con = duckdb.connect()
    def records(table):
        cur = con.execute(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')")
        names = [d[0] for d in cur.description]
        return [dict(zip(names, r)) for r in cur.fetchall()]
    txns, accts = records("bank_transactions"), records("bank_accounts")
    by_id = {}
    for a in accts:
        if a["account_id"] is not None:
            by_id.setdefault(a["account_id"], []).append(a)
    matches = []
    for r in txns:
        for i, a in enumerate(by_id.get(r["account_id"], []) if r["account_id"] is not None else []):
            matches.append((id(a), r, a))
    n = len(matches)
    k = int(math.floor(n * rate))

    def hkey(m):
        tid = m[1]["transaction_id"]
        h = hashlib.md5(f"{seed}:{tid}".encode()).hexdigest() if tid is not None else "g" * 32
        return (h, tid is None, tid or "")
    ranked = sorted(range(n), key=lambda i: hkey(matches[i]))
    marked = set(ranked[:k])
    runs = {}
    rows = []
    for i, (aid, r, a) in enumerate(matches):
        row = dict(r)
        row["_run"] = aid
        row["_rep_open"], row["_rep_close"] = r["opening_balance"], r["closing_balance"]
        row["_type_txn"] = r["account_type"]
        row["_start"] = a["balance"]
        row["account_type"] = a["account_type"]
        row["_kind"] = None
        row["_new_c"] = _cents(r["amount"])
        if i in marked:
            h = hkey(matches[i])[0]
            kind = int(h[8:12], 16) % 5
            u = int(h[12:16], 16)
            row["_kind"], row["is_fraud"], row["fraud_reasons"] = kind, True, KIND_NAMES[kind]
            if kind == 0:
                row["_new_c"] = 5000000 + u * 5000000 // 65536
            elif kind == 1:
                row["is_foreign"] = row["is_high_risk_country"] = True
                row["location"] = HIGH_RISK_COUNTRIES[u % 3]
            elif kind == 2:
                row["transaction_type"] = "withdrawal"
                row["_share"] = 9000 + u % 1001
            elif kind == 3:
                row["transaction_type"] = ("ATM Withdrawal" if a["account_type"] == "credit"
                                           else "Unusual Transaction")
            else:
                row["merchant"] = BLACKLISTED_MERCHANTS[u % 3]
        else:
            row["is_fraud"], row["fraud_reasons"] = False, ""
        rows.append(row)
        runs.setdefault(aid, []).append(row)
    for run in runs.values():
        start = run[0]["_start"]
        bal = _cents(start) if start is not None and not math.isnan(start) else None
        for row in sorted(run, key=lambda x: _order(x, x["amount"])):
            if row["_kind"] == 2:
                if bal is None:
                    row["_new_c"] = None
                else:
                    p = bal * row["_share"]
                    row["_new_c"] = abs(p) // 10000 * (1 if p >= 0 else -1)
            amt = row["_new_c"] or 0
            if row["_kind"] in (0, 2):
                row["amount"] = None if row["_new_c"] is None else row["_new_c"] / 100.0
            credit = row["transaction_type"] in ("deposit", "payment")
            if bal is not None and not credit:
                bal -= amt
            elif bal is not None and credits_add and row["_kind"] != 2:
                bal += amt
        bal = _cents(start) if start is not None and not math.isnan(start) else None
        for row in sorted(run, key=lambda x: _order(x, x["amount"])):
            amt = _cents(row["amount"]) if row["_kind"] not in (0, 2) else (row["_new_c"] or 0)
            amt = amt or 0
            credit = row["transaction_type"] in ("deposit", "payment")
            if bal is None:
                row["opening_balance"] = row["closing_balance"] = None
                continue
            if not credit:
                bal -= amt
            elif credits_add:
                bal += amt
            row["closing_balance"] = bal / 100.0
            row["opening_balance"] = (bal - amt if credit else bal + amt) / 100.0
    cols = ["transaction_id", "account_id", "account_type", "timestamp", "amount",
            "transaction_type", "merchant", "location", "is_foreign", "is_high_risk_country",
            "opening_balance", "closing_balance", "is_fraud", "fraud_reasons"]
    return [tuple(r[c] for c in cols) for r in rows]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_labelled_matches_brute_force(spark, sf001, scale):
    folder = sf001.replace("sf0.001", scale)
    got = P.labelled_transactions(spark, folder).collect()
    want = brute_force_labels(folder)
    a, b = normalize(got), normalize(want)
    assert sum(a.values()) == sum(b.values())
    assert a == b, (list((a - b).elements())[:3], list((b - a).elements())[:3])
    kinds = Counter(r[13] for r in want if r[12])
    assert set(kinds) <= set(KIND_NAMES)


def test_backtest_counts_equal_the_rules_in_plain_python(spark, sf01):
    wide = [r.asDict() for r in P.labelled_wide(spark, sf01).collect()]
    amounts = [r["amount"] for r in wide if r["amount"] is not None and r["amount"] == r["amount"]]
    limit = float(np.percentile(amounts, 95))

    def fires(r):
        amount, closing = (r[c] if r[c] is not None else float("nan") for c in ("amount", "closing_balance"))
        return [closing < 1000, r["merchant"] in ("Vision Corp", "Pinnacle Ltd", "Omega LLC"),
                r["location"] in ("Lakeview", "Springfield", "Newport"), amount > limit,
                bool(r["is_foreign"] and r["is_high_risk_country"]),
                r["account_type_txn"] == "credit" and r["transaction_type"] in ("withdrawal", "payment") and amount > 3000]

    expected = {}
    for r in wide:
        hits = fires(r)
        now = expected.setdefault(r["fraud_reasons"], [0] * 8)
        expected[r["fraud_reasons"]] = [n + x for n, x in zip(now, [1, *hits, any(hits)])]
    got = {r.fraud_reasons: [r.rows, r.r1, r.r2, r.r3, r.r4, r.r5, r.r6, r.any_rule]
           for r in P.backtest_rules_on_injected(spark, sf01).collect()}
    assert got == expected and len(got) == 6  # five kinds, and rows left as they were


def test_sample_cut_inside_a_tie_group(spark):
    from ledgerlens.operators.sampling import exact_sample
    # made-up ids: one id repeated many times, so the cut falls among its copies
    ids = [f"id{i}" for i in range(40)] + ["dup"] * 60
    df = spark.createDataFrame([(i,) for i in ids], "transaction_id string")
    for rate in (0.05, 0.3, 0.5, 0.99):
        out = exact_sample(df, "transaction_id", rate).collect()
        assert len(out) == int(len(ids) * rate)
        ranked = sorted((hashlib.md5(f"42:{i}".encode()).hexdigest(), i) for i in ids)
        assert sorted((r.h, r.transaction_id) for r in out) == ranked[:len(out)]


def test_sample_with_forced_prefix_refinement(spark, sf01):
    from ledgerlens.functions.hashing import seeded_md5
    from ledgerlens.operators.sampling import _less, kth_boundary
    from ledgerlens.sources.landed import read_landed
    from pyspark.sql import functions as F
    txn = read_landed(spark, sf01).transactions.where(F.col("transaction_id").isNotNull())
    keyed = txn.select("transaction_id", seeded_md5("transaction_id").alias("h"))
    b, k, n = kth_boundary(keyed, h="h", key="transaction_id", step=1, collect_limit=3, rate=0.05)
    assert k == int(n * 0.05)
    below = keyed.where(_less(F.col("h"), F.col("transaction_id"), b)).count()
    assert below == b.before and below <= k


def test_tie_cut_marks_exactly_n_rows_across_partitions(spark):
    from pyspark.sql import functions as F
    from ledgerlens.operators.sampling import _first_n
    df = spark.range(1000).repartition(7).withColumn("transaction_id", F.lit("same"))
    for n in (0, 1, 333, 999, 1000):
        marked = _first_n(df, n, "_marked")
        assert marked.count() == 1000
        assert marked.where("_marked").count() == n


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_labelled_credits_add_matches_brute_force(spark, sf001, scale):
    folder = sf001.replace("sf0.001", scale)
    got = P.labelled_transactions_credits_add(spark, folder).collect()
    want = brute_force_labels(folder, credits_add=True)
    a, b = normalize(got), normalize(want)
    assert a == b, (list((a - b).elements())[:3], list((b - a).elements())[:3])
