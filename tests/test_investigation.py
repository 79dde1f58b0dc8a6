import datetime as dt
import itertools
import random

import pytest

from ledgerlens import schemas
from ledgerlens.operators import balance_gaps, cases, compromise, contacts, history, lookalikes
from ledgerlens.operators.components import connected_components
from ledgerlens.plans import investigation as P
from ledgerlens.session import run_folder
from tests.oracle import assert_same, normalize

CASES = [
    (P.transactions_against_history, P.TRANSACTION_HISTORY_SQL),
    (P.investigation_cases, P.INVESTIGATION_CASES_SQL),
    (P.linked_customers, P.LINKED_CUSTOMERS_SQL),
    (P.lost_transaction_gaps, P.BALANCE_GAPS_SQL),
    (P.common_points_of_compromise, P.COMPROMISE_SQL),
    (P.disguised_blacklist_names, P.LOOKALIKES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert assert_same(job(spark, sf01), sf01, sql) > 0


def frame(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def test_history_of_a_burst_is_spread_and_equals_comparing_all_pairs(spark):
    """A busy account with many rows within a minute, ties and odd amounts; made up for the test."""
    draw = random.Random(4)
    start = dt.datetime(2026, 3, 1)
    times = [start + dt.timedelta(microseconds=draw.choice([0, 1, 5 * 10**6, draw.randrange(6 * 10**7)]),
                                  days=draw.choice([0, 0, 0, 1, 2])) for _ in range(300)]
    rows = [dict(transaction_id=f"t{i}", account_id="busy" if i % 5 else "quiet", timestamp=t.isoformat(timespec="microseconds"),
                 amount=draw.choice([1.25, None, float("nan"), float("inf"), -3.1, 70.0]), merchant=draw.choice(["a", "b", None]),
                 location=draw.choice(["x", "y "])) for i, t in enumerate(times)]
    unread = [dict(transaction_id="u", account_id="busy", timestamp="soon"), dict(transaction_id="v", timestamp=rows[0]["timestamp"])]
    folder = run_folder(spark, "history-test")
    got = history.against_history(frame(spark, schemas.TRANSACTION, rows + unread), folder, ranges=9)
    expected = []
    for r, t in zip(rows, times):
        past = [(p, u) for p, u in zip(rows, times) if p["account_id"] == r["account_id"] and u < t]
        day = [p for p, u in past if u >= t - dt.timedelta(days=1)]
        cents = [[round(p["amount"] * 100) for p in ps if p["amount"] in (1.25, -3.1, 70.0)] for ps in ([p for p, _ in past], day)]
        new = [None if r[c] is None else r[c] not in {p[c] for p, _ in past} for c in ("merchant", "location")]
        expected.append((r["transaction_id"], r["account_id"], t, r["amount"], len(past),
                         sum(cents[0]) / 100 / len(cents[0]) if cents[0] else None, len(day), sum(cents[1]) / 100,
                         (t - max(u for _, u in past)).total_seconds() if past else None, *new))
    assert normalize(got.collect()) == normalize(expected)
    ranges = spark.read.parquet(f"{folder}/totals/ranges").where("account_id = 'busy'").groupBy("_range").count().collect()
    assert len(ranges) >= 5 and max(r["count"] for r in ranges) < 240


def test_cases_split_at_pauses_and_ignore_repeats(spark):
    """Rows without a time or a customer, repeats and a pause of exactly a week; made up for the test."""
    def row(day, tid, reason="Blacklisted merchant", amount=1.5, customer="c", second=0):
        time = None if day is None else (dt.datetime(2026, 1, 1, 0, 0, second) + dt.timedelta(days=day)).isoformat()
        return dict(customer_id=customer, account_id="a", transaction_id=tid, timestamp=time, amount=amount, reason=reason)

    both = "Closing balance < ₹1000; Foreign + High-risk country"
    rows = [row(0, "1"), row(7, "2", both), row(14, "3", second=1), row(40, "4", amount=float("nan")), row(None, "5"),
            row(None, "6"), row(3, "7", customer=None), row(0, "1", amount=2.0)]
    flagged = frame(spark, schemas.FLAGGED, rows)
    expected = [("c", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 8), 2, 1, 5.0,
                 "Closing balance < ₹1000; Blacklisted merchant; Foreign + High-risk country"),
                ("c", dt.datetime(2026, 1, 15, 0, 0, 1), dt.datetime(2026, 1, 15, 0, 0, 1), 1, 1, 1.5, "Blacklisted merchant"),
                ("c", dt.datetime(2026, 2, 10), dt.datetime(2026, 2, 10), 1, 1, 0.0, "Blacklisted merchant"),
                ("c", None, None, 2, 1, 3.0, "Blacklisted merchant"),
                (None, dt.datetime(2026, 1, 4), dt.datetime(2026, 1, 4), 1, 1, 1.5, "Blacklisted merchant")]
    for frames in (flagged, flagged.union(flagged)):
        assert normalize(cases.investigation_cases(frames).collect()) == normalize(expected)


def test_contacts_are_compared_in_plain_form(spark):
    """Made-up contacts."""
    phones = ["+1-219-555-0133", "(219)555-0133", "219.555.0133x12", "5550133", None]
    mails = [" Ann@Example.org\t", "ann@example.org", "ann", None]
    df = spark.createDataFrame([(p, None) for p in phones] + [(None, m) for m in mails], "p string, m string")
    got = df.select(contacts.phone_key("p"), contacts.email_key("m")).collect()
    assert [r[0] for r in got[:5]] == ["2195550133"] * 3 + [None] * 2
    assert [r[1] for r in got[5:]] == ["ann@example.org"] * 2 + [None] * 2


def test_groups_of_chains_and_a_common_contact(spark):
    """A long chain of shared phones, a contact that hundreds share, and people alone; made up for the test."""
    chain = [dict(customer_id=f"k{i:03}", phone=f"20000{i + d:05}") for i in range(40) for d in (0, 1)]
    crowd = [dict(customer_id=f"m{i:03}", email="Desk@Example.org") for i in range(300)]
    alone = [dict(customer_id="z", phone="12"), dict(phone="2000000001"), dict(customer_id="z")]
    customers = frame(spark, schemas.CUSTOMER, chain + crowd + alone)
    got = contacts.linked_customers(customers, run_folder(spark, "links-test")).collect()
    assert sorted(map(tuple, got)) == sorted([(f"k{i:03}", "k000", 40) for i in range(40)]
                                             + [(f"m{i:03}", "m000", 300) for i in range(300)] + [("z", "z", 1)])


def test_components_equal_a_plain_search(spark):
    """Random links, with loops, repeats and null ends."""
    draw = random.Random(9)
    links = [(draw.randrange(60), draw.randrange(60)) for _ in range(35)] + [(70, 70), (None, 3), (5, None)]
    links += links[:5]
    group = {n: n for pair in links for n in pair if n is not None}
    for _, (a, b) in itertools.product(range(60), links):
        if a is not None and b is not None:
            group[a] = group[b] = min(group[a], group[b])
    linked = {n for a, b in links if None not in (a, b) and a != b for n in (a, b)}
    df = spark.createDataFrame(links, "a int, b int")
    got = connected_components(df, "a", "b", run_folder(spark, "components-test")).collect()
    assert sorted(map(tuple, got)) == sorted((n, group[n]) for n in linked)


def test_gaps_show_where_a_transaction_is_missing(spark):
    """A made-up account whose second of four purchases never arrived, with a deposit and odd balances."""
    def row(tid, opening, closing, kind="purchase", account="a"):
        return dict(transaction_id=tid, account_id=account, opening_balance=opening, closing_balance=closing, transaction_type=kind)

    rows = [row("1", 100.0, 90.0), row("3", 70.3, 60.0), row("4", 60.0, 0.0), row("5", 55.0, 60.0, "deposit"),
            row("6", float("nan"), 7.0), row("7", 7.0, 7.0), row("8", 8.0, 8.0, None), row("9", 70.3, 1.0), row(None, 70.3, 1.0),
            row("x", 5.0, 4.0, account="closed"), row("y", 5.0, 4.0, account=None)]
    accounts = frame(spark, schemas.ACCOUNT, [dict(account_id="a", balance=100.0), dict(account_id="closed", balance=float("inf"))])
    transactions = frame(spark, schemas.TRANSACTION, rows)
    for copies in (transactions, transactions.union(transactions)):
        assert sorted(map(tuple, balance_gaps.balance_gaps(copies, accounts).collect())) == [("a", 8.0, 1), ("a", 70.3, 2)]


def test_only_use_before_the_first_fraud_counts(spark):
    """Made-up use of two merchants; one fraud has no readable time."""
    def used(account, merchant, day, fraud=False):
        return dict(account_id=account, merchant=merchant, timestamp=day and f"2026-01-0{day}T00:00:00", is_fraud=fraud)

    rows = [used("a", "pump", 1), used("a", "shop", 3), used("a", "shop", 2, True), used("b", "pump", 1), used("b", None, 4, True),
            used("c", "pump", 1), used("c", "shop", 2), used("c", "shop", None, True), used("d", "shop", 5), used(None, "pump", 1)]
    got = compromise.common_points(frame(spark, schemas.TRANSACTION, rows), run_folder(spark, "compromise-test"))
    assert normalize(got.collect()) == normalize([("pump", 3, 2, 2 / 3, 4 / 3), ("shop", 2, 0, 0.0, 0.0)])
    honest = frame(spark, schemas.TRANSACTION, rows[5:7])
    assert {r.lift for r in compromise.common_points(honest, run_folder(spark, "compromise-test")).collect()} == {None}
    assert compromise.common_points(honest.limit(0), run_folder(spark, "compromise-test")).collect() == []


def test_disguised_names_are_found_in_plain_form(spark):
    """Made-up spellings: full-width letters, accents, typing errors, and names too far away."""
    names = {" OMEGA llc.": 0, "Ｏｍｅｇａ LLC": 0, "Ómega-LLC": 0, "Omega LC": 1, "0mega LLC": 1, "Omega LLC": None, "Omega": None,
             "": None, "Omega LLC 24": None, None: None}
    rows = [dict(merchant=n, amount=a) for n in names for a in (0.1, 0.2, float("nan"))]
    got = lookalikes.lookalikes(frame(spark, schemas.TRANSACTION, rows), {"merchant": ["Omega LLC", "Vision Corp"], "location": ["Newport"]})
    assert sorted(map(tuple, got.collect())) == sorted(("merchant", n, "Omega LLC", d, 3, 0.3) for n, d in names.items() if d is not None)
