import json
import math
from collections import Counter

import duckdb
import pytest

from ledgerlens import schemas
from ledgerlens.functions import json_codec
from ledgerlens.plans import messages as P
from ledgerlens.sources.landed import read_landed
from tests.oracle import assert_same, normalize

CASES = [
    (P.decode_transaction_messages, P.DECODED_TRANSACTIONS_SQL),
    (P.decode_customer_messages, P.DECODED_CUSTOMERS_SQL),
    (P.decode_account_messages, P.DECODED_ACCOUNTS_SQL),
    (P.unknown_topic_messages, P.UNKNOWN_TOPIC_MESSAGES_SQL),
    (P.deduplicate_redelivered_messages, P.FIRST_COPIES_SQL),
    (P.transaction_message_lateness, P.MESSAGE_LATENESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def _raw_messages(folder):
    return duckdb.connect().execute(
        f"SELECT topic, \"partition\", \"offset\", value, \"timestamp\" "
        f"FROM read_parquet('{folder}/topic_messages.parquet')").fetchall()


def _problem(value, schema):
    """Brute-force classification of one payload, written from the rules."""
    if value is None:
        return "null"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_json"
    if text.strip(" \t\r\n") == "":
        return "empty"
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    for f in schema.fields:
        if f.name not in obj or obj[f.name] is None:
            continue
        x = obj[f.name]
        kind = f.dataType.simpleString()
        if kind == "double" and (isinstance(x, bool) or not isinstance(x, (int, float))):
            return "type_mismatch"
        if kind == "boolean" and not isinstance(x, bool):
            return "type_mismatch"
        if kind == "string" and isinstance(x, (dict, list)):
            return "type_mismatch"
    return None


def test_quarantine_matches_brute_force(spark, sf01):
    expected = Counter()
    for topic, part, off, value, _ in _raw_messages(sf01):
        if topic in schemas.TOPIC_SCHEMAS:
            p = _problem(value, schemas.TOPIC_SCHEMAS[topic])
            if p:
                expected[(topic, part, off, p)] += 1
    got = Counter((r.topic, r.partition, r.offset, r.problem)
                  for r in P.quarantine_malformed_messages(spark, sf01).collect())
    assert got == expected
    assert sum(got.values()) > 0


def test_topic_counts_match_brute_force(spark, sf01):
    stats = {}
    for topic, _, _, value, ts in _raw_messages(sf01):
        s = stats.setdefault(topic, {"n": 0, "null": 0, "empty": 0, "bad": 0, "d": set(), "ts": []})
        s["n"] += 1
        s["ts"].append(ts)
        p = _problem(value, schemas.CUSTOMER_NARROW)
        if value is not None:
            s["d"].add(bytes(value))
        if p == "null":
            s["null"] += 1
        elif p == "empty":
            s["empty"] += 1
        elif p == "not_json":
            s["bad"] += 1
    got = {r.topic: r for r in P.topic_message_counts(spark, sf01).collect()}
    assert set(got) == set(stats)
    for topic, s in stats.items():
        r = got[topic]
        assert (r.messages, r.null_values, r.empty_values, r.not_json, r.distinct_values) == \
            (s["n"], s["null"], s["empty"], s["bad"], len(s["d"]))


def test_encoded_messages_decode_back_to_the_rows(spark, sf01):
    out = P.encode_messages(spark, sf01)
    t = read_landed(spark, sf01)
    from pyspark.sql import functions as F
    from ledgerlens.functions.json_codec import decode_text
    for topic, table in ((schemas.CUSTOMERS_TOPIC, t.customers), (schemas.ACCOUNTS_TOPIC, t.accounts),
                         (schemas.TRANSACTIONS_TOPIC, t.transactions)):
        schema = schemas.TOPIC_SCHEMAS[topic]
        back = (out.where(F.col("topic") == topic)
                .select(decode_text("value", schema).alias("d")).select("d.*"))
        assert normalize(back.collect()) == normalize(table.collect())
    # every value is one JSON object holding every column, nulls written out
    for r in out.limit(500).collect():
        obj = json.loads(r.value)
        assert set(obj) == set(schemas.TOPIC_SCHEMAS[r.topic].fieldNames())
    assert out.count() == t.customers.count() + t.accounts.count() + t.transactions.count()


def test_decoder_edge_cases(spark):
    # made-up payloads covering each decoding rule
    schema = schemas.ACCOUNT
    payloads = [
        b'{"account_id":"a","balance":1,"extra":9}',
        b'{"account_id":"a"}',
        b'{"account_id":7,"balance":"oops"}',
        b'{"account_id":"a","balance":"NaN"}',
        b'{"account_id":"a","balance":NaN}',
        b'{"account_id":"a","balance":12.5',
        b'[{"account_id":"a"}]',
        b'42',
        b'',
        None,
        b'{"account_id":"caf\\u00e9","customer_id":"\xc3\xa9"}',
        b'{"account_id":"\xe9"}',
        b'{"Account_id":"x","account_id":"y"}',
    ]
    from ledgerlens.functions.json_codec import decode
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    rows = df.select(decode("value", schema).alias("d")).select("d.*").collect()
    got = [(r.account_id, r.customer_id, r.balance) for r in rows]
    assert got[0] == ("a", None, 1.0)
    assert got[1] == ("a", None, None)
    assert got[2] == ("7", None, None)
    assert got[3] == ("a", None, None)
    assert got[4][0] == "a" and math.isnan(got[4][2])
    for i in (5, 6, 7, 8, 9, 11):
        assert got[i] == (None, None, None), i
    assert got[10] == ("café", "é", None)
    assert got[12] == ("y", None, None)


def test_corrupt_column_reports_bad_payloads_only(spark):
    # made-up payloads, one per decoding case
    from ledgerlens.functions.json_codec import decode_frame
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.DoubleType()),
                           T.StructField("c", T.BooleanType())])
    cases = [
        ('{"a":"x","b":1,"c":true,"z":9}', ("x", 1.0, True), False),
        ('{"a":"x"}', ("x", None, None), False),
        ('{"a":7,"b":"oops","c":true}', ("7", None, True), True),
        ('{"a":"x","b":"1.5"}', ("x", None, None), True),
        ("{broken", (None, None, None), True),
        ("", (None, None, None), False),
        (None, (None, None, None), False),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "v string")
    out = decode_frame(df, "v", schema, keep=("v",), binary=False, corrupt_column="corrupt").collect()
    got = {r.v: ((r.a, r.b, r.c), r.corrupt is not None) for r in out}
    for payload, row, corrupt in cases:
        assert got[payload] == (row, corrupt), payload


@pytest.mark.parametrize("token", ["12.50", "1e3", "-0.10", "007.5", "12345678901234567890", "1E+2", "true", "0"])
def test_numbers_in_string_fields_keep_their_text(spark, token):
    """Made-up payloads; a leading zero is not JSON, so that payload does not decode."""
    payload = f'{{"note": "\\"account_id\\": 5", "account_id" : {token}, "balance": 12.50, "customer_id": "12.50"}}'
    df = spark.createDataFrame([(payload.encode(),)], "value binary")
    row = json_codec.decode_frame(df, "value", schemas.ACCOUNT).first()
    nested = df.select(json_codec.decode("value", schemas.ACCOUNT).alias("s")).select("s.*").first()
    whole = token != "007.5"
    assert row == nested
    assert (row.account_id, row.customer_id, row.balance) == ((token, "12.50", 12.5) if whole else (None, None, None))
