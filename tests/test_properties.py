"""Property tests on generated inputs: quantiles against a sort, JSON round trips."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from ledgerlens.functions.json_codec import decode_text, encode
from ledgerlens.operators.quantiles import exact_quantiles

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.one_of(
    st.floats(allow_nan=True, allow_infinity=False, width=64),
    st.sampled_from([0.0, -0.0, 1.0, 100.0, 1e-300, -1e300]),
    st.none()), min_size=0, max_size=300)


def _expected(vals, q):
    data = sorted(v for v in vals if v is not None and not math.isnan(v))
    if not data:
        return None
    pos = (len(data) - 1) * q
    lo = math.floor(pos)
    hi = min(lo + 1, len(data) - 1)
    a, b = data[lo], data[hi]
    return a if pos == lo or a == b else a + (b - a) * (pos - lo)


@SETTINGS
@given(vals=values, q=st.sampled_from([0.0, 0.05, 0.5, 0.95, 0.99, 1.0]))
def test_exact_quantile_matches_a_sort(spark, vals, q):
    df = spark.createDataFrame([(v,) for v in vals], "amount double")
    res = exact_quantiles(df, "amount", [q], buckets=16, collect_limit=8)
    got = next(iter(res.values.values()))[0] if res.values else None
    want = _expected(vals, q)
    if want is None:
        assert got is None
    else:
        assert got == want or math.isclose(got, want, rel_tol=1e-12, abs_tol=1e-300)


SCHEMA = T.StructType([T.StructField("s", T.StringType()), T.StructField("d", T.DoubleType()),
                       T.StructField("b", T.BooleanType())])

text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)),
                                    max_size=40))
doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
rows = st.lists(st.tuples(text, doubles, st.one_of(st.none(), st.booleans())),
                min_size=1, max_size=25)


@SETTINGS
@given(data=rows)
def test_encode_then_decode_gives_the_rows_back(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    back = (df.select(encode(SCHEMA).alias("v"))
            .select(decode_text("v", SCHEMA).alias("r")).select("r.*").collect())

    def norm(r):
        return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r)
    assert sorted(map(norm, back), key=repr) == sorted(map(norm, data), key=repr)
