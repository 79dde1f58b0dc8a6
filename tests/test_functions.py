import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.functions import (
    cents, format_date, format_timestamp, from_cents, join_labels, one_line, parse_date,
    parse_wallclock,
)
from ledgerlens.session import scale_conf


def test_wallclock_parsing_accepts_only_the_iso_forms(spark):
    cases = {
        "2026-01-02T07:42:56.114384": dt.datetime(2026, 1, 2, 7, 42, 56, 114384),
        "2026-01-02 07:42:56": dt.datetime(2026, 1, 2, 7, 42, 56),
        "2026-01-02T07:42:56.1Z": dt.datetime(2026, 1, 2, 7, 42, 56, 100000),
        "2026-02-30T00:00:00": None,
        "2026-01-02T25:00:00": None,
        "2026-01-02": None,
        "2026-01-02T07:42:56.1234567": None,
        "not a timestamp": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_wallclock("s").alias("t")).collect()}
    assert got == cases


def test_dates_and_formats_round_trip(spark):
    df = spark.createDataFrame([("1987-02-28",), ("1987-02-30",), ("28/02/1987",)], "s string")
    got = [r.d for r in df.select(parse_date("s").alias("d")).collect()]
    assert got == [dt.date(1987, 2, 28), None, None]
    row = (spark.createDataFrame([("2026-01-02T07:42:56.1",)], "s string")
           .select(format_timestamp(parse_wallclock("s")).alias("f"),
                   format_date(parse_date(F.lit("1999-12-10"))).alias("d")).first())
    assert row.f == "2026-01-02T07:42:56.100000" and row.d == "1999-12-10"


def test_text_and_money_helpers(spark):
    row = spark.createDataFrame(
        [("1 Main St\nZone 2\r\nTown", ["simulated_high_amount", "simulated_unusual_type"],
          [], 1234.56, 2.675, float("nan"))],
        "a string, labels array<string>, none array<string>, x double, y double, z double",
    ).select(one_line("a").alias("a"), join_labels("labels").alias("l"),
             join_labels("none").alias("n"), cents("x").alias("cx"), cents("y").alias("cy"),
             cents("z").alias("cz"), from_cents(cents("x")).alias("bx")).first()
    assert row.a == "1 Main St, Zone 2, Town"
    assert row.l == "simulated_high_amount, simulated_unusual_type" and row.n == ""
    assert (row.cx, row.cy, row.cz, row.bx) == (123456, 268, None, 1234.56)


def test_scale_conf_sizes_partitions_from_input():
    conf = scale_conf(100 * 2**40, cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (512 * 2**20) + 1
    assert scale_conf(1)["spark.sql.shuffle.partitions"] == "200"
