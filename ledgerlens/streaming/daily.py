"""The high-amount rule with a threshold per calendar day, over a stream.

Messages are landed in one partition per day of event time, each exactly once.
A day is screened after it has closed. Days only ever grow, so a day whose
number of messages has changed since it was last screened has received late
ones, and it alone is screened again. The result is the same in whatever order
messages arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens import schemas
from ledgerlens.functions.money import amount_or_null
from ledgerlens.functions.timestamps import parse_wallclock
from ledgerlens.operators.messages import decode_topic
from ledgerlens.operators.quantiles import exact_quantiles_by
from ledgerlens.streaming.ingest import start_sink

QUANTILE = 0.95
LANDED = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("transaction_id", T.StringType()), T.StructField("account_id", T.StringType()),
    T.StructField("amount", T.DoubleType()), T.StructField("day", T.DateType())])
FLAGGED = T.StructType([*LANDED.fields[:5], T.StructField("threshold", T.DoubleType()), T.StructField("day", T.DateType()),
                        T.StructField("run", T.IntegerType())])
SCREENED = T.StructType([T.StructField("day", T.DateType()), T.StructField("messages", T.LongType()), T.StructField("run", T.IntegerType())])


def land_by_day(envelope: DataFrame, path: str, available_now: bool = True) -> StreamingQuery:
    """Append transaction messages to ``path/landed``, a partition per day; those without a readable day get their own."""
    rows = decode_topic(envelope, schemas.TRANSACTIONS_TOPIC, schemas.TRANSACTION).withColumn(
        "day", parse_wallclock("timestamp").cast("date"))
    return start_sink(rows.select(*LANDED.fieldNames()), f"{path}/landed", f"{path}/landed_checkpoint",
                      available_now, partition_by=["day"])


def screen_days(spark: SparkSession, path: str, run: int, closed_before: dt.date | None = None) -> None:
    """Screen the days that have closed and changed since earlier runs.

    ``run`` numbers the screening runs upwards. Days from ``closed_before`` on
    are still open; without it, all days landed have closed.
    """
    landed = spark.read.schema(LANDED).parquet(f"{path}/landed").where("day is not null")
    if closed_before is not None:
        landed = landed.where(F.col("day") < F.lit(closed_before))
    now = landed.groupBy("day").agg(F.count(F.lit(1)).alias("messages"))
    if run:
        before = _last_screened(spark, path).select("day", F.col("messages").alias("_before"))
        now = now.join(before, "day", "left").where("_before is null or _before != messages").drop("_before")
    now.write.parquet(f"{path}/changed/run={run}")
    changed = spark.read.schema("day date, messages long").parquet(f"{path}/changed/run={run}")
    rows = landed.join(changed.select("day"), "day", "left_semi")
    limits = exact_quantiles_by(rows.withColumn("_one", F.lit(1)), "amount", [QUANTILE], "day", "_one").select(
        "day", F.col("quantiles")[0].alias("threshold"))
    flagged = rows.join(limits, "day").where(amount_or_null("amount") > F.col("threshold"))
    flagged.select(*FLAGGED.fieldNames()[:-1]).write.parquet(f"{path}/flagged/run={run}")
    # a day counts as screened from here on, after its flagged rows are written
    changed.write.parquet(f"{path}/screened/run={run}")


def _last_screened(spark: SparkSession, path: str) -> DataFrame:
    """Each screened day with its last run and the messages it had then."""
    return spark.read.schema(SCREENED).parquet(f"{path}/screened").groupBy("day").agg(
        F.max("run").alias("run"), F.max_by("messages", "run").alias("messages"))


def read_flagged(spark: SparkSession, path: str) -> DataFrame:
    """The flagged messages of every day, as of its last screening."""
    flagged = spark.read.schema(FLAGGED).parquet(f"{path}/flagged")
    return flagged.join(_last_screened(spark, path).select("day", "run"), ["day", "run"], "left_semi").select(
        "partition", "offset", "transaction_id", "account_id", "day", "amount", "threshold")
