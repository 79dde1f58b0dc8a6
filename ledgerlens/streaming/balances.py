"""Account balances kept while transactions stream in.

Each transaction is stamped with the sum of its account's changes up to and
including itself, in the order the messages were written. A batch carries on
from the sums of earlier batches, so it reads back only the days from its
earliest message on. When a message arrives late, the later rows of its account
are stamped again, and those of no other account. The starting balance is added
when the balances are read, since it shifts all of them alike and may itself
arrive late.

Sent copies of a message count once, at the place of the first written. The
state of the stream remembers that place for every distinct message, for good,
because an earlier copy may still arrive; the balances change with it then.

A batch reads only what earlier batches wrote. One that runs again after a
failure writes the same rows again, and readers take each message once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens import schemas
from ledgerlens.functions.money import cents, from_cents
from ledgerlens.operators.ledger import is_credit
from ledgerlens.operators.running_totals import running_totals
from ledgerlens.session import materialize, run_folder
from ledgerlens.streaming.current import first_of_each, record_versions

_MESSAGE = ("account_id string, payload binary, _time timestamp, _partition int, _offset bigint, "
            "transaction_id string, amount double, transaction_type string, day int")
_ROWS = f"{_MESSAGE}, changes decimal(38,0), present boolean, batch bigint"
_DAYS = "account_id string, day int, changes decimal(38,0), batch bigint"
_STARTS = "account_id string, first struct<_time: timestamp, _partition: int, _offset: bigint>, balance double"
_WRITTEN = ["_time", "_partition", "_offset"]


def _append(rows: DataFrame, table: str, batch: int, *partition_by: str) -> None:
    rows.write.partitionBy(*partition_by).parquet(f"{table}/batch={batch}/attempt={uuid.uuid4().hex}")


def _latest(rows: DataFrame) -> DataFrame:
    """Each message as the last batch that stamped it left it; those that moved out of these days are left out."""
    kept = [c for c in rows.columns if c not in ("account_id", "payload", "batch")]
    last = rows.groupBy("account_id", "payload").agg(F.max_by(F.struct(*kept), F.struct("batch", "present")).alias("_row"))
    return last.where("_row.present").select("account_id", "payload", "_row.*").drop("present")


def _change() -> Column:
    return F.when(is_credit("transaction_type"), F.lit(0)).otherwise(-F.coalesce(cents("amount"), F.lit(0)))


def _stamp(arrived: DataFrame, path: str, batch: int, ranges: int | None) -> None:
    """Stamp the messages of a batch, and those of the same accounts written after them."""
    spark, scratch = arrived.sparkSession, run_folder(arrived.sparkSession, "balances")
    new = materialize(arrived.select(
        F.col("key").alias("account_id"), "payload", "first.*", "record.transaction_id", "record.amount",
        "record.transaction_type", F.floor(F.unix_micros("first._time") / 86_400_000_000).cast("int").alias("day")), f"{scratch}/new")
    rows, moved = new.withColumns({"_change": _change(), "_new": F.lit(1)}), None
    earliest = new.agg(F.min("day")).first()[0]
    if batch and earliest is not None:
        since = new.groupBy("account_id").agg(F.min("day").alias("_day"))
        stamped = spark.read.schema(_ROWS).parquet(f"{path}/rows").where((F.col("batch") < batch) & (F.col("day") >= earliest))
        again = materialize(_latest(stamped.join(since, "account_id").where("day >= _day").select(*stamped.columns))
                            .select(*new.columns), f"{scratch}/again")
        sent_again = new.select("account_id", "payload")
        # where an earlier copy moves a message to an earlier day, its old day must tell that it is gone
        moved = again.join(sent_again, ["account_id", "payload"], "left_semi")
        again = again.join(sent_again, ["account_id", "payload"], "left_anti")
        # the last batch that touched an earlier day stamped all rows from there on; its sum comes first, without a time
        days = spark.read.schema(_DAYS).parquet(f"{path}/days").where(F.col("batch") < batch)
        carried = days.join(since, "account_id").where("day < _day").groupBy("account_id").agg(
            F.max_by("changes", F.struct("batch", "day")).alias("_change"))
        rows = (rows.unionByName(again.withColumns({"_change": _change(), "_new": F.lit(0)}))
                .unionByName(carried.withColumn("_new", F.lit(0)), allowMissingColumns=True))
    ran = running_totals(rows, ["account_id"], [F.col(c) for c in _WRITTEN], f"{scratch}/totals",
                         {"changes": F.col("_change"), "_arrived": F.col("_new")}, ranges=ranges)
    ran = materialize(ran.where("_time is not null").withColumn("changes", F.col("changes").cast("decimal(38,0)")).drop("_change", "_new"),
                      f"{scratch}/stamped")
    changed = ran.where("_arrived > 0").drop("_arrived").withColumn("present", F.lit(True))
    if moved is not None:
        changed = changed.unionByName(moved.withColumn("present", F.lit(False)), allowMissingColumns=True)
    # in order of time, each task writes few days, and a busy day is written by several
    _append(changed.repartitionByRange("day", *_WRITTEN), f"{path}/rows", batch, "day")
    _append(ran.groupBy("account_id", "day").agg(F.max_by("changes", F.struct(*_WRITTEN)).alias("changes")), f"{path}/days", batch)


def start_balances(envelope: DataFrame, path: str, available_now: bool = True, ranges: int | None = None) -> list[StreamingQuery]:
    """Keep the balances of all accounts below ``path``; a restart on the same path goes on where it stopped.

    ``ranges`` sets how many tasks the sums of a batch are spread over.
    """
    sent = first_of_each(record_versions(envelope, schemas.TRANSACTIONS_TOPIC, schemas.TRANSACTION, "account_id").withColumn(
        "record", F.struct("record.transaction_id", "record.amount", "record.transaction_type")))
    opened = (record_versions(envelope, schemas.ACCOUNTS_TOPIC, schemas.ACCOUNT, "account_id").groupBy("key")
              .agg(F.min("first").alias("first"), F.min_by("record.balance", "first").alias("balance"))
              .withColumnRenamed("key", "account_id"))
    steps = {"rows": (sent, lambda rows, batch: _stamp(rows, path, batch, ranges)),
             "starts": (opened, lambda rows, batch: _append(rows, f"{path}/starts", batch))}
    queries = []
    for name, (rows, step) in steps.items():
        writer = (rows.writeStream.outputMode("update").option("checkpointLocation", f"{path}/{name}_checkpoint")
                  .foreachBatch(step))
        queries.append((writer.trigger(availableNow=True) if available_now else writer).start())
    return queries


def read_balances(spark: SparkSession, path: str) -> DataFrame:
    """Every transaction message with its account's balance before and after it.

    Transactions wait until the first message about their account has arrived.
    Deposits and payments leave the balance unchanged, and a missing or infinite
    amount counts as 0. Without a starting balance both balances are null.
    """
    starts = spark.read.schema(_STARTS).parquet(f"{path}/starts").groupBy("account_id").agg(F.min_by("balance", "first").alias("_start"))
    rows = _latest(spark.read.schema(_ROWS).parquet(f"{path}/rows")).join(starts, "account_id")
    amount, closing = F.coalesce(cents("amount"), F.lit(0)), cents("_start") + F.col("changes")
    opening = F.when(is_credit("transaction_type"), closing - amount).otherwise(closing + amount)
    return rows.select(
        F.col("_partition").alias("partition"), F.col("_offset").alias("offset"), "transaction_id", "account_id", "amount",
        "transaction_type", from_cents(opening).cast("double").alias("opening_balance"),
        from_cents(closing).cast("double").alias("closing_balance"))
