"""Stable shards by weighted rendezvous hashing.

Every shard draws a number for every record key, scaled by the shard's weight,
and the smallest number wins. So the key and the shards alone decide, and a
further shard only takes over the records for which it now draws the smallest
number; no record moves between the old shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerlens.session import materialize, run_folder

SHARDS = 40
ROWS_PER_TASK = 250_000


def _draw(key: Column, shard: int, weight: float) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / F.lit(float(weight))


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard, numbered from 0, that ``key`` belongs to; shares follow ``weights``, all above zero."""
    draws = F.array(*[F.struct(_draw(key, i, w).alias("draw"), F.lit(i).alias("shard")) for i, w in enumerate(weights)])
    return F.array_min(draws)["shard"]


def with_slots(records: DataFrame, key: str, group: str = "shard", slot: str = "slot",
               rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Number the rows of every ``group`` from 0 without gaps.

    Each group is cut into parts by a hash of ``key``, so that a task numbers
    about ``rows_per_task`` rows, whatever the size of the group; the parts'
    counts give where each begins. ``records`` is read twice. Repeated keys get
    a slot for each row.
    """
    parts = 1 + records.count() // rows_per_task
    cut = records.withColumn("_part", F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(parts)))
    order = Window.partitionBy(group).orderBy("_part")
    starts = cut.groupBy(group, "_part").count().select(
        group, "_part", (F.sum("count").over(order) - F.col("count")).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(key)) - 1
    return (cut.withColumn("_place", place).join(starts, [group, "_part"])
            .withColumn(slot, F.col("_start") + F.col("_place")).drop("_part", "_start", "_place"))


def write_shards(documents: DataFrame, path: str, key: str, weights: list[float], files_per_shard: int = 1) -> None:
    """Write whole records below ``path``, one folder per shard; ``path`` must not exist."""
    sharded = documents.withColumn("shard", shard_of(F.col(key), weights))
    file = F.pmod(F.xxhash64(F.lit("file"), key), F.lit(files_per_shard))
    sharded.repartition("shard", file).write.mode("errorifexists").partitionBy("shard").parquet(path)


def assign_shards(documents: DataFrame, folder: str, n_shards: int = SHARDS) -> DataFrame:
    """Place every document in one of ``n_shards`` equal shards by its ``doc_id``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``; ``size``, the bytes of the text
    plus 16; ``text_crc32``; ``law``, always ``key``; the ``shard``; its
    ``slot`` there, from 0 without gaps; and ``grown_shard``, the shard if
    there were one more. A null text counts as empty. Rows with the same
    ``doc_id``, null included, share a shard.
    """
    text, key, equal = F.coalesce("text", F.lit("")), F.col("doc_id"), [1.0] * n_shards
    placed = documents.select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(key, equal).alias("shard"), shard_of(key, [*equal, 1.0]).alias("grown_shard"))
    placed = materialize(placed, f"{folder}/placed")
    return with_slots(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in ``folder``."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "shards"))
