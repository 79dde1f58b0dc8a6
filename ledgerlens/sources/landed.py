"""The landed tables: customers, accounts and transactions as Parquet.

A folder of landed tables holds one Parquet table per entity, named
``bank_customers``, ``bank_accounts`` and ``bank_transactions``, plus the
``topic_messages`` envelope table they were decoded from. Every reader passes
the declared schema, so a file with drifted types fails loudly instead of
being silently re-inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens import schemas

TABLE_SCHEMAS = {
    "bank_customers": schemas.CUSTOMER,
    "bank_accounts": schemas.ACCOUNT,
    "bank_transactions": schemas.TRANSACTION,
    "topic_messages": schemas.ENVELOPE,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan one Parquet table with its declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


@dataclass(frozen=True)
class LandedTables:
    """The three landed entity tables of one folder, as lazy scans."""

    customers: DataFrame
    accounts: DataFrame
    transactions: DataFrame


def read_landed(spark: SparkSession, folder: str) -> LandedTables:
    """Lazy scans of the three landed tables in ``folder``."""
    return LandedTables(
        customers=read_table(spark, table_path(folder, "bank_customers"), schemas.CUSTOMER),
        accounts=read_table(spark, table_path(folder, "bank_accounts"), schemas.ACCOUNT),
        transactions=read_table(spark, table_path(folder, "bank_transactions"),
                                schemas.TRANSACTION),
    )


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Lazy scan of the ``topic_messages`` envelope table in ``folder``."""
    return read_table(spark, table_path(folder, "topic_messages"), schemas.ENVELOPE)
