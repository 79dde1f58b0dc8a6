"""Customers linked through the e-mail addresses and phone numbers they share.

Every contact links its customers to the smallest of them, one link each, so a
contact that very many customers give never becomes a list of pairs. Groups are
the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions._cols import as_col
from ledgerlens.operators.components import connected_components
from ledgerlens.session import materialize


def email_key(c: Column | str) -> Column:
    """An e-mail address without surrounding white space, in lower case; null without an ``@``."""
    plain = F.lower(F.regexp_replace(as_col(c), r"(?U)^\s+|\s+\z", ""))
    return F.when(plain.contains("@"), plain)


def phone_key(c: Column | str) -> Column:
    """The last ten digits before an extension (from the first ``x`` on); null with fewer."""
    digits = F.regexp_replace(F.regexp_replace(as_col(c), r"(?s)[xX].*\z", ""), "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))


def linked_customers(customers: DataFrame, folder: str) -> DataFrame:
    """The group of every distinct, non-null ``customer_id``, and how many customers it has.

    Two customers are linked if any of their rows share an e-mail address or a
    phone number; ``group_id`` is the least ``customer_id`` that a chain of
    links reaches. Intermediate tables are written below ``folder``, a fresh
    folder that all executors share.
    """
    rows = customers.where("customer_id is not null")
    kinds = F.array(F.struct(F.lit("email").alias("kind"), email_key("email").alias("contact")),
                    F.struct(F.lit("phone").alias("kind"), phone_key("phone").alias("contact")))
    contacts = materialize(rows.select("customer_id", F.explode(kinds).alias("c")).where("c.contact is not null")
                           .select("customer_id", "c.kind", "c.contact").distinct(), f"{folder}/contacts")
    first = contacts.groupBy("kind", "contact").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
    links = contacts.join(first.where("first != last"), ["kind", "contact"]).select("customer_id", "first")
    found = connected_components(links, "customer_id", "first", f"{folder}/groups").withColumnRenamed("node", "customer_id")
    grouped = materialize(rows.select("customer_id").distinct().join(found, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("group_id")), f"{folder}/grouped")
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("customers"))
    return grouped.join(sizes, "group_id").select("customer_id", "group_id", "customers")
