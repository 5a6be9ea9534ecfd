"""Accounts that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.operators.graph import connected_components, join_per_key
from brokerlake.sinks.storage import cut_lineage


def _device(name: str) -> Column:
    """A device id in lower case; one whose digits are all zero stands for tracking switched off."""
    value = F.lower(name)
    return F.when(value.rlike("[1-9a-z]"), value)


def shared_identifiers(users: DataFrame) -> DataFrame:
    """``user_id`` and every email, phone and device id (as ``identifier``, its kind in front) that it ever had."""
    values = {
        "email": F.lower(F.trim("email")),
        "phone": F.regexp_replace("phone", "[^0-9]", ""),
        "android": _device("android_advertising_id"),
        "ios": _device("idfa"),
    }
    named = [F.when(value != "", F.concat(F.lit(kind + ":"), value)) for kind, value in values.items()]
    return users.select("user_id", F.explode(F.array(*named)).alias("identifier")).where("identifier IS NOT NULL").distinct()


def linked_accounts(users: DataFrame) -> DataFrame:
    """Groups of accounts linked by a shared email, phone or device id, directly or through other accounts.

    ``users`` holds every known record of every account. Returns one row for
    each account in a group of two or more: the group's smallest account id and
    its number of accounts. An identifier links its accounts to the smallest of
    them, so one that many accounts share gives no more links than accounts.
    """
    known = cut_lineage(shared_identifiers(users))
    smallest = known.groupBy("identifier").agg(F.min("user_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = join_per_key(known, smallest, "identifier", known.count()).select("user_id", "first")
    grouped = cut_lineage(connected_components(links))
    sizes = grouped.groupBy("component").agg(F.count("*").alias("accounts"), F.count("*").alias("n"))
    return join_per_key(grouped, sizes, "component", grouped.count()).select(
        F.col("node").alias("user_id"), F.col("component").alias("group_id"), "accounts"
    )
