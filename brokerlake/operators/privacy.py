"""Personal details of accounts that have long been inactive."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.calendar import as_datetime, ts_literal
from brokerlake.functions.parsing import sql_name
from brokerlake.operators.cashflow import DEFAULT_AS_OF

PERSONAL_COLUMNS = ("email", "phone", "first_name", "last_name", "age", "gender", "city", "android_advertising_id", "idfa")


def account_activity(users: DataFrame, deposits: DataFrame, trades: DataFrame, as_of=DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    """Per account of ``users`` (one row each): its last activity up to ``as_of``, and whether that is over ``days`` ago.

    Registration, cash transactions of any type and opened positions are
    activity. ``inactive`` is false for an account without any known time.
    """
    moment = as_datetime(as_of)
    signs = (
        users.select("user_id", F.col("registered").alias("at"), F.lit(True).alias("known"))
        .unionByName(deposits.select("user_id", F.col("transaction_created").alias("at"), F.lit(False).alias("known")))
        .unionByName(trades.select("user_id", F.col("position_created").alias("at"), F.lit(False).alias("known")))
    )
    last = F.max(F.when(F.col("at") <= ts_literal(moment), F.col("at")))
    activity = signs.groupBy("user_id").agg(last.alias("last_activity"), F.max("known").alias("known")).where("known")
    inactive = F.coalesce(F.col("last_activity") < ts_literal(moment - dt.timedelta(days=days)), F.lit(False))
    return activity.select("user_id", "last_activity", inactive.alias("inactive"))


def blank_details(table: DataFrame, key: str, inactive: DataFrame, columns: Iterable[str] = PERSONAL_COLUMNS) -> DataFrame:
    """``table`` with null in the given columns of every row whose ``key`` is a ``user_id`` of ``inactive`` (one row each).

    All other rows, columns and the order of columns stay as they are.
    """
    marked = inactive.select(F.col("user_id").alias("_inactive_id"))
    joined = table.join(marked, table[sql_name(key)] == marked["_inactive_id"], "left")
    personal = set(columns)
    return joined.select(
        *[F.when(F.col("_inactive_id").isNull(), table[sql_name(c)]).alias(c) if c in personal else table[sql_name(c)] for c in table.columns]
    )
