"""What the members of each customer segment did afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerlake.functions.calendar import as_date, ts_literal
from brokerlake.functions.money import exact_parts, joined_total
from brokerlake.operators.cashflow import is_type
from brokerlake.operators.segments import SEGMENTS, segments_of

ALL_ACCOUNTS = "all"


def month_starts(first: str, last: str) -> list[dt.datetime]:
    """Midnight of the first day of every month from ``first`` to ``last`` ('YYYY-MM')."""
    start, end = (as_date(f"{month}-01") for month in (first, last))
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [dt.datetime(m // 12, m % 12 + 1, 1) for m in months]


def segment_outcomes(
    spark: SparkSession, users: DataFrame, deposits: DataFrame, trades: DataFrame, first="2024-09", last="2025-05", days: int = 30
) -> DataFrame:
    """Per month and segment: its members on the first day, and how many of them deposited and traded in the ``days`` after.

    Members are those of ``segment_memberships`` at that moment; the segment
    ``all`` holds every account known by then. Every month and segment is
    listed, also without members.

    Each fact counts once towards the first month start that has seen it, and in
    the period after each start that it falls in. So facts are read and
    shuffled once for all months, as sums per account and month, and running
    sums over an account's months give its state at each of them.
    """
    moments = month_starts(first, last)
    grid = spark.createDataFrame(
        [(moment, name) for moment in moments for name in [*(s.name for s in SEGMENTS), ALL_ACCOUNTS]], "as_of timestamp_ntz, segment string"
    )
    starts = F.array(*[ts_literal(m) for m in moments]).cast("array<timestamp_ntz>")
    state = _states(users, _facts(deposits, trades), starts, days)
    names = F.concat(F.transform(segments_of(F.col("as_of")), lambda s: s["s"]), F.array(F.lit(ALL_ACCOUNTS)))
    found = (
        state.withColumn("segment", F.explode(names))
        .groupBy("as_of", "segment")
        .agg(
            F.count("*").alias("members"),
            F.count_if(F.col("later_deposits") > 0).alias("depositors"),
            joined_total(F.sum("later_exact"), F.sum("later_other")).alias("deposit_total"),
            F.count_if(F.col("later_trades") > 0).alias("traders"),
        )
    )
    counts = {name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("members", "depositors", "traders")}
    return grid.join(found, ["as_of", "segment"], "left").select(
        "as_of", "segment", counts["members"], counts["depositors"],
        F.coalesce("deposit_total", F.lit(0.0)).alias("deposit_total"), counts["traders"],
    )


def _facts(deposits: DataFrame, trades: DataFrame) -> DataFrame:
    """Deposits and trades as (user_id, at, is_trade, exact, other): the amount paid, or the trade's net result."""

    def rows(facts: DataFrame, at: str, is_trade: bool, money: str) -> DataFrame:
        exact, other = exact_parts(money)
        return facts.select("user_id", F.col(at).alias("at"), F.lit(is_trade).alias("is_trade"), exact.alias("exact"), other.alias("other"))

    paid = deposits.where(is_type("deposit"))
    return rows(paid, "transaction_created", False, "transaction_amount").unionByName(rows(trades, "position_created", True, "net_pnl_real"))


def _states(users: DataFrame, facts: DataFrame, starts: Column, days: int) -> DataFrame:
    """One row per known account and month start: its features at that moment, and what it did in the ``days`` after."""
    at = F.col("at")
    seen_first = F.slice(F.filter(starts, lambda m: m >= at), 1, 1)
    followed = F.filter(starts, lambda m: (m < at) & (at <= m + F.lit(dt.timedelta(days=days))))
    places = F.concat(
        F.transform(seen_first, lambda m: F.struct(m.alias("as_of"), F.lit(False).alias("later"))),
        F.transform(followed, lambda m: F.struct(m.alias("as_of"), F.lit(True).alias("later"))),
    )
    placed = facts.where(at.isNotNull()).select("*", F.inline(places))
    trade, later = F.col("is_trade"), F.col("later")
    changes = (
        placed.groupBy("user_id", "as_of")
        .agg(
            F.count_if(~trade & ~later).alias("deposits"),
            F.max(F.when(trade & ~later, at)).alias("last"),
            F.sum(F.when(trade & ~later, F.col("exact"))).alias("exact"),
            F.sum(F.when(trade & ~later, F.col("other"))).alias("other"),
            F.count_if(~trade & later).alias("later_deposits"),
            F.sum(F.when(~trade & later, F.col("exact"))).alias("later_exact"),
            F.sum(F.when(~trade & later, F.col("other"))).alias("later_other"),
            F.count_if(trade & later).alias("later_trades"),
        )
    )
    # Accounts join the sums made of their facts instead of being summed with them: few bytes hold many accounts, so one
    # task would otherwise keep a row in memory for each month of each of them.
    accounts = users.select("user_id", "registered", "training_balance", F.explode(starts).alias("as_of"))
    so_far = Window.partitionBy("user_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exact, other = F.sum("exact").over(so_far).cast("double"), F.sum("other").over(so_far)
    states = accounts.join(changes, ["user_id", "as_of"], "left").select(
        "user_id", "as_of", "registered", "training_balance",
        F.coalesce(F.sum("deposits").over(so_far), F.lit(0)).alias("deposit_count"),
        F.max("last").over(so_far).alias("last_trade"),
        F.coalesce(exact + other, exact, other).alias("net_pnl"),
        "later_deposits", "later_exact", "later_other", "later_trades",
    )
    return states.where(F.col("registered").isNull() | (F.col("registered") <= F.col("as_of")))
