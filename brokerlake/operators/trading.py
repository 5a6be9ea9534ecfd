"""Aggregates over cleaned trading positions.

The house earns what the trader loses, so house profit is 0 minus the sum of
the trader's ``gross_pnl``. All grouping here is partial-aggregated before the
shuffle; one account holding a tenth of all trades costs no single task more
than its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.functions.calendar import as_datetime, ts_literal, utc_month
from brokerlake.functions.money import MONEY_DECIMAL, exact_sum, negate
from brokerlake.operators.cashflow import DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START, in_period, is_type


def house_pnl_by_user(trades: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per account: house profit from positions opened in the period."""
    return (
        trades.where(in_period("position_created", start, end))
        .groupBy("user_id")
        .agg(negate(exact_sum("gross_pnl")).alias("pnl"))
    )


def trade_activity_by_user(trades: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per account: latest trade, trade count and lifetime net result up to ``as_of``."""
    return (
        trades.where(F.col("position_created") <= ts_literal(as_datetime(as_of)))
        .groupBy("user_id")
        .agg(
            F.max("position_created").alias("last_trade"),
            F.count(F.lit(1)).alias("trade_count"),
            exact_sum("net_pnl_real").alias("net_pnl"),
        )
    )


def asset_pnl_by_month(trades: DataFrame) -> DataFrame:
    """House profit, positions, traders and volume per UTC month and asset."""
    return (
        trades.where(F.col("position_created").isNotNull())
        .groupBy(utc_month("position_created").alias("month"), F.col("asset"))
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.count_distinct("user_id").alias("traders"),
            negate(F.coalesce(exact_sum("gross_pnl"), F.lit(0.0))).alias("house_pnl"),
            F.coalesce(exact_sum("total_volume"), F.lit(0.0)).alias("volume"),
        )
    )


def top_traders_by_volume(trades: DataFrame, start=DEFAULT_START, end=DEFAULT_END, k: int = 100) -> DataFrame:
    """The k accounts with the largest traded volume in the period.

    ``orderBy().limit(k)`` plans as a per-partition top-k merged at the end,
    so only k rows per partition ever leave a task; the final numbering runs
    over those k rows alone.
    """
    per_user = (
        trades.where(in_period("position_created", start, end))
        .groupBy("user_id")
        .agg(
            F.coalesce(exact_sum("total_volume"), F.lit(0.0)).alias("volume"),
            F.count(F.lit(1)).alias("positions"),
        )
    )
    top = per_user.orderBy(F.col("volume").desc(), F.col("user_id").asc()).limit(k)
    order = Window.orderBy(F.col("volume").desc(), F.col("user_id").asc())
    return top.select(
        F.row_number().over(order).cast("bigint").alias("rank"), "user_id", "volume", "positions"
    )


def position_duration_stats(trades: DataFrame) -> DataFrame:
    """Seconds between opening and closing of closed positions, per instrument type.

    The median is the lower middle value (``percentile_disc``), which Spark
    aggregates as value counts per partition, so memory follows the number of
    distinct durations rather than the number of positions.
    """
    seconds = F.timestamp_diff("MICROSECOND", F.col("position_created"), F.col("position_closed")) / F.lit(
        1_000_000
    )
    durations = trades.where(
        F.col("position_created").isNotNull()
        & F.col("position_closed").isNotNull()
        & (F.col("position_closed") >= F.col("position_created"))
    ).select("instrument_type", seconds.cast(MONEY_DECIMAL).alias("d"))
    stats = durations.groupBy("instrument_type").agg(
        F.count(F.lit(1)).alias("positions"),
        F.min("d").cast("double").alias("min_seconds"),
        F.max("d").cast("double").alias("max_seconds"),
        F.sum("d").cast("double").alias("_total"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY d)").cast("double").alias("median_seconds"),
    )
    return stats.select(
        "instrument_type",
        "positions",
        "min_seconds",
        "max_seconds",
        (F.col("_total") / F.col("positions")).alias("mean_seconds"),
        "median_seconds",
    )


def open_positions(trades: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Positions open at ``as_of``: opened by then and with no close at or before it."""
    cutoff = ts_literal(as_datetime(as_of))
    per_position = trades.groupBy("position_id").agg(
        F.bool_or(F.col("position_created") <= cutoff).alias("_opened"),
        F.bool_or(F.col("position_closed") <= cutoff).alias("_closed"),
        # Ties on the opening time are broken by the other columns, so the
        # choice is the same in every run and task retry.
        F.max_by(
            F.struct("user_id", "asset", "position_created", "total_investment"),
            F.when(
                F.col("position_created").isNotNull(),
                F.struct(
                    "position_created",
                    F.coalesce("user_id", F.lit(-1)),
                    F.coalesce("asset", F.lit("")),
                    F.coalesce("total_investment", F.lit(float("-inf"))),
                ),
            ),
        ).alias("r"),
    )
    return per_position.where(F.col("_opened") & ~F.coalesce(F.col("_closed"), F.lit(False))).select(
        "position_id",
        F.col("r.user_id").alias("user_id"),
        F.col("r.asset").alias("asset"),
        F.col("r.position_created").alias("opened"),
        F.col("r.total_investment").alias("total_investment"),
    )


def first_trade_after_deposit(deposits: DataFrame, trades: DataFrame) -> DataFrame:
    """Per depositing account: first deposit, first trade at or after it, and the hours between.

    The first trade at or after the first deposit is either on the deposit's
    own day (at or after its time) or the earliest trade of a later day. So
    trades are reduced to one minimum per (account, day) for the later days,
    and only the trades of the deposit's own day are joined row by row, on
    (account, day). No join ever sees all trades of a busy account.
    """
    firsts = (
        deposits.where(is_type("deposit") & F.col("transaction_created").isNotNull())
        .groupBy("user_id")
        .agg(F.min("transaction_created").alias("first_deposit"))
        .withColumn("_day", F.to_date("first_deposit"))
    )
    timed = trades.select("user_id", "position_created").where(F.col("position_created").isNotNull())
    timed = timed.withColumn("_day", F.to_date("position_created"))
    daily = timed.groupBy("user_id", "_day").agg(F.min("position_created").alias("_day_first"))
    later = (
        daily.join(firsts.select("user_id", F.col("_day").alias("_deposit_day")), "user_id")
        .where(F.col("_day") > F.col("_deposit_day"))
        .groupBy("user_id")
        .agg(F.min("_day_first").alias("_later"))
    )
    same_day = (
        timed.join(firsts.select("user_id", "_day", "first_deposit"), ["user_id", "_day"])
        .where(F.col("position_created") >= F.col("first_deposit"))
        .groupBy("user_id")
        .agg(F.min("position_created").alias("_same_day"))
    )
    joined = firsts.join(same_day, "user_id", "left").join(later, "user_id", "left")
    first_trade = F.coalesce(F.col("_same_day"), F.col("_later"))
    hours = F.timestamp_diff("MICROSECOND", F.col("first_deposit"), first_trade) / F.lit(3_600_000_000.0)
    return joined.select("user_id", "first_deposit", first_trade.alias("first_trade"), hours.alias("hours_to_trade"))


def known_user_trades(trades: DataFrame, users: DataFrame) -> DataFrame:
    """Trades whose account is in the users table; the others are left out."""
    return trades.join(users.select("user_id"), "user_id", "left_semi").select(*trades.columns)
