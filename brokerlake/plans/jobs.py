"""Report jobs: read a data folder, run one report end to end, return its DataFrame.

Every job takes ``(spark, data_dir, **parameters)``; ``data_dir`` holds the
export tables as ``<name>.parquet``. The returned DataFrame is lazy: the
caller decides whether to show, collect or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.operators import cashflow, filters, reports, segments, trading
from brokerlake.operators.cashflow import DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START, in_period
from brokerlake.plans.tables import CoreTables


# Cleaned tables -----------------------------------------------------------------


def clean_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, deduplicated cash transactions."""
    return CoreTables(spark, data_dir).deposits


def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, deduplicated trading positions."""
    return CoreTables(spark, data_dir).trades


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed user records, one per export row."""
    return CoreTables(spark, data_dir).users


def latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of every account."""
    return CoreTables(spark, data_dir).latest_users


def deposit_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash export lines with unreadable amounts or times."""
    return CoreTables(spark, data_dir).deposit_quarantine()


def trade_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade export lines with unreadable money or times."""
    return CoreTables(spark, data_dir).trade_quarantine()


def user_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """User export rows with an unreadable registration time."""
    return CoreTables(spark, data_dir).user_quarantine()


# Depositor and PnL reports ------------------------------------------------------


def top_depositors(
    spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END, descending=False, n=None
) -> DataFrame:
    """Depositor report for a period: identity, cash counts and totals, house PnL."""
    t = CoreTables(spark, data_dir)
    deposits = t.deposits_within(in_period("transaction_created", start, end))
    trades = t.trades_within(in_period("position_created", start, end))
    return reports.top_depositors(t.latest("aff", "registered", "email"), deposits, trades, start, end, descending, n)


def house_pnl_by_user(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    trades = CoreTables(spark, data_dir).trades_within(in_period("position_created", start, end))
    return trading.house_pnl_by_user(trades, start, end)


def cashflow_by_user(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    deposits = CoreTables(spark, data_dir).deposits_within(in_period("transaction_created", start, end))
    return cashflow.cashflow_by_user(deposits, start, end)


def trade_activity_by_user(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return trading.trade_activity_by_user(CoreTables(spark, data_dir).trades, as_of)


def deposit_count_by_user(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cashflow.deposit_count_by_user(CoreTables(spark, data_dir).deposits, as_of)


def users_without_deposits(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = CoreTables(spark, data_dir)
    return reports.users_without_deposits(t.latest("registered"), t.deposits, as_of)


def users_registered_between(spark: SparkSession, data_dir: str, start="2024-08-01", end="2025-05-31") -> DataFrame:
    return reports.users_registered_between(CoreTables(spark, data_dir).latest_users, start, end)


def known_user_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CoreTables(spark, data_dir)
    return trading.known_user_trades(t.trades, t.user_ids())


# Cash analytics -----------------------------------------------------------------


def deposit_windows(spark: SparkSession, data_dir: str, start="2024-08-01", end="2025-05-31", n=5) -> DataFrame:
    deposits = CoreTables(spark, data_dir).deposits_within(filters.whole_days("transaction_created", start, end))
    return cashflow.deposit_windows(spark, deposits, start, end, n)


def monthly_cashflow(spark: SparkSession, data_dir: str, start="2024-08-01", end="2025-05-31") -> DataFrame:
    return cashflow.monthly_cashflow(spark, CoreTables(spark, data_dir).deposits, start, end)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashflow.payment_method_mix(CoreTables(spark, data_dir).deposits)


def country_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashflow.country_cashflow(CoreTables(spark, data_dir).deposits)


def first_deposits_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashflow.first_deposits_by_month(CoreTables(spark, data_dir).deposits)


def net_deposit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CoreTables(spark, data_dir)
    return reports.net_deposit_ranking(t.user_ids(), t.deposits)


def user_balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CoreTables(spark, data_dir)
    return cashflow.user_balance_reconciliation(t.latest("deposits", "withdrawals", "deposits_count"), t.deposits)


# Trading analytics --------------------------------------------------------------


def asset_pnl_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trading.asset_pnl_by_month(CoreTables(spark, data_dir).trades)


def top_traders_by_volume(
    spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END, k=100
) -> DataFrame:
    trades = CoreTables(spark, data_dir).trades_within(in_period("position_created", start, end))
    return trading.top_traders_by_volume(trades, start, end, k)


def position_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return trading.position_duration_stats(CoreTables(spark, data_dir).trades)


def open_positions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return trading.open_positions(CoreTables(spark, data_dir).trades, as_of)


def first_trade_after_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CoreTables(spark, data_dir)
    return trading.first_trade_after_deposit(t.deposits, t.trades)


# Segments -----------------------------------------------------------------------


def user_features(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = CoreTables(spark, data_dir)
    return segments.user_features(t.latest("registered", "training_balance"), t.deposits, t.trades, as_of)


def segment_members(spark: SparkSession, data_dir: str, name: str, as_of=DEFAULT_AS_OF, hours=48) -> DataFrame:
    """Members of one named segment at ``as_of``."""
    return segments.segment(user_features(spark, data_dir, as_of), name, as_of, hours)


def winners_7d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return segment_members(spark, data_dir, "winners_7d", as_of)


def winners_15d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return segment_members(spark, data_dir, "winners_15d", as_of)


def winners_30d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return segment_members(spark, data_dir, "winners_30d", as_of)


def losers_7d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return segment_members(spark, data_dir, "losers_7d", as_of)


def losers_15d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return segment_members(spark, data_dir, "losers_15d", as_of)


def losers_30d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return segment_members(spark, data_dir, "losers_30d", as_of)


def new_users(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours=48) -> DataFrame:
    return segment_members(spark, data_dir, "new_users", as_of, hours)


def new_demo_winners(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return segment_members(spark, data_dir, "new_demo_winners", as_of)


def new_demo_losers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return segment_members(spark, data_dir, "new_demo_losers", as_of)


def segment_tables(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every membership of the nine segments, tagged with its table (winners, losers, new)."""
    return segments.segment_memberships(user_features(spark, data_dir, as_of), as_of)


def segment_transitions(
    spark: SparkSession, data_dir: str, as_of_a="2025-05-01 00:00:00", as_of_b="2025-06-01 00:00:00"
) -> DataFrame:
    t = CoreTables(spark, data_dir)
    users = t.latest("registered", "training_balance")
    before = segments.segment_memberships(segments.user_features(users, t.deposits, t.trades, as_of_a), as_of_a)
    after = segments.segment_memberships(segments.user_features(users, t.deposits, t.trades, as_of_b), as_of_b)
    return segments.segment_transitions(before, after)


def segment_history(spark: SparkSession, data_dir: str, start="2025-05-01", end="2025-06-01") -> DataFrame:
    t = CoreTables(spark, data_dir)
    return segments.segment_history(spark, t.latest("registered", "training_balance"), t.deposits, t.trades, start, end)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the clean users, deposits and trades tables, in that order."""
    t = CoreTables(spark, data_dir)
    parts = [
        t.users.select(F.lit(0).alias("o"), F.lit("users").alias("table_name")),
        t.deposits.select(F.lit(1).alias("o"), F.lit("deposits").alias("table_name")),
        t.trades.select(F.lit(2).alias("o"), F.lit("trades").alias("table_name")),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counts = union.groupBy("o", "table_name").agg(F.count(F.lit(1)).alias("row_count"))
    names = spark.createDataFrame([(0, "users"), (1, "deposits"), (2, "trades")], "o int, table_name string")
    return (
        names.join(counts, ["o", "table_name"], "left")
        .select("o", "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
        .orderBy("o")
        .drop("o")
    )


# Filterable reports and cohorts --------------------------------------------------

DEFAULT_REPORT_DAYS = ("2025-03-26", "2025-05-26")


def filter_deposits_report(
    spark: SparkSession, data_dir: str, date_ranges=None, values=None
) -> DataFrame:
    """The deposits report; by default, transactions created 2025-03-26 through 2025-05-26."""
    ranges = {"transaction_created": DEFAULT_REPORT_DAYS} if date_ranges is None else date_ranges
    condition = filters.report_condition(filters.DEPOSIT_DATE_FILTERS, filters.DEPOSIT_VALUE_FILTERS, ranges, values)
    return CoreTables(spark, data_dir).deposits_within(condition)


def filter_trades_report(spark: SparkSession, data_dir: str, date_ranges=None, values=None) -> DataFrame:
    """The trading report; by default, positions opened 2025-03-26 through 2025-05-26."""
    ranges = {"position_created": DEFAULT_REPORT_DAYS} if date_ranges is None else date_ranges
    condition = filters.report_condition(filters.TRADE_DATE_FILTERS, filters.TRADE_VALUE_FILTERS, ranges, values)
    return CoreTables(spark, data_dir).trades_within(condition)


def cohort_deposit_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CoreTables(spark, data_dir)
    return cashflow.cohort_deposit_retention(t.latest("registered"), t.deposits)
