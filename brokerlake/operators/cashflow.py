"""Aggregates over cleaned cash transactions.

A row is a deposit or a withdrawal when its lower-cased ``transaction_type``
says so; other types (bonus, chargeback, adjustment) add nothing to the money
measures but still count as activity where a report says so. Every aggregate
here is computed partially on each partition before its shuffle, so a hot
account or country never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerlake.functions.calendar import (
    as_date,
    as_datetime,
    date_literal,
    day_windows,
    month_labels,
    offset_month,
    ts_literal,
    utc_month,
    window_start,
)
from brokerlake.functions.money import exact_parts, exact_sum, joined_total

DEFAULT_START = "2025-03-26 00:00:00"
DEFAULT_END = "2025-05-26 00:00:00"
DEFAULT_AS_OF = "2025-06-01 00:00:00"


def is_type(kind: str) -> Column:
    """The row's lower-cased transaction type equals ``kind``."""
    return F.lower(F.col("transaction_type")) == F.lit(kind)


def _money_if(kind: str) -> Column:
    """The amount on rows of one type and 0 on other rows (nulls stay null)."""
    return F.when(is_type(kind), F.col("transaction_amount")).otherwise(F.lit(0))


def in_period(column: str, start, end) -> Column:
    """Inclusive timestamp range; a null time never matches."""
    return F.col(column).between(ts_literal(as_datetime(start)), ts_literal(as_datetime(end)))


def cash_measures() -> list[Column]:
    """Deposit and withdrawal counts and totals of a group of cash rows."""
    return [
        F.count_if(is_type("deposit")).alias("deposit_count"),
        exact_sum(_money_if("deposit")).alias("deposit_total"),
        F.count_if(is_type("withdrawal")).alias("withdrawal_count"),
        exact_sum(_money_if("withdrawal")).alias("withdrawal_total"),
    ]


def net_cash() -> Column:
    """Deposits minus withdrawals of a group of cash rows (0 when none), subtracted before rounding to a double."""
    amount = F.col("transaction_amount")
    return F.coalesce(exact_sum(F.when(is_type("deposit"), amount).when(is_type("withdrawal"), -amount)), F.lit(0.0))


def cashflow_by_user(deposits: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per account with a cash row in the period: deposit and withdrawal counts and totals."""
    return (
        deposits.where(in_period("transaction_created", start, end))
        .groupBy("user_id")
        .agg(*cash_measures())
    )


def cashflow_all_time(deposits: DataFrame) -> DataFrame:
    """Per account, counts and totals over every cash row, null times included."""
    return deposits.groupBy("user_id").agg(*cash_measures())


def deposit_count_by_user(deposits: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per account with a cash row up to ``as_of``: how many of those rows are deposits."""
    return (
        deposits.where(F.col("transaction_created") <= ts_literal(as_datetime(as_of)))
        .groupBy("user_id")
        .agg(F.count_if(is_type("deposit")).alias("deposit_count"))
    )


def deposit_windows(
    spark: SparkSession, deposits: DataFrame, start="2024-08-01", end="2025-05-31", n: int = 5
) -> DataFrame:
    """Deposits and withdrawals per consecutive n-day window, every window listed.

    Rows are aggregated by window first; the calendar, one row per window, is
    then joined to the small aggregate so empty windows show zeros.
    """
    start, end = as_date(start), as_date(end)
    day = F.to_date(F.col("transaction_created"))
    per_window = (
        deposits.where(day.between(date_literal(start), date_literal(end)))
        .groupBy(window_start(day, start, n).alias("window_start"))
        .agg(*cash_measures())
    )
    calendar = day_windows(spark, start, end, n)
    joined = calendar.join(per_window, "window_start", "left")
    return joined.select(
        "window_start",
        "window_end",
        F.coalesce("deposit_count", F.lit(0)).cast("bigint").alias("deposit_count"),
        F.coalesce("deposit_total", F.lit(0.0)).alias("deposit_total"),
        F.coalesce("withdrawal_count", F.lit(0)).cast("bigint").alias("withdrawal_count"),
        F.coalesce("withdrawal_total", F.lit(0.0)).alias("withdrawal_total"),
    )


def monthly_cashflow(
    spark: SparkSession, deposits: DataFrame, start="2024-08-01", end="2025-05-31", offset_hours: int = 3
) -> DataFrame:
    """Deposits, withdrawals, net cash and depositors per month at a fixed offset.

    Every month from start's to end's is listed. Rows count when their time,
    shifted to the offset, lies in [start, end + 1 day): months are half-open.
    """
    start, end = as_date(start), as_date(end)
    shifted = F.col("transaction_created") + F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    per_month = (
        deposits.where((shifted >= ts_literal(lo)) & (shifted < ts_literal(hi)))
        .groupBy(offset_month("transaction_created", offset_hours).alias("month"))
        .agg(
            *cash_measures(),
            net_cash().alias("net"),
            F.count_distinct(F.when(is_type("deposit"), F.col("user_id"))).alias("depositors"),
        )
    )
    months = month_labels(spark, start, end)
    joined = months.join(per_month, "month", "left")
    return joined.select(
        "month",
        F.coalesce("deposit_count", F.lit(0)).cast("bigint").alias("deposit_count"),
        F.coalesce("deposit_total", F.lit(0.0)).alias("deposit_total"),
        F.coalesce("withdrawal_count", F.lit(0)).cast("bigint").alias("withdrawal_count"),
        F.coalesce("withdrawal_total", F.lit(0.0)).alias("withdrawal_total"),
        F.coalesce("net", F.lit(0.0)).alias("net"),
        F.coalesce("depositors", F.lit(0)).cast("bigint").alias("depositors"),
    )


def payment_method_mix(deposits: DataFrame) -> DataFrame:
    """Deposits and withdrawals per UTC month, payment method and kind."""
    kind = F.lower(F.col("transaction_type"))
    return (
        deposits.where(F.col("transaction_created").isNotNull() & kind.isin("deposit", "withdrawal"))
        .groupBy(
            utc_month("transaction_created").alias("month"),
            F.col("payment_method"),
            kind.alias("kind"),
        )
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_distinct("user_id").alias("users"),
            F.coalesce(exact_sum("transaction_amount"), F.lit(0.0)).alias("amount"),
        )
    )


def country_cashflow(deposits: DataFrame) -> DataFrame:
    """Lifetime deposits, withdrawals, net cash and depositors per country."""
    kind = F.lower(F.col("transaction_type"))
    deposit_total = F.coalesce(exact_sum(F.when(is_type("deposit"), F.col("transaction_amount"))), F.lit(0.0))
    withdrawal_total = F.coalesce(
        exact_sum(F.when(is_type("withdrawal"), F.col("transaction_amount"))), F.lit(0.0)
    )
    return (
        deposits.where(kind.isin("deposit", "withdrawal"))
        .groupBy("country_name")
        .agg(
            deposit_total.alias("deposit_total"),
            withdrawal_total.alias("withdrawal_total"),
            net_cash().alias("net"),
            F.count_distinct(F.when(is_type("deposit"), F.col("user_id"))).alias("depositors"),
        )
    )


def first_deposits(deposits: DataFrame) -> DataFrame:
    """Per account: its first timed deposit row (earliest time, then smallest transaction_id)."""
    # Rows tied on time and id are ordered by amount, so the pick never varies between runs.
    order = F.struct(
        F.col("transaction_created"),
        F.col("transaction_id"),
        F.coalesce(F.col("transaction_amount"), F.lit(float("inf"))),
    )
    return (
        deposits.where(is_type("deposit") & F.col("transaction_created").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("transaction_created").alias("first_deposit"),
            F.min_by(F.col("transaction_amount"), order).alias("first_amount"),
        )
    )


def first_deposits_by_month(deposits: DataFrame, offset_hours: int = 3) -> DataFrame:
    """First-time depositors per month at a fixed offset, with the first deposits' amounts."""
    return (
        first_deposits(deposits)
        .groupBy(offset_month("first_deposit", offset_hours).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("ftd_users"),
            F.coalesce(exact_sum("first_amount"), F.lit(0.0)).alias("ftd_amount"),
        )
    )


def net_deposits(deposits: DataFrame) -> DataFrame:
    """Per account with cash rows: lifetime deposits minus withdrawals (0 when none)."""
    return deposits.groupBy("user_id").agg(net_cash().alias("net_deposit"))


def user_balance_reconciliation(users: DataFrame, deposits: DataFrame) -> DataFrame:
    """Exported deposit figures of each account beside those computed from its cash rows."""
    computed = deposits.groupBy("user_id").agg(
        F.coalesce(exact_sum(F.when(is_type("deposit"), F.col("transaction_amount"))), F.lit(0.0)).alias(
            "computed_deposits"
        ),
        F.coalesce(
            exact_sum(F.when(is_type("withdrawal"), F.col("transaction_amount"))), F.lit(0.0)
        ).alias("computed_withdrawals"),
        F.count_if(is_type("deposit")).alias("computed_deposit_count"),
    )
    joined = users.select("user_id", "deposits", "withdrawals", "deposits_count").join(
        computed, "user_id", "left"
    )
    computed_deposits = F.coalesce("computed_deposits", F.lit(0.0))
    return joined.select(
        "user_id",
        F.col("deposits").alias("exported_deposits"),
        computed_deposits.alias("computed_deposits"),
        F.col("withdrawals").alias("exported_withdrawals"),
        F.coalesce("computed_withdrawals", F.lit(0.0)).alias("computed_withdrawals"),
        F.col("deposits_count").alias("exported_deposit_count"),
        F.coalesce("computed_deposit_count", F.lit(0)).cast("bigint").alias("computed_deposit_count"),
        (F.col("deposits") - computed_deposits).alias("deposit_gap"),
    )


def cohort_deposit_retention(users: DataFrame, deposits: DataFrame) -> DataFrame:
    """Per registration-month cohort (UTC) and month offset: cohort size and depositing accounts.

    Offsets run from 0 (the cohort month) to the last month holding any
    deposit row, zero-depositor months included. Deposits made before the
    account registered do not count. Deposit rows are reduced to the latest of
    each account and month before joining the one-row-per-account users.
    """
    cohorts = users.where(F.col("registered").isNotNull()).select(
        "user_id", "registered", F.trunc(F.col("registered"), "month").alias("cohort_start")
    )
    deposit_rows = deposits.where(is_type("deposit") & F.col("transaction_created").isNotNull())
    last = deposit_rows.agg(F.max("transaction_created").alias("m")).first()["m"]
    sizes = cohorts.groupBy("cohort_start").agg(F.count(F.lit(1)).alias("cohort_size"))
    if last is None:
        grid = sizes.select("cohort_start", F.lit(0).alias("month_offset"), "cohort_size").where(F.lit(False))
        return grid.select(F.date_format("cohort_start", "yyyy-MM").alias("cohort"), "month_offset", "cohort_size",
                           F.lit(0).cast("bigint").alias("depositors"))
    last_month = F.trunc(F.lit(last).cast("timestamp_ntz"), "month")
    span = F.months_between(last_month, F.col("cohort_start")).cast("int")
    grid = sizes.select(
        "cohort_start",
        "cohort_size",
        F.explode(F.when(span >= 0, F.sequence(F.lit(0), span)).otherwise(F.array().cast("array<int>"))).alias(
            "month_offset"
        ),
    )
    active = (
        deposit_rows.groupBy("user_id", F.trunc("transaction_created", "month").alias("month"))
        .agg(F.max("transaction_created").alias("transaction_created"))
        .join(cohorts, "user_id")
        .where(F.col("transaction_created") >= F.col("registered"))
        .select(
            "user_id",
            "cohort_start",
            F.months_between(F.trunc("transaction_created", "month"), F.col("cohort_start")).cast("int").alias("month_offset"),
        )
        .distinct()
        .groupBy("cohort_start", "month_offset")
        .agg(F.count(F.lit(1)).alias("depositors"))
    )
    return grid.join(active, ["cohort_start", "month_offset"], "left").select(
        F.date_format("cohort_start", "yyyy-MM").alias("cohort"),
        F.col("month_offset").cast("int"),
        F.col("cohort_size").cast("bigint"),
        F.coalesce("depositors", F.lit(0)).cast("bigint").alias("depositors"),
    )


def account_statement(deposits: DataFrame, positions: DataFrame) -> DataFrame:
    """Per account and UTC day: money in and out, the result of positions closed that day, and the balance after it.

    ``deposits`` holds typed cash rows; rows equal in every column count once.
    ``positions`` has one row per position. Facts are first added up per account
    and day, so the running balance orders at most one row per day.
    """
    amount, day = F.col("transaction_amount"), F.to_date("transaction_created")
    cash = deposits.where(F.lower("transaction_type").isin("deposit", "withdrawal") & day.isNotNull()).distinct()
    entries = cash.select(
        "user_id", day.alias("day"),
        F.when(is_type("deposit"), amount).alias("deposits"), F.when(is_type("withdrawal"), amount).alias("withdrawals"),
    ).unionByName(
        positions.where(F.col("position_closed").isNotNull()).select(
            "user_id", F.to_date("position_closed").alias("day"), F.col("net_pnl_real").alias("trading_result")
        ),
        allowMissingColumns=True,
    )
    signs = {"deposits": 1, "withdrawals": -1, "trading_result": 1}
    sums = []
    for name in signs:
        exact, other = exact_parts(name)
        sums += [F.coalesce(F.sum(exact), F.lit(0)).alias(f"{name}_exact"), F.coalesce(F.sum(other), F.lit(0.0)).alias(f"{name}_other")]
    daily = entries.groupBy("user_id", "day").agg(*sums)
    so_far = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def balance(part: str) -> Column:
        return F.sum(sum((F.col(f"{name}_{part}") * sign for name, sign in signs.items()), F.lit(0))).over(so_far)

    return daily.select(
        "user_id",
        "day",
        *[joined_total(f"{name}_exact", f"{name}_other").alias(name) for name in signs],
        joined_total(balance("exact"), balance("other")).alias("running_balance"),
    )


def deposit_method_first_use(deposits: DataFrame) -> DataFrame:
    """Per depositing account: its first deposit and payment method, and when it first used another.

    The first deposit is the earliest, then the one with the smallest id, then
    the first method in text order. Deposits are reduced to the first of each
    account and method; of those the first row is the first deposit, and the
    next one the first use of another method. No method is a method too.
    """
    order = ("transaction_created", F.col("transaction_id").isNull().alias("no_id"), "transaction_id")
    paid = deposits.where(is_type("deposit") & F.col("transaction_created").isNotNull())
    firsts = paid.groupBy("user_id", "payment_method").agg(F.min(F.struct(*order)).alias("first"))
    by_first = Window.partitionBy("user_id").orderBy("first", F.col("payment_method").asc_nulls_last())
    return (
        firsts.select(
            "user_id",
            F.col("first.transaction_created").alias("first_deposit"),
            F.col("payment_method").alias("first_method"),
            F.lead("first.transaction_created").over(by_first).alias("changed_at"),
            F.row_number().over(by_first).alias("place"),
        )
        .where("place = 1")
        .select("user_id", "first_deposit", "first_method", F.col("changed_at").isNotNull().alias("changed_later"), "changed_at")
    )
