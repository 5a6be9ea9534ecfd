"""The depositor report and the other user-level reports.

``top_depositors`` joins two per-account aggregates to the users table. Both
aggregates run before the joins (joining raw facts would multiply rows and
sums), so each join matches one row per account on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.calendar import as_date, as_datetime, date_literal, ts_literal
from brokerlake.operators.cashflow import DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START, cashflow_by_user, is_type
from brokerlake.operators.ranking import descending_rank
from brokerlake.operators.cashflow import net_deposits
from brokerlake.operators.trading import house_pnl_by_user

TOP_DEPOSITOR_COLUMNS = [
    "user_id", "aff", "registered", "email",
    "deposit_count", "deposit_total", "withdrawal_count", "withdrawal_total", "pnl",
]


def top_depositors(
    users: DataFrame,
    deposits: DataFrame,
    trades: DataFrame,
    start=DEFAULT_START,
    end=DEFAULT_END,
    descending: bool = False,
    n: int | None = None,
) -> DataFrame:
    """Per account active in the period: identity, cash counts and totals, and house PnL.

    An account needs both a trade and a cash row (of any type) in the period.
    Sorted by total deposited, ascending with nulls first as the report was
    written, ties broken by ``user_id``; ``descending`` and ``n`` turn it into
    a true top-n (planned as a per-partition top-n, not a full sort).
    """
    cash = cashflow_by_user(deposits, start, end)
    pnl = house_pnl_by_user(trades, start, end)
    joined = (
        users.select("user_id", "aff", "registered", "email")
        .join(cash, "user_id")
        .join(pnl, "user_id")
        .select(*TOP_DEPOSITOR_COLUMNS)
    )
    total = F.col("deposit_total").desc_nulls_last() if descending else F.col("deposit_total").asc_nulls_first()
    ordered = joined.orderBy(total, F.col("user_id").asc())
    return ordered.limit(n) if n is not None else ordered


def users_without_deposits(users: DataFrame, deposits: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts with no deposit row up to ``as_of``; withdrawals and other types do not matter."""
    depositors = deposits.where(
        is_type("deposit") & (F.col("transaction_created") <= ts_literal(as_datetime(as_of)))
    ).select("user_id").distinct()
    return users.join(depositors, "user_id", "left_anti").select("user_id", "registered")


def users_registered_between(users: DataFrame, start="2024-08-01", end="2025-05-31") -> DataFrame:
    """The user extract: accounts registered on whole days start..end, newest first."""
    day = F.to_date(F.col("registered"))
    return users.where(day.between(date_literal(as_date(start)), date_literal(as_date(end)))).orderBy(
        F.col("registered").desc(), F.col("user_id").asc()
    )


def net_deposit_ranking(users: DataFrame, deposits: DataFrame) -> DataFrame:
    """Every account ranked by lifetime net deposits; ties share a rank."""
    per_user = users.select("user_id").join(net_deposits(deposits), "user_id", "left").select(
        "user_id", F.coalesce("net_deposit", F.lit(0.0)).alias("net_deposit")
    )
    ranked = descending_rank(per_user, "net_deposit")
    return ranked.select(
        "user_id",
        "net_deposit",
        "rank",
        (F.col("at_or_below") / F.col("total")).alias("percentile"),
    )
