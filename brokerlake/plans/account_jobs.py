"""Jobs about single accounts and positions: final positions, exposure, statements, payment methods, people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerlake.operators import cashflow, cleaning, people, positions, propensity, withdrawals
from brokerlake.plans.tables import CoreTables


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trading position, in its final state."""
    return positions.latest_positions(CoreTables(spark, data_dir).raw("trade_export"))


def exposure_peaks(spark: SparkSession, data_dir: str, start="2024-08-01", end="2025-05-31") -> DataFrame:
    """Per traded asset and day, the most that was invested in positions open at the same time."""
    columns = ["asset", "position_created", "position_closed", "total_investment"]
    final = positions.latest_positions(CoreTables(spark, data_dir).raw("trade_export"), columns)
    return positions.exposure_peaks(final, start, end)


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statement of every account, with its running balance."""
    t = CoreTables(spark, data_dir)
    final = positions.latest_positions(t.raw("trade_export"), ["user_id", "position_closed", "net_pnl_real"])
    return cashflow.account_statement(cleaning.type_fact_rows(t.raw("cash_export"), cleaning.DEPOSIT_RULES), final)


def deposit_method_first_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per depositing account, its first payment method and when it first used another."""
    # Repeated lines change nothing here, so they need no removal.
    lines = CoreTables(spark, data_dir).raw("cash_export")
    return cashflow.deposit_method_first_use(cleaning.type_fact_rows(lines, cleaning.DEPOSIT_RULES))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts that share an email, phone or device, directly or through others."""
    return people.linked_accounts(CoreTables(spark, data_dir).users)


def deposit_propensity(spark: SparkSession, data_dir: str, as_of="2025-05-02 00:00:00") -> DataFrame:
    """How likely each account is to deposit in the 30 days after ``as_of``."""
    t = CoreTables(spark, data_dir)
    final = positions.latest_positions(t.raw("trade_export"), ["user_id", "position_created", "position_closed", "net_pnl_real"])
    return propensity.deposit_propensity(t.users, t.deposits, final, as_of)


def withdrawal_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per withdrawal, the payment methods by which its money had come in, and the part that is profit."""
    lines = CoreTables(spark, data_dir).raw("cash_export")
    return withdrawals.withdrawal_sources(cleaning.type_fact_rows(lines, cleaning.DEPOSIT_RULES))
