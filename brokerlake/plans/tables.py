"""The core tables of one data folder, as lazily built DataFrames.

``CoreTables(spark, data_dir)`` reads the raw exports and exposes the cleaned
``users`` (every export row), ``latest_users`` (one row per account),
``deposits`` and ``trades``. Nothing is computed until an action runs, and
Spark prunes every scan to the columns a report actually reads.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from brokerlake.operators import cleaning
from brokerlake.sources.exports import EXPORT_ROW_KEYS, read_export


class CoreTables:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_export(self.spark, self.data_dir, name)

    @cached_property
    def users(self) -> DataFrame:
        return cleaning.clean_users(self.raw("user_export"))

    @cached_property
    def latest_users(self) -> DataFrame:
        return cleaning.latest_users(self.users)

    def latest(self, *columns: str) -> DataFrame:
        """The latest record of every account, with only ``columns`` besides ``user_id``.

        Reports that read a few user columns ask for them here, so the users
        scan reads just those columns.
        """
        return cleaning.latest_users(self.users.select("user_id", "exported_at", *columns)).select(
            "user_id", *columns
        )

    def user_ids(self) -> DataFrame:
        """The distinct account ids of the users table."""
        return self.users.select("user_id").distinct()

    @cached_property
    def deposits(self) -> DataFrame:
        return cleaning.clean_deposits(self.raw("cash_export"), EXPORT_ROW_KEYS["cash_export"])

    @cached_property
    def trades(self) -> DataFrame:
        return cleaning.clean_trades(self.raw("trade_export"), EXPORT_ROW_KEYS["trade_export"])

    def deposits_within(self, condition: Column | None) -> DataFrame:
        """The deposits that meet ``condition``, filtered before they are deduplicated."""
        return cleaning.clean_deposits(self.raw("cash_export"), EXPORT_ROW_KEYS["cash_export"], condition)

    def trades_within(self, condition: Column | None) -> DataFrame:
        """The trades that meet ``condition``, filtered before they are deduplicated."""
        return cleaning.clean_trades(self.raw("trade_export"), EXPORT_ROW_KEYS["trade_export"], condition)

    def deposit_quarantine(self) -> DataFrame:
        return cleaning.deposit_quarantine(self.raw("cash_export"), EXPORT_ROW_KEYS["cash_export"])

    def trade_quarantine(self) -> DataFrame:
        return cleaning.trade_quarantine(self.raw("trade_export"), EXPORT_ROW_KEYS["trade_export"])

    def user_quarantine(self) -> DataFrame:
        return cleaning.user_quarantine(self.raw("user_export"))
