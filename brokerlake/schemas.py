"""Declared column lists and types of the stored tables.

The stored ``users``, ``deposits`` and ``trades`` tables follow these
schemas exactly; ``conform`` turns any DataFrame into one of them by name,
adding typed nulls for absent columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cleaned cash transactions, in stored order.
DEPOSIT_COLUMNS: list[tuple[str, str]] = [
    ("transaction_id", "bigint"),
    ("transaction_amount", "double"),
    ("user_id", "bigint"),
    ("country_name", "string"),
    ("transaction_type", "string"),
    ("transaction_created", "timestamp_ntz"),
    ("transaction_updated", "timestamp_ntz"),
    ("paygate", "string"),
    ("payment_method", "string"),
    ("paysystem", "string"),
    ("transaction_platform_name", "string"),
    ("transaction_platform_group", "string"),
    ("aff_id", "bigint"),
    ("aff_model", "string"),
    ("traffic_group", "string"),
    ("registration_date", "timestamp_ntz"),
    ("registration_platform_name", "string"),
    ("registration_platform_group", "string"),
]

# Money columns of a trade that carry a '$' in the exports.
TRADE_DOLLAR_COLUMNS = [
    "total_investment", "investment_real", "investment_bonus",
    "total_volume", "volume_real", "volume_bonus",
    "gross_pnl", "net_pnl_real", "pnl_bonus",
    "total_result", "result_real", "result_bonus",
    "overnight", "custodial", "margin_call", "dividends",
]

# Numeric trade columns read as plain decimals, without removing '$'.
TRADE_PLAIN_NUMBER_COLUMNS = ["leverage", "commission"]

# Cleaned trading positions, in stored order.
TRADE_COLUMNS: list[tuple[str, str]] = [
    ("position_id", "bigint"),
    ("user_id", "bigint"),
    ("position_created", "timestamp_ntz"),
    ("position_closed", "timestamp_ntz"),
    ("instrument_type", "string"),
    ("asset", "string"),
    ("instrument_direction", "string"),
    *[(c, "double") for c in TRADE_DOLLAR_COLUMNS],
    ("leverage", "double"),
    ("state", "string"),
    ("close_reason", "string"),
    ("commission", "double"),
    ("trading_platform_name", "string"),
    ("trading_platform_group", "string"),
    ("aff_id", "bigint"),
    ("aff_model", "string"),
    ("country_name", "string"),
    ("traffic_group", "string"),
    ("registration_platform_name", "string"),
    ("registration_platform_group", "string"),
]

# Cleaned user records, in stored order.
USER_COLUMNS: list[tuple[str, str]] = [
    ("user_id", "bigint"),
    ("brand", "string"),
    ("email", "string"),
    ("phone", "string"),
    ("aff", "bigint"),
    ("aff_model", "string"),
    ("afftrack", "string"),
    ("platform", "string"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("registered", "timestamp_ntz"),
    ("country", "string"),
    ("currency", "string"),
    ("balance", "double"),
    ("training_currency", "string"),
    ("training_balance", "double"),
    ("age", "string"),
    ("gender", "string"),
    ("city", "string"),
    ("pnl", "double"),
    ("deposits", "double"),
    ("withdrawals", "double"),
    ("deposits_count", "bigint"),
    ("android_advertising_id", "string"),
    ("idfa", "string"),
    ("exported_at", "timestamp_ntz"),
]

# Raw text columns of a cash export line and of a trade export line.
RAW_DEPOSIT_COLUMNS = ["unique_id"] + [
    "transaction_id", "transaction_amount", "user_id", "country_name", "transaction_type",
    "transaction_created", "transaction_updated", "paygate", "payment_method", "paysystem",
    "transaction_platform_name", "transaction_platform_group", "aff_id", "aff_model",
    "traffic_group", "registration_date", "registration_platform_name",
    "registration_platform_group",
]
RAW_TRADE_COLUMNS = ["unique_id"] + [
    "position_id", "user_id", "position_created", "position_closed", "instrument_type",
    "asset", "instrument_direction", *TRADE_DOLLAR_COLUMNS[:12], "overnight", "custodial",
    "margin_call", "dividends", "leverage", "state", "close_reason", "commission",
    "trading_platform_name", "trading_platform_group", "aff_id", "aff_model",
    "country_name", "traffic_group", "registration_platform_name",
    "registration_platform_group",
]
# Columns of a landed users file, by cleaned header name ('id' before renaming).
RAW_USER_COLUMNS = ["id"] + [name for name, _ in USER_COLUMNS[1:-1]]

# ROI report, one row per affiliate and month, in report order.
ROI_COLUMNS: list[tuple[str, str]] = [
    ("month", "string"),
    ("affiliate", "bigint"),
    ("hits", "bigint"),
    ("uniques", "bigint"),
    ("installs", "bigint"),
    ("registrations", "bigint"),
    ("ftd", "bigint"),
    ("pnl", "double"),
    ("in_out", "double"),
    ("our_profit", "double"),
    ("aff_profit", "double"),
    ("roi", "double"),
    ("roas", "double"),
    ("clicks", "bigint"),
    ("deposit_count", "bigint"),
    ("deposit_sum", "double"),
]

# Flat affiliate directory, in directory order.
DIRECTORY_COLUMNS: list[tuple[str, str]] = [
    ("aff_segment", "string"),
    ("country_code", "string"),
    ("created_at", "string"),
    ("email", "string"),
    ("first_name", "string"),
    ("id", "bigint"),
    ("last_name", "string"),
    ("legal_type", "string"),
    ("manager_id", "bigint"),
    ("phone", "string"),
    ("preferable_locale", "string"),
    ("program", "string"),
    ("site_id", "bigint"),
    ("supported_language", "string"),
    ("ui_language", "string"),
    ("user_type", "string"),
]

TABLE_COLUMNS = {"users": USER_COLUMNS, "deposits": DEPOSIT_COLUMNS, "trades": TRADE_COLUMNS}
TABLE_KEYS = {"users": "user_id", "deposits": "transaction_id", "trades": "position_id"}


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def struct_type(columns: list[tuple[str, str]]) -> T.StructType:
    """Spark schema for a declared column list."""
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in columns])


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select the declared columns in order, casting each; absent ones become typed nulls."""
    present = set(df.columns)
    exprs: list[Column] = []
    for name, kind in columns:
        source = F.col(f"`{name}`") if name in present else F.lit(None)
        exprs.append(source.cast(kind).alias(name))
    return df.select(*exprs)


def empty_table(spark, columns: list[tuple[str, str]]) -> DataFrame:
    """A DataFrame with the declared schema and no rows."""
    return spark.createDataFrame([], struct_type(columns))
