"""Readers for the landed export tables.

Each export is a Parquet table named after it under a data folder. Spark
prunes the columns and pushes filters into these scans, so readers select
nothing themselves.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from brokerlake.schemas import RAW_DEPOSIT_COLUMNS, RAW_TRADE_COLUMNS, USER_COLUMNS, empty_table

EXPORT_TABLES = (
    "user_export",
    "cash_export",
    "trade_export",
    "landed_files",
    "roi_pages",
    "directory_pages",
    "directory_history",
)

_PAGE_COLUMNS = [("page_id", "bigint"), ("page_no", "int"), ("fetched_at", "timestamp_ntz"), ("body", "string")]
# Columns of the exports that a daily load may find absent, as they land.
LANDED_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "user_export": [
        ("id" if name == "user_id" else name, "string" if name == "registered" else kind) for name, kind in USER_COLUMNS
    ],
    "cash_export": [(name, "string") for name in RAW_DEPOSIT_COLUMNS],
    "trade_export": [(name, "string") for name in RAW_TRADE_COLUMNS],
    "landed_files": [
        ("file_id", "bigint"), ("report", "string"), ("window_start", "date"), ("window_end", "date"),
        ("landed_at", "timestamp_ntz"), ("body", "string"),
    ],
    "roi_pages": [("month_year", "string"), *_PAGE_COLUMNS],
    "directory_pages": _PAGE_COLUMNS,
    "directory_history": _PAGE_COLUMNS,
}

# Columns whose equality implies whole-row equality in each fact export.
EXPORT_ROW_KEYS = {"cash_export": ["unique_id"], "trade_export": ["unique_id"]}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One export of a data folder; one that has not landed is a table without rows."""
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_table(spark, LANDED_SCHEMAS[name])
