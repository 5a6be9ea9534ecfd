"""Jobs over the landed export files of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.operators import landing
from brokerlake.sinks.storage import TableStore, new_run_id, storage_root
from brokerlake.sources.exports import read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def landed_deposit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text rows of every landed deposits file, aligned to one header."""
    return landing.landed_rows(_files(spark, data_dir), "deposits")


def landed_trade_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text rows of every landed trading file, aligned to one header."""
    return landing.landed_rows(_files(spark, data_dir), "trading")


def landed_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every landed users file; phone and age stay text."""
    return landing.landed_user_rows(_files(spark, data_dir))


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.header_layouts(_files(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str, start="2024-08-01", end="2025-05-31") -> DataFrame:
    return landing.load_audit(spark, _files(spark, data_dir), start, end)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.late_arrivals(_files(spark, data_dir))


def coerce_for_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed deposit records typed by column name only, as a generic table loader would."""
    return landing.coerce_by_name(landed_deposit_rows(spark, data_dir))


def landed_files_ingest(
    spark: SparkSession,
    data_dir: str,
    start="2024-08-01",
    end="2025-05-31",
    users_start="2024-08-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Load the landed files of a date range into typed deposits, trades and users tables.

    Writes a raw snapshot of the parsed records of the chosen files and the
    three typed tables (each a new committed snapshot under ``output_dir``,
    or under a new run folder of the session's storage root), then returns
    the kept row count per report, counted from the written tables. Failed,
    empty and header-only files simply contribute no rows.
    """
    store = TableStore(spark, output_dir or os.path.join(storage_root(spark), "landed_ingest", new_run_id()))
    run_id = new_run_id()
    files = _files(spark, data_dir)
    entries = []
    for report in landing.REPORT_COLUMNS:
        folder = store.stage(f"raw_{report}", landing.landed_rows(files, report), run_id)
        entries.append((f"raw_{report}", "replace", folder))
    typed = landing.ingest_counts(files, start, end, users_start)
    names = {"deposits": "deposits", "trading": "trades", "users": "users"}
    for report, df in typed.items():
        entries.append((names[report], "replace", store.stage(names[report], df, run_id)))
    store.commit(run_id, entries)
    return landing.rows_by_report(spark, {report: store.read(names[report]) for report in typed})
