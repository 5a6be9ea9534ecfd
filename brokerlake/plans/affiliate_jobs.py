"""Affiliate jobs: read the fetched pages of a data folder and build the affiliate reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.operators import affiliates, cleaning, people
from brokerlake.plans.tables import CoreTables
from brokerlake.sinks.storage import cut_lineage, new_run_id, storage_root, write_single_csv
from brokerlake.sources.exports import read_export
from brokerlake.sources.json_pages import page_records as unwrap_pages
from brokerlake.sources.json_pages import record_ids


def affiliate_roi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly ROI report as a table: 16 columns, ``month`` first."""
    return affiliates.roi_report(read_export(spark, data_dir, "roi_pages"))


def export_roi_report(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the ROI report as CSV with a header row (money as plain numbers) and return it.

    The report grows with affiliates and months, so it is written by every
    partition in parallel into ``output_dir``.
    """
    report = affiliate_roi_job(spark, data_dir)
    report.write.mode("errorifexists").option("header", True).option("escape", '"').csv(output_dir)
    return spark.read.option("header", True).schema(report.schema).csv(output_dir)


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept record of the ROI and directory pages, with its kind and affiliate id."""
    roi = unwrap_pages(read_export(spark, data_dir, "roi_pages"), "roi")
    directory = unwrap_pages(read_export(spark, data_dir, "directory_pages"), "directory")
    return record_ids(roi.unionByName(directory))


def affiliate_directory_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The flat affiliate directory, also saved as one CSV file with a header row.

    The CSV goes to ``output_dir``, or to a new run folder under the session's
    storage root. The directory has one row per affiliate record, a table
    bounded by the number of affiliates, so one writer task is enough.
    """
    rows = affiliates.directory(read_export(spark, data_dir, "directory_pages"))
    target = output_dir or os.path.join(storage_root(spark), "affiliate_directory", new_run_id())
    write_single_csv(rows, target)
    return rows


def affiliate_directory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which directory fields of each affiliate changed between the fetches of the directory."""
    return affiliates.directory_changes(*[read_export(spark, data_dir, name) for name in ("directory_history", "directory_pages")])


def affiliate_reporting_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole affiliate run: save directory, ROI report and monthly breakdown, and return the closing summary as text.

    Under ``output_dir``, or a new folder of the session's storage root, the run writes

    * ``directory_csv``: the directory as one CSV file, highest id first;
    * ``roi_csv``: the ROI report by month, in it the highest affiliate first, as
      CSV files whose names follow that order;
    * ``monthly_csv``: totals for each month.

    The summary is computed from the same rows as the files.
    """
    target = output_dir or os.path.join(storage_root(spark), "affiliate_run", new_run_id())
    directory = affiliates.directory(read_export(spark, data_dir, "directory_pages"))
    write_single_csv(directory.orderBy(F.col("id").desc_nulls_last()), os.path.join(target, "directory_csv"))
    roi = cut_lineage(affiliate_roi_job(spark, data_dir))  # the pages are unwrapped once
    ordered = roi.orderBy(F.col("month").asc_nulls_last(), F.col("affiliate").desc_nulls_last())
    ordered.write.option("header", True).option("escape", '"').csv(os.path.join(target, "roi_csv"))
    write_single_csv(affiliates.monthly_affiliate_summary(roi), os.path.join(target, "monthly_csv"))
    return affiliates.closing_summary(roi)


def monthly_affiliate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return affiliates.monthly_affiliate_summary(affiliate_roi_job(spark, data_dir))


def overall_affiliate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return affiliates.overall_affiliate_summary(affiliate_roi_job(spark, data_dir))


def roi_for_month(spark: SparkSession, data_dir: str, month: str = "2024-12") -> DataFrame:
    return affiliates.roi_for_month(affiliate_roi_job(spark, data_dir), month)


def roi_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return affiliates.roi_preview(affiliate_roi_job(spark, data_dir), n)


def affiliate_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CoreTables(spark, data_dir)
    return affiliates.affiliate_month_rollup(t.latest("aff", "registered"), t.deposits, t.trades)


def affiliate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return affiliates.affiliate_reconciliation(
        affiliate_roi_job(spark, data_dir), affiliate_month_rollup(spark, data_dir)
    )


def affiliate_manager_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    directory = affiliates.directory(read_export(spark, data_dir, "directory_pages"), with_position=True)
    return affiliates.affiliate_manager_summary(affiliate_roi_job(spark, data_dir), directory)


def affiliate_payout_review(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Which new depositors each affiliate is to be paid for, and why the others do not count.

    The number of accounts per affiliate and verdict is written as one CSV file
    to ``output_dir``, or to a new folder under the session's storage root.
    """
    t = CoreTables(spark, data_dir)
    # Repeated lines change no verdict, so the facts need no deduplication.
    deposits = cleaning.type_fact_rows(t.raw("cash_export"), cleaning.DEPOSIT_RULES)
    trades = cleaning.type_fact_rows(t.raw("trade_export"), cleaning.TRADE_RULES)
    linked = people.linked_accounts(t.users)
    review = cut_lineage(affiliates.payout_review(t.latest("aff"), deposits, trades, linked))
    totals = review.groupBy("affiliate", "verdict").agg(F.count("*").alias("accounts")).orderBy("affiliate", "verdict")
    write_single_csv(totals, output_dir or os.path.join(storage_root(spark), "affiliate_payouts", new_run_id()))
    return review
