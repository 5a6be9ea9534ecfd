"""Values and runs at the edges: very large and very small amounts, empty fields, repeated loads."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from brokerlake.functions.money import exact_sum
from brokerlake.functions.parsing import parse_dollar_amount
from brokerlake.operators import affiliates, cashflow, cleaning
from brokerlake.plans import landing_jobs, load_jobs
from brokerlake.schemas import ROI_COLUMNS, struct_type
from brokerlake.sinks.storage import TableStore
from brokerlake.sources.exports import read_table
from brokerlake.sources.landed_csv import split_fields
from brokerlake.streaming import jobs as streams


def test_money_sums_keep_every_amount(spark):
    def total(*amounts):
        return spark.createDataFrame([(a,) for a in amounts], "x double").agg(exact_sum("x")).first()[0]

    assert total(1e18, 5.0) == 1e18 + 5
    assert total(1e-7, 1e-7, None) == 2e-7
    assert total(0.1, 0.2) == 0.3
    assert total(None) is None


def test_records_keep_empty_fields(spark):
    records = [",a,b", ",,", "a,,", ',"x, ""y""",', "", ",7\r\n", '"",1']
    rows = spark.createDataFrame([(r,) for r in records], "r string").select("r", split_fields(F.col("r")).alias("f"))
    for row in rows.collect():
        assert row.f == (next(csv.reader([row.r.strip("\r\n")]), None) or [""])


def test_user_merge_keeps_stored_accounts(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    stored = {r.user_id for r in cleaning.latest_users(cleaning.clean_users(read_table(spark, folder, "user_export"))).select("user_id").collect()}
    merged = [r.user_id for r in load_jobs.upsert_users(spark, folder, scratch_dir).select("user_id").collect()]
    assert len(merged) == len(set(merged)) and stored <= set(merged)
    assert load_jobs.upsert_users(spark, folder, scratch_dir).count() == len(merged)


def test_landed_rows_return_after_a_refresh(spark, data_root, scratch_dir):
    folder, counts = f"{data_root}/sf0.001", []
    for _ in range(2):
        load_jobs.core_tables_refresh(spark, folder, scratch_dir)
        counts.append(sorted(map(tuple, load_jobs.incremental_load(spark, folder, scratch_dir).collect())))
    assert counts[0] == counts[1]


def test_amounts_end_where_the_text_ends(spark):
    texts = spark.createDataFrame([("$12.5",), ("$12.5\n",)], "x string")
    assert [r.v for r in texts.select(parse_dollar_amount("x").alias("v")).collect()] == [12.5, None]


def test_equal_net_deposits_are_equal_numbers(spark):
    rows = [(1, "deposit", 0.3), (1, "withdrawal", 0.1), (2, "Deposit", 0.2), (3, "bonus", 5.0), (3, "withdrawal", None)]
    deposits = spark.createDataFrame(rows, "user_id long, transaction_type string, transaction_amount double")
    assert {r.user_id: r.net_deposit for r in cashflow.net_deposits(deposits).collect()} == {1: 0.2, 2: 0.2, 3: 0.0}


def test_manager_summary_keeps_rows_without_affiliate(spark):
    def row(**values):
        return tuple(values.get(name) for name, _ in ROI_COLUMNS)

    found = [
        row(month="2025-01", affiliate=1, ftd=2, pnl=1.5), row(month="2025-01", affiliate=1, ftd=2, pnl=1.5),
        row(month="2025-01", affiliate=2, ftd=1), row(month="2025-01", ftd=4, deposit_sum=7.0),
    ]
    directory = spark.createDataFrame([(1, 50, 1, 1), (1, 51, 1, 2)], "id long, manager_id long, page_no int, record_no int")
    summary = affiliates.affiliate_manager_summary(spark.createDataFrame(found, struct_type(ROI_COLUMNS)), directory)
    assert {tuple(r) for r in summary.collect()} == {
        ("2025-01", 50, 1, 2, 0, 0.0, 1.5, 0.0), ("2025-01", None, 1, 5, 0, 7.0, 0.0, 0.0),
    }


def test_lost_folders_are_reported(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.commit("a", [("numbers", "append", f"{scratch_dir}/never-written")])
    with pytest.raises(AnalysisException):
        store.read("numbers")


def test_landed_lines_that_differ_only_in_their_id_both_count(spark, scratch_dir):
    # Made-up files: the second repeats a line of the first and adds one that only has another id.
    head = "Unique ID,Transaction ID,User ID,Transaction amount,Transaction created\n"
    bodies = ["a,1,7,$5,2025-01-02 10:00:00\n", "a,1,7,$5,2025-01-02 10:00:00\nb,1,7,$5,2025-01-02 10:00:00\n"]
    day, schema = dt.date(2025, 1, 2), "file_id long, report string, window_start date, window_end date, landed_at timestamp_ntz, body string"
    for i, body in enumerate(bodies):
        file = spark.createDataFrame([(i, "deposits", day, day, dt.datetime(2025, 1, 3), head + body)], schema)
        file.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/data/landed_files.parquet")
    expected = {("deposits", 2), ("trading", 0), ("users", 0)}
    for job in (streams.stream_landed_files, streams.stream_landed_files, landing_jobs.landed_files_ingest):
        assert {tuple(r) for r in job(spark, f"{scratch_dir}/data").collect()} == expected
