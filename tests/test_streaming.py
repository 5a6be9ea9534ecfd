"""Streams end in the same result as the batch definitions, and a restart repeats nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from brokerlake.functions.money import exact_sum, negate
from brokerlake.operators import cashflow
from brokerlake.plans import jobs, landing_jobs
from brokerlake.sinks.storage import TableStore
from brokerlake.streaming import jobs as streams
from tests.helpers import sorted_rows


def test_stream_cashflow_equals_batch(spark, sf001, scratch_dir):
    got = streams.stream_cashflow_by_user(spark, sf001, scratch_dir)
    expected = cashflow.cashflow_all_time(jobs.clean_deposits(spark, sf001))
    assert sorted_rows(got.collect()) == sorted_rows(expected.collect())
    again = streams.stream_cashflow_by_user(spark, sf001, scratch_dir)
    assert sorted_rows(again.collect()) == sorted_rows(expected.collect())


def test_stream_hourly_pnl_equals_batch(spark, sf001, scratch_dir):
    got = streams.stream_hourly_house_pnl(spark, sf001, scratch_dir)
    trades = jobs.clean_trades(spark, sf001).where(F.col("position_created").isNotNull())
    expected = trades.groupBy(F.date_trunc("hour", "position_created").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("positions"), negate(F.coalesce(exact_sum("gross_pnl"), F.lit(0.0))).alias("house_pnl")
    )
    assert sorted_rows(got.collect()) == sorted_rows(expected.collect())


def test_stream_latest_users_equals_batch(spark, sf001, scratch_dir):
    got = streams.stream_latest_users(spark, sf001, scratch_dir)
    assert sorted_rows(got.collect()) == sorted_rows(jobs.latest_users(spark, sf001).collect())


def test_stream_landed_files_equals_ingest(spark, sf001, scratch_dir, tmp_path):
    got = {r["report"]: r["row_count"] for r in streams.stream_landed_files(spark, sf001, scratch_dir).collect()}
    batch = landing_jobs.landed_files_ingest(spark, sf001, output_dir=str(tmp_path / "ingest"))
    assert got == {r["report"]: r["row_count"] for r in batch.collect()}
    again = {r["report"]: r["row_count"] for r in streams.stream_landed_files(spark, sf001, scratch_dir).collect()}
    assert again == got


def _split(spark, source, target, name, parts, seed):
    """Write one export as several files whose lines are mixed."""
    rows = spark.read.parquet(f"{source}/{name}.parquet")
    rows.orderBy(F.xxhash64("unique_id", F.lit(seed))).repartition(parts).write.mode("append").parquet(f"{target}/{name}.parquet")


def test_small_files_are_read_in_one_batch(spark, sf001, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    _split(spark, sf001, data, "cash_export", 5, 1)
    got = streams.stream_cashflow_by_user(spark, data, out)
    assert sorted_rows(got.collect()) == sorted_rows(cashflow.cashflow_all_time(jobs.clean_deposits(spark, sf001)).collect())
    assert len(TableStore(spark, out).run_ids()) == 1


def test_small_files_of_trades_and_users_are_read_in_one_batch(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    _split(spark, sf001, data, "trade_export", 4, 1)
    spark.read.parquet(f"{sf001}/user_export.parquet").repartition(4).write.parquet(f"{data}/user_export.parquet")
    for i, stream in enumerate((streams.stream_hourly_house_pnl, streams.stream_latest_users)):
        in_parts, whole = str(tmp_path / f"parts{i}"), str(tmp_path / f"whole{i}")
        assert sorted_rows(stream(spark, data, in_parts).collect()) == sorted_rows(stream(spark, sf001, whole).collect())
        assert len(TableStore(spark, in_parts).run_ids()) == 1
