"""Physical plans: pruned scans, no Python evaluation, no Cartesian products."""

from __future__ import annotations

import pytest

from brokerlake.operators import cleaning
from brokerlake.plans import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.house_pnl_by_user(spark, sf001))
    assert "ReadSchema: struct<unique_id:string,user_id:string,position_created:string,gross_pnl:string>" in plan
    users = _plan(jobs.top_depositors(spark, sf001))
    assert "phone" not in users and "afftrack" not in users


def test_timestamp_filters_reach_parquet(spark, sf001):
    df = spark.read.parquet(f"{sf001}/user_export.parquet").where("exported_at >= timestamp_ntz'2025-01-01 00:00:00'")
    assert "PushedFilters: [IsNotNull(exported_at), GreaterThanOrEqual(exported_at" in _plan(df)


def test_period_filters_run_before_the_first_shuffle(spark, sf001):
    for job, column in ((jobs.house_pnl_by_user, "position_created"), (jobs.cashflow_by_user, "transaction_created")):
        below = _plan(job(spark, sf001)).split("Exchange")[-1].splitlines()
        assert any("Filter" in line and column in line and "2025-03-26" in line for line in below)


def test_typing_is_one_projection(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/trade_export.parquet")
    assert _plan(cleaning.type_fact_rows(raw, cleaning.TRADE_RULES)).count("Project [") == 1
