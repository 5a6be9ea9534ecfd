"""Monthly close against sums in plain Python, and over several runs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from brokerlake.operators import cleaning, landing
from brokerlake.plans import closing_jobs
from brokerlake.schemas import struct_type
from brokerlake.sources.exports import LANDED_SCHEMAS, read_table


def _result(frame):
    rows = frame.collect()
    assert len({r[:2] for r in rows}) == len(rows)
    return {tuple(r[:2]): tuple(r[2:]) for r in rows}


def _expected(spark, files, close_days):
    landed = {r.file_id: r.landed_at for r in files.select("file_id", "landed_at").collect()}
    sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for report, rules, created in (("deposits", cleaning.DEPOSIT_RULES, "transaction_created"), ("trading", cleaning.TRADE_RULES, "position_created")):
        data = landing.REPORT_COLUMNS[report]
        carry = tuple(f"text_{c}" for c in data)
        rows = landing.landed_rows(files, report)
        rows = rows.select("*", *[rows[c].alias(f"text_{c}") for c in data])
        first = {}
        for row in cleaning.type_fact_rows(rows, rules, carry=("file_id", *carry)).collect():
            record = tuple(row[c] for c in carry)
            if record not in first or landed[row.file_id] < landed[first[record].file_id]:
                first[record] = row
        for row in first.values():
            at = row[created]
            if at is None:
                continue
            for measure in ("deposits", "withdrawals", "house_pnl"):
                sums[at.strftime("%Y-%m"), measure]
            kind = "house_pnl" if report == "trading" else f"{(row.transaction_type or '').lower()}s"
            amount = -row.gross_pnl if report == "trading" and row.gross_pnl is not None else None if report == "trading" else row.transaction_amount
            if kind in ("deposits", "withdrawals", "house_pnl") and amount is not None:
                close = dt.datetime(at.year + at.month // 12, at.month % 12 + 1, 1) + dt.timedelta(days=close_days)
                sums[at.strftime("%Y-%m"), kind][landed[row.file_id] > close] += Decimal(repr(amount))
    return {key: (float(closed), float(later), float(closed + later)) for key, (closed, later) in sums.items()}


@pytest.mark.parametrize(("folder", "close_days"), [("sf001", 5), ("odd_dir", 0)])
def test_close_of_the_sample_files(spark, request, tmp_path, folder, close_days):
    data = request.getfixturevalue(folder)
    got = _result(closing_jobs.month_close_run(spark, data, close_days, str(tmp_path)))
    assert got == _expected(spark, read_table(spark, data, "landed_files"), close_days) and any(r[1] for r in got.values())


def _land(spark, data, file_id, landed_at, *lines):
    """Adds a made-up deposits file."""
    body = "\n".join(["Unique ID,Transaction ID,Transaction Type,Transaction Amount,Transaction Created,User ID", *lines])
    day = dt.date(2025, 1, 1)
    row = (file_id, "deposits", day, day, dt.datetime.fromisoformat(landed_at), body)
    spark.createDataFrame([row], struct_type(LANDED_SCHEMAS["landed_files"])).write.mode("append").parquet(f"{data}/landed_files.parquet")


def test_closed_figures_never_change(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")

    def run(now):
        return _result(closing_jobs.month_close_run(spark, data, output_dir=out, now=now))["2025-01", "deposits"]

    first = "a,1,deposit,$10.10,2025-01-31 23:59:59,7"
    _land(spark, data, 1, "2025-02-06 00:00:00", first)
    assert run("2025-02-05 12:00:00") == (10.1, 0.0, 10.1)  # not closed yet
    _land(spark, data, 2, "2025-02-03 00:00:00", "b,2,Deposit,$5.00,2025-01-02 00:00:00,7")
    assert run("2025-02-06 00:00:00") == (15.1, 0.0, 15.1)
    # Lands after the close, with a record that is known already; then a file turns up that had landed in time.
    _land(spark, data, 3, "2025-02-06 00:00:01", first, "c,3,deposit,$0.20,2025-01-05 00:00:00,8")
    assert run("2025-03-01 00:00:00") == (15.1, 0.2, 15.3)
    _land(spark, data, 4, "2025-02-01 00:00:00", "d,4,deposit,$1.00,2025-01-06 00:00:00,8")
    assert run("2025-03-02 00:00:00") == (15.1, 1.2, 16.3)


def test_close_without_files(spark, tmp_path):
    assert _result(closing_jobs.month_close_run(spark, str(tmp_path / "nothing"), output_dir=str(tmp_path / "out"))) == {}
