"""Affiliate reports by value: directory changes, the reporting run, and the ROI totals, against plain Python."""

from __future__ import annotations

import ast
import csv
import json
import os

import pytest
from pyspark.sql import functions as F

from brokerlake.functions.pyliteral import python_literal_to_json
from brokerlake.operators import affiliates, landing
from brokerlake.plans import affiliate_jobs
from brokerlake.schemas import DIRECTORY_COLUMNS
from brokerlake.sources.exports import read_table
from tests.test_pages import _records, _unwrap


def _directory_records(pages):
    """(fetched_at, page_id, position, record) of every record with an id, in order."""
    out = []
    for page in pages:
        for position, raw in enumerate(_records(page.body)):
            record, _ = _unwrap(raw)
            if isinstance(record, dict) and record.get("id") is not None:
                out.append((page.fetched_at, page.page_id, position, record))
    return sorted(out, key=lambda r: r[:3])


def _changes(pages):
    versions = {}
    for fetched_at, _, _, record in _directory_records(pages):
        versions.setdefault(int(record["id"]), []).append((fetched_at, record))
    out = set()
    for affiliate, history in versions.items():
        for field, _ in DIRECTORY_COLUMNS:
            values = [None if r.get(field) is None else str(r[field]) for _, r in history]
            if field != "id" and len(set(values)) > 1:
                changed = [at for (at, _), value, before in zip(history[1:], values[1:], values) if value != before]
                out.add((affiliate, field, len(set(values)), values[0], values[-1], max(changed)))
    return out


def test_directory_changes_equal_plain_python(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        pages = [r for name in ("directory_history", "directory_pages") for r in read_table(spark, folder, name).collect()]
        got = affiliate_jobs.affiliate_directory_changes(spark, folder).collect()
        assert {tuple(r) for r in got} == _changes(pages) and len(got) == len(_changes(pages)) > 0


def test_undone_changes_and_absent_fields(spark):
    # Made-up pages: a value that changed and came back, a field that vanishes, and a change of case only.
    bodies = [
        '[{"id": 1, "email": "a@x.example", "manager_id": 5, "phone": "1"}]',
        '[{"id": 1, "email": "A@x.example", "manager_id": 5}, {"email": "no id"}]',
        '{"data": [{"id": 1, "email": "a@x.example", "manager_id": 5}]}',
    ]
    pages = spark.createDataFrame([(i, 1, f"2025-0{i + 1}-01 00:00:00", b) for i, b in enumerate(bodies)], "page_id long, page_no int, t string, body string")
    pages = pages.withColumn("fetched_at", F.col("t").cast("timestamp_ntz"))
    got = {r.field: (r.distinct_values, r.first_value, r.last_value, r.changed_at.month) for r in affiliates.directory_changes(pages).collect()}
    assert got == {"email": (2, "a@x.example", "a@x.example", 3), "phone": (2, "1", None, 2)}


def _csv_rows(folder):
    """Rows of all CSV files of a folder, in the order of their names, each file with its header."""
    rows = []
    for name in sorted(f for f in os.listdir(folder) if f.endswith(".csv")):
        with open(os.path.join(folder, name), encoding="utf-8", newline="") as handle:
            rows += list(csv.DictReader(handle))
    return rows


def test_reporting_run_writes_ordered_files_and_text_totals(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    got = {r.label: r.value for r in affiliate_jobs.affiliate_reporting_run(spark, sf001, out).collect()}
    roi = affiliate_jobs.affiliate_roi_job(spark, sf001).collect()
    cents = {name: sum(round((r[name] or 0) * 100) for r in roi) for name in ("deposit_sum", "pnl")}

    def money(value):
        return f"${'-' * (value < 0)}{abs(value) // 100}.{abs(value) % 100:02d}"

    assert got == {
        "Total affiliates": str(len({r.affiliate for r in roi} - {None})),
        "Total deposits": str(sum(r.deposit_count or 0 for r in roi)),
        "Total deposit amount": money(cents["deposit_sum"]),
        "Total PNL": money(cents["pnl"]),
        "Saved records": str(len(roi)),
    }
    ids = [int(r["id"]) for r in _csv_rows(f"{out}/directory_csv")]
    assert ids == sorted(ids, reverse=True) and ids
    saved = [(r["month"], -int(r["affiliate"])) for r in _csv_rows(f"{out}/roi_csv")]
    assert saved == sorted(saved) and len(saved) == len(roi)
    assert [r["month"] for r in _csv_rows(f"{out}/monthly_csv")] == sorted({r.month for r in roi})


def test_reporting_run_without_pages(spark, tmp_path):
    got = {r.label: r.value for r in affiliate_jobs.affiliate_reporting_run(spark, str(tmp_path / "none"), str(tmp_path / "out")).collect()}
    assert set(got.values()) == {"0", "$0.00"} and len(got) == 5


def test_amounts_as_text(spark):
    amounts = [(1234.5,), (-12.3,), (0.0,), (-0.0,), (None,), (-0.01,), (1e15,)]
    got = [r[0] for r in spark.createDataFrame(amounts, "a double").select(affiliates.dollar_text("a")).collect()]
    assert got == ["$1234.50", "$-12.30", "$0.00", "$0.00", "$0.00", "$-0.01", "$1000000000000000.00"]


def test_roi_totals_month_and_preview(spark, sf001):
    roi = affiliate_jobs.affiliate_roi_job(spark, sf001).collect()
    total = affiliate_jobs.overall_affiliate_summary(spark, sf001).first()
    assert total.total_affiliates == len({r.affiliate for r in roi} - {None})
    assert total.total_deposits == sum(r.deposit_count or 0 for r in roi)
    assert total.total_deposit_amount == pytest.approx(sum(r.deposit_sum or 0 for r in roi), abs=0.006)
    month = affiliate_jobs.roi_for_month(spark, sf001, "2025-01").collect()
    assert sorted(map(str, month)) == sorted(str(r) for r in roi if r.month == "2025-01") and month
    preview = [(r.month, r.affiliate) for r in affiliate_jobs.roi_preview(spark, sf001).collect()]
    assert preview == sorted(((r.month, r.affiliate) for r in roi), key=lambda r: (r[0], -r[1]))[:10]


def test_python_escapes_in_payloads(spark):
    """Whatever repr() writes for a record comes back, escapes and all."""
    records = [
        {"name": "a\xa0b\x07\x0b\x00c", "quote": "it's", "both": "it's \"so\"", "slash": "a\\x41 \\n", "emoji": "😀\U0010fffe"},
        {"lines": "a\nb\tc\r", "None": None, "True": [True, False, "None"], "é": "퟿ "},
    ]
    texts = [repr(r) for r in records] + [r"{'a': '\101\x41A\U00000041\q', 'b': 'tab	in', 'c': ''}"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(python_literal_to_json(F.col("t"))).collect()
    assert [json.loads(r[0]) for r in got] == [ast.literal_eval(t) for t in texts]


def test_columns_typed_by_name_keep_cents(spark):
    rows = spark.createDataFrame([("12.5", "7", "x")], "balance string, aff string, note string")
    assert tuple(landing.coerce_by_name(rows).first()) == (12.5, 7, "x")


def test_payout_verdicts_in_a_large_group(spark):
    """Made-up accounts: 100-199 are one person; 100 has no affiliate and paid at the same time as 101."""
    day = "2025-01-0{} 00:00:00".format
    users = [(i, None if i == 100 else i % 3) for i in range(100, 200)] + [(1, 7), (2, 7), (3, 7), (4, None), (5, 7)]
    paid = [(i, day(2 if i < 110 else 3), "Deposit") for i in range(100, 200)]
    paid += [(1, day(5), "deposit"), (1, day(4), "deposit"), (2, day(5), "deposit"), (3, day(1), "withdrawal"), (4, day(1), "deposit"), (5, None, "deposit")]
    traded = [(1, day(4)), (2, day(4)), (2, None), (101, day(9))]
    frames = [
        spark.createDataFrame(users, "user_id long, aff long"),
        spark.createDataFrame(paid * 2, "user_id long, at string, transaction_type string").withColumn("transaction_created", F.col("at").cast("timestamp_ntz")),
        spark.createDataFrame(traded * 2, "user_id long, at string").withColumn("position_created", F.col("at").cast("timestamp_ntz")),
        spark.createDataFrame([(i, 100, 100) for i in range(100, 200)], "user_id long, group_id long, accounts long"),
    ]
    rows = affiliates.payout_review(*frames).collect()
    expected = {i: "repeat_person" for i in range(101, 200)} | {1: "payable", 2: "no_trade"}
    assert {r.user_id: r.verdict for r in rows} == expected and len(rows) == len(expected)
    assert {r.user_id: str(r.first_deposit) for r in rows}[1] == day(4)


def test_payout_totals_are_written(spark, sf001, tmp_path):
    review = affiliate_jobs.affiliate_payout_review(spark, sf001, str(tmp_path / "totals"))
    written = spark.read.option("header", True).csv(str(tmp_path / "totals")).collect()
    counted = review.groupBy("affiliate", "verdict").count().collect()
    assert {tuple(r) for r in written} == {tuple(map(str, r)) for r in counted} and len(written) == len(counted)
