"""Landed CSV files read by Spark against a plain-Python csv reading of the same bodies."""

from __future__ import annotations

import csv
import io

from brokerlake.functions.parsing import parse_utc_timestamp
from brokerlake.operators import landing
from brokerlake.schemas import RAW_DEPOSIT_COLUMNS, RAW_TRADE_COLUMNS
from brokerlake.sources.exports import read_table
from brokerlake.sources.landed_csv import landed_records

TOKENS = {"", "NULL", "null", "None"}


def _python_rows(files, columns):
    out = []
    for file_id, body in files:
        if not body:
            continue
        records = list(csv.reader(io.StringIO(body, newline="")))
        header = [h.strip().lower().replace(" ", "_") for h in records[0]]
        for record_no, fields in enumerate(records[1:], start=1):
            if len(fields) > len(header) or all(f in TOKENS for f in fields):
                continue
            values = []
            for c in columns:
                v = fields[header.index(c)] if c in header and header.index(c) < len(fields) else None
                values.append(None if v in TOKENS else v)
            out.append((file_id, record_no, *values))
    return sorted(out, key=str)


def test_landed_rows_match_python_csv(spark, sf001):
    files = read_table(spark, sf001, "landed_files")
    for report, columns in (("deposits", RAW_DEPOSIT_COLUMNS), ("trading", RAW_TRADE_COLUMNS)):
        bodies = [(r["file_id"], r["body"]) for r in files.where(f"report = '{report}'").select("file_id", "body").collect()]
        got = sorted((tuple(r) for r in landing.landed_rows(files, report).collect()), key=str)
        assert got == _python_rows(bodies, columns)


def test_odd_csv_shapes(spark):
    # Made-up files: padded, too long, all-null, quoted commas and newlines, reordered headers.
    bodies = [
        (1, ' Unique ID ,User ID,Amount\r\na,1,"$1,234.50"\r\n4,5\r\n6,7,8,9\r\n,,\r\n"q ""x""",NULL,"two\nlines"\r\nNA,,\r\n'),
        (2, "User ID,Unique ID,Comment\n9,z,hello\n"),
        (3, None),
        (4, ""),
        (5, "User ID\n"),
    ]
    files = spark.createDataFrame(bodies, "file_id long, body string")
    got = sorted(tuple(r) for r in landed_records(files, ["unique_id", "user_id", "amount"]).collect())
    assert got == [
        (1, 1, "a", "1", "$1,234.50"),
        (1, 2, "4", "5", None),
        (1, 5, 'q "x"', None, "two\nlines"),
        (1, 6, "NA", None, None),
        (2, 1, "z", "9", None),
    ]
    assert got == _python_rows(bodies, ["unique_id", "user_id", "amount"])


def test_load_audit_covers_every_window(spark, sf001):
    files = read_table(spark, sf001, "landed_files")
    audit = landing.load_audit(spark, files).collect()
    assert len(audit) == 61 + 61 + 11
    assert {r["status"] for r in audit} <= {"with_data", "empty", "failed"}
    assert all((r["data_rows"] > 0) == (r["status"] == "with_data") for r in audit)


def test_filters_do_not_split_records_again(spark, sf001):
    rows = landing.landed_rows(read_table(spark, sf001, "landed_files"), "trading")
    plan = rows.where(parse_utc_timestamp("position_created").isNotNull())._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 3  # records of a file, fields of its header, fields of a record
