"""Cleaning rules checked against a plain-Python reading of the same export lines."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from brokerlake.functions.parsing import parse_dollar_amount, parse_integer_id, parse_utc_timestamp
from brokerlake.operators import cleaning
from brokerlake.plans import jobs

TOKENS = {"", "NULL", "null", "None"}
TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?")


def _amount(text):
    text = text.replace("$", "")
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def _utc(text):
    m = TIME.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int(((frac or ".")[1:] + "000000")[:6]))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


def test_quarantine_matches_python_rules(spark, sf001):
    raw = jobs.clean_deposits(spark, sf001).sparkSession.read.parquet(f"{sf001}/cash_export.parquet")
    expected = set()
    for r in raw.collect():
        checks = [("transaction_amount", _amount)] + [(c, _utc) for c in cleaning.DEPOSIT_TIME_COLUMNS]
        for column, parse in checks:
            text = r[column]
            if text is not None and text not in TOKENS and parse(text) is None:
                expected.add(r["unique_id"])
    got = {r["unique_id"] for r in jobs.deposit_quarantine(spark, sf001).select("unique_id").collect()}
    assert got == expected


def test_parsers_match_python_rules(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/trade_export.parquet").select("position_created", "gross_pnl").distinct()
    rows = raw.select(
        "position_created",
        "gross_pnl",
        parse_utc_timestamp("position_created").alias("t"),
        parse_dollar_amount("gross_pnl").alias("a"),
    ).collect()
    for r in rows:
        text = r["position_created"]
        assert r["t"] == (None if text is None else _utc(text)), text
        assert r["a"] == (None if r["gross_pnl"] is None else _amount(r["gross_pnl"])), r["gross_pnl"]


def test_odd_values(spark):
    # Made-up texts covering each rule's edge.
    rows = [("$1,234.50", "100007.0", "2024-12-31 23:59:59.1234567-02:30"), ("-$5.10", "7.5", "2025-02-29 10:00:00"),
            ("NA", "", "2024-08-23T04:00:09Z"), ("$-3", "-12", "2024-02-29 12:00:60")]
    df = spark.createDataFrame(rows, "a string, i string, t string")
    got = df.select(parse_dollar_amount("a").alias("a"), parse_integer_id("i").alias("i"), parse_utc_timestamp("t").alias("t")).collect()
    assert [tuple(r) for r in got] == [
        (None, 100007, dt.datetime(2025, 1, 1, 2, 29, 59, 123456)),
        (-5.1, None, None),
        (None, None, dt.datetime(2024, 8, 23, 4, 0, 9)),
        (-3.0, -12, None),
    ]


def test_empty_export_gives_declared_schema(spark):
    empty = spark.createDataFrame([], "unique_id string, transaction_id string")
    clean = cleaning.clean_deposits(empty, ["unique_id"])
    assert clean.count() == 0
    assert [f.name for f in clean.schema.fields][:3] == ["transaction_id", "transaction_amount", "user_id"]
    assert dict(clean.dtypes)["transaction_created"] == "timestamp_ntz"
    assert clean.where(F.col("user_id").isNotNull()).count() == 0
