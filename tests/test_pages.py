"""Page unwrapping and the ROI report against a plain-Python reading of the same pages."""

from __future__ import annotations

import ast
import json

from pyspark.sql import functions as F

from brokerlake.functions.pyliteral import python_literal_to_json
from brokerlake.plans import affiliate_jobs
from brokerlake.sources.exports import read_table
from brokerlake.sources.json_pages import page_records, record_ids


def _records(body):
    try:
        page = json.loads(body) if body is not None else None
    except ValueError:
        return []
    if isinstance(page, dict) and isinstance(page.get("data"), list):
        return page["data"]
    if isinstance(page, list):
        return page
    if isinstance(page, dict):
        return [page]
    return []


def _unwrap(record):
    if not isinstance(record, dict) or "data" not in record:
        return record, "plain"
    data = record["data"]
    if isinstance(data, dict):
        return data, "object"
    if isinstance(data, str):
        for reader in (json.loads, ast.literal_eval):
            try:
                value = reader(data)
            except (ValueError, SyntaxError):
                continue
            if isinstance(value, dict):
                return value, "text"
    return None, None


def _expected(rows, source):
    out = []
    for page_id, month, body in rows:
        for position, raw in enumerate(_records(body)):
            record, kind = _unwrap(raw)
            if record is None:
                continue
            if source == "roi":
                aff = (record.get("group_by") or {}).get("aff_id") if isinstance(record, dict) else None
            else:
                aff = record.get("id") if isinstance(record, dict) else None
            out.append((source, page_id, position, month, None if aff is None else int(aff), kind))
    return sorted(out, key=str)


def test_page_records_match_plain_python(spark, sf001):
    for source, table in (("roi", "roi_pages"), ("directory", "directory_pages")):
        pages = read_table(spark, sf001, table)
        month = "month_year" if source == "roi" else None
        rows = [
            (r["page_id"], r[month] if month else None, r["body"])
            for r in pages.select("page_id", *([month] if month else []), "body").collect()
        ]
        got = sorted((tuple(r) for r in record_ids(page_records(pages, source)).collect()), key=str)
        assert got == _expected(rows, source)


def test_odd_page_shapes(spark):
    # Made-up pages covering every shape: wrapped list, bare list, single object, junk.
    bodies = [
        (1, '{"totalCount": 3, "data": [{"data": {"group_by": {"aff_id": 9}, "ftd": 2}},'
            ' {"data": "{\'group_by\': {\'aff_id\': 8}, \'ftd\': None, \'name\': \'None True\'}"},'
            ' {"group_by": {"aff_id": 7}, "ftd": 0}, {"data": "{broken"}]}'),
        (2, '[{"group_by": {"aff_id": 6}}]'),
        (3, '{"group_by": {"aff_id": 5}}'),
        (4, "<html>oops</html>"),
        (5, ""),
        (6, "null"),
        (7, None),
    ]
    pages = spark.createDataFrame(bodies, "page_id long, body string").withColumn("month_year", F.lit("2025-01"))
    got = sorted(tuple(r) for r in record_ids(page_records(pages, "roi")).select("page_id", "record_no", "aff_id", "kind").collect())
    assert got == [(1, 0, 9, "object"), (1, 1, 8, "text"), (1, 2, 7, "plain"), (2, 0, 6, "plain"), (3, 0, 5, "plain")]


def test_python_literal_keywords_inside_strings_survive(spark):
    # Made-up record text with keywords inside quoted strings.
    text = "{'name': 'None True', 'ftd': None, 'label': \"promo d'été\", 'on': False}"
    row = spark.createDataFrame([(text,)], "t string").select(python_literal_to_json(F.col("t")).alias("j")).first()
    assert json.loads(row["j"]) == {"name": "None True", "ftd": None, "label": "promo d'été", "on": False}


def test_roi_summaries_match_plain_python(spark, sf001):
    roi = affiliate_jobs.affiliate_roi_job(spark, sf001).collect()
    months = {}
    for r in roi:
        if r["month"] is None:
            continue
        m = months.setdefault(r["month"], [set(), 0, 0.0])
        if r["affiliate"] is not None:
            m[0].add(r["affiliate"])
        m[1] += r["deposit_count"] or 0
        m[2] += r["deposit_sum"] or 0.0
    got = {r["month"]: r for r in affiliate_jobs.monthly_affiliate_summary(spark, sf001).collect()}
    assert set(got) == set(months)
    for month, (affs, count, total) in months.items():
        assert got[month]["affiliate"] == len(affs)
        assert got[month]["deposit_count"] == count
        assert abs(got[month]["deposit_sum"] - round(total, 2)) < 0.006


def test_roi_csv_round_trip(spark, sf001, scratch_dir):
    import os

    back = affiliate_jobs.export_roi_report(spark, sf001, os.path.join(scratch_dir, "roi_csv"))
    original = affiliate_jobs.affiliate_roi_job(spark, sf001)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, original.collect()), key=str)


def test_directory_csv_is_one_file_with_header(spark, sf001, scratch_dir):
    import os

    target = os.path.join(scratch_dir, "directory")
    rows = affiliate_jobs.affiliate_directory_job(spark, sf001, target)
    parts = [f for f in os.listdir(target) if f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(target, parts[0]), encoding="utf-8") as handle:
        assert handle.readline().strip().split(",")[:3] == ["aff_segment", "country_code", "created_at"]
    back = spark.read.option("header", True).schema(rows.schema).csv(target)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
