"""Comparison helpers: rows as order-free, exactly comparable tuples."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

EXPORT_TABLES = ("user_export", "cash_export", "trade_export", "landed_files", "roi_pages", "directory_pages")


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else repr(value)
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return str([normalize(v) for v in value])
    return str(value)


def sorted_rows(rows):
    tuples = [tuple(normalize(v) for v in r) for r in rows]
    return sorted(tuples, key=lambda r: tuple("" if v is None else v for v in r))


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in EXPORT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con
