"""Month labels, day windows and lookback ranges.

Facts are stored as UTC wall times. Monthly affiliate figures use calendar
months at a fixed offset (+03:00 by default): a UTC time belongs to the month
of that time plus the offset. Months are half-open, so no fraction of a second
is lost at a month's end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Offset of the monthly reports, in hours east of UTC.
REPORT_OFFSET_HOURS = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_month(ts: Column | str) -> Column:
    """'YYYY-MM' of a UTC wall time."""
    return F.date_format(_col(ts), "yyyy-MM")


def offset_month(ts: Column | str, offset_hours: int = REPORT_OFFSET_HOURS) -> Column:
    """'YYYY-MM' of a UTC wall time shifted to a fixed offset."""
    shifted = _col(ts) + F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    return F.date_format(shifted, "yyyy-MM")


def ts_literal(value: str | dt.datetime) -> Column:
    """A timestamp_ntz literal from 'YYYY-MM-DD HH:MM:SS' text or a datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def date_literal(value: str | dt.date) -> Column:
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def as_datetime(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def window_start(day: Column, start: dt.date, n: int) -> Column:
    """First day of the n-day window, counted from start, that holds a date."""
    k = F.floor(F.datediff(day, date_literal(start)) / F.lit(n)).cast("int")
    return F.date_add(date_literal(start), k * F.lit(n))


def day_windows(spark: SparkSession, start: str | dt.date, end: str | dt.date, n: int) -> DataFrame:
    """Every n-day window [start + k*n, start + k*n + n - 1] of a range, the last clipped at end.

    The last day is always included. The calendar is generated by Spark
    (``sequence`` + ``explode``) and holds one row per window, so it stays small
    for any realistic range.
    """
    start, end = as_date(start), as_date(end)
    if n <= 0:
        raise ValueError("window length must be positive")
    if end < start:
        return spark.range(0).select(
            F.lit(None).cast("date").alias("window_start"),
            F.lit(None).cast("date").alias("window_end"),
        )
    count = (end - start).days // n + 1
    return spark.range(count).select(
        F.date_add(date_literal(start), (F.col("id") * n).cast("int")).alias("window_start"),
        F.least(
            F.date_add(date_literal(start), (F.col("id") * n + n - 1).cast("int")),
            date_literal(end),
        ).alias("window_end"),
    )


def month_labels(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per calendar month label 'YYYY-MM' from start's month to end's."""
    start, end = as_date(start), as_date(end)
    months = (end.year - start.year) * 12 + (end.month - start.month) + 1
    first = dt.date(start.year, start.month, 1)
    return spark.range(max(months, 0)).select(
        F.date_format(F.add_months(date_literal(first), F.col("id").cast("int")), "yyyy-MM").alias("month")
    )
