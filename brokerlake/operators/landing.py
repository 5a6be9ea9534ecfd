"""Landed export files: parsed rows, layouts, load calendar, late records, loader typing.

The landed files are the raw CSV downloads, one per report and date window.
Their records are read by name against each file's own header (see
``brokerlake.sources.landed_csv``) and then typed with the same rules as the
export tables, so a file and an export line give the same clean row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.functions.calendar import as_date, date_literal, day_windows
from brokerlake.functions.parsing import (
    integer_id_sql,
    naive_timestamp_sql,
    parse_long,
    parse_plain_decimal,
    parse_utc_timestamp,
    plain_decimal_sql,
    sql_name,
)
from brokerlake.operators.cleaning import DEPOSIT_RULES, TRADE_RULES, type_fact_rows
from brokerlake.schemas import RAW_DEPOSIT_COLUMNS, RAW_TRADE_COLUMNS, RAW_USER_COLUMNS, USER_COLUMNS, conform
from brokerlake.sources.landed_csv import file_layouts, landed_records

# Report names of the landed files and the text columns each holds.
REPORT_COLUMNS = {
    "deposits": RAW_DEPOSIT_COLUMNS,
    "trading": RAW_TRADE_COLUMNS,
    "users": RAW_USER_COLUMNS,
}
# Creation-time column of each fact report.
CREATED_COLUMN = {"deposits": "transaction_created", "trading": "position_created"}
# Window length in days of each report's load calendar.
WINDOW_DAYS = {"deposits": 5, "trading": 5, "users": 30}

_USER_TYPES = dict(USER_COLUMNS)


def report_files(files: DataFrame, report: str) -> DataFrame:
    return files.where(F.col("report") == F.lit(report))


def landed_rows(files: DataFrame, report: str) -> DataFrame:
    """Text rows of every file of one report: file_id, record_no, then the report's columns."""
    rows = landed_records(report_files(files, report).select("file_id", "body"), REPORT_COLUMNS[report])
    return rows.select("file_id", "record_no", *REPORT_COLUMNS[report])


def _typed_user_column(name: str) -> Column:
    c = sql_name(name)
    if name in ("id", "aff", "deposits_count"):
        return F.expr(integer_id_sql(c)).alias(name)
    if name == "registered":
        return F.expr(naive_timestamp_sql(c)).alias(name)
    if _USER_TYPES.get(name) == "double":
        return F.expr(plain_decimal_sql(c)).alias(name)
    return F.col(c).alias(name)


def type_user_rows(rows: DataFrame) -> DataFrame:
    """Landed user text rows typed: ids and counts bigint, money double, ``registered`` as written."""
    keep = [c for c in rows.columns if c not in RAW_USER_COLUMNS]
    return rows.select(*keep, *[_typed_user_column(c) for c in RAW_USER_COLUMNS])


def landed_user_rows(files: DataFrame) -> DataFrame:
    return type_user_rows(landed_rows(files, "users"))


def header_layouts(files: DataFrame) -> DataFrame:
    """Distinct header layouts per report, with how many files use each and when it first landed."""
    return (
        file_layouts(files)
        .groupBy("report", F.col("layout").alias("columns"))
        .agg(F.count(F.lit(1)).alias("file_count"), F.min("landed_at").alias("first_landed"))
    )


def load_calendar(spark: SparkSession, start="2024-08-01", end="2025-05-31") -> DataFrame:
    """Every (report, window) of the load calendar: 5-day facts, 30-day users, the last clipped."""
    parts = [
        day_windows(spark, start, end, n).select(F.lit(report).alias("report"), "window_start", "window_end")
        for report, n in WINDOW_DAYS.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_audit(spark: SparkSession, files: DataFrame, start="2024-08-01", end="2025-05-31") -> DataFrame:
    """Per report and calendar window: files, kept data rows and whether it has data, is empty or failed."""
    per_file_rows = None
    for report in REPORT_COLUMNS:
        counts = landed_rows(files, report).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
        per_file_rows = counts if per_file_rows is None else per_file_rows.unionByName(counts)
    per_window = (
        files.select("file_id", "report", "window_start", "body")
        .join(per_file_rows, "file_id", "left")
        .groupBy("report", "window_start")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("data_rows"),
            F.bool_or(F.col("body").isNotNull() & (F.col("body") != "")).alias("_has_text"),
        )
    )
    audit = load_calendar(spark, start, end).join(per_window, ["report", "window_start"], "left")
    data_rows = F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(data_rows > 0, F.lit("with_data"))
        .when(F.coalesce(F.col("_has_text"), F.lit(False)), F.lit("empty"))
        .otherwise(F.lit("failed"))
    )
    return audit.select(
        "report",
        "window_start",
        "window_end",
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        data_rows.alias("data_rows"),
        status.alias("status"),
    )


def late_arrivals(files: DataFrame) -> DataFrame:
    """Fact records whose UTC creation date lies outside the window of the file that brought them."""
    windows = files.select("file_id", "window_start", "window_end")
    parts = []
    for report, created in CREATED_COLUMN.items():
        rows = landed_rows(files, report).select(
            F.lit(report).alias("report"), "file_id", "record_no", parse_utc_timestamp(created).alias("created")
        )
        parts.append(rows)
    records = parts[0].unionByName(parts[1]).where(F.col("created").isNotNull())
    day = F.to_date("created")
    outside = (
        F.when(day < F.col("window_start"), F.datediff(F.col("window_start"), day))
        .when(day > F.col("window_end"), F.datediff(day, F.col("window_end")))
    )
    return (
        records.join(windows, "file_id")
        .select("report", "file_id", "record_no", "created", "window_start", "window_end",
                outside.cast("bigint").alias("days_outside"))
        .where(F.col("days_outside").isNotNull())
    )


def coerce_by_name(rows: DataFrame, keep: tuple[str, ...] = ("file_id", "record_no")) -> DataFrame:
    """Type text columns by name only, as a generic table loader does before inserting.

    First matching rule: a name containing 'date', 'created' or 'updated', or
    equal to 'registered', becomes a timestamp (unreadable text null); 'user_id'
    and 'aff' become bigint for digit text, else null; 'balance' becomes double,
    as it can hold cents; every other column stays text with null turned into ''.
    """
    out = []
    for name in rows.columns:
        if name in keep:
            out.append(F.col(name))
        elif any(part in name for part in ("date", "created", "updated")) or name == "registered":
            out.append(parse_utc_timestamp(name).alias(name))
        elif name in ("user_id", "aff"):
            out.append(parse_long(name).alias(name))
        elif name == "balance":
            out.append(parse_plain_decimal(name).alias(name))
        else:
            out.append(F.coalesce(F.col(sql_name(name)), F.lit("")).alias(name))
    return rows.select(*out)


def overlapping(files: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Files whose window overlaps [start, end]."""
    return files.where((F.col("window_start") <= date_literal(end)) & (F.col("window_end") >= date_literal(start)))


def typed_landed_facts(rows: DataFrame, report: str, row_key: str | None = None) -> DataFrame:
    """Landed fact rows, deduplicated over their data columns, typed as the clean tables.

    ``row_key`` names a column to add: a hash of the data columns as text, by
    which later loads tell rows that they hold already.
    """
    data, rules = REPORT_COLUMNS[report], DEPOSIT_RULES if report == "deposits" else TRADE_RULES
    deduped = rows.select(*data).dropDuplicates(data)
    if row_key is None:
        return type_fact_rows(deduped, rules)
    return type_fact_rows(deduped.withColumn(row_key, _row_hash(data)), rules, carry=(row_key,))


def _row_hash(data: list[str]) -> Column:
    """A hash of a row's data columns as text; nulls differ from empty text."""
    return F.sha2(F.to_json(F.struct(*data), {"ignoreNullFields": "false"}), 256)


def first_landings(files: DataFrame, report: str, columns: list[str]) -> DataFrame:
    """The typed ``columns`` of each distinct fact record, and in ``landed_at`` when it first landed.

    Records are told apart by all their data columns, but only a hash of these
    is shuffled. The wanted values follow from the record, so grouping by them
    too splits nothing.
    """
    data, rules = REPORT_COLUMNS[report], DEPOSIT_RULES if report == "deposits" else TRADE_RULES
    rows = landed_records(report_files(files, report).select("file_id", "landed_at", "body"), data)
    typed = type_fact_rows(rows.withColumn("record", _row_hash(data)), rules, carry=("record", "landed_at"))
    return typed.groupBy("record", *columns).agg(F.min("landed_at").alias("landed_at")).drop("record")


def typed_landed_users(rows: DataFrame) -> DataFrame:
    """Landed user rows typed as the clean users table (``id`` becomes ``user_id``)."""
    typed = type_user_rows(rows).withColumnRenamed("id", "user_id")
    return conform(typed, USER_COLUMNS)


def ingest_counts(
    files: DataFrame, start="2024-08-01", end="2025-05-31", users_start="2024-08-01", row_key: str | None = None
) -> dict[str, DataFrame]:
    """Typed deposits, trades and users from the landed files of a date range.

    Fact files are taken when their window overlaps [start, end], users files
    when theirs overlaps [users_start, end]. Facts keep rows created on a UTC
    date in [start, end]; users keep rows registered on a date in
    [users_start, end].
    """
    start, end, users_start = as_date(start), as_date(end), as_date(users_start)
    out = {}
    for report, created in CREATED_COLUMN.items():
        rows = landed_rows(overlapping(report_files(files, report), start, end), report)
        typed = typed_landed_facts(rows, report, row_key)
        day = F.to_date(F.col(created))
        out[report] = typed.where(day.between(date_literal(start), date_literal(end)))
    users = typed_landed_users(landed_rows(overlapping(report_files(files, "users"), users_start, end), "users"))
    day = F.to_date(F.col("registered"))
    out["users"] = users.where(day.between(date_literal(users_start), date_literal(end)))
    return out


def rows_by_report(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """``report`` and ``row_count`` of each named table; an empty or absent table counts 0."""
    counted = spark.createDataFrame([(report, 0) for report in tables], "report string, n long")
    for report, table in tables.items():
        if table is not None:
            counted = counted.unionByName(table.select(F.lit(report).alias("report"), F.lit(1).cast("long").alias("n")))
    return counted.groupBy("report").agg(F.sum("n").alias("row_count"))
