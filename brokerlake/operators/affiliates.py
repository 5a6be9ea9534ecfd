"""Affiliate reports: the upstream ROI report, the directory, and our own figures.

The ROI report arrives as monthly JSON pages of upstream figures; the
directory as pages of affiliate records. Both are unwrapped page by page
(no shuffle). Summaries aggregate partially before their shuffle; the
directory, one row per affiliate, is the small side of any join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.functions.calendar import offset_month
from brokerlake.functions.money import exact_sum, negate
from brokerlake.functions.parsing import GROUPED_NUMBER
from brokerlake.operators.cashflow import is_type, net_cash
from brokerlake.schemas import DIRECTORY_COLUMNS, ROI_COLUMNS
from brokerlake.sources.json_pages import page_records

# ROI report columns and where each sits in a record.
ROI_FIELDS = {
    "affiliate": "$.group_by.aff_id",
    "hits": "$.hits",
    "uniques": "$.uniques",
    "installs": "$.installs",
    "registrations": "$.registrations",
    "ftd": "$.ftd",
    "pnl": "$.pnl.amount",
    "in_out": "$.inout.amount",
    "our_profit": "$.our_profit.amount",
    "aff_profit": "$.aff_profit.amount",
    "roi": "$.roi",
    "roas": "$.roas",
    "clicks": "$.clicks",
    "deposit_count": "$.deposits_count",
    "deposit_sum": "$.deposits_amount.amount",
}
# Money amounts that may be written with thousands commas.
ROI_GROUPED_MONEY = ("pnl", "in_out", "our_profit", "aff_profit", "deposit_sum")


def _field(name: str, kind: str) -> Column:
    path = ROI_FIELDS[name]
    if name in ROI_GROUPED_MONEY:
        return _grouped(F.try_variant_get("record", path, "string")).alias(name)
    return F.try_variant_get("record", path, kind).alias(name)


def _grouped(text: Column) -> Column:
    cleaned = F.replace(text, F.lit(","), F.lit(""))
    return F.when(cleaned.rlike(GROUPED_NUMBER), cleaned.try_cast("double"))


def roi_report(roi_pages: DataFrame) -> DataFrame:
    """The ROI report: one row per record of the monthly pages, ``month`` first.

    The month is the one each page was requested for; a stale month inside a
    record is ignored. Money written as '1,234.50' is read as 1234.5.
    """
    records = page_records(roi_pages, "roi")
    kinds = dict(ROI_COLUMNS)
    return records.select(
        F.col("month_year").alias("month"),
        *[_field(name, kinds[name]) for name, _ in ROI_COLUMNS[1:]],
    )


def directory(directory_pages: DataFrame, with_position: bool = False) -> DataFrame:
    """Flat 16-column affiliate directory; nested and list fields are dropped."""
    records = page_records(directory_pages, "directory")
    fields = [
        F.try_variant_get("record", f"$.{name}", kind).alias(name) for name, kind in DIRECTORY_COLUMNS
    ]
    position = [F.col("page_no"), F.col("record_no")] if with_position else []
    return records.select(*fields, *position)


def directory_changes(*pages: DataFrame) -> DataFrame:
    """Per affiliate, the directory fields whose value is not the same in all of its records.

    ``pages`` are tables of fetched directory pages. An affiliate's records are
    ordered by fetch time, page and position; it has about one for each fetch, so
    ordering them is cheap. A missing field is null, which is a value like any
    other, and numbers are given as text. ``changed_at`` is when the last record
    was fetched that differs from the one before it.
    """
    records = reduce(DataFrame.unionByName, [page_records(p, "directory", carry=("fetched_at",)) for p in pages])
    values = {name: F.try_variant_get("record", f"$.{name}", kind).cast("string") for name, kind in DIRECTORY_COLUMNS if name != "id"}
    order = ("fetched_at", "page_id", "record_no")
    versions = records.select(
        F.try_variant_get("record", "$.id", "bigint").alias("affiliate"),
        F.struct(*order).alias("version"),
        F.struct(*[value.alias(name) for name, value in values.items()]).alias("now"),
    ).where(F.col("affiliate").isNotNull())
    compared = versions.withColumn("before", F.lag("now").over(Window.partitionBy("affiliate").orderBy("version")))
    fields = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(f"now.{name}").alias("value"),
            (F.col("before").isNotNull() & ~F.col(f"now.{name}").eqNullSafe(F.col(f"before.{name}"))).alias("changed"),
        )
        for name in values
    ]
    return (
        compared.select("affiliate", "version", F.explode(F.array(*fields)).alias("f"))
        .select("affiliate", "version", "f.*")
        .groupBy("affiliate", "field")
        .agg(
            (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).cast("bigint").alias("distinct_values"),
            F.min_by("value", "version").alias("first_value"),
            F.max_by("value", "version").alias("last_value"),
            F.max(F.when(F.col("changed"), F.col("version.fetched_at"))).alias("changed_at"),
        )
        .where("distinct_values > 1")
    )


def dollar_text(amount: Column | str) -> Column:
    """An amount as text with two decimals and the sign after the '$': '$1234.50', '$-12.30', '$0.00'."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.concat(F.lit("$"), F.coalesce(amount, F.lit(0.0)).cast("decimal(38,2)").cast("string"))


def closing_summary(roi: DataFrame) -> DataFrame:
    """The ROI report's grand totals and number of rows as labelled text lines."""
    totals = roi.agg(*_grand_totals(), F.count(F.lit(1)).alias("rows"))
    lines = {
        "Total affiliates": F.col("total_affiliates").cast("string"),
        "Total deposits": F.col("total_deposits").cast("string"),
        "Total deposit amount": dollar_text("total_deposit_amount"),
        "Total PNL": dollar_text("total_pnl"),
        "Saved records": F.col("rows").cast("string"),
    }
    pairs = [F.struct(F.lit(label).alias("label"), value.alias("value")) for label, value in lines.items()]
    return totals.select(F.inline(F.array(*pairs)))


def monthly_affiliate_summary(roi: DataFrame) -> DataFrame:
    """Per month: distinct affiliates and deposit count, deposit sum and PnL, to 2 decimals."""
    per_month = roi.where(F.col("month").isNotNull()).groupBy("month").agg(
        F.count_distinct("affiliate").alias("affiliate"),
        F.coalesce(F.sum("deposit_count"), F.lit(0)).alias("deposit_count"),
        F.coalesce(exact_sum("deposit_sum"), F.lit(0.0)).alias("deposit_sum"),
        F.coalesce(exact_sum("pnl"), F.lit(0.0)).alias("pnl"),
    )
    return per_month.select(
        "month",
        F.col("affiliate").cast("bigint"),
        F.col("deposit_count").cast("bigint"),
        F.bround("deposit_sum", 2).alias("deposit_sum"),
        F.bround("pnl", 2).alias("pnl"),
    ).orderBy("month")


def overall_affiliate_summary(roi: DataFrame) -> DataFrame:
    """Grand totals of the ROI report; an affiliate seen in two months counts once."""
    return roi.agg(*_grand_totals())


def _grand_totals() -> list[Column]:
    return [
        F.count_distinct("affiliate").cast("bigint").alias("total_affiliates"),
        F.coalesce(F.sum("deposit_count"), F.lit(0)).cast("bigint").alias("total_deposits"),
        F.bround(F.coalesce(exact_sum("deposit_sum"), F.lit(0.0)), 2).alias("total_deposit_amount"),
        F.bround(F.coalesce(exact_sum("pnl"), F.lit(0.0)), 2).alias("total_pnl"),
    ]


def roi_for_month(roi: DataFrame, month: str = "2024-12") -> DataFrame:
    return roi.where(F.col("month") == F.lit(month))


def roi_preview(roi: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows by month, then affiliate descending (a per-partition top-n)."""
    return roi.orderBy(F.col("month").asc_nulls_last(), F.col("affiliate").desc_nulls_last()).limit(n)


def roi_per_affiliate_month(roi: DataFrame) -> DataFrame:
    """ROI rows with exact repeats removed, then summed per (month, affiliate); rows without an affiliate stay."""
    return (
        roi.dropDuplicates()
        .groupBy("month", "affiliate")
        .agg(
            F.sum("ftd").alias("ftd"),
            F.sum("deposit_count").alias("deposit_count"),
            exact_sum("deposit_sum").alias("deposit_sum"),
            exact_sum("pnl").alias("pnl"),
            exact_sum("aff_profit").alias("aff_profit"),
        )
    )


def affiliate_managers(directory_rows: DataFrame) -> DataFrame:
    """Manager of each affiliate id: from its record on the lowest page, then lowest position."""
    return (
        directory_rows.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min_by("manager_id", F.struct("page_no", "record_no")).alias("manager_id"))
    )


def affiliate_manager_summary(roi: DataFrame, directory_rows: DataFrame) -> DataFrame:
    """Per account manager and month: affiliates managed and their ROI results."""
    per_affiliate = roi_per_affiliate_month(roi)
    managers = affiliate_managers(directory_rows).withColumnRenamed("id", "affiliate")
    joined = per_affiliate.join(managers, "affiliate", "left")
    return joined.groupBy("month", "manager_id").agg(
        F.count_distinct("affiliate").cast("bigint").alias("affiliates"),
        F.coalesce(F.sum("ftd"), F.lit(0)).cast("bigint").alias("ftd"),
        F.coalesce(F.sum("deposit_count"), F.lit(0)).cast("bigint").alias("deposit_count"),
        F.coalesce(exact_sum("deposit_sum"), F.lit(0.0)).alias("deposit_sum"),
        F.coalesce(exact_sum("pnl"), F.lit(0.0)).alias("pnl"),
        F.coalesce(exact_sum("aff_profit"), F.lit(0.0)).alias("aff_profit"),
    )


def affiliate_month_rollup(
    users: DataFrame, deposits: DataFrame, trades: DataFrame, offset_hours: int = 3
) -> DataFrame:
    """Our own monthly figures per affiliate, from the core tables.

    Facts are first reduced to one row per (account, month), so the join to
    the users table (for each account's affiliate) sees at most one row per
    account and month, whatever the activity of a single account.
    """
    cash = (
        deposits.where(F.col("transaction_created").isNotNull())
        .groupBy("user_id", offset_month("transaction_created", offset_hours).alias("month"))
        .agg(
            F.count_if(is_type("deposit")).alias("deposit_count"),
            exact_sum(F.when(is_type("deposit"), F.col("transaction_amount"))).alias("deposit_sum"),
            net_cash().alias("in_out"),
        )
    )
    firsts = (
        deposits.where(is_type("deposit") & F.col("transaction_created").isNotNull())
        .groupBy("user_id")
        .agg(offset_month(F.min("transaction_created"), offset_hours).alias("month"))
        .select("user_id", "month", F.lit(1).alias("ftd"))
    )
    pnl = (
        trades.where(F.col("position_created").isNotNull())
        .groupBy("user_id", offset_month("position_created", offset_hours).alias("month"))
        .agg(exact_sum("gross_pnl").alias("gross"))
    )
    registered = users.where(F.col("registered").isNotNull()).select(
        "user_id", offset_month("registered", offset_hours).alias("month"), F.lit(1).alias("registrations")
    )
    facts = (
        registered.unionByName(firsts, allowMissingColumns=True)
        .unionByName(cash, allowMissingColumns=True)
        .unionByName(pnl, allowMissingColumns=True)
    )
    affiliates = users.where(F.col("aff").isNotNull()).select("user_id", F.col("aff").alias("affiliate"))
    return facts.join(affiliates, "user_id").groupBy("month", "affiliate").agg(
        F.coalesce(F.sum("registrations"), F.lit(0)).cast("bigint").alias("registrations"),
        F.coalesce(F.sum("ftd"), F.lit(0)).cast("bigint").alias("ftd"),
        F.coalesce(F.sum("deposit_count"), F.lit(0)).cast("bigint").alias("deposit_count"),
        F.coalesce(exact_sum("deposit_sum"), F.lit(0.0)).alias("deposit_sum"),
        F.coalesce(exact_sum("in_out"), F.lit(0.0)).alias("in_out"),
        negate(F.coalesce(exact_sum("gross"), F.lit(0.0))).alias("pnl"),
    )


def affiliate_reconciliation(roi: DataFrame, rollup: DataFrame) -> DataFrame:
    """Upstream ROI figures beside our own per (month, affiliate), with the gaps."""
    named = roi.where(F.col("month").isNotNull() & F.col("affiliate").isNotNull())
    reported = roi_per_affiliate_month(named).select(
        "month",
        "affiliate",
        F.col("ftd").alias("reported_ftd"),
        F.col("deposit_count").alias("reported_deposit_count"),
        F.col("deposit_sum").alias("reported_deposit_sum"),
    )
    computed = rollup.select(
        "month",
        "affiliate",
        F.col("ftd").alias("computed_ftd"),
        F.col("deposit_count").alias("computed_deposit_count"),
        F.col("deposit_sum").alias("computed_deposit_sum"),
    )
    both = reported.join(computed, ["month", "affiliate"], "full_outer")
    return both.select(
        "month",
        "affiliate",
        F.col("reported_ftd").cast("bigint").alias("reported_ftd"),
        "computed_ftd",
        (F.col("reported_ftd") - F.col("computed_ftd")).cast("bigint").alias("ftd_gap"),
        F.col("reported_deposit_count").cast("bigint").alias("reported_deposit_count"),
        "computed_deposit_count",
        (F.col("reported_deposit_count") - F.col("computed_deposit_count")).cast("bigint").alias("deposit_count_gap"),
        "reported_deposit_sum",
        "computed_deposit_sum",
        (F.col("reported_deposit_sum") - F.col("computed_deposit_sum")).alias("deposit_sum_gap"),
    )



def payout_review(users: DataFrame, deposits: DataFrame, trades: DataFrame, linked: DataFrame) -> DataFrame:
    """Which newly depositing accounts their affiliate is to be paid for: ``payable``, ``no_trade`` or ``repeat_person``.

    ``users`` has one row per account; ``linked`` holds the accounts that belong
    to one person, with their ``group_id``. Only the account of a group that
    deposited first (then the smallest id) can count, also where that one has no
    affiliate. It must have traded at or after its first deposit. Repeated facts
    change nothing. Every join has at most one row per account on both sides.
    """
    first_deposits = deposits.where(is_type("deposit")).groupBy("user_id").agg(F.min("transaction_created").alias("first_deposit")).where(
        "first_deposit IS NOT NULL"
    )
    last_trades = trades.groupBy("user_id").agg(F.max("position_created").alias("last_trade"))
    earliest = F.min(F.struct("first_deposit", "user_id"))["user_id"]
    first_of_group = linked.join(first_deposits, "user_id").groupBy("group_id").agg(earliest.alias("user_id"))
    repeats = linked.select("user_id").join(first_of_group, "user_id", "left_anti").withColumn("repeats", F.lit(True))
    verdict = (
        F.when(F.col("repeats"), "repeat_person").when(F.col("last_trade") >= F.col("first_deposit"), "payable").otherwise("no_trade")
    )
    return (
        users.where(F.col("aff").isNotNull())
        .join(first_deposits, "user_id")
        .join(last_trades, "user_id", "left")
        .join(repeats, "user_id", "left")
        .select("user_id", F.col("aff").alias("affiliate"), "first_deposit", verdict.alias("verdict"))
    )
