"""Where withdrawn money had come from: earlier deposits, oldest first, or profit.

Each account is a line of money. Its deposits lie on the line one after another,
and its withdrawals use the line up from the start, so a withdrawal came from the
deposits that its stretch covers. What an account withdraws while nothing is left
is profit and takes no room on the line.

Lines are worked out by account and day: what a day begins with is carried over
from the totals of the days before it. So neither the running sums nor the
matching ever put all rows of a busy account in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.operators.cashflow import is_type
from brokerlake.sinks.storage import cut_lineage

# Amounts on the line; sums and differences keep all six decimals.
LINE_DECIMAL = "decimal(32,6)"


def withdrawal_sources(deposits: DataFrame) -> DataFrame:
    """Per withdrawal: the payment methods of the deposits that it used up, and the part that is profit.

    ``deposits`` holds typed cash rows; rows equal in every column count once.
    Rows without id, account, time or amount are left out, as are amounts that
    are 0 to six decimals or reach 10^26; signs are ignored. At one moment
    deposits go before withdrawals.
    """
    rows = cut_lineage(_within_days(_movements(deposits)))
    placed = rows.join(_days(rows), ["user_id", "day"])
    is_deposit = F.col("paid_in") > 0
    # Profit taken up to the row before, and up to this row.
    profit_before = -F.least("least_before", F.col("left_before") + F.col("least_in_day"))
    profit_so_far = F.greatest(profit_before, -(F.col("left_before") + F.col("day_in") - F.col("day_out")))
    used_from = F.col("out_before") + F.col("day_out") - F.col("paid_out") - profit_before
    used_to = F.col("out_before") + F.col("day_out") - profit_so_far
    own_end = F.struct("day", F.col("in_before").alias("start"), (F.col("in_before") + F.col("day_in")).alias("end"))
    ends_by_day = F.transform(
        _covered("deposit_days", used_from, used_to),
        lambda d: F.struct(d["day"].alias("day"), d["start"].alias("start"), F.least(d["end"], used_to).alias("end")),
    )
    ends = placed.select(
        "user_id",
        F.when(is_deposit, F.struct("payment_method")).alias("deposit"),
        F.when(~is_deposit, F.struct("transaction_id")).alias("withdrawal"),
        F.explode(F.when(is_deposit, F.array(own_end)).otherwise(ends_by_day)).alias("at"),
    ).select("user_id", "deposit", "withdrawal", "at.*")
    profit = placed.where(~is_deposit).select(
        "user_id", "transaction_id", F.lit("profit").alias("source"), F.lit(None).cast("string").alias("payment_method"),
        (profit_so_far - profit_before).alias("amount"),
    )
    return (
        _matched(ends)
        .unionByName(profit)
        .where("amount > 0")
        .groupBy("user_id", "transaction_id", "source", "payment_method")
        .agg(F.sum("amount").cast("double").alias("amount"))
    )


def _covered(days: str, start: Column, end: Column) -> Column:
    """Those of the ``days`` of deposits on which the stretch from ``start`` to ``end`` has a part."""
    return F.filter(days, lambda d: (start < end) & (d["start"] < end) & (d["end"] > start))


def _movements(deposits: DataFrame) -> DataFrame:
    """Deposits and withdrawals as unsigned exact amounts, in ``paid_in`` or ``paid_out``; the other one is 0."""
    amount, none = F.abs("transaction_amount").try_cast(LINE_DECIMAL), F.lit(0).cast(LINE_DECIMAL)
    filled = F.col("transaction_id").isNotNull() & F.col("user_id").isNotNull() & F.col("transaction_created").isNotNull()
    cash = deposits.where(F.lower("transaction_type").isin("deposit", "withdrawal") & filled & (amount > 0)).distinct()
    return cash.select(
        "user_id",
        F.to_date("transaction_created").alias("day"),
        "transaction_created",
        "transaction_id",
        "payment_method",
        F.when(is_type("deposit"), amount).otherwise(none).alias("paid_in"),
        F.when(is_type("deposit"), none).otherwise(amount).alias("paid_out"),
    )


def _within_days(movements: DataFrame) -> DataFrame:
    """Adds what the day brought in and out up to each row, and the least of in minus out at any row before it."""
    in_day = Window.partitionBy("user_id", "day").orderBy(
        "transaction_created", "paid_out_last", "transaction_id", "amount", F.col("payment_method").asc_nulls_last()
    )
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_day.rowsBetween(Window.unboundedPreceding, -1)
    ordered = movements.withColumns({"paid_out_last": F.col("paid_out") > 0, "amount": F.col("paid_in") + F.col("paid_out")})
    summed = ordered.withColumns({"day_in": F.sum("paid_in").over(so_far), "day_out": F.sum("paid_out").over(so_far)})
    least = F.min(F.col("day_in") - F.col("day_out")).over(before)
    return summed.withColumn("least_in_day", least).drop("paid_out_last", "amount", "transaction_created")


def _days(rows: DataFrame) -> DataFrame:
    """Per account and day: what the days before it brought, and the stretches of deposits that its withdrawals use."""
    daily = rows.groupBy("user_id", "day").agg(
        F.sum("paid_in").alias("total_in"), F.sum("paid_out").alias("total_out"), F.min(F.col("day_in") - F.col("day_out")).alias("least")
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    carried = daily.withColumns(
        {f"{way}_before": F.coalesce(F.sum(f"total_{way}").over(before), F.lit(0)) for way in ("in", "out")}
    ).withColumn("left_before", F.col("in_before") - F.col("out_before"))
    least = F.col("left_before") + F.col("least")
    deposit_day = F.struct("day", F.col("in_before").alias("start"), (F.col("in_before") + F.col("total_in")).alias("end"))
    with_deposits = carried.withColumns(
        {
            "least_before": F.least(F.min(least).over(before), F.lit(0)),
            "deposit_days": F.collect_list(F.when(F.col("total_in") > 0, deposit_day)).over(so_far),
        }
    )
    used_from = F.col("out_before") + F.col("least_before")
    used_to = F.col("out_before") + F.col("total_out") + F.least("least_before", least)
    return with_deposits.select(
        "user_id", "day", "in_before", "out_before", "left_before", "least_before",
        _covered("deposit_days", used_from, used_to).alias("deposit_days"),
    )


def _matched(ends: DataFrame) -> DataFrame:
    """Cuts the line of each account and day at every end of a deposit or withdrawal, and names both for each piece.

    A piece belongs to the next deposit and the next withdrawal that end at or after its own end.
    """
    down = Window.partitionBy("user_id", "day").orderBy(F.col("end").desc())
    at_or_after = down.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = ends.select(
        "user_id",
        F.last("deposit", ignorenulls=True).over(at_or_after).alias("deposit"),
        F.last("withdrawal", ignorenulls=True).over(at_or_after).alias("withdrawal"),
        (F.col("end") - F.coalesce(F.lead("end").over(down), F.col("start"))).alias("amount"),
    )
    return pieces.where("deposit IS NOT NULL AND withdrawal IS NOT NULL").select(
        "user_id", "withdrawal.transaction_id", F.lit("deposit").alias("source"), "deposit.payment_method", "amount"
    )
