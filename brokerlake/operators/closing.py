"""Monthly figures as known when the month was closed, and what has landed since."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.calendar import utc_month
from brokerlake.functions.money import exact_parts, joined_total
from brokerlake.operators.cashflow import is_type
from brokerlake.operators.landing import first_landings

MEASURES = ("deposits", "withdrawals", "house_pnl")


def month_figures(files: DataFrame, close_days: int = 5) -> DataFrame:
    """Per UTC month and measure: the total of what landed by the close, and of all that has landed.

    A month closes at midnight, ``close_days`` after the next one begins. Totals
    come in two parts, as in ``exact_parts``; every month with a record of
    either fact report has all three measures.
    """
    cash = first_landings(files, "deposits", ["transaction_created", "transaction_type", "transaction_amount"])
    positions = first_landings(files, "trading", ["position_created", "gross_pnl"])
    amounts = cash.select(
        F.col("transaction_created").alias("created"),
        "landed_at",
        F.when(is_type("deposit"), F.col("transaction_amount")).alias("deposits"),
        F.when(is_type("withdrawal"), F.col("transaction_amount")).alias("withdrawals"),
    ).unionByName(
        positions.select(F.col("position_created").alias("created"), "landed_at", (-F.col("gross_pnl")).alias("house_pnl")),
        allowMissingColumns=True,
    )
    closes_at = F.date_add(F.add_months(F.trunc("created", "month"), 1), close_days).cast("timestamp_ntz")
    in_time = F.col("landed_at") <= F.col("closes_at")
    dated = amounts.where(F.col("created").isNotNull()).withColumns({"month": utc_month("created"), "closes_at": closes_at})
    totals = dated.groupBy("month", "closes_at").agg(*[_totals(name, in_time).alias(name) for name in MEASURES])
    by_measure = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("total")) for name in MEASURES])
    return totals.select("month", "closes_at", F.inline(by_measure)).select("month", "measure", "closes_at", "total.*")


def _totals(name: str, in_time: Column) -> Column:
    exact, other = exact_parts(name)
    none = {"exact": F.lit(0), "other": F.lit(0.0)}
    parts = {"exact": exact, "other": other}
    closed = [F.coalesce(F.sum(F.when(in_time, part)), none[kind]).alias(f"closed_{kind}") for kind, part in parts.items()]
    return F.struct(*closed, *[F.coalesce(F.sum(part), none[kind]).alias(f"final_{kind}") for kind, part in parts.items()])


def close_report(figures: DataFrame, closed: DataFrame) -> DataFrame:
    """Each month's ``closed`` figures where it has been closed, its final ones, and the difference.

    Months that are not closed yet show what has landed so far.
    """
    frozen = closed.select("month", "measure", F.struct("closed_exact", "closed_other").alias("frozen"))
    kept = F.coalesce("frozen", F.struct("closed_exact", "closed_other"))
    return figures.join(frozen, ["month", "measure"], "left").select(
        "month",
        "measure",
        joined_total(kept["closed_exact"], kept["closed_other"]).alias("closed_amount"),
        joined_total(F.col("final_exact") - kept["closed_exact"], F.col("final_other") - kept["closed_other"]).alias("correction"),
        joined_total("final_exact", "final_other").alias("final_amount"),
    )
