"""Approximate aggregates for cheap dashboards.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna sketch (``percentile_approx``); both merge fixed-size
per-partition sketches, so memory does not grow with the data and a hot
group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.functions.calendar import offset_month
from brokerlake.operators.cashflow import is_type

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.004
# Accuracy of the quantile sketch: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_depositors_by_month(deposits: DataFrame, offset_hours: int = 3) -> DataFrame:
    """Approximate distinct depositing accounts per month at a fixed offset."""
    rows = deposits.where(is_type("deposit") & F.col("transaction_created").isNotNull())
    return rows.groupBy(offset_month("transaction_created", offset_hours).alias("month")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("depositors_estimate")
    )


def approx_deposit_quantiles(deposits: DataFrame) -> DataFrame:
    """Exact deposit counts and approximate median, 90th and 99th percentile amounts per country."""
    rows = deposits.where(is_type("deposit") & F.col("transaction_amount").isNotNull())
    quantiles = F.percentile_approx("transaction_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_country = rows.groupBy("country_name").agg(F.count(F.lit(1)).alias("deposits"), quantiles.alias("q"))
    return per_country.select(
        "country_name",
        "deposits",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def top_assets(trades: DataFrame, k: int = 10) -> DataFrame:
    """The k assets with most positions (null asset its own value).

    Asset counts are aggregated partially per partition, one counter per
    asset, so the counts are exact at the cost of an approximate sketch;
    only the k largest of the few per-asset rows are ranked.
    """
    counts = trades.groupBy("asset").agg(F.count(F.lit(1)).cast("double").alias("positions_estimate"))
    top = counts.orderBy(F.col("positions_estimate").desc(), F.col("asset").asc_nulls_last()).limit(k)
    order = Window.orderBy(F.col("positions_estimate").desc(), F.col("asset").asc_nulls_last())
    return top.select(F.row_number().over(order).cast("bigint").alias("rank"), "asset", "positions_estimate")
