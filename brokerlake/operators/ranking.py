"""Global ranks without gathering a table in one task.

A window with an ORDER BY and no PARTITION BY moves every row into a single
task. Here a rank is built from counts instead:

1. rows are reduced to one row per distinct value with its count (partial
   aggregation, so a value held by a third of all rows becomes one row);
2. the distinct values are cut into buckets at approximate quantiles, which
   are balanced because the values are now distinct;
3. each bucket's total is a tiny table (one row per bucket) whose prefix sums
   give the number of rows in all higher buckets; inside a bucket a window
   adds the counts of the larger values;
4. the per-value figures are joined back to the rows on the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.sinks.storage import cut_lineage

DEFAULT_BUCKETS = 64


def descending_rank(df: DataFrame, value: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``rank`` (1 + rows with a strictly larger value) and ``at_or_below`` (rows with a value <= it).

    Null values are ranked after every number and count as equal to each other.
    """
    # The rows are read three times (bounds, counts, final join): materialise them once.
    df = cut_lineage(df)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    # Bucket bounds: approximate quantiles of the distinct non-null values.
    probes = [i / buckets for i in range(1, buckets)]
    row = counts.agg(F.percentile_approx(value, probes, 10000).alias("b")).first()
    bounds = sorted(set(row["b"] or [])) if row is not None else []
    bound_array = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    # Bucket 0 holds the largest values; nulls go last.
    bucket = F.when(
        F.col(value).isNull(), F.lit(len(bounds) + 1)
    ).otherwise(F.size(F.filter(bound_array, lambda b: b >= F.col(value).cast("double"))))
    counts = counts.withColumn("_bucket", bucket)
    totals = counts.groupBy("_bucket").agg(F.sum("_n").alias("_bucket_n"))
    # One row per bucket, so a window without partitioning is bounded here.
    totals = totals.withColumn(
        "_above",
        F.coalesce(
            F.sum("_bucket_n").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).withColumn("_all", F.sum("_bucket_n").over(Window.partitionBy(F.lit(1))))
    within = Window.partitionBy("_bucket").orderBy(F.col(value).desc_nulls_last())
    ranked = (
        counts.join(F.broadcast(totals), "_bucket")
        .withColumn(
            "_larger",
            F.col("_above")
            + F.coalesce(F.sum("_n").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .select(
            F.col(value),
            (F.col("_larger") + 1).cast("bigint").alias("rank"),
            (F.col("_all") - F.col("_larger")).cast("bigint").alias("at_or_below"),
            F.col("_all").cast("bigint").alias("total"),
        )
    )
    return df.join(ranked, df[value].eqNullSafe(ranked[value]), "left").drop(ranked[value])
