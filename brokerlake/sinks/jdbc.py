"""Database tables through Spark's JDBC data source.

For teams that keep the stored tables in a relational database as well as in
Parquet. Reads are split into ``partitions`` parallel range queries on a
numeric column; writes go out in batches from every partition in parallel.
The database driver must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 1,
) -> DataFrame:
    """A database table; with ``column`` and bounds, read as ``partitions`` range queries."""
    if column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=properties
    )


def write_jdbc_table(
    df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append", batch_size: int = 7000
) -> None:
    """Write to a database table: ``append`` adds rows, ``overwrite`` replaces the table's rows."""
    writer = df.write.mode(mode).option("batchsize", batch_size)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, properties=properties)
