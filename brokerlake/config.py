"""Spark settings recommended for running the jobs on a cluster.

Apply them when building the session::

    builder = SparkSession.builder.appName("brokerage")
    spark = with_recommended_settings(builder).getOrCreate()

Settings already given on the builder are kept only if applied after this.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS: dict[str, str] = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed join partitions,
    # and turn joins into broadcasts only after measuring the smaller side.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The wide cleaning projections compile into large methods; above 8,000 bytes
    # HotSpot does not JIT them, so fall back to per-operator code instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming deduplication and aggregation state lives off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def with_recommended_settings(builder):
    """The session builder with ``RECOMMENDED_SETTINGS`` applied."""
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    return builder


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """Apply the recommended limit for generated methods to the actions inside, also in a session built without it."""
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, RECOMMENDED_SETTINGS[name])
    try:
        yield
    finally:
        spark.conf.set(name, before)
