"""What several text operators share: written intermediate tables, bounded Arrow batches, word splitting.

A *word* is a maximal run of characters other than the six ASCII white-space
characters (space and ``\\t`` to ``\\r``), which is what ``bytes.split`` gives.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brokerlake.sinks.storage import shared_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = 8 << 20


def new_folder(spark: SparkSession, label: str) -> str:
    """An unused path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Later steps read files instead of repeating the work, and losing an
    executor costs none of it.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | StructType
) -> DataFrame:
    """Apply ``function`` to Arrow batches of ``df``, each of a few megabytes however long its texts are."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = function(batch)
            if result is not None:
                yield result

    return df.mapInArrow(each, schema)
