"""Structured Streaming versions of the incremental jobs.

Each job reads an export table as a file stream (new files are new input),
keeps its running result in Spark's state store, and writes every
micro-batch's changed rows to a ``TableStore`` with ``foreachBatch``:

* a batch commits under its batch id, and a batch id that is already
  committed is skipped, so a batch re-run after a failure writes nothing
  twice; Spark's checkpoint records which input files were consumed, so a
  restart neither loses nor repeats input;
* without ``output_dir``, a job keeps one folder for each source, so the next
  run goes on where the last one stopped;
* the current result is the last committed version of every key, read back
  from the store.

State (deduplication keys, running aggregates) grows with the number of
distinct lines and keys; on a cluster the RocksDB state store provider keeps
it off the JVM heap. No line is ever dropped for arriving late: none of the
aggregations uses a watermark.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.functions.money import exact_sum, negate
from brokerlake.operators import cleaning, landing
from brokerlake.operators.cashflow import cash_measures
from brokerlake.sinks.storage import TableStore
from brokerlake.sources.exports import table_path

# Bytes of files that make up one batch.
BATCH_BYTES = 2 << 30


def stream_path(data_dir: str, name: str) -> str:
    """A glob that matches exactly one export table, whether a file or a folder of files."""
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """One export as a stream whose batches hold up to ``BATCH_BYTES`` of new files, or ``files_per_batch`` files.

    Every batch visits the state of all partitions and commits, however little
    it brings, so many small files are best read together.
    """
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(stream_path(data_dir, name))


def batch_key(batch_id: int) -> str:
    return f"{batch_id:012d}"


def batch_is_committed(store: TableStore, batch_id: int) -> bool:
    """Whether the store holds the results of a batch already, as after a stop between its commit and the stream's own."""
    return batch_key(batch_id) in store.run_ids()


def upsert_batches(store: TableStore, table: str):
    """A ``foreachBatch`` function that appends each batch's changed rows once, tagged by batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_is_committed(store, batch_id):
            return
        key = batch_key(batch_id)
        tagged = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        folder = store.stage(table, tagged, f"{key}-{uuid.uuid4().hex[:8]}")
        store.commit(key, [(table, "append", folder)])

    return write


def current_rows(store: TableStore, table: str, keys: list[str]) -> DataFrame | None:
    """The latest committed version of every key (max by batch, aggregated partially)."""
    changes = store.read(table)
    if changes is None:
        return None
    values = [c for c in changes.columns if c not in keys and c != "_batch"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in values])


def _run(query_df: DataFrame, store: TableStore, table: str, mode: str) -> None:
    query = (
        query_df.writeStream.outputMode(mode)
        .foreachBatch(upsert_batches(store, table))
        .option("checkpointLocation", os.path.join(store.root, "_checkpoint", table))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_cashflow_by_user(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Running deposit and withdrawal counts and totals per account over the cash export stream.

    Lines are deduplicated on ``unique_id`` across the whole stream (the
    export promises equal ``unique_id`` means equal line), typed as the clean
    deposits table, and aggregated without a time range.
    """
    store = TableStore.of_job(spark, output_dir, "stream_cashflow", data_dir)
    lines = read_stream(spark, data_dir, "cash_export").dropDuplicates(["unique_id"])
    typed = cleaning.type_fact_rows(lines, cleaning.DEPOSIT_RULES)
    running = typed.groupBy("user_id").agg(*cash_measures())
    _run(running, store, "cashflow", "update")
    return current_rows(store, "cashflow", ["user_id"])


def stream_hourly_house_pnl(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """House profit and positions per UTC hour of opening, over the trade export stream."""
    store = TableStore.of_job(spark, output_dir, "stream_hourly_pnl", data_dir)
    lines = read_stream(spark, data_dir, "trade_export").dropDuplicates(["unique_id"])
    typed = cleaning.type_fact_rows(lines, cleaning.TRADE_RULES).where(F.col("position_created").isNotNull())
    # Times carry no zone, so the hour is cut without one; date_trunc would go through the session's zone.
    past_hour = F.make_dt_interval(F.lit(0), F.lit(0), F.minute("position_created"), F.expr("extract(SECOND FROM position_created)"))
    hourly = typed.groupBy((F.col("position_created") - past_hour).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("positions"),
        exact_sum("gross_pnl").alias("gross"),
    )
    _run(hourly, store, "hourly", "update")
    result = current_rows(store, "hourly", ["hour_start"])
    return result.select(
        F.col("hour_start").cast("timestamp_ntz").alias("hour_start"),
        F.col("positions").cast("bigint"),
        negate(F.coalesce("gross", F.lit(0.0))).alias("house_pnl"),
    )


def stream_latest_users(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The current record per account, kept up to date as user export records stream in.

    The state holds the newest record per account, so a late, older record
    never replaces a newer one whatever the arrival order.
    """
    store = TableStore.of_job(spark, output_dir, "stream_latest_users", data_dir)
    users = cleaning.clean_users(read_stream(spark, data_dir, "user_export"))
    values = [c for c in users.columns if c != "user_id"]
    latest = users.groupBy("user_id").agg(F.max_by(F.struct(*values), F.col("exported_at")).alias("r"))
    flat = latest.select("user_id", *[F.col(f"r.{c}").alias(c) for c in values])
    _run(flat, store, "users", "update")
    return current_rows(store, "users", ["user_id"]).select("user_id", *values)


def stream_landed_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Continuous load of landed export files, each file exactly once.

    Every batch of new files is parsed and typed as in the batch ingest. Fact
    records are deduplicated across all batches by a hash of their data
    columns (anti-joined against the keys already stored); user records are
    not deduplicated. Files that failed (no body) or were empty are recorded
    with their status and not retried. Typed rows and file records of a
    batch commit together under the batch id.
    """
    store = TableStore.of_job(spark, output_dir, "stream_landed_files", data_dir)
    names = {"deposits": "deposits", "trading": "trades"}

    def load(batch: DataFrame, batch_id: int) -> None:
        if batch_is_committed(store, batch_id):
            return
        key = batch_key(batch_id)
        tag = f"{key}-{uuid.uuid4().hex[:8]}"
        typed = landing.ingest_counts(batch, row_key="_row_key")
        entries = []
        for report, table in names.items():
            keyed = typed[report]
            seen = store.read(table)
            if seen is not None:
                keyed = keyed.join(seen.select("_row_key"), "_row_key", "left_anti")
            entries.append((table, "append", store.stage(table, keyed, tag)))
        entries.append(("users", "append", store.stage("users", typed["users"], tag)))
        status = F.when(F.col("body").isNull(), F.lit("failed")).when(F.col("body") == "", F.lit("empty")).otherwise(
            F.lit("read")
        )
        entries.append(("files", "append", store.stage("files", batch.select("file_id", "report", status.alias("status")), tag)))
        store.commit(key, entries)

    query = (
        read_stream(spark, data_dir, "landed_files")
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", os.path.join(store.root, "_checkpoint", "landed_files"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return landing.rows_by_report(spark, {r: store.read(table) for r, table in (*names.items(), ("users", "users"))})
