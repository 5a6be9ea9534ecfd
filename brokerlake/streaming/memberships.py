"""Customer segments kept current while cash and trade lines stream in.

Both exports are read as streams and counted into one running record per
account: its deposits, trades, last trade and net result. After every batch the
records of the accounts it touched are replaced in the stored ``activity``
table, and the segment tables are published anew from it, in the same commit.
Memberships therefore end as well as begin, whatever the order of lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.functions.calendar import as_datetime, ts_literal
from brokerlake.functions.money import exact_sum
from brokerlake.operators import cleaning, segments
from brokerlake.operators.cashflow import DEFAULT_AS_OF, is_type
from brokerlake.plans.analytics_jobs import SEGMENT_TABLES, read_segment_tables, stage_segment_tables
from brokerlake.plans.tables import CoreTables
from brokerlake.schemas import struct_type
from brokerlake.sinks.storage import TableStore, new_run_id
from brokerlake.streaming.jobs import batch_is_committed, batch_key, read_stream

ACTIVITY_COLUMNS = [
    ("user_id", "bigint"), ("deposit_count", "bigint"), ("trade_count", "bigint"), ("last_trade", "timestamp_ntz"), ("net_pnl", "double"),
]


def account_activity(cash_lines: DataFrame, trade_lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One running record per account over both streams of raw lines, up to ``as_of``; a repeated line counts once."""
    cash = cleaning.type_fact_rows(cash_lines, cleaning.DEPOSIT_RULES, carry=("unique_id",)).select(
        F.lit("cash").alias("export"), "unique_id", "user_id", F.col("transaction_created").alias("created"),
        is_type("deposit").alias("is_deposit"), F.lit(None).cast("double").alias("result"),
    )
    trades = cleaning.type_fact_rows(trade_lines, cleaning.TRADE_RULES, carry=("unique_id",)).select(
        F.lit("trade").alias("export"), "unique_id", "user_id", F.col("position_created").alias("created"),
        F.lit(False).alias("is_deposit"), F.col("net_pnl_real").alias("result"),
    )
    lines = cash.unionByName(trades).where(F.col("created") <= ts_literal(as_datetime(as_of)))
    is_trade = F.col("export") == "trade"
    return lines.dropDuplicates(["export", "unique_id"]).groupBy("user_id").agg(
        F.count_if("is_deposit").alias("deposit_count"),
        F.count_if(is_trade).alias("trade_count"),
        F.max(F.when(is_trade, F.col("created"))).alias("last_trade"),
        exact_sum("result").alias("net_pnl"),
    )


def stream_segment_memberships(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, output_dir: str | None = None, files_per_batch: int = 1000
) -> DataFrame:
    """The nine segments as three tables (winners, losers, new), updated after every batch of both streams.

    Returns the memberships after all input that is there. The next run goes on
    where this one stopped; a batch that was committed before a stop is not
    applied again. A run without new lines still takes up changed accounts.
    """
    store = TableStore.of_job(spark, output_dir, "stream_segments", data_dir)
    before, schema = store.run_ids(), struct_type(ACTIVITY_COLUMNS)
    users = CoreTables(spark, data_dir).latest("registered", "training_balance")

    def publish(activity: DataFrame, run_id: str) -> list[tuple[str, str, str]]:
        """Stage the segment tables of all accounts, those without any activity included."""
        memberships = segments.segment_memberships(segments.with_activity(users, activity, as_of), as_of)
        return stage_segment_tables(store, memberships, run_id)

    def update(batch: DataFrame, batch_id: int) -> None:
        if batch_is_committed(store, batch_id):
            return
        run_id = new_run_id()
        changed = spark.read.schema(schema).parquet(store.stage("activity_changes", batch, run_id))
        known = store.read("activity", schema).join(changed, "user_id", "left_anti")
        folder = store.stage("activity", known.unionByName(changed), run_id)
        entries = publish(spark.read.schema(schema).parquet(folder), run_id)
        store.commit(batch_key(batch_id), [("activity", "replace", folder), *entries])

    activity = account_activity(
        read_stream(spark, data_dir, "cash_export", files_per_batch), read_stream(spark, data_dir, "trade_export", files_per_batch), as_of
    )
    query = (
        activity.writeStream.outputMode("update")
        .foreachBatch(update)
        .option("checkpointLocation", os.path.join(store.root, "_checkpoint", "activity"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if store.run_ids() == before:  # no batch came; the name sorts after the last batch and before the next
        run_id = new_run_id()
        store.commit(f"{max(before, default='')}+{run_id}", publish(store.read("activity", schema), run_id))
    return read_segment_tables(store)
