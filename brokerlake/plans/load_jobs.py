"""Loading jobs: full refresh of the stored tables, user merges and resumable incremental loads.

Stored tables live in a ``TableStore`` under a root folder: the caller's
``output_dir``, or a folder under the session's storage root. Every load
stages its folders and commits them in one step, so readers see either the
previous tables or the new ones, never a mix, and a rerun after a stop
repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.config import small_methods
from brokerlake.functions.calendar import utc_month
from brokerlake.operators import cleaning, landing, loading
from brokerlake.schemas import DEPOSIT_COLUMNS, TRADE_COLUMNS, USER_COLUMNS, conform, struct_type
from brokerlake.sinks.storage import Entries, TableStore, new_run_id
from brokerlake.sources.exports import read_export
from brokerlake.sources.landed_csv import landed_records

STORED = {"users": USER_COLUMNS, "deposits": DEPOSIT_COLUMNS, "trades": TRADE_COLUMNS}
# Partition column of the stored fact tables: the UTC month of creation.
MONTH_COLUMN = "created_month"
CREATED = {"deposits": "transaction_created", "trades": "position_created"}


# A checksum of each landed fact record, by which later loads tell that they hold it already.
ROW_KEY = "_row_key"
# What the quarantine lists of a stored fact row whose line was not wholly readable; null for all others.
UNREADABLE = "_unreadable"


def read_stored(store: TableStore, name: str, staged: Entries = ()) -> DataFrame | None:
    """A stored table with exactly its declared columns (those for loading dropped); see ``TableStore.read``."""
    df = store.read(name, struct_type(STORED[name]) if name in STORED else None, staged)
    if df is None:
        return None
    return conform(df, STORED[name]) if name in STORED else df


def _with_month(df: DataFrame, table: str) -> DataFrame:
    return df.withColumn(MONTH_COLUMN, F.coalesce(utc_month(CREATED[table]), F.lit("none")))


def _counts(store: TableStore, names: dict[str, str]) -> DataFrame:
    parts = [read_stored(store, stored).select(F.lit(label).alias("table_name")) for label, stored in names.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counted = union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    order = {label: i for i, label in enumerate(names)}
    labels = union.sparkSession.createDataFrame(list(order.items()), "table_name string, o int")
    return (
        labels.join(counted, "table_name", "left")
        .select("o", "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
        .orderBy("o")
        .drop("o")
    )


def core_tables_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Full refresh: raw exports to stored clean users, deposits and trades, replacing what was stored.

    Writes raw snapshots (fact lines after whole-row deduplication, user lines
    as landed), the three clean tables with their declared schemas (facts
    partitioned by UTC month of creation) and the quarantined lines, all in
    one commit. Returns the row count of each stored table.
    """
    store = TableStore.of_job(spark, output_dir, "core_tables", data_dir)
    run_id = new_run_id()
    store.commit(run_id, stage_refresh(spark, data_dir, store, run_id))
    return _counts(store, {"users": "users", "deposits": "deposits", "trades": "trades"})


def stage_refresh(spark: SparkSession, data_dir: str, store: TableStore, run_id: str) -> list[tuple[str, str, str]]:
    """Write what a full refresh replaces, not yet visible; returns what to commit."""
    # Whole lines are stored, so they are compared whole, which Spark does by hashing. Keeping the first line of each
    # key would sort all lines on both sides of the shuffle.
    raw = {
        "raw_users": read_export(spark, data_dir, "user_export"),
        "raw_deposits": cleaning.dedup_rows(read_export(spark, data_dir, "cash_export")),
        "raw_trades": cleaning.dedup_rows(read_export(spark, data_dir, "trade_export")),
    }
    entries = [(name, "replace", store.stage(name, df, run_id)) for name, df in raw.items()]
    # The clean tables are built from the raw snapshots just written, which cuts the lineage.
    staged = {name: spark.read.parquet(path) for name, _, path in entries}
    rules = {"deposits": cleaning.DEPOSIT_RULES, "trades": cleaning.TRADE_RULES}
    entries.append(("users", "replace", store.stage("users", cleaning.clean_users(staged["raw_users"]), run_id)))
    quarantine = {"quarantine_users": cleaning.user_quarantine(staged["raw_users"])}
    for name in rules:
        typed = _with_month(cleaning.type_with_unreadable(staged[f"raw_{name}"], rules[name], UNREADABLE), name)
        with small_methods(spark):
            folder = store.stage(name, typed, run_id, [MONTH_COLUMN])
        entries.append((name, "replace", folder))
        written = spark.read.schema(typed.schema).parquet(folder)
        quarantine[f"quarantine_{name}"] = written.where(F.col(UNREADABLE).isNotNull()).select(f"{UNREADABLE}.*")
    entries += [(name, "replace", store.stage(name, df, run_id)) for name, df in quarantine.items()]
    # The new tables hold no landed rows, so the next incremental load has to read every landed file again.
    landed = read_export(spark, data_dir, "landed_files").select("file_id", "landed_at")
    none_loaded = spark.createDataFrame([], landed.schema)
    return entries + [("loaded_files", "replace", store.stage("loaded_files", none_loaded, run_id))]


def _incoming_users(files: DataFrame) -> DataFrame:
    """Typed landed user records with their file's header names and landing time."""
    user_files = landing.report_files(files, "users").select("file_id", "landed_at", "body")
    rows = landed_records(user_files, landing.REPORT_COLUMNS["users"], keep_layout=True)
    return landing.type_user_rows(rows).withColumnRenamed("id", "user_id")


def upsert_users(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge landed user records into the stored users (the latest export of each account).

    The merged table is written as a new snapshot and then made current.
    """
    store = TableStore.of_job(spark, output_dir, "users_merge", data_dir)
    stored = cleaning.latest_users(cleaning.clean_users(read_export(spark, data_dir, "user_export")))
    merged = loading.upsert_users(stored, _incoming_users(read_export(spark, data_dir, "landed_files")))
    store.replace("users", merged)
    return read_stored(store, "users")


def incremental_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Append newly landed files to the stored tables, each file exactly once.

    Starts from the tables of a full refresh (made first if the store is
    empty). Files whose id is not yet recorded are parsed and typed; users
    are merged, trades of known users and all deposits appended, and the
    loaded file ids recorded, all in one commit. A rerun finds the files
    recorded and appends nothing; a window that lands again under a new file
    id brings only the records that are not stored yet.
    """
    store = TableStore.of_job(spark, output_dir, "incremental", data_dir)
    if not store.exists("users"):
        core_tables_refresh(spark, data_dir, store.root)
    run_id = new_run_id()
    store.commit(run_id, stage_landed_files(spark, data_dir, store, run_id))
    return _counts(store, {"users": "users", "deposits": "deposits", "trades": "trades"})


def stage_landed_files(
    spark: SparkSession, data_dir: str, store: TableStore, run_id: str, staged: Entries = ()
) -> list[tuple[str, str, str]]:
    """Write what the files not yet loaded add to the stored tables, not yet visible; returns what to commit.

    ``staged`` holds what the same run is about to commit before it.
    """
    files = read_export(spark, data_dir, "landed_files")
    loaded = store.read("loaded_files", files.select("file_id", "landed_at").schema, staged)
    new_files = files.join(loaded.select("file_id"), "file_id", "left_anti")
    users = cleaning.latest_users(read_stored(store, "users", staged))
    users_folder = store.stage("users", loading.upsert_users(users, _incoming_users(new_files)), run_id)
    merged_users = spark.read.parquet(users_folder)
    entries = [("users", "replace", users_folder)]
    for report, table in (("deposits", "deposits"), ("trading", "trades")):
        facts = landing.typed_landed_facts(landing.landed_rows(new_files, report), report, ROW_KEY)
        stored = store.read(table, staged=staged)
        if stored is not None and ROW_KEY in stored.columns:
            facts = facts.join(stored.where(F.col(ROW_KEY).isNotNull()).select(ROW_KEY), ROW_KEY, "left_anti")
        if table == "trades":
            facts = loading.facts_of_known_users(facts, merged_users)
        entries.append((table, "append", store.stage(table, _with_month(facts, table), run_id, [MONTH_COLUMN])))
    return entries + [("loaded_files", "append", store.stage("loaded_files", new_files.select("file_id", "landed_at"), run_id))]
