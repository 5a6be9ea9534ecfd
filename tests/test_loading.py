"""Stored-table loads: replace whole, merge by header, and never load a file twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from brokerlake.sources.exports import read_table
from brokerlake.operators import cleaning, loading, reports
from brokerlake.plans import load_jobs, nightly_jobs
from brokerlake.schemas import USER_COLUMNS, struct_type
from brokerlake.sinks.storage import TableStore
from tests.helpers import sorted_rows


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_refresh_twice_replaces(spark, sf001, scratch_dir):
    first = _counts(load_jobs.core_tables_refresh(spark, sf001, scratch_dir))
    second = _counts(load_jobs.core_tables_refresh(spark, sf001, scratch_dir))
    assert first == second
    store = TableStore(spark, scratch_dir)
    users = load_jobs.read_stored(store, "users")
    assert [(f.name, f.dataType.simpleString()) for f in users.schema.fields] == [
        (n, "timestamp_ntz" if t == "timestamp_ntz" else t) for n, t in USER_COLUMNS
    ]


def test_incremental_load_is_exactly_once(spark, sf001, scratch_dir):
    first = _counts(load_jobs.incremental_load(spark, sf001, scratch_dir))
    again = _counts(load_jobs.incremental_load(spark, sf001, scratch_dir))
    assert first == again
    store = TableStore(spark, scratch_dir)
    appended = [spark.read.parquet(f) for f in store.folders("trades")[1:2]]
    users = store.read("users")
    assert appended and appended[0].join(users.select("user_id"), "user_id", "left_anti").count() == 0
    # The record of the refresh, which is empty, and one of each load; together they name every file once.
    assert len(store.folders("loaded_files")) == 3
    recorded = sorted(r.file_id for r in store.read("loaded_files").select("file_id").collect())
    assert recorded == sorted(r.file_id for r in read_table(spark, sf001, "landed_files").select("file_id").collect())


def _user(user_id, **values):
    row = {name: None for name, _ in USER_COLUMNS}
    row.update(user_id=user_id, **values)
    return tuple(row[name] for name, _ in USER_COLUMNS)


def test_upsert_takes_supplied_columns_only(spark):
    # Made-up accounts: 1 is stored and updated, 2 is stored and untouched, 3 is new.
    when = dt.datetime(2025, 1, 1)
    stored = spark.createDataFrame(
        [_user(1, city="Old", phone="+1", exported_at=when), _user(2, city="Keep", phone="+2", exported_at=when)],
        struct_type(USER_COLUMNS),
    )
    incoming = spark.createDataFrame(
        [
            (1, None, "Newer", ["id", "city"], dt.datetime(2025, 2, 1), 10, 1),
            (1, None, "Older", ["id", "city"], dt.datetime(2025, 1, 15), 9, 1),
            (3, "+3", None, ["id", "phone"], dt.datetime(2025, 2, 1), 10, 2),
        ],
        "user_id long, phone string, city string, layout array<string>, landed_at timestamp_ntz, file_id long, record_no long",
    )
    for name, kind in USER_COLUMNS:
        if name not in incoming.columns:
            incoming = incoming.withColumn(name, __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast(kind))
    merged = loading.upsert_users(stored, incoming)
    rows = {r["user_id"]: r for r in merged.collect()}
    assert rows[1]["city"] == "Newer" and rows[1]["phone"] == "+1"
    assert rows[1]["exported_at"] == dt.datetime(2025, 2, 1)
    assert rows[2]["city"] == "Keep" and rows[2]["exported_at"] == when
    assert rows[3]["phone"] == "+3" and rows[3]["city"] is None
    twice = {r["user_id"]: tuple(r) for r in loading.upsert_users(merged, incoming).collect()}
    assert twice == {k: tuple(v) for k, v in rows.items()}


def test_a_window_that_lands_again_adds_nothing(spark, sf001, tmp_path):
    """The same files under new ids, found by a later run, and one of them with a record that is new."""
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    for name in ("user_export", "cash_export", "trade_export", "landed_files"):
        read_table(spark, sf001, name).write.parquet(f"{data}/{name}.parquet")
    first = _counts(load_jobs.incremental_load(spark, data, out))
    files = read_table(spark, sf001, "landed_files").where("report <> 'users'")
    again = files.withColumn("file_id", F.col("file_id") + 1000)
    again.write.mode("append").parquet(f"{data}/landed_files.parquet")
    assert _counts(load_jobs.incremental_load(spark, data, out)) == first
    # Made up: one deposits file lands once more with a further record.
    longer = F.concat("body", F.lit("\nnew0001,999000999,$1.00,80000007"))
    one = files.where("report = 'deposits' AND body LIKE 'Unique ID,Transaction ID,%'").limit(1).withColumn("file_id", F.lit(9).cast("long"))
    one.withColumn("body", longer).write.mode("append").parquet(f"{data}/landed_files.parquet")
    assert _counts(load_jobs.incremental_load(spark, data, out)) == first | {"deposits": first["deposits"] + 1}


def test_nightly_run_publishes_all_tables_from_the_stored_ones(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    first = _counts(nightly_jobs.nightly_reporting_run(spark, sf001, output_dir=out))
    loaded = _counts(load_jobs.incremental_load(spark, sf001, str(tmp_path / "loaded")))
    assert list(first) == ["users", "deposits", "trades", "winners", "losers", "new", "top_depositors"]
    assert {name: first[name] for name in loaded} == loaded
    store = TableStore(spark, out)
    stored = [load_jobs.read_stored(store, name) for name in ("users", "deposits", "trades")]
    expected = reports.top_depositors(*stored)
    written = store.read("top_depositors")
    assert written.columns[0] == "ID Usuário" and written.columns[-1] == "PNL"
    assert sorted_rows(written.collect()) == sorted_rows(expected.collect())
    assert _counts(nightly_jobs.nightly_reporting_run(spark, sf001, output_dir=out)) == first


def test_nightly_run_without_any_export(spark, tmp_path):
    counts = _counts(nightly_jobs.nightly_reporting_run(spark, str(tmp_path / "nothing"), output_dir=str(tmp_path / "out")))
    assert len(counts) == 7 and set(counts.values()) == {0}


def test_each_partition_value_gets_one_small_file(spark, scratch_dir):
    rows = spark.range(4000, numPartitions=8).select("id", (F.col("id") % 5).cast("string").alias("month"))
    folder = TableStore(spark, scratch_dir).stage("facts", rows, "1", ["month"])
    written = spark.read.parquet(folder)
    assert written.count() == 4000
    assert len(written.inputFiles()) == 5


def test_refresh_reads_each_fact_line_once_for_table_and_quarantine(spark, scratch_dir, monkeypatch):
    # Made-up lines: amounts and times that cannot be read, missing values and a repeated line.
    lines = [
        ("a", "1", "7", "$5.10", "2025-01-02 03:04:05", "50"),
        ("b", "2", "7", "$1,234.50", "2025-01-02 03:04:05", "NULL"),
        ("c", "3", None, "-$2", "31/02/2025 10:00", "x2"),
        ("c", "3", None, "-$2", "31/02/2025 10:00", "x2"),
        (None, "4", "8", "", None, "oops"),
    ]
    columns = "unique_id string, position_id string, user_id string, gross_pnl string, position_created string, leverage string"
    spark.createDataFrame(lines, columns).write.parquet(f"{scratch_dir}/data/trade_export.parquet")
    raw = read_table(spark, f"{scratch_dir}/data", "trade_export").dropDuplicates(["unique_id"])
    expected = cleaning.fact_quarantine(raw, cleaning.TRADE_RULES)
    expected_columns, expected_rows = expected.columns, sorted_rows(expected.collect())
    typed = sorted_rows(cleaning.type_fact_rows(raw, cleaning.TRADE_RULES).collect())
    monkeypatch.setattr(cleaning, "fact_quarantine", None)  # it would type every line a second time
    load_jobs.core_tables_refresh(spark, f"{scratch_dir}/data", f"{scratch_dir}/store")
    store = TableStore(spark, f"{scratch_dir}/store")
    quarantine = store.read("quarantine_trades")
    assert quarantine.columns == expected_columns and len(expected_rows) == 3
    assert sorted_rows(quarantine.collect()) == expected_rows
    assert sorted_rows(load_jobs.read_stored(store, "trades").collect()) == typed


def test_refresh_drops_repeated_lines_without_sorting_them(spark, sf001, scratch_dir, monkeypatch):
    plans, stage = {}, TableStore.stage

    def planned(store, name, df, *args):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stage(store, name, df, *args)

    monkeypatch.setattr(TableStore, "stage", planned)
    load_jobs.core_tables_refresh(spark, sf001, scratch_dir)
    for name in ("raw_deposits", "raw_trades"):
        assert "HashAggregate" in plans[name] and "Sort" not in plans[name]
