"""The nightly run: stored tables, customer segments and the depositor report, published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.operators import reports, segments
from brokerlake.operators.cashflow import DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START
from brokerlake.plans.analytics_jobs import SEGMENT_TABLES, stage_segment_tables
from brokerlake.plans.load_jobs import STORED, read_stored, stage_landed_files, stage_refresh
from brokerlake.sinks.storage import TableStore, new_run_id

# Column labels under which the depositor report is handed to its readers.
DEPOSITOR_REPORT_LABELS = {
    "user_id": "ID Usuário",
    "aff": "ID Afiliado",
    "registered": "Data de Cadastro",
    "email": "E-mail",
    "deposit_count": "Qtd de Depósitos",
    "deposit_total": "Total Depositado",
    "withdrawal_count": "Qtd de Saques",
    "withdrawal_total": "Total Sacado",
    "pnl": "PNL",
}


def nightly_reporting_run(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, start=DEFAULT_START, end=DEFAULT_END, output_dir: str | None = None
) -> DataFrame:
    """Reload the stored tables from exports and landed files, then publish segments and depositor report from them.

    Every step works on what the one before it has written, and all tables
    become visible in one commit, so readers never see new facts beside old
    segments. An export that has not landed counts as empty. A second run over
    the same inputs leaves the same tables. Returns the row count of each table.
    """
    store = TableStore.of_job(spark, output_dir, "nightly", data_dir)
    run_id = new_run_id()
    entries = stage_refresh(spark, data_dir, store, f"{run_id}-refresh")
    entries += stage_landed_files(spark, data_dir, store, run_id, entries)
    users, deposits, trades = (read_stored(store, name, entries) for name in STORED)
    members = segments.segment_memberships(segments.user_features(users, deposits, trades, as_of), as_of)
    entries += stage_segment_tables(store, members, run_id)
    report = reports.top_depositors(users, deposits, trades, start, end).withColumnsRenamed(DEPOSITOR_REPORT_LABELS)
    entries.append(("top_depositors", "replace", store.stage("top_depositors", report, run_id)))
    store.commit(run_id, entries)
    return stored_row_counts(store, [*STORED, *SEGMENT_TABLES, "top_depositors"])


def stored_row_counts(store: TableStore, names: list[str]) -> DataFrame:
    """``table_name`` and ``row_count`` of stored tables, in the given order; a table without rows counts 0."""
    counted = store.spark.createDataFrame([(i, name, 0) for i, name in enumerate(names)], "place int, table_name string, n long")
    for i, name in enumerate(names):
        if (table := store.read(name)) is not None:
            counted = counted.unionByName(table.select(F.lit(i).alias("place"), F.lit(name).alias("table_name"), F.lit(1).cast("long").alias("n")))
    return counted.groupBy("place", "table_name").agg(F.sum("n").alias("row_count")).orderBy("place").drop("place")
