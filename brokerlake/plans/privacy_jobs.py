"""The privacy run: stored personal details of long inactive accounts are blanked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerlake.operators import cleaning, privacy
from brokerlake.operators.cashflow import DEFAULT_AS_OF
from brokerlake.plans.load_jobs import core_tables_refresh, read_stored
from brokerlake.plans.nightly_jobs import DEPOSITOR_REPORT_LABELS
from brokerlake.sinks.storage import TableStore, cut_lineage, new_run_id

# Stored tables with personal details: the column that names the account, and the columns to blank.
PERSONAL_TABLES = {
    "raw_users": ("id", privacy.PERSONAL_COLUMNS),
    "quarantine_users": ("id", privacy.PERSONAL_COLUMNS),
    "users": ("user_id", privacy.PERSONAL_COLUMNS),
    "top_depositors": (DEPOSITOR_REPORT_LABELS["user_id"], (DEPOSITOR_REPORT_LABELS["email"],)),
}


def privacy_retention_run(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 180, output_dir: str | None = None
) -> DataFrame:
    """Blank the personal details of accounts without activity in the ``days`` before ``as_of``, wherever they are stored.

    Works on the tables that a full refresh, incremental load or nightly run
    keeps at ``output_dir``, or else on those of the full refresh of
    ``data_dir``, made first if there are none. All versions of an account are
    blanked, in the raw snapshot too, and the tables change in one commit;
    accounts and figures stay. A second run changes nothing. Returns each
    account's last activity and its details as they are stored now.

    Snapshots that the tables had before still hold the details: delete the
    folders that ``TableStore.superseded`` names once no reader needs them.
    """
    store = TableStore.of_job(spark, output_dir, "core_tables", data_dir)
    if not store.exists("users"):
        core_tables_refresh(spark, data_dir, store.root)
    users = cleaning.latest_users(read_stored(store, "users").select("user_id", "registered", "exported_at"))
    facts = (read_stored(store, name) for name in ("deposits", "trades"))
    activity = cut_lineage(privacy.account_activity(users, *facts, as_of, days))
    run_id, entries = new_run_id(), []
    for name, (key, columns) in PERSONAL_TABLES.items():
        if (table := store.read(name)) is not None:
            blanked = privacy.blank_details(table, key, activity.where("inactive"), columns)
            entries.append((name, "replace", store.stage(name, blanked, run_id)))
    store.commit(run_id, entries)
    details = cleaning.latest_users(read_stored(store, "users").select("user_id", "exported_at", *privacy.PERSONAL_COLUMNS))
    return details.join(activity.withColumnRenamed("inactive", "blanked"), "user_id").select(
        "user_id", "last_activity", "blanked", *privacy.PERSONAL_COLUMNS
    )
