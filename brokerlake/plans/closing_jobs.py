"""The monthly close: figures are stored once and later landings are shown as corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.functions.calendar import as_datetime, ts_literal
from brokerlake.operators import closing
from brokerlake.sinks.storage import TableStore, cut_lineage, new_run_id
from brokerlake.sources.exports import read_export

CLOSED = "closed_months"


def month_close_run(
    spark: SparkSession, data_dir: str, close_days: int = 5, output_dir: str | None = None, now: str | dt.datetime | None = None
) -> DataFrame:
    """Close every month that is due, and report closed amount, correction and final amount of each month and measure.

    The figures of a month are stored by the first run after its close (``now``
    is the time of the run, in UTC) and no later run rewrites them, whatever
    lands or is found afterwards and whatever ``close_days`` it uses. The store
    is at ``output_dir``, or else the one kept for ``data_dir``.
    """
    store = TableStore.of_job(spark, output_dir, "month_close", data_dir)
    moment = as_datetime(now) if now else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    figures = cut_lineage(closing.month_figures(read_export(spark, data_dir, "landed_files"), close_days))
    due = figures.where(F.col("closes_at") <= ts_literal(moment)).select("month", "measure", "closes_at", "closed_exact", "closed_other")
    new = due.join(store.read(CLOSED, due.schema).select("month", "measure"), ["month", "measure"], "left_anti")
    run_id = new_run_id()
    store.commit(run_id, [(CLOSED, "append", store.stage(CLOSED, new, run_id))])
    return closing.close_report(figures, store.read(CLOSED, due.schema))
