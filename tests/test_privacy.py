"""Blanking of personal details in all stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from brokerlake.operators import privacy
from brokerlake.plans import load_jobs, privacy_jobs
from brokerlake.sinks.storage import TableStore
from tests.helpers import sorted_rows


def test_details_are_blanked_in_every_version_and_nothing_else_changes(spark, odd_dir, scratch_dir):
    load_jobs.core_tables_refresh(spark, odd_dir, scratch_dir)
    store = TableStore(spark, scratch_dir)
    before = {name: store.read(name) for name in ("raw_users", "users")}
    result = privacy_jobs.privacy_retention_run(spark, odd_dir, output_dir=scratch_dir)
    first = sorted_rows(result.collect())
    inactive = {r.user_id for r in result.where("blanked").collect()}
    assert inactive and len(inactive) < len(first)
    for name, key in (("raw_users", "id"), ("users", "user_id")):
        after = store.read(name)
        assert after.schema == before[name].schema
        gone = F.col(key).isin(*inactive)
        expected = before[name].select(*[F.when(~gone, F.col(c)).alias(c) if c in privacy.PERSONAL_COLUMNS else c for c in after.columns])
        assert sorted_rows(after.collect()) == sorted_rows(expected.collect())
        assert len(store.superseded(name)) == 1 and store.superseded(name)[0] not in store.folders(name)
    again = privacy_jobs.privacy_retention_run(spark, odd_dir, output_dir=scratch_dir)
    assert sorted_rows(again.collect()) == first
