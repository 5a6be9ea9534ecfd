"""Deposit scores: they rank at least as well as past deposits do, and the future does not change them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from brokerlake.plans import account_jobs, jobs
from brokerlake.sources.exports import read_table

AS_OF = "2025-05-02 00:00:00"


def _ranking_quality(scores, depositors):
    """The share of (depositor, other) pairs in which the depositor scores higher, ties counting half."""
    pairs = wins = 0
    hits = sorted(scores[u] for u in scores if u in depositors)
    for user, score in scores.items():
        if user not in depositors:
            pairs += len(hits)
            wins += sum((h > score) + 0.5 * (h == score) for h in hits)
    return wins / pairs


def test_ranks_as_well_as_past_deposits(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = {r.user_id: r.score for r in account_jobs.deposit_propensity(spark, folder).collect()}
    paid = jobs.clean_deposits(spark, folder).where("lower(transaction_type) = 'deposit'").select("user_id", "transaction_created").collect()
    as_of = spark.sql(f"SELECT timestamp_ntz'{AS_OF}' AS t, timestamp_ntz'{AS_OF}' + INTERVAL 30 DAYS AS late").first()
    past = dict.fromkeys(scores, 0)
    for r in paid:
        if r.transaction_created and r.transaction_created <= as_of.t and r.user_id in past:
            past[r.user_id] += 1
    followed = {r.user_id for r in paid if r.transaction_created and as_of.t < r.transaction_created <= as_of.late}
    known = read_table(spark, folder, "user_export").where(f"exported_at <= timestamp_ntz'{AS_OF}'").select("id").distinct()
    assert set(scores) == {r.id for r in known.collect()} and all(0 <= s <= 1 for s in scores.values())
    quality, plain = _ranking_quality(scores, followed), _ranking_quality(past, followed)
    print("ranking quality", quality, "by past deposits", plain)
    assert quality >= plain


def test_later_rows_change_no_score(spark, sf001, tmp_path):
    """The same exports without later rows, and with other results for positions closed later."""
    data = str(tmp_path)
    read_table(spark, sf001, "user_export").where(f"exported_at <= timestamp_ntz'{AS_OF}'").write.parquet(f"{data}/user_export.parquet")
    for name, time in (("cash_export", "transaction_created"), ("trade_export", "position_created")):
        rows = read_table(spark, sf001, name)
        rows = rows.where(~F.coalesce(F.substring(time, 1, 10) > "2025-05-03", F.lit(False)))
        if name == "trade_export":
            later = F.coalesce(F.substring("position_closed", 1, 10) > "2025-05-03", F.lit(False))
            rows = rows.withColumn("net_pnl_real", F.when(later, F.lit("$999999.00")).otherwise(F.col("net_pnl_real")))
        rows.write.parquet(f"{data}/{name}.parquet")
    full, cut = ({r.user_id: r.score for r in account_jobs.deposit_propensity(spark, d).collect()} for d in (sf001, data))
    assert full.keys() == cut.keys() and max(abs(full[u] - cut[u]) for u in full) < 1e-6
