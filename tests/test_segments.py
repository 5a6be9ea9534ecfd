"""Segment properties, and the daily history against recomputing the segments day by day."""

from __future__ import annotations

import datetime as dt

from brokerlake.operators import segments
from brokerlake.plans import jobs
from brokerlake.plans.tables import CoreTables


def test_history_equals_daily_recomputation(spark, sf001):
    t = CoreTables(spark, sf001)
    history = segments.segment_history(spark, t.latest_users, t.deposits, t.trades, "2025-05-20", "2025-06-01")
    got = {(r["as_of"], r["segment"]): r["members"] for r in history.collect()}
    for day in ("2025-05-20", "2025-05-26", "2025-05-31", "2025-06-01"):
        moment = dt.datetime.fromisoformat(day)
        features = segments.user_features(t.latest_users, t.deposits, t.trades, moment)
        counts = {s.name: 0 for s in segments.SEGMENTS}
        for r in segments.segment_memberships(features, moment).groupBy("segment").count().collect():
            counts[r["segment"]] = r["count"]
        for name, n in counts.items():
            assert got[(moment, name)] == n, (day, name)


def test_segments_nest_and_never_overlap(spark, sf001):
    rows = jobs.segment_tables(spark, sf001).collect()
    members = {}
    for r in rows:
        members.setdefault(r["segment"], set()).add(r["user_id"])
    for side in ("winners", "losers"):
        assert members.get(f"{side}_7d", set()) <= members.get(f"{side}_15d", set()) <= members.get(f"{side}_30d", set())
    for days in ("7d", "15d", "30d"):
        assert not members.get(f"winners_{days}", set()) & members.get(f"losers_{days}", set())
    assert not members.get("new_demo_winners", set()) & members.get("new_demo_losers", set())


def test_transitions_match_memberships(spark, sf001):
    before = {(r["segment"], r["user_id"]) for r in jobs.segment_tables(spark, sf001, "2025-05-01 00:00:00").collect()}
    after = {(r["segment"], r["user_id"]) for r in jobs.segment_tables(spark, sf001, "2025-06-01 00:00:00").collect()}
    got = {(r["segment"], r["user_id"], r["change"]) for r in jobs.segment_transitions(spark, sf001).collect()}
    expected = {(s, u, "entered") for s, u in after - before} | {(s, u, "left") for s, u in before - after}
    assert got == expected
