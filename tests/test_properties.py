"""Properties: calendars cover ranges exactly once, and results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from brokerlake.functions.calendar import day_windows, month_labels
from brokerlake.operators import cleaning, reports
from brokerlake.sources.exports import read_table
from tests.helpers import sorted_rows

DAYS = st.dates(min_value=dt.date(2023, 1, 1), max_value=dt.date(2026, 12, 31))


@settings(max_examples=25, deadline=None)
@given(start=DAYS, length=st.integers(min_value=0, max_value=400), n=st.integers(min_value=1, max_value=40))
def test_windows_cover_each_day_once(spark, start, length, n):
    end = start + dt.timedelta(days=length)
    windows = [(r["window_start"], r["window_end"]) for r in day_windows(spark, start, end, n).collect()]
    covered = []
    for a, b in sorted(windows):
        assert (b - a).days < n
        covered += [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]
    assert covered == [start + dt.timedelta(days=i) for i in range(length + 1)]


@settings(max_examples=25, deadline=None)
@given(start=DAYS, length=st.integers(min_value=0, max_value=800))
def test_month_labels_are_contiguous(spark, start, length):
    end = start + dt.timedelta(days=length)
    labels = [r["month"] for r in month_labels(spark, start, end).collect()]
    assert labels[0] == start.strftime("%Y-%m") and labels[-1] == end.strftime("%Y-%m")
    for a, b in zip(labels, labels[1:]):
        y, m = map(int, a.split("-"))
        assert b == (f"{y + 1}-01" if m == 12 else f"{y}-{m + 1:02d}")


def test_results_do_not_depend_on_partitioning(spark, sf001):
    def run(parts):
        raw = {name: read_table(spark, sf001, name).repartition(parts) for name in ("user_export", "cash_export", "trade_export")}
        users = cleaning.latest_users(cleaning.clean_users(raw["user_export"]))
        deposits = cleaning.clean_deposits(raw["cash_export"], ["unique_id"])
        trades = cleaning.clean_trades(raw["trade_export"], ["unique_id"])
        return sorted_rows(reports.top_depositors(users, deposits, trades).collect())

    assert run(1) == run(13)
