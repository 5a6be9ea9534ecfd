"""Positions, exposure and linked accounts on made-up rows, checked by plain Python."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from brokerlake.operators import people, positions
from brokerlake.operators.graph import connected_components
from brokerlake.schemas import RAW_TRADE_COLUMNS, USER_COLUMNS, struct_type


def _groups(pairs):
    """Union-find: the smallest member of every linked node's group."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(5000 + i, 9999) for i in range(400)] + [(9999, 4000)]
    loose = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    pairs = [p for p in chain + star + loose if p[0] != p[1]]
    rng.shuffle(pairs)
    got = connected_components(spark.createDataFrame(pairs + [(7, 7), (None, 3)], "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == _groups(pairs)
    assert got.count() == len(_groups(pairs))


def _person(user_id, **values):
    row = dict.fromkeys(name for name, _ in USER_COLUMNS) | {"user_id": user_id} | values
    return tuple(row[name] for name, _ in USER_COLUMNS)


def test_accounts_link_by_any_identifier_they_ever_had(spark):
    # Made-up accounts: 1-2 share an email, 2-3 a phone, 4-5 only a switched-off device id, a third share one device.
    people_rows = [
        _person(1, email=" Ana@Mail.example "), _person(2, email="ana@mail.example", phone="+1 (20) 33"),
        _person(2, email="later@mail.example"), _person(3, phone="12033", email=""), _person(3, phone="12033", email=""),
        _person(4, idfa="0000-0000", phone="--"), _person(5, idfa="0000-0000", phone="()", email=""),
        _person(6, email="12033"),
        *[_person(100 + i, android_advertising_id="AB-12" if i % 2 else "ab-12") for i in range(50)],
        *[_person(1000 + i, email=f"u{i}@mail.example") for i in range(100)],
    ]
    got = people.linked_accounts(spark.createDataFrame(people_rows, struct_type(USER_COLUMNS))).collect()
    expected = {(i, 1, 3) for i in (1, 2, 3)} | {(100 + i, 100, 50) for i in range(50)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def _line(unique_id, position_id, **values):
    row = dict.fromkeys(RAW_TRADE_COLUMNS) | {"unique_id": unique_id, "position_id": position_id} | values
    return tuple(row[c] for c in RAW_TRADE_COLUMNS)


def test_final_line_of_a_position(spark):
    schema = ", ".join(f"{c} string" for c in RAW_TRADE_COLUMNS)
    lines = [
        _line("f", "1", state="open", position_closed="2025-01-09 00:00:00", asset="late but open"),
        _line("a", "1", state="CLOSED", position_closed=None, asset="closed without a time"),
        _line("b", "1", state="closed", position_closed="2025-01-02 00:00:00", asset="first"),
        _line("c", "1", state="closed", position_closed="2025-01-02T03:00:00+03:00", asset="final"),
        _line("z", "2", state=None, asset="no state"),
        _line("y", "x2", state="closed", asset="unreadable id"),
    ]
    for rows in (lines, lines[::-1] + lines):
        got = positions.latest_positions(spark.createDataFrame(rows, schema)).select("position_id", "asset").collect()
        assert sorted(map(tuple, got)) == [(1, "final"), (2, "no state")]


def test_exposure_with_one_busy_asset(spark):
    """Moment by moment, over positions of which most are in one asset and some times fall together."""
    rng = random.Random(11)
    first = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(300):
        opened = first + dt.timedelta(hours=rng.randrange(-48, 24 * 9))
        closed = None if rng.random() < 0.05 else opened + dt.timedelta(hours=rng.randrange(-3, 40))
        rows.append(("busy" if i % 4 else None if i % 8 else "rare", opened, closed, None if i % 17 == 0 else i % 7 + 0.1))
    frame = spark.createDataFrame(rows, "asset string, position_created timestamp_ntz, position_closed timestamp_ntz, total_investment double")
    got = {(r.day, r.asset): (r.peak_exposure, r.peak_at, r.positions) for r in positions.exposure_peaks(frame, "2025-01-01", "2025-01-10").collect()}
    expected = {}
    for hour in range(240):
        at = first + dt.timedelta(hours=hour)
        for asset in ("busy", "rare", None):
            open_now = [r for r in rows if r[0] == asset and r[1] <= at and (r[2] is None or r[2] > at)]
            value = sum(round((r[3] or 0) * 10) for r in open_now) / 10
            key = (at.date(), asset)
            if open_now and (key not in expected or value > expected[key][0]):
                expected[key] = (value, at, len(open_now))
    assert got == expected


def test_exposure_of_no_positions(spark):
    schema = "asset string, position_created timestamp_ntz, position_closed timestamp_ntz, total_investment double"
    assert positions.exposure_peaks(spark.createDataFrame([], schema)).count() == 0
