"""Sources of withdrawals against a queue of deposits kept in plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from brokerlake.operators import withdrawals
from brokerlake.plans import account_jobs, jobs
from brokerlake.schemas import DEPOSIT_COLUMNS, struct_type

NAMES = [name for name, _ in DEPOSIT_COLUMNS]


def _expected(rows):
    """Pays every withdrawal from the oldest deposits that are left."""
    accounts, found = defaultdict(list), defaultdict(Decimal)
    for values in set(map(tuple, rows)):
        row = dict(zip(NAMES, values))
        kind = (row["transaction_type"] or "").lower()
        amount = abs(Decimal(repr(row["transaction_amount"] or 0.0)))
        if kind in ("deposit", "withdrawal") and amount and row["transaction_created"] and row["transaction_id"] is not None and row["user_id"] is not None:
            method = row["payment_method"]
            order = (row["transaction_created"], kind == "withdrawal", row["transaction_id"], amount, method is None, method or "")
            accounts[row["user_id"]].append((order, kind, row["transaction_id"], amount, method))
    for user, moves in accounts.items():
        queue = []
        for _, kind, transaction, amount, method in sorted(moves, key=lambda m: m[0]):
            if kind == "deposit":
                queue.append([method, amount])
                continue
            while amount and queue:
                part = min(amount, queue[0][1])
                found[user, transaction, "deposit", queue[0][0]] += part
                amount -= part
                queue[0][1] -= part
                if not queue[0][1]:
                    queue.pop(0)
            if amount:
                found[user, transaction, "profit", None] += amount
    return {key: float(amount) for key, amount in found.items()}


def _result(frame):
    rows = [tuple(r) for r in frame.collect()]
    assert len({r[:4] for r in rows}) == len(rows)
    return {r[:4]: r[4] for r in rows}


def test_sources_of_random_movements(spark):
    """Few days, times, ids and amounts, so that ties, repeats and empty accounts are common; one account holds most rows."""
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        row = dict.fromkeys(NAMES) | {
            "user_id": 1 if i % 3 else rng.choice([2, 3, 4, 5, None]),
            "transaction_id": rng.choice([rng.randrange(400), i, i, None if i % 50 == 0 else i]),
            "transaction_type": rng.choice(["deposit", "Deposit", "withdrawal", "WITHDRAWAL", "bonus", None]),
            "transaction_amount": rng.choice([10.0, 10.0, 0.1, 7.25, -30.5, 0.0, None, 250.0, 1e19]) if i % 7 else 5.0,
            "transaction_created": None if i % 40 == 0 else dt.datetime(2025, 1, 1) + dt.timedelta(hours=6 * rng.randrange(60)),
            "payment_method": rng.choice(["card", "Card", "pix", "", None]),
        }
        rows.append(tuple(row[name] for name in NAMES))
    rows += rows[:200]
    expected = _expected(rows)
    got = _result(withdrawals.withdrawal_sources(spark.createDataFrame(rows, struct_type(DEPOSIT_COLUMNS)).repartition(5)))
    assert got == expected and {key[2] for key in got} == {"deposit", "profit"}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_sources_in_the_sample_tables(spark, request, folder):
    data = request.getfixturevalue(folder)
    expected = _expected([tuple(r) for r in jobs.clean_deposits(spark, data).select(*NAMES).collect()])
    assert _result(account_jobs.withdrawal_sources(spark, data)) == expected


def test_no_movements(spark):
    assert withdrawals.withdrawal_sources(spark.createDataFrame([], struct_type(DEPOSIT_COLUMNS))).count() == 0
