"""Each report equals its DuckDB restatement over the same raw tables."""

from __future__ import annotations

import pytest

from brokerlake.plans import  jobs
from brokerlake.plans import reference_sql as ref
from tests.helpers import duckdb_over


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_over(sf001)


@pytest.mark.parametrize("name", ["top_depositors", "users_registered_between", "table_row_counts"])
def test_report_order_matches(spark, sf001, duck, name):
    result = [tuple(r) for r in getattr(jobs, name)(spark, sf001).select(*_key_columns(name)).collect()]
    expected = [tuple(r) for r in duck.sql(f"SELECT {', '.join(_key_columns(name))} FROM ({getattr(ref, name.upper() + '_SQL')})").fetchall()]
    assert result == expected


def _key_columns(name):
    return ["table_name"] if name == "table_row_counts" else ["user_id"]


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duckdb_over(odd_dir)
