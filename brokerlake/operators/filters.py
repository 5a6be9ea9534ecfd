"""The deposits and trading reports with their optional filters.

Every filter is optional: whole-UTC-day ranges on the date columns and lists
of allowed values on the others. An unset filter adds no predicate; a null
value fails any set filter on its column. Date ranges are written as
``column >= day 00:00 AND column < (end + 1 day) 00:00`` on the bare column,
the form Spark pushes into the scans of typed, stored tables. Over the text
exports they run right after typing, before lines are deduplicated.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from brokerlake.functions.calendar import as_date, ts_literal

# Filterable columns of each report, as they are named in the clean tables.
DEPOSIT_DATE_FILTERS = ("transaction_created", "registration_date")
DEPOSIT_VALUE_FILTERS = (
    "user_id", "transaction_id", "aff_id", "transaction_platform_name", "transaction_type",
    "payment_method", "aff_model", "country_name", "paygate", "traffic_group",
    "registration_platform_group", "registration_platform_name",
)
TRADE_DATE_FILTERS = ("position_created", "position_closed")
TRADE_VALUE_FILTERS = (
    "user_id", "position_id", "aff_id", "registration_platform_group", "registration_platform_name",
    "instrument_type", "close_reason", "asset", "trading_platform_group", "trading_platform_name",
    "traffic_group", "aff_model", "country_name",
)


def whole_days(column: str, start, end) -> Column:
    """The column's UTC date lies in [start, end]; null never matches."""
    lo = dt.datetime.combine(as_date(start), dt.time())
    hi = dt.datetime.combine(as_date(end) + dt.timedelta(days=1), dt.time())
    return (F.col(column) >= ts_literal(lo)) & (F.col(column) < ts_literal(hi))


def report_condition(
    allowed_dates: tuple[str, ...],
    allowed_values: tuple[str, ...],
    date_ranges: dict[str, tuple] | None = None,
    values: dict[str, list] | None = None,
) -> Column | None:
    """The condition that every set filter holds; None if no filter is set."""
    predicates = []
    for column, (start, end) in (date_ranges or {}).items():
        if column not in allowed_dates:
            raise ValueError(f"no date filter on {column}")
        predicates.append(whole_days(column, start, end))
    for column, allowed in (values or {}).items():
        if column not in allowed_values:
            raise ValueError(f"no value filter on {column}")
        predicates.append(F.col(column).isin(list(allowed)))
    return reduce(lambda a, b: a & b, predicates) if predicates else None
