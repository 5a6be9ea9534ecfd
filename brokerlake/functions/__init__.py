"""Column expressions shared by the operators."""

from brokerlake.functions.calendar import (
    REPORT_OFFSET_HOURS,
    as_date,
    as_datetime,
    date_literal,
    day_windows,
    month_labels,
    offset_month,
    ts_literal,
    utc_month,
    window_start,
)
from brokerlake.functions.parsing import (
    NULL_TOKENS,
    null_tokens,
    parse_dollar_amount,
    parse_grouped_amount,
    parse_integer_id,
    parse_long,
    parse_naive_timestamp,
    parse_plain_decimal,
    parse_utc_timestamp,
    unreadable,
)
from brokerlake.functions.pyliteral import python_literal_to_json
from brokerlake.functions.money import exact_sum, negate

__all__ = [
    "NULL_TOKENS",
    "REPORT_OFFSET_HOURS",
    "as_date",
    "as_datetime",
    "date_literal",
    "day_windows",
    "exact_sum",
    "month_labels",
    "negate",
    "null_tokens",
    "offset_month",
    "parse_dollar_amount",
    "parse_grouped_amount",
    "parse_integer_id",
    "parse_long",
    "parse_naive_timestamp",
    "parse_plain_decimal",
    "parse_utc_timestamp",
    "python_literal_to_json",
    "ts_literal",
    "unreadable",
    "utc_month",
    "window_start",
]
