"""Column expressions that read the text forms found in the exports.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation; none needs a Python UDF. Each parser is written once as a
SQL template over its input expression, which Spark parses in a single call;
wide tables (a trade line has 36 columns) therefore cost one call per column
to plan rather than dozens.

Inputs are column names or SQL expressions over the frame's columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact texts that stand for a missing value in the exports; 'NA' is real text.
NULL_TOKENS = ("", "NULL", "null", "None")

# A plain decimal number: optional '-', digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# A whole number, optionally written with a '.0' fraction (as '100007.0').
INTEGER_TEXT = r"^(-?[0-9]+)(\.0)?\z"
DIGITS = r"^-?[0-9]+\z"
# A number with optional thousands commas, as the ROI report writes money.
GROUPED_NUMBER = r"^-?[0-9]+(\.[0-9]*)?([eE][-+]?[0-9]+)?\z"

# 'YYYY-MM-DD HH:MM:SS' with space or 'T', optional fraction, optional 'Z' or +-HH:MM.
UTC_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
# The same without a zone: read as written.
NAIVE_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def _sql_string(text: str) -> str:
    """A SQL string literal (raw, so regex backslashes stay as written)."""
    return "r'" + text.replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A column name quoted for use inside a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def _zone_length_sql(c: str) -> str:
    """Length of the zone suffix of a validated text: 1 for 'Z', 6 for +-HH:MM, else 0."""
    return (
        f"(CASE WHEN substring({c}, -1, 1) = 'Z' THEN 1 "
        f"WHEN length({c}) >= 25 AND substring({c}, -6, 1) IN ('+', '-') THEN 6 ELSE 0 END)"
    )


def _wall_clock_sql(c: str, zone_length: str = "0") -> str:
    """Date and time of a validated timestamp text as written, microseconds kept.

    The shape was checked by a regular expression, so the zone suffix of
    ``zone_length`` characters can be cut off; a cast reads the rest and gives
    null where that is not a real date and time.
    """
    text = c if zone_length == "0" else f"substring({c}, 1, length({c}) - {zone_length})"
    return f"try_cast({text} AS timestamp_ntz)"


def null_tokens_sql(c: str) -> str:
    tokens = ", ".join(_sql_string(t) for t in NULL_TOKENS)
    return f"CASE WHEN {c} NOT IN ({tokens}) THEN {c} END"


def plain_decimal_sql(c: str) -> str:
    return f"CASE WHEN {c} RLIKE {_sql_string(PLAIN_DECIMAL)} THEN try_cast({c} AS double) END"


def dollar_amount_sql(c: str) -> str:
    return plain_decimal_sql(f"replace({c}, '$', '')")


def long_sql(c: str) -> str:
    return f"CASE WHEN {c} RLIKE {_sql_string(DIGITS)} THEN try_cast({c} AS bigint) END"


def integer_id_sql(c: str) -> str:
    pattern = _sql_string(INTEGER_TEXT)
    return f"CASE WHEN {c} RLIKE {pattern} THEN try_cast(regexp_extract({c}, {pattern}, 1) AS bigint) END"


def utc_timestamp_sql(c: str) -> str:
    zone_length = _zone_length_sql(c)
    minutes = (
        f"(CASE WHEN substring({c}, -6, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(try_cast(substring({c}, -5, 2) as int) * 60 + try_cast(substring({c}, -2, 2) as int))"
    )
    local = _wall_clock_sql(c, zone_length)
    return (
        f"CASE WHEN {c} RLIKE {_sql_string(UTC_TIMESTAMP_TEXT)} THEN "
        f"(CASE WHEN {zone_length} = 6 THEN {local} - make_dt_interval(0, 0, {minutes}) ELSE {local} END) END"
    )


def naive_timestamp_sql(c: str) -> str:
    return f"CASE WHEN {c} RLIKE {_sql_string(NAIVE_TIMESTAMP_TEXT)} THEN {_wall_clock_sql(c)} END"


def grouped_amount_sql(c: str) -> str:
    text = f"replace(cast({c} as string), ',', '')"
    return f"CASE WHEN {text} RLIKE {_sql_string(GROUPED_NUMBER)} THEN try_cast({text} AS double) END"


def _expr(template, name: str) -> Column:
    return F.expr(template(sql_name(name)))


def null_tokens(name: str) -> Column:
    """The text itself, or null when it is exactly one of the null tokens."""
    return _expr(null_tokens_sql, name)


def parse_plain_decimal(name: str) -> Column:
    """A plain decimal text as double; any other text is null."""
    return _expr(plain_decimal_sql, name)


def parse_dollar_amount(name: str) -> Column:
    """Remove every '$', then read a plain decimal ('-$5.10' is -5.1, '$1,234.50' is null)."""
    return _expr(dollar_amount_sql, name)


def parse_long(name: str) -> Column:
    """Digit text as bigint; other text, or a value out of range, is null."""
    return _expr(long_sql, name)


def parse_integer_id(name: str) -> Column:
    """An integer, optionally followed by '.0', as bigint ('100007.0' is 100007)."""
    return _expr(integer_id_sql, name)


def parse_grouped_amount(name: str) -> Column:
    """A number or text with thousands commas ('1,234.50') as double; other text is null."""
    return _expr(grouped_amount_sql, name)


def parse_utc_timestamp(name: str) -> Column:
    """An instant written with an optional offset, returned as UTC wall time.

    Naive text is taken as UTC; text that is not a real date and time in the
    accepted form is null. The result does not depend on the session zone.
    """
    return _expr(utc_timestamp_sql, name)


def parse_naive_timestamp(name: str) -> Column:
    """A zone-less date and time taken as written; other text is null."""
    return _expr(naive_timestamp_sql, name)


def unreadable(raw: Column, parsed: Column) -> Column:
    """True when a non-null text did not parse."""
    return raw.isNotNull() & parsed.isNull()
