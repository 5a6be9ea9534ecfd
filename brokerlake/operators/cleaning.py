"""Typing and deduplication of the raw exports.

Each cleaner is one projection over the raw text, so Spark fuses it with the
scan and any later filter in a single code-generated stage. The only shuffle is
the whole-row deduplication of the fact exports.

Rows that carry a non-null text that does not parse (an amount such as
``1,234.50`` or a time such as ``31/02/2025 10:00``) become null in the clean
table and are listed, with the names of the offending columns, by the
matching ``*_quarantine`` function.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.parsing import (
    null_tokens,
    null_tokens_sql,
    parse_dollar_amount,
    parse_integer_id,
    parse_long,
    parse_naive_timestamp,
    parse_plain_decimal,
    parse_utc_timestamp,
    sql_name,
)
from brokerlake.schemas import (
    DEPOSIT_COLUMNS,
    TRADE_COLUMNS,
    TRADE_DOLLAR_COLUMNS,
    TRADE_PLAIN_NUMBER_COLUMNS,
    USER_COLUMNS,
    conform,
)

DEPOSIT_TIME_COLUMNS = ["transaction_created", "transaction_updated", "registration_date"]
TRADE_TIME_COLUMNS = ["position_created", "position_closed"]


@dataclass(frozen=True)
class ColumnRules:
    """How each raw text column of one export becomes a typed column."""

    ids: tuple[str, ...]
    integer_ids: tuple[str, ...]
    dollar_amounts: tuple[str, ...]
    plain_numbers: tuple[str, ...]
    utc_times: tuple[str, ...]
    columns: list[tuple[str, str]]

    @property
    def checked(self) -> tuple[str, ...]:
        """Columns whose unreadable text sends a row to quarantine."""
        return self.dollar_amounts + self.plain_numbers + self.utc_times


DEPOSIT_RULES = ColumnRules(
    ids=("transaction_id", "user_id"),
    integer_ids=("aff_id",),
    dollar_amounts=("transaction_amount",),
    plain_numbers=(),
    utc_times=tuple(DEPOSIT_TIME_COLUMNS),
    columns=DEPOSIT_COLUMNS,
)

TRADE_RULES = ColumnRules(
    ids=("position_id", "user_id"),
    integer_ids=("aff_id",),
    dollar_amounts=tuple(TRADE_DOLLAR_COLUMNS),
    plain_numbers=tuple(TRADE_PLAIN_NUMBER_COLUMNS),
    utc_times=tuple(TRADE_TIME_COLUMNS),
    columns=TRADE_COLUMNS,
)


def _texts(raw: DataFrame, rules: ColumnRules, carry: tuple[str, ...]) -> DataFrame:
    """Project the columns of ``rules`` as text, and in front of them those to ``carry``, renamed.

    Null tokens become nulls in the columns that stay text. The others keep
    theirs, as no parser reads a token as a value.
    """
    present = set(raw.columns)
    parsed = {*rules.ids, *rules.integer_ids, *rules.checked}
    return raw.select(
        *[F.col(sql_name(c)).alias(f"_carry_{c}") for c in carry],
        *[(F.col(sql_name(c)) if c in parsed else null_tokens(c)).cast("string").alias(c) for c, _ in rules.columns if c in present],
    )


def _parsed(name: str, rules: ColumnRules, present: set[str]) -> Column:
    """Typed value of one column of ``_texts``."""
    if name not in present:
        return F.lit(None)
    text = name
    if name in rules.ids:
        return parse_long(text)
    if name in rules.integer_ids:
        return parse_integer_id(text)
    if name in rules.dollar_amounts:
        return parse_dollar_amount(text)
    if name in rules.plain_numbers:
        return parse_plain_decimal(text)
    if name in rules.utc_times:
        return parse_utc_timestamp(text)
    return F.col(sql_name(name))


def dedup_rows(raw: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Keep one of each set of rows that are equal in every column.

    ``key`` names columns whose equality already implies equal rows (the
    exports promise this for ``unique_id``). Deduplicating on the key gives
    the same rows and lets Spark prune the scan to the columns a report
    reads; without a key every column is compared (``distinct``, a hash
    aggregation with map-side combining).
    """
    return raw.dropDuplicates(key) if key else raw.distinct()


def type_fact_rows(raw: DataFrame, rules: ColumnRules, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed fact rows in declared order; ``unique_id`` and unknown columns are dropped.

    ``carry`` names raw columns to keep, unchanged, in front of the typed ones.
    """
    text = _texts(raw, rules, carry)
    present = set(text.columns)
    return text.select(
        *[F.col(f"_carry_{c}").alias(c) for c in carry],
        *[_parsed(name, rules, present).cast(kind).alias(name) for name, kind in rules.columns],
    )


def type_with_unreadable(raw: DataFrame, rules: ColumnRules, column: str) -> DataFrame:
    """Typed fact rows, each with its ``fact_quarantine`` row as a struct in ``column``, null where every text was read.

    A load that stores both tables types each line once this way.
    """
    typed = type_fact_rows(raw.select("*", F.struct("*").alias("line")), rules, carry=("line",))
    unread = {
        c: F.col(c).isNull() & F.expr(null_tokens_sql(f"line.{sql_name(c)}")).isNotNull() for c in rules.checked if c in raw.columns
    }
    # The list is made for the few lines that need one: most pass the plain test of their columns.
    issues = F.filter(F.array(*[F.when(failed, F.lit(c)) for c, failed in unread.items()]), lambda x: x.isNotNull())
    quarantined = F.struct(*[F.col(f"line.{sql_name(c)}").alias(c) for c in raw.columns], issues.alias("issues"))
    return typed.select(*[name for name, _ in rules.columns], F.when(reduce(or_, unread.values(), F.lit(False)), quarantined).alias(column))


def _clean_facts(raw: DataFrame, rules: ColumnRules, dedup_key: list[str] | None, within: Column | None) -> DataFrame:
    """Deduplicate whole lines (see ``dedup_rows``), then type them after the shuffle.

    ``within`` keeps only the clean rows that meet it. With a key, lines are
    typed and filtered before the shuffle, which then holds only those rows.
    """
    if within is None:
        return type_fact_rows(dedup_rows(raw, dedup_key), rules)
    if not dedup_key:
        return type_fact_rows(dedup_rows(raw), rules).where(within)
    kept = type_fact_rows(raw, rules, carry=tuple(dedup_key)).where(within)
    return kept.dropDuplicates(dedup_key).drop(*dedup_key)


def fact_quarantine(raw: DataFrame, rules: ColumnRules) -> DataFrame:
    """Raw rows with a non-null, non-token text that does not parse, and which columns failed."""
    checked = [c for c in rules.checked if c in raw.columns]
    tokens_removed = [null_tokens(c).cast("string").alias(f"_t_{c}") for c in checked]
    staged = raw.select("*", *tokens_removed)
    checks = []
    for name in checked:
        text = f"_t_{name}"
        checks.append(F.when(F.col(text).isNotNull() & _parse_one(name, rules, text).isNull(), F.lit(name)))
    issues = F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks else F.array().cast("array<string>")
    return (
        staged.withColumn("issues", issues)
        .where(F.size("issues") > 0)
        .drop(*[f"_t_{c}" for c in checked])
    )


def _parse_one(name: str, rules: ColumnRules, text: str) -> Column:
    if name in rules.dollar_amounts:
        return parse_dollar_amount(text)
    if name in rules.plain_numbers:
        return parse_plain_decimal(text)
    return parse_utc_timestamp(text)


def clean_deposits(raw: DataFrame, dedup_key: list[str] | None = None, within: Column | None = None) -> DataFrame:
    """Typed, deduplicated cash transactions from the raw cash export.

    Whole-row repeats are kept once, then ``unique_id`` is dropped, so lines
    that differed only in ``unique_id`` stay as repeated rows.
    """
    return _clean_facts(raw, DEPOSIT_RULES, dedup_key, within)


def deposit_quarantine(raw: DataFrame, dedup_key: list[str] | None = None) -> DataFrame:
    return fact_quarantine(dedup_rows(raw, dedup_key), DEPOSIT_RULES)


def clean_trades(raw: DataFrame, dedup_key: list[str] | None = None, within: Column | None = None) -> DataFrame:
    """Typed, deduplicated trading positions from the raw trade export."""
    return _clean_facts(raw, TRADE_RULES, dedup_key, within)


def trade_quarantine(raw: DataFrame, dedup_key: list[str] | None = None) -> DataFrame:
    return fact_quarantine(dedup_rows(raw, dedup_key), TRADE_RULES)


def normalize_header(name: str) -> str:
    """Header name as a column name: trimmed, lower-cased, each space made '_'."""
    return name.strip().lower().replace(" ", "_")


def clean_users(raw: DataFrame) -> DataFrame:
    """Typed user records: ``id`` renamed ``user_id``, ``registered`` read as written.

    Users are not deduplicated; every export row stays. ``phone`` and ``age``
    remain text, so a leading '+' or zero survives.
    """
    renamed = raw.toDF(*[normalize_header(c) for c in raw.columns])
    if "id" in renamed.columns and "user_id" not in renamed.columns:
        renamed = renamed.withColumnRenamed("id", "user_id")
    if "registered" in renamed.columns:
        renamed = renamed.withColumn(
            "registered", parse_naive_timestamp("registered")
        )
    return conform(renamed, USER_COLUMNS)


def user_quarantine(raw: DataFrame) -> DataFrame:
    """User rows whose non-null ``registered`` text cannot be read."""
    text = F.col("registered")
    return raw.where(text.isNotNull() & parse_naive_timestamp("registered").isNull()).withColumn(
        "issues", F.array(F.lit("registered"))
    )


def latest_users(users: DataFrame) -> DataFrame:
    """One row per account: the record with the greatest ``exported_at``.

    ``max_by`` is aggregated partially on each partition before the shuffle,
    so an account exported many times never gathers its rows in one task.
    """
    value_columns = [c for c in users.columns if c != "user_id"]
    latest = users.groupBy("user_id").agg(
        F.max_by(F.struct(*value_columns), F.col("exported_at")).alias("r")
    )
    return latest.select("user_id", *[F.col(f"r.{c}").alias(c) for c in value_columns])
