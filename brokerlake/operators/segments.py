"""Rule-based customer segments.

Nine segments in three tables:

* winners (7, 15, 30 days): traded within the last N days, more than one
  deposit, and a positive lifetime net result;
* losers (7, 15, 30 days): the same with a negative net result;
* new: registered in the last 48 hours; registered in the last 6 days with
  no deposit and a practice balance above (demo winners) or below (demo
  losers) the 10000 starting balance.

Everything is computed from one feature row per account (lifetime deposit
count, trade count, last trade and net result up to a moment ``as_of``), so
all nine come out of one pass over the features. A net result of exactly 0,
or a practice balance of exactly 10000, falls in neither side.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerlake.functions.calendar import as_date, as_datetime, date_literal, ts_literal
from brokerlake.functions.money import MONEY_DECIMAL, exact_parts
from brokerlake.operators.cashflow import DEFAULT_AS_OF, deposit_count_by_user, is_type
from brokerlake.operators.trading import trade_activity_by_user

# Starting balance of a practice account.
PRACTICE_START_BALANCE = 10000.0
NEW_USER_HOURS = 48
NEW_DEMO_DAYS = 6


def user_features(
    users: DataFrame, deposits: DataFrame, trades: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """One row per account registered by ``as_of`` (or with no registration time).

    Both fact aggregates have one row per account, so the two left joins carry
    no skew whatever the activity of a single account.
    """
    return _features(
        _registered_by(users, as_of)
        .join(deposit_count_by_user(deposits, as_of), "user_id", "left")
        .join(trade_activity_by_user(trades, as_of), "user_id", "left")
    )


def with_activity(users: DataFrame, activity: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The same features where each account's deposits and trades are already counted in ``activity``."""
    return _features(_registered_by(users, as_of).join(activity, "user_id", "left"))


def _registered_by(users: DataFrame, as_of) -> DataFrame:
    cutoff = ts_literal(as_datetime(as_of))
    known = users.where(F.col("registered").isNull() | (F.col("registered") <= cutoff))
    return known.select("user_id", "registered", "training_balance")


def _features(joined: DataFrame) -> DataFrame:
    return joined.select(
        "user_id",
        "registered",
        "training_balance",
        F.coalesce("deposit_count", F.lit(0)).cast("bigint").alias("deposit_count"),
        F.coalesce("trade_count", F.lit(0)).cast("bigint").alias("trade_count"),
        "last_trade",
        "net_pnl",
    )


def _moment(as_of: dt.datetime | Column) -> Column:
    return as_of if isinstance(as_of, Column) else ts_literal(as_of)


def _since(as_of: dt.datetime | Column, **delta) -> Column:
    return _moment(as_of) - F.lit(dt.timedelta(**delta))


@dataclass(frozen=True)
class Segment:
    table: str
    name: str
    columns: tuple[str, ...]
    rule: Callable[[dt.datetime], Column]


def _trading_rule(days: int, winners: bool) -> Callable[[dt.datetime], Column]:
    def rule(as_of: dt.datetime) -> Column:
        result = F.col("net_pnl") > 0 if winners else F.col("net_pnl") < 0
        return (F.col("last_trade") >= _since(as_of, days=days)) & (F.col("deposit_count") > 1) & result

    return rule


def _new_rule(hours: int) -> Callable[[dt.datetime], Column]:
    def rule(as_of: dt.datetime) -> Column:
        return F.col("registered").between(_since(as_of, hours=hours), _moment(as_of))

    return rule


def _demo_rule(winners: bool) -> Callable[[dt.datetime], Column]:
    def rule(as_of: dt.datetime) -> Column:
        balance = F.col("training_balance")
        side = balance > PRACTICE_START_BALANCE if winners else balance < PRACTICE_START_BALANCE
        recent = F.col("registered").between(_since(as_of, days=NEW_DEMO_DAYS), _moment(as_of))
        return recent & (F.col("deposit_count") == 0) & side

    return rule


_TRADING_COLUMNS = ("user_id", "last_trade", "deposit_count", "net_pnl")
SEGMENTS: list[Segment] = [
    Segment("winners", "winners_7d", _TRADING_COLUMNS, _trading_rule(7, True)),
    Segment("winners", "winners_15d", _TRADING_COLUMNS, _trading_rule(15, True)),
    Segment("winners", "winners_30d", _TRADING_COLUMNS, _trading_rule(30, True)),
    Segment("losers", "losers_7d", _TRADING_COLUMNS, _trading_rule(7, False)),
    Segment("losers", "losers_15d", _TRADING_COLUMNS, _trading_rule(15, False)),
    Segment("losers", "losers_30d", _TRADING_COLUMNS, _trading_rule(30, False)),
    Segment("new", "new_users", ("user_id", "registered"), _new_rule(NEW_USER_HOURS)),
    Segment("new", "new_demo_winners", ("user_id", "registered", "training_balance"), _demo_rule(True)),
    Segment("new", "new_demo_losers", ("user_id", "registered", "training_balance"), _demo_rule(False)),
]
SEGMENTS_BY_NAME = {s.name: s for s in SEGMENTS}


def segment(features: DataFrame, name: str, as_of=DEFAULT_AS_OF, hours: int = NEW_USER_HOURS) -> DataFrame:
    """Members of one segment, with that segment's columns."""
    seg = SEGMENTS_BY_NAME[name]
    rule = _new_rule(hours) if name == "new_users" else seg.rule
    return features.where(rule(as_of_datetime(as_of))).select(*seg.columns)


def as_of_datetime(as_of) -> dt.datetime:
    return as_datetime(as_of)


def segments_of(as_of: dt.datetime | Column) -> Column:
    """The segments (``t``, table; ``s``, name) that a feature row is in at ``as_of``, a moment or a column of moments."""
    tags = [F.when(s.rule(as_of), F.struct(F.lit(s.table).alias("t"), F.lit(s.name).alias("s"))) for s in SEGMENTS]
    return F.filter(F.array(*tags), lambda x: x.isNotNull())


def segment_memberships(features: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """(segment_table, segment, user_id) for every member of every segment, in one pass."""
    return features.select("user_id", F.explode(segments_of(as_of_datetime(as_of))).alias("m")).select(
        F.col("m.t").alias("segment_table"), F.col("m.s").alias("segment"), "user_id"
    )


def segment_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Members that entered or left each segment between two membership lists."""
    a = before.select("segment", "user_id", F.lit(True).alias("_a"))
    b = after.select("segment", "user_id", F.lit(True).alias("_b"))
    both = a.join(b, ["segment", "user_id"], "full_outer")
    change = F.when(F.col("_a").isNull(), F.lit("entered")).when(F.col("_b").isNull(), F.lit("left"))
    return both.select("segment", "user_id", change.alias("change")).where(F.col("change").isNotNull())


def _effective_day(ts: Column) -> Column:
    """First day whose midnight is at or after the time: from then on the row counts."""
    day = F.to_date(ts)
    return F.when(ts > day.cast("timestamp_ntz"), F.date_add(day, 1)).otherwise(day)


def _last_day_within(ts: Column, **delta) -> Column:
    """Last day whose midnight is at or before ``ts + delta``."""
    days = delta.get("days", 0)
    hours = delta.get("hours", 0)
    return F.to_date(ts + F.make_dt_interval(F.lit(days), F.lit(hours)))


def segment_history(
    spark: SparkSession,
    users: DataFrame,
    deposits: DataFrame,
    trades: DataFrame,
    start="2025-05-01",
    end="2025-06-01",
) -> DataFrame:
    """Daily size of each segment, with ``as_of`` at each day's midnight.

    Rather than recomputing the features once per day, each account's facts
    are reduced to the days on which its state changes (at most one row per
    account and day). A window over those few rows per account gives the
    state between changes; each state interval gives, per segment, one range
    of member days, which becomes a +1 and a -1 event. Summing the events per
    segment and day, then a running total, yields the sizes. No step pairs
    accounts with days.
    """
    start, end = as_date(start), as_date(end)
    lo, hi = date_literal(start), date_literal(end)
    past_end = date_literal(end + dt.timedelta(days=1))

    def clip(day: Column) -> Column:
        return F.greatest(day, lo)

    # One row per fact with its effective day, plus one baseline row per account
    # (carrying its registration and practice balance); a single aggregation
    # per (account, day) then holds every state change.
    null_ts = F.lit(None).cast("timestamp_ntz")
    null_money = F.lit(None).cast(MONEY_DECIMAL)
    dep_rows = deposits.where(is_type("deposit") & F.col("transaction_created").isNotNull()).select(
        "user_id",
        clip(_effective_day(F.col("transaction_created"))).alias("day"),
        F.lit(1).alias("dep"), F.lit(0).alias("trades"), null_ts.alias("last"), null_money.alias("pnl"),
        F.lit(0).alias("pnl_n"), F.lit(False).alias("known"), null_ts.alias("registered"),
        F.lit(None).cast("double").alias("training_balance"),
    )
    exact_pnl, other_pnl = exact_parts("net_pnl_real")
    trade_rows = trades.where(F.col("position_created").isNotNull()).select(
        "user_id",
        clip(_effective_day(F.col("position_created"))).alias("day"),
        F.lit(0).alias("dep"), F.lit(1).alias("trades"), F.col("position_created").alias("last"),
        exact_pnl.alias("pnl"), other_pnl.alias("other_pnl"),
        F.col("net_pnl_real").isNotNull().cast("int").alias("pnl_n"), F.lit(False).alias("known"),
        null_ts.alias("registered"), F.lit(None).cast("double").alias("training_balance"),
    )
    baseline = users.select(
        "user_id", lo.alias("day"), F.lit(0).alias("dep"), F.lit(0).alias("trades"), null_ts.alias("last"),
        null_money.alias("pnl"), F.lit(0).alias("pnl_n"), F.lit(True).alias("known"),
        "registered", F.col("training_balance").cast("double").alias("training_balance"),
    )
    events = (
        baseline.unionByName(dep_rows.where(F.col("day") <= hi))
        .unionByName(trade_rows.where(F.col("day") <= hi), allowMissingColumns=True)
        .groupBy("user_id", "day")
        .agg(
            F.sum("dep").alias("dep"),
            F.max("last").alias("last"),
            F.sum("pnl").alias("pnl"),
            F.sum("other_pnl").alias("other_pnl"),
            F.sum("pnl_n").alias("pnl_n"),
            F.bool_or("known").alias("known"),
            F.max("registered").alias("registered"),
            F.max("training_balance").alias("training_balance"),
        )
    )
    per_user = Window.partitionBy("user_id").orderBy("day")
    running = per_user.rowsBetween(Window.unboundedPreceding, 0)
    # An account's baseline row is on the first day, so running values already
    # hold its registration and balance on every row: one window, one sort.
    state = (
        events.select(
            "user_id",
            F.bool_or("known").over(running).alias("known"),
            F.max("registered").over(running).alias("registered"),
            F.max("training_balance").over(running).alias("training_balance"),
            F.col("day").alias("a"),
            F.date_sub(F.lead("day", 1, None).over(per_user), 1).alias("b"),
            F.coalesce(F.sum("dep").over(running), F.lit(0)).alias("deposit_count"),
            F.max("last").over(running).alias("last_trade"),
            F.sum("pnl").over(running).alias("pnl_sum"),
            F.sum("other_pnl").over(running).alias("other_sum"),
            F.sum("pnl_n").over(running).alias("pnl_n"),
        )
        .where(F.col("known"))
        .withColumn("b", F.coalesce("b", hi))
    )

    reg = F.col("registered")
    candidate_from = F.when(reg.isNull(), lo).otherwise(_effective_day(reg))
    net = F.when(F.col("pnl_n") > 0, F.coalesce(F.col("pnl_sum").cast("double"), F.lit(0.0)) + F.coalesce("other_sum", F.lit(0.0)))

    ranges = []
    for seg in SEGMENTS:
        if seg.table in ("winners", "losers"):
            days = int(seg.name.split("_")[1].rstrip("d"))
            sign_ok = net > 0 if seg.table == "winners" else net < 0
            ok = (F.col("deposit_count") > 1) & sign_ok & F.col("last_trade").isNotNull()
            first, last = candidate_from, _last_day_within(F.col("last_trade"), days=days)
        elif seg.name == "new_users":
            ok = reg.isNotNull()
            first, last = _effective_day(reg), _last_day_within(reg, hours=NEW_USER_HOURS)
        else:
            balance = F.col("training_balance")
            side = balance > PRACTICE_START_BALANCE if seg.name == "new_demo_winners" else balance < PRACTICE_START_BALANCE
            ok = reg.isNotNull() & (F.col("deposit_count") == 0) & side
            first, last = _effective_day(reg), _last_day_within(reg, days=NEW_DEMO_DAYS)
        ranges.append(
            F.when(
                ok,
                F.struct(
                    F.lit(seg.name).alias("segment"),
                    F.greatest(F.col("a"), first).alias("lo"),
                    F.least(F.col("b"), last).alias("hi"),
                ),
            )
        )
    member_ranges = (
        state.select(F.explode(F.filter(F.array(*ranges), lambda r: r.isNotNull())).alias("r"))
        .select("r.segment", "r.lo", "r.hi")
        .where(F.col("lo") <= F.col("hi"))
    )
    deltas = (
        member_ranges.select(
            "segment",
            F.explode(
                F.array(
                    F.struct(F.col("lo").alias("day"), F.lit(1).alias("d")),
                    F.struct(F.date_add(F.col("hi"), 1).alias("day"), F.lit(-1).alias("d")),
                )
            ).alias("e"),
        )
        .select("segment", "e.day", "e.d")
        .where(F.col("day") < past_end)
        .groupBy("segment", "day")
        .agg(F.sum("d").alias("d"))
    )
    # The grid holds one row per day and segment: bounded by the date range.
    n_days = (end - start).days + 1
    grid = spark.range(max(n_days, 0)).select(
        F.date_add(lo, F.col("id").cast("int")).alias("day"),
        F.explode(F.array(*[F.lit(s.name) for s in SEGMENTS])).alias("segment"),
    )
    sizes = grid.join(F.broadcast(deltas), ["segment", "day"], "left").select(
        "day",
        "segment",
        F.sum(F.coalesce("d", F.lit(0))).over(
            Window.partitionBy("segment").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        ).alias("members"),
    )
    return sizes.select(
        F.col("day").cast("timestamp_ntz").alias("as_of"), "segment", F.col("members").cast("bigint")
    )
