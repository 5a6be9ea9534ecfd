"""Trading positions in their final state, and how much is invested in them at any moment.

The trade export can list a position several times: while it is open, again
when it is closed, and in repeated lines. ``latest_positions`` keeps one line of
each; ``exposure_peaks`` follows the money invested in open positions per asset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.functions.calendar import as_date, date_literal, ts_literal
from brokerlake.functions.money import exact_parts, joined_total
from brokerlake.operators.cleaning import TRADE_RULES, type_fact_rows
from brokerlake.schemas import TRADE_COLUMNS


def latest_positions(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One typed row per ``position_id``, all of its values from one line of the raw export.

    A closed line goes before any other, then the later ``position_closed``, then
    the greater ``unique_id``, so neither repeats nor the order of lines matter.
    The winning line is found by an aggregation that starts before the shuffle.
    ``columns`` names the columns to keep besides the id; the scan reads only
    those and the ones that decide.
    """
    columns = columns or [name for name, _ in TRADE_COLUMNS if name != "position_id"]
    lines = type_fact_rows(raw, TRADE_RULES, carry=("unique_id",)).where(F.col("position_id").isNotNull())
    is_closed = F.coalesce(F.lower("state") == "closed", F.lit(False))
    order = F.struct(is_closed.alias("closed"), "position_closed", "unique_id")
    final = lines.groupBy("position_id").agg(F.max_by(F.struct(*columns), order).alias("line"))
    return final.select("position_id", *[F.col(f"line.{c}").alias(c) for c in columns])


def exposure_peaks(positions: DataFrame, start="2024-08-01", end="2025-05-31") -> DataFrame:
    """Per asset and UTC day: the most that was invested in positions open at one time, when, and in how many.

    A position is open from its creation until just before its closing. Every
    day of the range on which an asset has an open position is listed.

    Openings and closings become changes of the invested sum, first added up per
    asset and moment. What each day begins with is the running total of the
    days before it, so the running sum over moments is needed only within one
    day of one asset, however many positions the asset has.
    """
    start, end = as_date(start), as_date(end)
    first, past = ts_literal(start.isoformat() + " 00:00:00"), ts_literal((end + dt.timedelta(days=1)).isoformat() + " 00:00:00")
    opened, closed = F.col("position_created"), F.col("position_closed")
    ever_open = opened.isNotNull() & (closed.isNull() | (closed > opened))
    held = positions.where(ever_open & (opened < past) & (closed.isNull() | (closed > first)))
    exact, other = exact_parts("total_investment")
    changes = held.select(
        "asset",
        F.coalesce(exact, F.lit(0)).alias("exact"),
        F.coalesce(other, F.lit(0.0)).alias("other"),
        F.explode(
            F.array(
                F.struct(F.greatest(opened, first).alias("at"), F.lit(1).alias("sign")),
                F.struct(closed.alias("at"), F.lit(-1).alias("sign")),
            )
        ).alias("event"),
    ).where(F.col("event.at") < past)
    sign = F.col("event.sign")
    moments = changes.groupBy("asset", F.col("event.at").alias("at")).agg(
        F.sum(F.col("exact") * sign).alias("exact"), F.sum(F.col("other") * sign).alias("other"), F.sum(sign).alias("positions")
    )
    moments = moments.withColumn("day", F.to_date("at"))
    by_moment = Window.partitionBy("asset", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    values = ("exact", "other", "positions")
    running = moments.unionByName(_carried_into_days(moments, end)).select(
        "asset", "day", "at", *[F.sum(c).over(by_moment).alias(c) for c in values]
    )
    # The largest sum, then the earliest moment: the one with the most time left until midnight.
    time_left = F.date_add("day", 1).cast("timestamp_ntz") - F.col("at")
    total = joined_total("exact", "other")
    peak = running.where("positions > 0").groupBy("day", "asset").agg(
        F.max(F.struct(total.alias("total"), F.col("exact"), time_left.alias("left"), F.col("at"), F.col("positions"))).alias("peak")
    )
    return peak.select(
        "day",
        "asset",
        F.col("peak.total").alias("peak_exposure"),
        F.col("peak.at").alias("peak_at"),
        F.col("peak.positions").cast("bigint").alias("positions"),
    )


def _carried_into_days(moments: DataFrame, end: dt.date) -> DataFrame:
    """What each asset and day begins with, as one change at midnight; days without events are filled in."""
    days = moments.groupBy("asset", "day").agg(*[F.sum(c).alias(c) for c in ("exact", "other", "positions")])
    by_day = Window.partitionBy("asset").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_day = F.coalesce(F.lead("day").over(by_day), date_literal(end))
    carried = days.select(
        "asset",
        *[F.sum(c).over(so_far).alias(c) for c in ("exact", "other", "positions")],
        F.date_add("day", 1).alias("from"),
        next_day.alias("to"),
    ).where("positions > 0 AND from <= to")
    filled = carried.withColumn("day", F.explode(F.sequence("from", "to")))
    return filled.select("asset", F.col("day").cast("timestamp_ntz").alias("at"), "exact", "other", "positions", "day")
