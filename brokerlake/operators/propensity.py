"""How likely each account is to deposit soon, learned from what accounts did after earlier moments.

An account is described as it stood at a moment: its latest known user record,
its cash movements so far, the trades opened so far, and results of positions
closed so far. For earlier moments it is known whether a deposit followed; a
logistic regression learns from those and scores the accounts of today.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.calendar import as_datetime, ts_literal
from brokerlake.functions.money import exact_sum
from brokerlake.operators.cashflow import is_type
from brokerlake.sinks.storage import cut_lineage

HORIZON_DAYS = 30
EARLIER_PERIODS = 3
NEVER_DAYS = 1000.0  # days since a last deposit or trade that never was
FEATURES = [
    "deposits", "recent_deposits", "deposited", "withdrawals", "days_since_deposit",
    "trades", "recent_trades", "days_since_trade", "result", "days_registered",
]


def _days_between(early: Column, late: Column) -> Column:
    return F.datediff(late, early).cast("double")


def _at_moments(facts: DataFrame, time: str, moments: list[dt.datetime], ahead_days: int = 0) -> DataFrame:
    """Each fact once for every moment it lies before, or at most ``ahead_days`` after."""
    last = F.make_dt_interval(F.lit(ahead_days))
    reached = F.filter(F.array(*map(ts_literal, moments)), lambda m: F.col(time) <= m + last)
    return facts.where(F.col(time) <= ts_literal(moments[-1])).select("*", F.explode(reached).alias("moment"))


def features_at(users: DataFrame, deposits: DataFrame, positions: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """Per account and moment (in rising order) the ``FEATURES`` as they stood, and whether a deposit ``followed``.

    Accounts count from the first export of a user record. Nothing later than the
    last moment is read. Facts are added up per account and moment before the joins.
    """
    recent = F.col("moment") - F.make_dt_interval(F.lit(HORIZON_DAYS))
    known = _at_moments(users, "exported_at", moments).groupBy("user_id", "moment").agg(F.max_by("registered", "exported_at").alias("registered"))
    created, before = F.col("transaction_created"), F.col("transaction_created") <= F.col("moment")
    deposited = is_type("deposit") & before
    cash = _at_moments(deposits, "transaction_created", moments, HORIZON_DAYS).groupBy("user_id", "moment").agg(
        F.count_if(deposited).alias("deposits"),
        F.count_if(deposited & (created > recent)).alias("recent_deposits"),
        exact_sum(F.when(deposited, F.col("transaction_amount"))).alias("deposited"),
        F.count_if(is_type("withdrawal") & before).alias("withdrawals"),
        F.max(F.when(deposited, created)).alias("last_deposit"),
        F.coalesce(F.bool_or(is_type("deposit") & ~before), F.lit(False)).alias("followed"),
    )
    opened = F.col("position_created")
    trades = _at_moments(positions, "position_created", moments).groupBy("user_id", "moment").agg(
        F.count("*").alias("trades"),
        F.count_if(opened > recent).alias("recent_trades"),
        F.max(opened).alias("last_trade"),
        exact_sum(F.when(F.col("position_closed") <= F.col("moment"), F.col("net_pnl_real"))).alias("result"),
    )
    joined = known.join(cash, ["user_id", "moment"], "left").join(trades, ["user_id", "moment"], "left")
    moment = F.col("moment")
    days = {
        "days_since_deposit": F.coalesce(_days_between(F.col("last_deposit"), moment), F.lit(NEVER_DAYS)),
        "days_since_trade": F.coalesce(_days_between(F.col("last_trade"), moment), F.lit(NEVER_DAYS)),
        "days_registered": F.greatest(F.coalesce(_days_between(F.col("registered"), moment), F.lit(0.0)), F.lit(0.0)),
    }
    values = [days[name] if name in days else F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in FEATURES]
    scaled = [(F.signum(v) * F.log1p(F.abs(v))).alias(name) for name, v in zip(FEATURES, values)]
    return joined.select("user_id", "moment", F.coalesce("followed", F.lit(False)).cast("double").alias("followed"), *scaled)


def deposit_propensity(users: DataFrame, deposits: DataFrame, positions: DataFrame, as_of="2025-05-02 00:00:00") -> DataFrame:
    """``score`` from 0 to 1 of every account known at ``as_of``: the larger, the likelier a deposit within 30 days.

    Learns from the three periods of 30 days before ``as_of``. Where those show no
    deposits, or nothing but deposits, accounts are ranked by their number of deposits.
    """
    as_of = as_datetime(as_of)
    moments = [as_of - dt.timedelta(days=HORIZON_DAYS * i) for i in range(EARLIER_PERIODS, -1, -1)]
    features = cut_lineage(features_at(users, deposits, positions, moments))  # read by every step of the fit
    now, earlier = (features.where(condition) for condition in (F.col("moment") == ts_literal(as_of), F.col("moment") < ts_literal(as_of)))
    if earlier.select("followed").distinct().count() < 2:
        return now.select("user_id", (F.col("deposits") / (F.col("deposits") + 1)).alias("score"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="x", withMean=True),
            LogisticRegression(featuresCol="x", labelCol="followed", probabilityCol="chance", regParam=0.001, maxIter=50),
        ]
    ).fit(earlier)
    return model.transform(now).select("user_id", F.round(vector_to_array("chance")[1], 9).alias("score"))
