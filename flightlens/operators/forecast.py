"""Arrival-delay forecast from what is known before departure.

The model is additive and robust: the median delay of the flight's airline
(the ident's letter prefix), plus the median remaining delay of its scheduled
UTC hour, with the overall median where an airline is unseen.  Medians fit
mean absolute error; every statistic is a grouped aggregate over delay-value
counts, so fitting scales like any other aggregation and the model tables are
tiny (one row per airline and per hour).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions import display as D
from flightlens.functions import times as T
from flightlens.operators.common import instant_lit, join_dimension
from flightlens.operators.routes import delay_quantiles
from flightlens.operators.versions import latest_records

FEATURE_FIELDS = ("ident", "registration", "aircraft_type", "origin", "scheduled_in", "scheduled_on",
                  "actual_in", "actual_on")


def arrival_delays(records: DataFrame) -> DataFrame:
    """Latest arrival versions with a delay: features allowed before departure, and the delay."""
    df = latest_records(records, FEATURE_FIELDS, feeds=("arrivals",))
    df = df.select("fetch_seq", "airport", "ident", D.airport_code(F.col("origin")).alias("origin_code"),
                   T.side_instant("scheduled", direction="arrival").alias("scheduled"),
                   T.minutes_between(T.side_instant("actual", direction="arrival"),
                                     T.side_instant("scheduled", direction="arrival")).alias("delay"))
    df = df.where(F.col("delay").isNotNull())
    return df.withColumn("airline", F.regexp_extract(F.coalesce("ident", F.lit("")), r"^[A-Za-z]*", 0)) \
             .withColumn("hour", F.hour("scheduled"))


def _median(df: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    q = delay_quantiles(df, group, value, {name: (1, 2)}) if group else \
        delay_quantiles(df.withColumn("_all", F.lit(1)), ["_all"], value, {name: (1, 2)})
    return q.select(*(group or ["_all"]), name)


def fit(train: DataFrame) -> dict[str, DataFrame]:
    """Model tables: overall median, airline medians, hourly medians of the remaining delay."""
    overall = _median(train, [], "delay", "overall")
    airline = _median(train, ["airline"], "delay", "airline_median")
    base = (train.withColumn("_all", F.lit(1)).join(F.broadcast(overall), "_all")
            .join(airline, "airline", "left")
            .withColumn("residual", F.col("delay") - F.coalesce("airline_median", "overall")))
    hour = _median(base, ["hour"], "residual", "hour_adjust")
    return {"overall": overall, "airline": airline, "hour": hour}


def predict(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """``predicted_delay`` for each row from the fitted tables (all small, size-checked joins)."""
    df = rows.withColumn("_all", F.lit(1))
    df = join_dimension(df, model["overall"], "_all")
    df = join_dimension(df, model["airline"], "airline")
    df = join_dimension(df, model["hour"], "hour")
    pred = F.coalesce("airline_median", "overall") + F.coalesce("hour_adjust", F.lit(0))
    return df.withColumn("predicted_delay", pred.cast("double")).drop("_all")


def split(delays: DataFrame, test_start: dt.datetime | str, test_end: dt.datetime | str):
    """Training rows scheduled before ``test_start``; test rows in [test_start, test_end]."""
    start, end = instant_lit(test_start), instant_lit(test_end)
    train = delays.where(F.col("scheduled") < start)
    test = delays.where(F.col("scheduled").between(start, end))
    return train, test


def baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """The forecast to beat: the training median of the row's (airport, origin code), or of all training rows for a
    row without a code or an unseen pair.  The median of an even number of delays is the mean of the middle two;
    Spark finds it from counts of the distinct delays."""
    pair = (train.where(T.non_empty("origin_code")).groupBy("airport", "origin_code").agg(F.median("delay").alias("pair_median")))
    overall = train.agg(F.median("delay").alias("overall_median")).withColumn("_all", F.lit(1))
    df = join_dimension(test.withColumn("_all", F.lit(1)), overall, "_all")
    df = join_dimension(df, pair, ["airport", "origin_code"])
    return df.withColumn("baseline_delay", F.coalesce("pair_median", "overall_median")).drop("_all", "pair_median", "overall_median")


def evaluate(model: dict[str, DataFrame], train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: test rows, mean absolute error of the model and of the baseline."""
    scored = baseline(train, predict(model, test))
    return scored.agg(F.count(F.lit(1)).alias("test_rows"),
                      F.avg(F.abs(F.col("predicted_delay") - F.col("delay"))).alias("model_error"),
                      F.avg(F.abs(F.col("baseline_delay") - F.col("delay"))).alias("baseline_error"))
