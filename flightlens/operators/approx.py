"""Approximate distributions and counts with stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.config import EVENT_FIELDS
from flightlens.functions import display as D
from flightlens.functions import times as T
from flightlens.operators.counts import live_movements
from flightlens.operators.versions import distinct_versions


def approx_delay_quantiles(records: DataFrame, rank_error: float = 0.01,
                           quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate delay percentiles per hub and direction.

    ``percentile_approx`` keeps a mergeable sketch per group (combined
    map-side), whose rank error is 1/accuracy; accuracy is set so the error is
    ten times tighter than ``rank_error``.
    """
    accuracy = int(math.ceil(10 / rank_error))
    mv = live_movements(records).where(F.col("delay_minutes").isNotNull())
    q = F.percentile_approx("delay_minutes", list(quantiles), accuracy)
    out = mv.groupBy("airport", "direction").agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("airport", "direction", "flights",
                      *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(names)])


def approx_distinct_flights(records: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """Approximate distinct flight ids per hub and UTC event day (HyperLogLog++, all feeds)."""
    rows = records.where(F.col("fa_flight_id").isNotNull()).select("airport", "feed", "fa_flight_id", *EVENT_FIELDS)
    rows = rows.select("airport", "fa_flight_id", F.to_date(T.event_time()).alias("day")).where(
        F.col("day").isNotNull())
    return rows.groupBy("airport", "day").agg(
        F.approx_count_distinct("fa_flight_id", relative_sd).cast("double").alias("flights_estimate"))


def top_counterparts(records: DataFrame, share: float = 0.02) -> DataFrame:
    """Counterparts carrying at least ``share`` of a hub's records (all versions, copies once).

    Counts are exact: one map-side combined aggregate per (hub, code) is as
    cheap as a sketch here, because its output is bounded by the number of
    airports; so the reported counts carry no error at all.
    """
    codes = distinct_versions(records.select("fetch_seq", "airport", D.airport_code(D.counterpart()).alias("code")))
    codes = codes.where(T.non_empty("code"))
    per_code = codes.groupBy("airport", "code").agg(F.count(F.lit(1)).alias("n"))
    totals = per_code.groupBy("airport").agg(F.sum("n").alias("total"))
    out = per_code.join(totals, "airport")
    return out.where(F.col("n") >= F.lit(share) * F.col("total")).select(
        "airport", "code", F.col("n").cast("double").alias("est_records"))
