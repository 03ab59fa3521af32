"""Counts over the archive: report sections, idents, traffic, punctuality, hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.config import LIVE_FEEDS, ON_TIME_TOLERANCE_MINUTES, SCHEDULED_FEEDS
from flightlens.functions import times as T
from flightlens.operators.common import Instant, join_dimension
from flightlens.operators.versions import latest_records
from flightlens.operators.windows import latest_in_windows, trailing_windows


def feed_counts(rows: DataFrame, hubs: DataFrame) -> DataFrame:
    """Rows of the daily boards per hub and feed; feeds without any count 0."""
    counts = rows.groupBy("airport", "feed").agg(F.count(F.lit(1)).alias("flights"))
    feeds = F.array(*[F.lit(f) for f in LIVE_FEEDS + SCHEDULED_FEEDS])
    sections = hubs.select("airport", F.explode(feeds).alias("feed"))
    return (join_dimension(counts, sections, ["airport", "feed"], "right")
            .select("airport", "feed", F.coalesce("flights", F.lit(0)).alias("flights")))


def ident_counts(records: DataFrame, now: Instant, days: int = 10) -> DataFrame:
    """Distinct idents (null counted as one value) and rows per hub and feed over the window."""
    rows = latest_in_windows(records, trailing_windows(now, days), ["ident"])
    per_ident = rows.groupBy("airport", "feed", "ident").agg(F.count(F.lit(1)).alias("n"))
    return per_ident.groupBy("airport", "feed").agg(F.count(F.lit(1)).alias("idents"),
                                                     F.sum("n").alias("rows"))


def traffic_summary(history: DataFrame, hubs: DataFrame) -> DataFrame:
    """Arrivals, departures, distinct origins and destinations per hub; idle hubs get zeros.

    Codes are first reduced to one row per (hub, direction, code), so the
    distinct counts need no second expand and a busy hub is pre-aggregated
    map-side.
    """
    per_code = history.groupBy("airport", "direction", "other_code").agg(F.count(F.lit(1)).alias("n"))
    arr, dep = F.col("direction") == "arrival", F.col("direction") == "departure"
    summary = per_code.groupBy("airport").agg(
        F.sum(F.when(arr, F.col("n")).otherwise(0)).alias("arrivals"),
        F.sum(F.when(dep, F.col("n")).otherwise(0)).alias("departures"),
        F.count(F.when(arr, F.col("other_code"))).alias("origins"),
        F.count(F.when(dep, F.col("other_code"))).alias("destinations"))
    out = join_dimension(summary, hubs.select("airport"), "airport", "right")
    return out.select("airport", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                   for c in ("arrivals", "departures", "origins", "destinations")])


def live_movements(records: DataFrame, columns=()) -> DataFrame:
    """Latest versions of the live feeds with direction, scheduled and actual instants
    (gate else runway text, parsed) and the delay in minutes."""
    side = ("scheduled_in", "scheduled_on", "actual_in", "actual_on",
            "scheduled_out", "scheduled_off", "actual_out", "actual_off")
    df = latest_records(records, [*columns, *side], feeds=LIVE_FEEDS)
    df = df.select("*", T.direction_of().alias("direction"),
                   T.side_instant("scheduled").alias("scheduled"), T.side_instant("actual").alias("actual"))
    return df.withColumn("delay_minutes", T.minutes_between("actual", "scheduled"))


def hub_punctuality_daily(records: DataFrame, hubs: DataFrame) -> DataFrame:
    """Per hub, local day (of actual else scheduled) and direction: flights and delay classes."""
    df = join_dimension(live_movements(records, ["cancelled"]), hubs.select("airport", "time_zone"), "airport")
    df = df.withColumn("local_date", T.local_date(F.coalesce("actual", "scheduled"), "time_zone"))
    d, tol = F.col("delay_minutes"), ON_TIME_TOLERANCE_MINUTES
    return (df.where(F.col("local_date").isNotNull())
            .groupBy("airport", "local_date", "direction")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(d.between(-tol, tol)).alias("on_time"),
                 F.count_if(d > tol).alias("late"),
                 F.count_if(d < -tol).alias("early"),
                 F.count_if(d.isNull()).alias("unknown"),
                 F.count_if(F.col("cancelled") == F.lit(True)).alias("cancelled")))


def hourly_movements(records: DataFrame) -> DataFrame:
    """Arrivals and departures per hub in UTC hours of actual time (gate else runway)."""
    df = live_movements(records).where(F.col("actual").isNotNull())
    return (df.groupBy("airport", F.date_trunc("hour", "actual").alias("hour_start"))
            .agg(F.count_if(F.col("direction") == "arrival").alias("arrivals"),
                 F.count_if(F.col("direction") == "departure").alias("departures"))
            .withColumn("movements", F.col("arrivals") + F.col("departures")))


def busiest_hours(hourly: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` busiest hours per hub, most movements first, earlier hour on ties.

    The rank filter plans a per-partition group limit before the shuffle, so
    each task forwards at most ``top`` hours per hub.
    """
    w = Window.partitionBy("airport").orderBy(F.col("movements").desc(), F.col("hour_start").asc())
    return (hourly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("airport", "rank", "hour_start", "movements"))
