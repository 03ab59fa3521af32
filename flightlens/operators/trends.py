"""Measures over time: routes getting worse, late records, and how far estimates were off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.config import LIVE_FEEDS, LIVE_REFETCH_BUFFER_SECONDS, ON_TIME_TOLERANCE_MINUTES
from flightlens.functions import display as D
from flightlens.functions import times as T
from flightlens.operators.routes import delay_quantiles
from flightlens.operators.revisions import shown_versions
from flightlens.operators.versions import VERSION_KEY, latest_versions, merge_rank


def route_punctuality(records: DataFrame, hubs: DataFrame) -> DataFrame:
    """On-time shares per hub, counterpart and local week of the actual time, and their change since the route's last
    week that has one.  Flights without a delay or a counterpart code are left out."""
    live = shown_versions(records.where(F.col("feed").isin(*LIVE_FEEDS)), ["origin", "destination"])
    rows = latest_versions(live).select("airport", "feed", D.airport_code(D.counterpart()).alias("code"), "actual",
                                        T.minutes_between("actual", "scheduled").alias("delay"))
    rows = rows.where(T.non_empty("code") & F.col("delay").isNotNull()).join(hubs.select("airport", "time_zone"), "airport")
    week = F.trunc(T.local_date("actual", "time_zone"), "week").alias("week_start")
    on_time = F.col("delay").between(-ON_TIME_TOLERANCE_MINUTES, ON_TIME_TOLERANCE_MINUTES).cast("int")
    counted = rows.groupBy("airport", "code", week).agg(
        *[F.count_if(F.col("feed") == f).alias(f) for f in LIVE_FEEDS],
        *[F.avg(F.when(F.col("feed") == f, on_time)).alias(f"{f}_on_time") for f in LIVE_FEEDS])
    before = Window.partitionBy("airport", "code").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    change = {f: F.col(f"{f}_on_time") - F.last(f"{f}_on_time", ignorenulls=True).over(before) for f in LIVE_FEEDS}
    return counted.select("airport", "code", "week_start",
                          *[c for f in LIVE_FEEDS for c in (f, f"{f}_on_time", change[f].alias(f"{f}_change"))])


def refetch_buffer_need(versions: DataFrame, buffer_seconds: int = LIVE_REFETCH_BUFFER_SECONDS) -> DataFrame:
    """How long after their event flights first landed, per hub and live feed.

    ``versions`` holds all landed versions (see ``sources.merge``).  ``caught`` is the share of flights that landed within
    ``buffer_seconds``, ``buffer_hours`` the smallest whole number of hours that catches 99 in 100."""
    live = versions.where(F.col("feed").isin(*LIVE_FEEDS) & F.col("fa_flight_id").isNotNull())
    flights = live.groupBy(*VERSION_KEY).agg(F.max_by("event_time", merge_rank()).alias("event"), F.min("fetched_at").alias("landed"))
    lag = F.greatest(F.lit(0), F.unix_micros("landed") - F.unix_micros("event"))
    flights = flights.where("event IS NOT NULL").select("airport", "feed", lag.alias("lag"))
    hours = flights.withColumn("hours", F.ceil(F.col("lag") / 3_600_000_000).cast("bigint"))
    need = delay_quantiles(hours, ["airport", "feed"], "hours", {"buffer_hours": (99, 100)})
    caught = flights.groupBy("airport", "feed").agg(F.avg((F.col("lag") <= buffer_seconds * 1_000_000).cast("int")).alias("caught"))
    return need.join(caught, ["airport", "feed"]).select("airport", "feed", "flights", "caught", "buffer_hours")


def estimate_accuracy(records: DataFrame) -> DataFrame:
    """How far estimated and scheduled times were off the actual time, by whole hours before it.

    A flight's actual time is that of its latest live version; forecasts are all its versions fetched before that."""
    flight = ["airport", "direction", "fa_flight_id"]
    rows = shown_versions(records).where(T.non_empty("fa_flight_id"))
    actual = latest_versions(rows.where(F.col("feed").isin(*LIVE_FEEDS))).where("actual IS NOT NULL")
    actual = actual.select("airport", T.direction_of().alias("direction"), "fa_flight_id", F.col("actual").alias("happened"))
    shown = rows.where("estimated IS NOT NULL AND scheduled IS NOT NULL").select(
        "airport", T.direction_of().alias("direction"), "fa_flight_id", "fetched_at", "estimated", "scheduled")
    ahead = F.unix_micros("happened") - F.unix_micros("fetched_at")
    errors = {k: F.avg(F.abs(F.unix_micros(k) - F.unix_micros("happened")) / 60_000_000).alias(f"{k}_error") for k in ("estimated", "scheduled")}
    return (shown.join(actual, flight).where(ahead > 0)
            .groupBy("airport", "direction", F.floor(ahead / 3_600_000_000).cast("bigint").alias("hours_ahead"))
            .agg(F.count(F.lit(1)).alias("forecasts"), errors["estimated"], errors["scheduled"]))
