"""Report windows and event-time window selection (both ends included)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.config import (DAILY_WINDOW_SECONDS, EVENT_FIELDS, EVENT_TIMES, LIVE_FEEDS, LIVE_REFETCH_BUFFER_SECONDS,
                               SCHEDULED_FEEDS)
from flightlens.functions.times import event_time
from flightlens.operators.common import Instant, instant_lit, to_instant
from flightlens.operators.versions import VERSION_KEY, VERSION_ORDER, newest_of
from flightlens.session import stored

Window = tuple[dt.datetime, dt.datetime]


def daily_windows(now: Instant) -> dict[str, Window]:
    """Daily report: live feeds over the past 24 hours, scheduled feeds over the next 24."""
    now = to_instant(now)
    day = dt.timedelta(seconds=DAILY_WINDOW_SECONDS)
    return {**{f: (now - day, now) for f in LIVE_FEEDS}, **{f: (now, now + day) for f in SCHEDULED_FEEDS}}


def trailing_windows(now: Instant, days: int, feeds=LIVE_FEEDS + SCHEDULED_FEEDS) -> dict[str, Window]:
    now = to_instant(now)
    return {f: (now - dt.timedelta(days=days), now) for f in feeds}


def in_feed_windows(df: DataFrame, windows: dict[str, Window], time_col: str = "effective_time") -> DataFrame:
    """Rows of the listed feeds whose ``time_col`` lies in their feed's window, ends included.
    Rows with a null time are never selected."""
    start, end = F.lit(None).cast("timestamp"), F.lit(None).cast("timestamp")
    for feed, (first, last) in windows.items():
        start = F.when(F.col("feed") == feed, instant_lit(first)).otherwise(start)
        end = F.when(F.col("feed") == feed, instant_lit(last)).otherwise(end)
    return df.where(F.col("feed").isin(*windows) & F.col(time_col).between(start, end))


def latest_in_windows(records: DataFrame, windows: dict[str, Window], columns: Sequence[str] = ()) -> DataFrame:
    """Latest versions, with ``columns`` and ``effective_time``, whose event time lies in their feed's window.

    Only flights with some version in the window go through the latest-version
    step.  That loses none: a latest version in the window is such a version.
    Versions without a flight id stand alone, so for them the window decides at once.
    """
    rows = records.where(F.col("feed").isin(*windows))
    times = [field for feed in windows for field in EVENT_TIMES[feed]]
    rows = rows.select(*dict.fromkeys(["fetch_seq", *VERSION_KEY, "fetched_at", *columns, *times]))
    event = {"effective_time": event_time(feeds=windows)}
    inside = in_feed_windows(rows.withColumns(event), windows)
    flights = inside.where(F.col("fa_flight_id").isNotNull()).select(*VERSION_KEY).distinct()
    latest = newest_of(rows.join(flights, [*VERSION_KEY], "left_semi").select(*rows.columns), VERSION_KEY, VERSION_ORDER)
    loose = inside.where(F.col("fa_flight_id").isNull()).distinct()
    return in_feed_windows(latest.withColumns(event), windows).unionByName(loose)


def latest_in_requests(records: DataFrame, requests: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """One row per request and latest version, with ``columns``, whose event time lies in the request's window.

    As in :func:`latest_in_windows`, only flights with some version on a requested day get to the latest-version step.
    """
    rows = records.select(*dict.fromkeys(["fetch_seq", *VERSION_KEY, "fetched_at", *columns, *EVENT_FIELDS]))
    days = stored(request_days(requests).select("airport", "feed", "event_date").distinct(), "requested-days")

    def timed(df: DataFrame) -> DataFrame:
        return df.withColumn("effective_time", event_time()).withColumn("event_date", F.to_date("effective_time"))

    inside = timed(rows).join(days, days.columns, "left_semi")
    flights = inside.where(F.col("fa_flight_id").isNotNull()).select(*VERSION_KEY).distinct()
    latest = newest_of(rows.join(flights, [*VERSION_KEY], "left_semi").select(*rows.columns), VERSION_KEY, VERSION_ORDER)
    loose = inside.where(F.col("fa_flight_id").isNull()).distinct()
    return window_filter(timed(latest).unionByName(loose), requests)


def report_windows(hubs: DataFrame, now: Instant) -> DataFrame:
    """Request windows of both reports, six rows per hub.

    Daily: live feeds [now - 24 h, now], scheduled feeds [now, now + 24 h];
    history: live feeds over ``least(history_days, lookback_limit_days)`` days
    back, flagged ``clamped`` when the provider limit shortened it.
    """
    now_c = instant_lit(now)
    day = F.make_dt_interval(F.lit(0), F.lit(DAILY_WINDOW_SECONDS // 3600))
    specs = F.array(*[F.struct(F.lit(f).alias("feed"), F.lit(f in LIVE_FEEDS).alias("live"))
                      for f in LIVE_FEEDS + SCHEDULED_FEEDS])
    buffer_live = F.lit(LIVE_REFETCH_BUFFER_SECONDS).cast("long")
    daily = (hubs.select("airport", F.explode(specs).alias("s"))
             .select("airport", F.lit("daily").alias("report"), F.col("s.feed").alias("feed"),
                     F.when(F.col("s.live"), now_c - day).otherwise(now_c).alias("window_start"),
                     F.when(F.col("s.live"), now_c).otherwise(now_c + day).alias("window_end"),
                     F.when(F.col("s.live"), buffer_live).otherwise(F.lit(0).cast("long")).alias("buffer_seconds"),
                     F.lit(False).alias("clamped")))
    days = F.least(F.col("history_days"), F.col("lookback_limit_days"))
    history = (hubs.select("airport", "history_days", "lookback_limit_days",
                           F.explode(F.array(*[F.lit(f) for f in LIVE_FEEDS])).alias("feed"))
               .select("airport", F.lit("history").alias("report"), "feed",
                       (now_c - F.make_dt_interval(days.cast("int"))).alias("window_start"),
                       now_c.alias("window_end"),
                       buffer_live.alias("buffer_seconds"),
                       (F.col("history_days") > F.col("lookback_limit_days")).alias("clamped")))
    return daily.unionByName(history)


def request_days(requests: DataFrame) -> DataFrame:
    """Requests exploded to one row per UTC day they touch (``event_date``).

    Joining on (airport, feed, event_date) instead of (airport, feed) alone
    turns the range join into an equi-join with many keys, so a busy hub is
    spread over many tasks and archive partitions by date can be pruned.
    """
    return requests.withColumn(
        "event_date",
        F.explode(F.sequence(F.to_date("window_start"), F.to_date("window_end"))))


def window_filter(archive: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per (request, archive row) of the request's airport and feed whose
    ``effective_time`` lies in [window_start, window_end]."""
    days = request_days(requests)
    joined = archive.where(F.col("effective_time").isNotNull()).join(days, ["airport", "feed", "event_date"])
    return joined.where(F.col("effective_time").between(F.col("window_start"), F.col("window_end")))
