"""Arrival and departure boards, history rows, their display text and order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.config import DASH, LIVE_FEEDS, TIME_FIELDS
from flightlens.functions import display as D
from flightlens.functions import times as T
from flightlens.operators.common import Instant, join_dimension
from flightlens.operators.ordering import number_rows
from flightlens.operators.windows import daily_windows, latest_in_windows, trailing_windows

HISTORY_DAYS_SHOWN = 10


def both_boards(records: DataFrame, now: Instant) -> DataFrame:
    """The daily boards of both directions: live feeds over the past 24 hours and scheduled
    feeds over the next 24, latest versions only.

    ``code`` is the counterpart's.  Times are gate text unless null or empty, else runway
    text, then parsed, so junk gate text gives null even where a runway time exists.
    """
    rows = latest_in_windows(records, daily_windows(now), ["ident", "status", "origin", "destination", *TIME_FIELDS])
    return rows.select("fetch_seq", "airport", "feed", T.direction_of().alias("direction"), "fa_flight_id", "fetched_at",
                       "ident", D.airport_code(D.counterpart()).alias("code"),
                       *[T.side_instant(k).alias(k) for k in ("scheduled", "estimated", "actual")], "status")


def arrivals_board(records: DataFrame, now: Instant) -> DataFrame:
    """The arrivals of ``both_boards``; only columns about arrivals are read."""
    windows = {f: w for f, w in daily_windows(now).items() if f in ("arrivals", "scheduled_arrivals")}
    fields = [f for f in TIME_FIELDS if f.endswith(("_in", "_on"))]
    rows = latest_in_windows(records, windows, ["ident", "status", "origin", *fields])
    return rows.withColumns({"origin": D.airport_code(F.col("origin")),
                             **{f"{k}_in": T.side_instant(k, direction="arrival") for k in ("scheduled", "estimated", "actual")}})


def departures_board(records: DataFrame, now: Instant) -> DataFrame:
    """The departures of ``both_boards``; only columns about departures are read."""
    windows = {f: w for f, w in daily_windows(now).items() if f in ("departures", "scheduled_departures")}
    fields = [f for f in TIME_FIELDS if f.endswith(("_out", "_off"))]
    rows = latest_in_windows(records, windows, ["ident", "status", "destination", *fields])
    return rows.withColumns({"destination": D.airport_code(F.col("destination")),
                             **{f"{k}_out": T.side_instant(k, direction="departure") for k in ("scheduled", "estimated", "actual")}})


def board_sort_keys(scheduled: Column | str) -> list[Column]:
    """Board order: scheduled time earliest first, nulls last, then fixed tie breaks."""
    return [T.col_of(scheduled).asc_nulls_last(), F.col("fa_flight_id").asc_nulls_last(),
            F.col("fetched_at").asc(), F.col("fetch_seq").asc()]


def history_sort_keys(sort_time: Column | str) -> list[Column]:
    """History order: actual-else-scheduled newest first, nulls last, then fixed tie breaks."""
    return [T.col_of(sort_time).desc_nulls_last(), F.col("fa_flight_id").asc_nulls_last(),
            F.col("fetched_at").asc(), F.col("fetch_seq").asc()]


def board_rank(scheduled: Column | str) -> Column:
    """A struct whose ascending order is board order (for ``min_by``)."""
    s = T.col_of(scheduled)
    return F.struct(s.isNull(), s, F.col("fa_flight_id").isNull(), "fa_flight_id", "fetched_at", "fetch_seq")


def history_rank(sort_time: Column | str) -> Column:
    """A struct whose ascending order is history order (for ``min_by``)."""
    s = T.col_of(sort_time)
    return F.struct(s.isNull(), -F.unix_micros(s), F.col("fa_flight_id").isNull(), "fa_flight_id",
                    "fetched_at", "fetch_seq")


def board_order(boards: DataFrame) -> DataFrame:
    """Row number per (airport, feed) in board order."""
    return number_rows(boards, ["airport", "feed"], board_sort_keys("scheduled"))


def combine_boards(boards: DataFrame) -> DataFrame:
    """Per (airport, direction): the live board, then the scheduled board, each in board
    order; ``board_seq`` 1 is live and 2 scheduled, ``position`` numbers the stack."""
    boards = boards.withColumn(
        "board_seq", F.when(F.col("feed").isin(*LIVE_FEEDS), F.lit(1)).otherwise(F.lit(2)))
    return number_rows(boards, ["airport", "direction"],
                       [F.col("board_seq").asc()] + board_sort_keys("scheduled"), name="position")


def board_display(boards: DataFrame, hubs: DataFrame) -> DataFrame:
    """Boards as display text in each hub's zone, with the flag before highlighted codes."""
    boards = join_dimension(boards, hubs.select("airport", "time_zone", "highlight_prefix"), "airport")
    hl = D.highlighted("code", "highlight_prefix")
    return boards.select(
        "fetch_seq", "airport", "feed",
        F.coalesce(F.col("ident"), F.lit("")).alias("flight"),
        D.highlight_mark("code", hl).alias("code"),
        *[T.local_text(c, "time_zone", T.BOARD_PATTERN).alias(c) for c in ("scheduled", "estimated", "actual")],
        F.coalesce(F.col("status"), F.lit("")).alias("status"),
        hl.alias("highlight"))


def history_rows(records: DataFrame, hubs: DataFrame, now: Instant, days: int = HISTORY_DAYS_SHOWN) -> DataFrame:
    """History of live arrivals and departures over ``days`` up to ``now``.

    Carries the display defaults, the counterpart code and label, and the
    delay in minutes (halves to even).  Extra columns (``feed``,
    ``fa_flight_id``, ``fetched_at``, ``counterpart``, the hub's zone and
    prefix) are kept for ordering and display.
    """
    windows = trailing_windows(now, days, LIVE_FEEDS)
    cols = ["ident", "registration", "aircraft_type", "status", "cancelled", "diverted", "origin", "destination"]
    df = latest_in_windows(records, windows, [*cols, *TIME_FIELDS])
    df = join_dimension(df, hubs.select("airport", "time_zone", "highlight_prefix"), "airport")
    cp = D.counterpart()
    shown_ident = D.dash_if_missing("ident")
    df = df.select(
        "fetch_seq", "airport", "feed", T.direction_of().alias("direction"), "fa_flight_id", "fetched_at",
        shown_ident.alias("ident"),
        D.registration_text("registration", shown_ident).alias("registration"),
        D.dash_if_missing("aircraft_type").alias("aircraft_type"),
        D.airport_code(cp).alias("other_code"),
        D.airport_label(cp, "highlight_prefix").alias("other_label"),
        T.side_instant("scheduled").alias("scheduled"),
        T.side_instant("actual").alias("actual"),
        D.status_text("status").alias("status"),
        D.flag("cancelled").alias("cancelled"),
        D.flag("diverted").alias("diverted"),
        "time_zone", "highlight_prefix", "effective_time")
    return df.withColumn("delay_minutes", T.minutes_between("actual", "scheduled"))


def history_order(history: DataFrame) -> DataFrame:
    """Row number per (airport, direction) in history order."""
    h = history.withColumn("sort_time", F.coalesce("actual", "scheduled"))
    return number_rows(h, ["airport", "direction"], history_sort_keys("sort_time"))


def history_display(history: DataFrame) -> DataFrame:
    """History rows as display text in the hub's zone."""
    shown = F.coalesce("actual", "scheduled")
    return history.select(
        "fetch_seq", "airport", "direction",
        T.local_text(shown, "time_zone", T.DAY_PATTERN, empty=DASH).alias("local_date"),
        T.local_text(shown, "time_zone", T.CLOCK_PATTERN, empty=DASH).alias("local_time"),
        F.col("ident").alias("flight"), "registration", F.col("aircraft_type").alias("aircraft"),
        F.col("other_label").alias("label"), "status",
        D.status_class("status", "cancelled", "diverted").alias("status_class"),
        D.delay_label("delay_minutes").alias("delay_label"),
        D.highlighted("other_code", "highlight_prefix").alias("highlight"))
