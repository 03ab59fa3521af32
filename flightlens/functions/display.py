"""Counterparts, labels, highlight, status class and other display values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.config import DASH, HIGHLIGHT_FLAG, ON_TIME_TOLERANCE_MINUTES, UNKNOWN
from flightlens.functions.times import col_of, is_arrival_feed, is_departure_feed, non_empty

# In-flight position pseudo-code: capital L, white space, latitude, white
# space, longitude, nothing else.  A number is an optional minus, digits and
# optionally a point with more digits.
POSITION_NUMBER = r"(-?[0-9]+(?:\.[0-9]*)?)"
POSITION_REGEX = rf"^L[ \t\n\x0B\f\r]+{POSITION_NUMBER}[ \t\n\x0B\f\r]+{POSITION_NUMBER}\z"

# Status text (lower-cased, whole) that decides the status class.
STATUS_CLASSES = {"arrived": "status-ok", "cancelled": "status-bad", "diverted": "status-warn"}


def counterpart(feed: Column | str = "feed") -> Column:
    """The other end of the flight: origin for arrival feeds, destination for departure feeds."""
    feed = col_of(feed)
    return F.when(is_arrival_feed(feed), F.col("origin")).when(is_departure_feed(feed), F.col("destination"))


def airport_code(ref: Column) -> Column:
    """``code`` unless null or empty, else ``code_icao`` as stored; null for a null struct."""
    return F.when(non_empty(ref["code"]), ref["code"]).otherwise(ref["code_icao"])


def is_position(code: Column | str) -> Column:
    code = col_of(code)
    return F.coalesce(code.rlike(POSITION_REGEX), F.lit(False))


def position_part(code: Column | str, index: int) -> Column:
    """Captured text of the latitude (1) or longitude (2) of a position code, else null."""
    code = col_of(code)
    return F.when(is_position(code), F.regexp_extract(code, POSITION_REGEX, index))


def position_latitude(code: Column | str) -> Column:
    return position_part(code, 1).try_cast("double")


def position_longitude(code: Column | str) -> Column:
    return position_part(code, 2).try_cast("double")


def highlighted(code: Column | str, prefix: Column | str) -> Column:
    """True when the code starts with the prefix, ignoring case; false for null or empty codes."""
    code = col_of(code)
    starts = F.startswith(F.upper(code), F.upper(col_of(prefix)))
    return F.coalesce(non_empty(code) & starts, F.lit(False))


def position_label(code: Column | str) -> Column:
    """``In flight near {lat}, {lon}``, each rounded half up to two decimals from its text."""
    lat = position_part(code, 1).try_cast("decimal(38,2)").cast("string")
    lon = position_part(code, 2).try_cast("decimal(38,2)").cast("string")
    return F.concat(F.lit("In flight near "), lat, F.lit(", "), lon)


def airport_label(ref: Column, prefix: Column | str) -> Column:
    """History label of a counterpart.

    A position code reads ``In flight near ...``.  Otherwise, with place the
    city (else the name): ``place (code)``, else the code, else the place,
    else ``Unknown``; a highlighted code gets the flag and a space in front.
    """
    code = airport_code(ref)
    place = F.when(non_empty(ref["city"]), ref["city"]).otherwise(ref["name"])
    base = (F.when(non_empty(place) & non_empty(code), F.concat(place, F.lit(" ("), code, F.lit(")")))
            .when(non_empty(code), code)
            .when(non_empty(place), place)
            .otherwise(F.lit(UNKNOWN)))
    return (F.when(is_position(code), position_label(code))
            .when(highlighted(code, prefix), F.concat(F.lit(HIGHLIGHT_FLAG + " "), base))
            .otherwise(base))


def status_text(status: Column | str = "status") -> Column:
    """Stored status, or ``Unknown`` when null or empty."""
    status = col_of(status)
    return F.when(non_empty(status), status).otherwise(F.lit(UNKNOWN))


def flag(c: Column | str) -> Column:
    """A nullable flag read as false when null."""
    return F.coalesce(col_of(c), F.lit(False))


def status_class(status: Column | str = "status", cancelled: Column | str = "cancelled",
                 diverted: Column | str = "diverted") -> Column:
    """Flags first (cancelled, then diverted); otherwise the whole lower-cased status text."""
    text = F.lower(status_text(status))
    expr = F.when(flag(cancelled), F.lit("status-bad")).when(flag(diverted), F.lit("status-warn"))
    for value, css in STATUS_CLASSES.items():
        expr = expr.when(text == F.lit(value), F.lit(css))
    return expr.otherwise(F.lit("status-neutral"))


def delay_label(minutes: Column | str) -> Column:
    """``—`` for null, ``on time`` within the tolerance, else ``+N min`` / ``-N min``."""
    m = col_of(minutes)
    tol = ON_TIME_TOLERANCE_MINUTES
    return (F.when(m.isNull(), F.lit(DASH))
            .when(m.between(-tol, tol), F.lit("on time"))
            .when(m > 0, F.concat(F.lit("+"), m.cast("string"), F.lit(" min")))
            .otherwise(F.concat(m.cast("string"), F.lit(" min"))))


def dash_if_missing(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(non_empty(c), c).otherwise(F.lit(DASH))


def registration_text(registration: Column | str, shown_ident: Column | str) -> Column:
    """The tail number only where it adds to the shown ident; otherwise a dash."""
    reg, ident = col_of(registration), col_of(shown_ident)
    return F.when(non_empty(reg) & (reg != ident), reg).otherwise(F.lit(DASH))


def unknown_if_null(c: Column | str) -> Column:
    """Daily route default: null reads ``Unknown``, the empty string stays empty."""
    return F.coalesce(col_of(c), F.lit(UNKNOWN))


def highlight_mark(code: Column | str, is_highlighted: Column | str) -> Column:
    """Board code text: the flag and a space before a highlighted code; empty for null."""
    code = col_of(code)
    return (F.when(col_of(is_highlighted), F.concat(F.lit(HIGHLIGHT_FLAG + " "), code))
            .otherwise(F.coalesce(code, F.lit(""))))
