"""Time parsing, event time, delays and local display of instants."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.config import EVENT_TIMES

# ISO-8601 instant as the provider sends it: date, 'T', time with seconds, an
# optional fraction of one to six digits, and a zone ('Z' or +hh:mm / -hh:mm).
ISO_INSTANT_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# Display patterns (English month and day names).
BOARD_PATTERN = "yyyy-MM-dd HH:mm"
DAY_PATTERN = "EEE dd MMM"
CLOCK_PATTERN = "HH:mm"
DETAIL_PATTERN = "dd MMM HH:mm"
SNAPSHOT_PATTERN = "yyyyMMdd'T'HHmmss'Z'"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text with a zone to an instant; anything else gives null.

    Impossible dates, missing zones, bare numbers, surrounding blanks and the
    empty string all give null, never an error.
    """
    t = col_of(text)
    return F.when(t.rlike(ISO_INSTANT_REGEX), F.try_to_timestamp(t, F.lit(ISO_INSTANT_PATTERN)))


def non_empty(c: Column | str) -> Column:
    c = col_of(c)
    return c.isNotNull() & (c != F.lit(""))


def text_fallback(first: Column | str, second: Column | str) -> Column:
    """``first`` unless it is null or empty, else ``second`` exactly as stored."""
    first = col_of(first)
    return F.when(non_empty(first), first).otherwise(col_of(second))


def event_time(feed: Column | str = "feed", parsed=parse_instant, feeds: Iterable[str] = tuple(EVENT_TIMES)) -> Column:
    """Event time of a record version: first parseable field of its feed's list.

    Each field is parsed on its own, so junk in the actual gate time falls
    through to the actual runway time.  Feeds other than ``feeds`` give null.
    """
    feed = col_of(feed)
    expr = None
    for name in feeds:
        value = F.coalesce(*[parsed(F.col(f)) for f in EVENT_TIMES[name]])
        expr = F.when(feed == name, value) if expr is None else expr.when(feed == name, value)
    return expr


def side_text(kind: str, feed: Column | str = "feed", direction: str | None = None) -> Column:
    """The ``kind`` (scheduled/estimated/actual) time text of the feed's side:
    gate text unless null or empty, else runway text.  With ``direction``
    known, only that side's columns are read."""
    arrival = text_fallback(F.col(f"{kind}_in"), F.col(f"{kind}_on"))
    departure = text_fallback(F.col(f"{kind}_out"), F.col(f"{kind}_off"))
    if direction == "arrival":
        return arrival
    if direction == "departure":
        return departure
    feed = col_of(feed)
    return F.when(is_arrival_feed(feed), arrival).when(is_departure_feed(feed), departure)


def side_instant(kind: str, feed: Column | str = "feed", direction: str | None = None) -> Column:
    """Gate-else-runway text of the feed's side, then parsed (junk gate text gives null)."""
    return parse_instant(side_text(kind, feed, direction))


def is_arrival_feed(feed: Column | str = "feed") -> Column:
    return col_of(feed).isin("arrivals", "scheduled_arrivals")


def is_departure_feed(feed: Column | str = "feed") -> Column:
    return col_of(feed).isin("departures", "scheduled_departures")


def direction_of(feed: Column | str = "feed") -> Column:
    feed = col_of(feed)
    return F.when(is_arrival_feed(feed), F.lit("arrival")).when(is_departure_feed(feed), F.lit("departure"))


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole minutes from ``earlier`` to ``later``, halves rounded to even; null if either is null.

    The difference is taken in microseconds and divided exactly as a decimal,
    so 330 s gives 6, 150 s gives 2 and -390 s gives -6.
    """
    micros = F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))
    minutes = micros.cast("decimal(20,0)") / F.lit(60_000_000).cast("decimal(20,0)")
    return F.bround(minutes, 0).cast("long")


def local_text(instant: Column | str, zone: Column | str, pattern: str, empty: str | None = "") -> Column:
    """Wall-clock text of an instant in an IANA zone (daylight saving applied).

    ``empty`` replaces null instants.  Requires the session time zone to be
    UTC (see :func:`flightlens.session.use_utc`).
    """
    text = F.date_format(F.from_utc_timestamp(col_of(instant), col_of(zone)), pattern)
    return text if empty is None else F.coalesce(text, F.lit(empty))


def local_date(instant: Column | str, zone: Column | str) -> Column:
    """Calendar date of an instant in an IANA zone."""
    return F.to_date(F.from_utc_timestamp(col_of(instant), col_of(zone)))
