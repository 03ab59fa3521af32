"""Building blocks of the DuckDB reference SQL that the tests compare jobs with.

Each job module keeps its own reference query as a top-level constant built
from these fragments.  The SQL runs over views named like the tables.
"""

from __future__ import annotations

from flightlens.config import EVENT_TIMES

ISO_INSTANT_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})"
POSITION_RE = r"L[ \t\n\x0B\f\r]+(-?[0-9]+(\.[0-9]*)?)[ \t\n\x0B\f\r]+(-?[0-9]+(\.[0-9]*)?)"
AS_OF_SQL = "TIMESTAMPTZ '2025-04-12 00:00:00+00'"


def ts(c: str) -> str:
    """Parse ISO-8601 text with a zone; anything else null."""
    return f"(CASE WHEN regexp_full_match({c}, '{ISO_INSTANT_RE}') THEN try_cast({c} AS TIMESTAMPTZ) END)"


def nonempty(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '')"


def fallback(a: str, b: str) -> str:
    return f"(CASE WHEN {nonempty(a)} THEN {a} ELSE {b} END)"


def event_time() -> str:
    arms = " ".join(
        f"WHEN '{name}' THEN coalesce({', '.join(ts(f) for f in fields)})"
        for name, fields in EVENT_TIMES.items())
    return f"(CASE feed {arms} END)"


def side_text(kind: str) -> str:
    return (f"(CASE WHEN feed IN ('arrivals','scheduled_arrivals') THEN {fallback(kind + '_in', kind + '_on')} "
            f"WHEN feed IN ('departures','scheduled_departures') THEN {fallback(kind + '_out', kind + '_off')} END)")


def side_ts(kind: str) -> str:
    return ts(side_text(kind))


def counterpart() -> str:
    return ("(CASE WHEN feed IN ('arrivals','scheduled_arrivals') THEN origin "
            "WHEN feed IN ('departures','scheduled_departures') THEN destination END)")


def code_of(ref: str) -> str:
    return f"(CASE WHEN {nonempty(ref + '.code')} THEN {ref}.code ELSE {ref}.code_icao END)"


def delay(actual: str, scheduled: str) -> str:
    return f"CAST(round_even((epoch_us({actual}) - epoch_us({scheduled})) / 60000000.0, 0) AS BIGINT)"


def is_position(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, '{POSITION_RE}'), false)"


def highlighted(code: str, prefix: str) -> str:
    return f"coalesce({nonempty(code)} AND starts_with(upper({code}), upper({prefix})), false)"


def local(ts_expr: str, zone: str, fmt: str) -> str:
    return f"strftime(timezone({zone}, {ts_expr}), '{fmt}')"


def label(ref: str, prefix: str) -> str:
    code = code_of(ref)
    place = f"(CASE WHEN {nonempty(ref + '.city')} THEN {ref}.city ELSE {ref}.name END)"
    base = (f"(CASE WHEN {nonempty(place)} AND {nonempty(code)} THEN {place} || ' (' || {code} || ')' "
            f"WHEN {nonempty(code)} THEN {code} WHEN {nonempty(place)} THEN {place} ELSE 'Unknown' END)")
    lat = f"CAST(CAST(regexp_extract({code}, '{POSITION_RE}', 1) AS DECIMAL(38,2)) AS VARCHAR)"
    lon = f"CAST(CAST(regexp_extract({code}, '{POSITION_RE}', 3) AS DECIMAL(38,2)) AS VARCHAR)"
    return (f"(CASE WHEN {is_position(code)} THEN 'In flight near ' || {lat} || ', ' || {lon} "
            f"WHEN {highlighted(code, prefix)} THEN '🇸🇪 ' || {base} ELSE {base} END)")


#: whole-row copies once
RECS = "recs AS (SELECT DISTINCT ON (fetch_seq) * FROM flight_records)"
#: latest version per (airport, feed, non-null id); null ids all kept
LATEST = (
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY airport, feed, fa_flight_id "
    "ORDER BY fetched_at DESC, fetch_seq DESC) AS rn_ FROM recs WHERE fa_flight_id IS NOT NULL), "
    "latest AS (SELECT * EXCLUDE (rn_) FROM ranked WHERE rn_ = 1 "
    "UNION ALL SELECT * FROM recs WHERE fa_flight_id IS NULL), "
    f"ev AS (SELECT *, {event_time()} AS effective_time FROM latest)"
)
ARCHIVE_CTES = f"WITH {RECS}, {LATEST}"


def daily_window_pred() -> str:
    now = AS_OF_SQL
    return (f"((feed IN ('arrivals','departures') AND effective_time BETWEEN {now} - INTERVAL 24 HOUR AND {now}) "
            f"OR (feed IN ('scheduled_arrivals','scheduled_departures') "
            f"AND effective_time BETWEEN {now} AND {now} + INTERVAL 24 HOUR))")


def history_window_pred(days: int = 10) -> str:
    now = AS_OF_SQL
    return f"(effective_time BETWEEN {now} - INTERVAL {days} DAY AND {now})"
