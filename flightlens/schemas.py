"""Declared schemas of the tables flightlens reads and writes.

Readers always pass these schemas, so a file with extra columns still reads
and an absent table reads as a typed empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import types as T

from flightlens.config import ARCHIVE_TIME_FIELDS, TIME_FIELDS

S, L, B, D, TS = T.StringType(), T.LongType(), T.BooleanType(), T.DoubleType(), T.TimestampType()

AIRPORT_REF = T.StructType([
    T.StructField("code", S), T.StructField("code_icao", S),
    T.StructField("name", S), T.StructField("city", S),
])

#: the fields of one provider flight record (times as text, as sent)
RECORD_FIELDS = T.StructType(
    [T.StructField("fa_flight_id", S), T.StructField("ident", S), T.StructField("registration", S),
     T.StructField("aircraft_type", S), T.StructField("status", S),
     T.StructField("cancelled", B), T.StructField("diverted", B),
     T.StructField("origin", AIRPORT_REF), T.StructField("destination", AIRPORT_REF)]
    + [T.StructField(f, S) for f in TIME_FIELDS]
)

#: one row per landed version of a flight record
FLIGHT_RECORDS = T.StructType(
    [T.StructField("fetch_seq", L), T.StructField("airport", S), T.StructField("feed", S),
     T.StructField("fetched_at", TS)]
    + list(RECORD_FIELDS.fields)
    + [T.StructField("extra_fields", S)]
)

#: one row per landed provider response page
FETCH_PAGES = T.StructType([
    T.StructField("page_id", L), T.StructField("airport", S), T.StructField("feed", S),
    T.StructField("fetched_at", TS), T.StructField("page_seq", L), T.StructField("body", S),
])

#: the provider's answers to range requests, one row per page
PROVIDER_PAGES = T.StructType([
    T.StructField("airport", S), T.StructField("feed", S), T.StructField("range_start", TS),
    T.StructField("range_end", TS), T.StructField("page", L), T.StructField("body", S),
])

FETCH_REQUESTS = T.StructType([
    T.StructField("request_id", L), T.StructField("airport", S), T.StructField("feed", S),
    T.StructField("window_start", TS), T.StructField("window_end", TS),
    T.StructField("buffer_seconds", L), T.StructField("requested_at", TS),
])

COVERAGE = T.StructType([
    T.StructField("airport", S), T.StructField("feed", S),
    T.StructField("covered_start", TS), T.StructField("covered_end", TS),
])

AIRPORT_CATALOGUE = T.StructType([
    T.StructField("code", S), T.StructField("code_iata", S), T.StructField("name", S),
    T.StructField("city", S), T.StructField("country_code", S),
    T.StructField("latitude", D), T.StructField("longitude", D), T.StructField("time_zone", S),
])

AIRPORT_DIM = T.StructType([
    T.StructField("code", S), T.StructField("latitude", D), T.StructField("longitude", D),
])

HUBS = T.StructType([
    T.StructField("airport", S), T.StructField("time_zone", S), T.StructField("highlight_prefix", S),
    T.StructField("history_days", L), T.StructField("lookback_limit_days", L),
    T.StructField("lookahead_limit_days", L),
])

TABLES: dict[str, T.StructType] = {
    "flight_records": FLIGHT_RECORDS,
    "fetch_pages": FETCH_PAGES,
    "fetch_requests": FETCH_REQUESTS,
    "provider_pages": PROVIDER_PAGES,
    "coverage": COVERAGE,
    "airport_catalogue": AIRPORT_CATALOGUE,
    "airport_dim": AIRPORT_DIM,
    "hubs": HUBS,
}

#: the stored archive: one row per kept record version, times parsed
ARCHIVE = T.StructType(
    [T.StructField("airport", S), T.StructField("feed", S), T.StructField("fa_flight_id", S),
     T.StructField("ident", S), T.StructField("fetched_at", TS), T.StructField("fetch_seq", L),
     T.StructField("raw", S)]
    + [T.StructField(f, TS) for f in ARCHIVE_TIME_FIELDS]
    + [T.StructField("effective_time", TS), T.StructField("event_date", T.DateType())]
)

#: the lists a response page may carry, each element kept as JSON text
PAGE_LISTS = T.StructType([T.StructField(f, T.ArrayType(S)) for f in
                           ("arrivals", "departures", "scheduled_arrivals", "scheduled_departures")])
