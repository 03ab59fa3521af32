"""Hand-written cases for the column functions (small rows built here, edge cases included).

Idents, tails, codes and times below are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightlens.functions import display as D
from flightlens.functions import times as T

UTC = dt.timezone.utc


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_instant_accepts_only_iso_with_zone(spark):
    cases = {
        "2025-03-20T05:40:00Z": dt.datetime(2025, 3, 20, 5, 40),
        "2025-03-20T05:40:00+00:00": dt.datetime(2025, 3, 20, 5, 40),
        "2025-03-20T05:40:00.000Z": dt.datetime(2025, 3, 20, 5, 40),
        "2025-03-20T05:40:00.5Z": dt.datetime(2025, 3, 20, 5, 40, 0, 500000),
        "2025-03-20T05:40:00+02:00": dt.datetime(2025, 3, 20, 3, 40),
        "2025-03-20T05:40:00-05:30": dt.datetime(2025, 3, 20, 11, 10),
        "2025-03-20T05:40:00.1234567Z": None, "2025-02-30T05:40:00Z": None, "2025-03-20T24:00:00Z": None,
        "1742201100": None, "n/a": None, "TBD": None, "": None, " 2025-03-20T05:40:00Z": None,
        "2025-03-20T05:40:00": None, "2025-03-20 05:40:00Z": None, "2025-03-20T05:40Z": None, None: None,
    }
    rows = one_column(spark, list(cases)).select("v", T.parse_instant("v").alias("t")).collect()
    assert {r.v: r.t for r in rows} == cases


@pytest.mark.parametrize("seconds,minutes,label", [
    (30, 0, "on time"), (90, 2, "on time"), (150, 2, "on time"), (270, 4, "on time"), (329, 5, "on time"),
    (330, 6, "+6 min"), (390, 6, "+6 min"), (-300, -5, "on time"), (-390, -6, "-6 min"), (None, None, "—")])
def test_delay_rounds_half_to_even(spark, seconds, minutes, label):
    base = dt.datetime(2026, 8, 6, 9, 0, tzinfo=UTC)
    actual = None if seconds is None else base + dt.timedelta(seconds=seconds)
    df = spark.createDataFrame([(base, actual)], "s timestamp, a timestamp")
    row = df.select(T.minutes_between("a", "s").alias("m")).select("m", D.delay_label("m").alias("l")).first()
    assert (row.m, row.l) == (minutes, label)


def test_gate_falls_back_to_runway_before_parsing(spark):
    # feed arrivals, scheduled_in 09:00; (actual_in, actual_on) -> (board actual, event time)
    cases = [("2026-08-06T10:05:00Z", "2026-08-06T10:00:00Z", "10:05", "10:05"),
             (None, "2026-08-06T10:00:00Z", "10:00", "10:00"),
             ("", "2026-08-06T10:00:00Z", "10:00", "10:00"),
             ("junk", "2026-08-06T10:00:00Z", None, "10:00"),
             (None, None, None, "09:00")]
    df = spark.createDataFrame(
        [("arrivals", a, b, "2026-08-06T09:00:00Z", None) for a, b, _, _ in cases],
        "feed string, actual_in string, actual_on string, scheduled_in string, scheduled_on string")
    df = df.withColumn("actual_out", F.lit(None).cast("string")).withColumn("actual_off", F.lit(None).cast("string")) \
        .withColumn("scheduled_out", F.lit(None).cast("string")).withColumn("scheduled_off", F.lit(None).cast("string"))
    out = df.select(F.date_format(T.side_instant("actual"), "HH:mm").alias("board"),
                    F.date_format(T.event_time(), "HH:mm").alias("event")).collect()
    assert [(r.board, r.event) for r in out] == [(c[2], c[3]) for c in cases]
    sched = df.withColumn("feed", F.lit("scheduled_arrivals")).select(F.date_format(T.event_time(), "HH:mm")).collect()
    assert {r[0] for r in sched} == {"09:00"}


REF = "struct<code:string,code_icao:string,name:string,city:string>"


@pytest.mark.parametrize("ref,label,lat,lon,hl", [
    (("EFHK", "EFHK", "Vantaa", "Helsinki"), "Helsinki (EFHK)", None, None, False),
    (("essa", None, "Arlanda", None), "\U0001F1F8\U0001F1EA Arlanda (essa)", None, None, True),
    (("", "EVRA", None, None), "EVRA", None, None, False),
    ((None, None, None, "Riga"), "Riga", None, None, False),
    (None, "Unknown", None, None, False),
    (("L 61.23456 14.98765", None, None, None), "In flight near 61.23, 14.99", 61.23456, 14.98765, False),
    (("L -33.9 -70", None, None, None), "In flight near -33.90, -70.00", -33.9, -70.0, False),
    (("L 0 0", None, None, None), "In flight near 0.00, 0.00", 0.0, 0.0, False),
    (("L -0.001 13.075", None, None, None), "In flight near 0.00, 13.08", -0.001, 13.075, False),
    (("l 1 2", None, None, None), "l 1 2", None, None, False),
    (("L .5 1", None, None, None), "L .5 1", None, None, False),
    (("L +1 2", None, None, None), "L +1 2", None, None, False),
    (("L 1 2\n", None, None, None), "L 1 2\n", None, None, False),
    (("LFPG", None, None, None), "LFPG", None, None, False),
])
def test_counterpart_label_position_and_highlight(spark, ref, label, lat, lon, hl):
    df = spark.createDataFrame([(ref, "ES")], f"r {REF}, prefix string")
    code = D.airport_code(F.col("r"))
    row = df.select(D.airport_label(F.col("r"), "prefix").alias("label"), D.position_latitude(code).alias("lat"),
                    D.position_longitude(code).alias("lon"), D.highlighted(code, "prefix").alias("hl")).first()
    assert (row.label, row.lat, row.lon, row.hl) == (label, lat, lon, hl)


@pytest.mark.parametrize("status,cancelled,diverted,css", [
    ("ARRIVED", False, False, "status-ok"), ("Arrived", True, True, "status-bad"),
    ("Arrived", False, True, "status-warn"), ("Cancelled", None, None, "status-bad"),
    ("Arrived / Gate Arrival", False, False, "status-neutral"), (" arrived ", False, False, "status-neutral"),
    (None, None, None, "status-neutral"), ("", None, None, "status-neutral")])
def test_status_class(spark, status, cancelled, diverted, css):
    df = spark.createDataFrame([(status, cancelled, diverted)], "status string, cancelled boolean, diverted boolean")
    assert df.select(D.status_class()).first()[0] == css


@pytest.mark.parametrize("utc,date,clock,board", [
    (dt.datetime(2026, 8, 5, 21, 30), "Thu 06 Aug", "00:30", "2026-08-06 00:30"),
    (dt.datetime(2026, 3, 29, 0, 59), "Sun 29 Mar", "02:59", "2026-03-29 02:59"),
    (dt.datetime(2026, 3, 29, 1, 0), "Sun 29 Mar", "04:00", "2026-03-29 04:00"),
    (dt.datetime(2026, 10, 25, 0, 30), "Sun 25 Oct", "03:30", "2026-10-25 03:30"),
    (dt.datetime(2026, 10, 25, 1, 30), "Sun 25 Oct", "03:30", "2026-10-25 03:30"),
    (None, "—", "—", "")])
def test_local_time_follows_zone_rules(spark, utc, date, clock, board):
    value = None if utc is None else utc.replace(tzinfo=UTC)
    df = spark.createDataFrame([(value, "Europe/Tallinn")], "t timestamp, z string")
    row = df.select(T.local_text("t", "z", T.DAY_PATTERN, "—"), T.local_text("t", "z", T.CLOCK_PATTERN, "—"),
                    T.local_text("t", "z", T.BOARD_PATTERN)).first()
    assert tuple(row) == (date, clock, board)


def test_registration_and_display_defaults(spark):
    df = spark.createDataFrame([("SE-ABC", "SE-ABC", None), ("XYZ1", "SE-XAA", ""), (None, "", "AT72"),
                                ("", "N1", None)], "ident string, registration string, aircraft_type string")
    shown = D.dash_if_missing("ident")
    rows = df.select(shown, D.registration_text("registration", shown), D.dash_if_missing("aircraft_type"),
                     D.unknown_if_null("ident")).collect()
    assert [tuple(r) for r in rows] == [("SE-ABC", "—", "—", "SE-ABC"), ("XYZ1", "SE-XAA", "—", "XYZ1"),
                                        ("—", "—", "AT72", "Unknown"), ("—", "N1", "—", "")]
