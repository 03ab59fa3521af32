"""Merges by event date, the change log, runs that follow one another, and streams that stop and start again.

Flights, pages and requests below are made up for the tests."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from flightlens.operators import revisions
from flightlens.plans import  synced
from flightlens.schemas import FETCH_PAGES, FLIGHT_RECORDS
from flightlens.session import work_path
from flightlens.streaming import pages as S

START = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def at(day, hour=0):
    return START + dt.timedelta(days=day, hours=hour)


def flight(number, fetched, event_day=None, flight_id=None, **fields):
    """A record version of hub H's arrivals."""
    row = dict.fromkeys(FLIGHT_RECORDS.fieldNames()) | {"fetch_seq": number, "airport": "H", "feed": "arrivals", "fetched_at": fetched,
                                                        "fa_flight_id": flight_id, "ident": f"F{number}"} | fields
    if event_day is not None:
        row["actual_in"] = f"2025-04-{event_day + 1:02d}T12:00:00Z"
    return tuple(row.values())


def page(number, fetched, *records):
    return (number, "H", "arrivals", fetched, 0, json.dumps({"arrivals": list(records)}))


def test_timeline_has_no_gaps_and_no_overlaps(spark):
    """One flight with most of the versions, so that its periods reach over several slices."""
    chance = random.Random(9)
    rows = [flight(i, at(0, chance.randrange(900)), None, chance.choice(["", "", "", "x", "y"]), status=chance.choice(["a", "b", None])) for i in range(2000)]
    periods = revisions.flight_timeline(spark.createDataFrame(rows, FLIGHT_RECORDS).repartition(5)).orderBy("fa_flight_id", "valid_from").collect()
    for before, after in zip(periods, [*periods[1:], None], strict=True):
        if after is None or after.fa_flight_id != before.fa_flight_id:
            assert before.valid_to is None
        else:
            assert before.valid_from < before.valid_to == after.valid_from and before.status != after.status


def test_idless_versions_join_their_only_flight_and_all_are_counted(spark):
    time = {"scheduled_in": "2025-04-02T10:00:00Z"}
    other = {"scheduled_in": "2025-04-03T10:00:00+00:00"}
    rows = [flight(1, at(1), flight_id="a", **time, ident="X"), flight(2, at(2), flight_id="", **time, ident="X"), flight(2, at(2), flight_id="", **time, ident="X"),
            flight(3, at(1), flight_id="b", **other, ident="X"), flight(4, at(1), flight_id="c", **other, ident="X"), flight(5, at(1), **other, ident="X"),
            flight(6, at(3), **other, ident="X"), flight(7, at(1), **time, ident=None), flight(8, at(1), ident="X")]
    found = {(r.fetch_seq, r.fa_flight_id, r.versions, r.idless) for r in revisions.match_idless(spark.createDataFrame(rows, FLIGHT_RECORDS)).collect()}
    assert found == {(2, "a", 2, 1), (3, "b", 1, 0), (4, "c", 1, 0), (6, None, 2, 2), (7, None, 1, 1), (8, None, 1, 1)}


def test_alerts_survive_restarts_replays_and_late_pages(spark, tmp_path):
    cancelled = {"fa_flight_id": "a", "status": "Cancelled", "ident": "late"}
    batches = [[page(3, at(3), cancelled, {"fa_flight_id": "b", "diverted": True})], [page(3, at(3), cancelled)],
               [page(1, at(1), cancelled | {"ident": "first"}, {"fa_flight_id": "known", "cancelled": True}, {"cancelled": True})]]
    records = spark.createDataFrame([flight(1, at(0), flight_id="known", cancelled=True), flight(2, at(0), flight_id="b", cancelled=True)], FLIGHT_RECORDS)
    landing, base = str(tmp_path / "pages"), work_path(spark, "alerts-test")
    for rows in batches:  # each run starts anew from the saved progress
        spark.createDataFrame(rows, FETCH_PAGES).write.mode("append").parquet(landing)
        stream = S.page_stream(spark, landing, replays=True)
        alerts = S.run_disruption_alerts(spark, stream, records, f"{base}/state", f"{base}/checkpoint").collect()
    assert {(r.fa_flight_id, r.alert, r.alerted_at.day, r.ident) for r in alerts} == {("a", "cancelled", 2, "first"), ("b", "diverted", 4, None)}


def test_second_report_finds_new_airports_in_the_dimension(spark, sf0001):
    from flightlens.sources import tables
    base = work_path(spark, "routes-test")
    read = {n: tables.read_table(spark, sf0001, n) for n in ("flight_records", "hubs", "airport_dim", "airport_catalogue")}
    run = lambda: {tuple(r[:3]): r for r in synced.history_routes(spark, base, read["flight_records"], read["hubs"], read["airport_dim"],
                                                                 read["airport_catalogue"], "2025-04-12T00:00:00Z").collect()}
    first, second = run(), run()
    assert first.keys() == second.keys()
    assert {r.located_by for r in first.values()} == {"position", "dim", "catalogue"} and {r.located_by for r in second.values()} == {"position", "dim"}
    assert all((first[k].latitude, first[k].details) == (second[k].latitude, second[k].details) for k in first)
