"""Latest-version rules, the balanced row numbering and the page merge.

Flight ids, hubs and statuses below are made up for the test."""

import datetime as dt
from collections import Counter
from flightlens.operators.versions import latest_versions, merge_page_records

SCHEMA = "fetch_seq long, airport string, feed string, fetched_at timestamp, fa_flight_id string, status string"
T0 = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def test_latest_version_rules(spark):
    rows = [
        (1, "XA", "arrivals", at(1), "F1", "Scheduled"),
        (2, "XA", "arrivals", at(2), "F1", None),            # later copy with null status wins whole
        (3, "XA", "departures", at(1), "F1", "x"),          # same id in another feed: its own row
        (4, "XA", "arrivals", at(1), None, "a"),            # null ids are all kept
        (5, "XA", "arrivals", at(2), None, "a"),
        (6, "XA", "arrivals", at(1), "", "e1"),              # empty id is an ordinary key
        (7, "XA", "arrivals", at(2), "", "e2"),
        (8, "XA", "arrivals", at(3), "F2", "s1"),            # same fetch time: larger fetch_seq wins
        (9, "XA", "arrivals", at(3), "F2", "s2"),
        (9, "XA", "arrivals", at(3), "F2", "s2"),            # whole-row copy
        (4, "XA", "arrivals", at(1), None, "a"),             # copy of a null-id row
        (10, "XB", "arrivals", at(1), "F1", "other hub"),
    ]
    out = latest_versions(spark.createDataFrame(rows, SCHEMA))
    got = sorted((r.fetch_seq, r.status) for r in out.collect())
    assert got == [(2, None), (3, "x"), (4, "a"), (5, "a"), (7, "e2"), (9, "s2"), (10, "other hub")]
    again = latest_versions(out)
    assert sorted(r.fetch_seq for r in again.collect()) == [2, 3, 4, 5, 7, 9, 10]


def test_merge_page_records_ties_and_replays(spark):
    cols = "airport string, feed string, fa_flight_id string, fetched_at timestamp, seq long, position int, ident string"
    old = spark.createDataFrame([("XA", "arrivals", "F1", at(1), 10, None, "old"),
                                 ("XA", "arrivals", "F2", at(5), 11, None, "old newer"),
                                 ("XA", "arrivals", None, at(1), 12, None, "null id")], cols)
    new = spark.createDataFrame([("XA", "arrivals", "F1", at(1), 500, 0, "page tie"),
                                 ("XA", "arrivals", "F1", at(1), 500, 1, "page tie later position"),
                                 ("XA", "arrivals", "F2", at(2), 501, 0, "older page"),
                                 ("XA", "arrivals", None, at(3), 502, 0, "page null id")], cols)
    merged = merge_page_records(old, new)
    got = sorted((r.fa_flight_id or "-", r.ident, r.source) for r in merged.collect())
    assert got == [("-", "null id", "records"), ("-", "page null id", "pages"),
                   ("F1", "page tie later position", "pages"), ("F2", "old newer", "records")]
    replay = merge_page_records(merged, new)
    assert Counter(tuple(r) for r in replay.collect()) == Counter(tuple(r) for r in merged.collect())
