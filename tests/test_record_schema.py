"""The stored schema of landed records only widens, and flattened records follow it.

Pages below are made up for the test."""

import datetime as dt
import json

from flightlens.schemas import FETCH_PAGES
from flightlens.session import work_path
from flightlens.sources import pages as P
from flightlens.sources import record_schema as RS
from flightlens.sources import store

DAY = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def pages(spark, *landed):
    """A page per (number, day, records)."""
    return spark.createDataFrame([(n, "H", "arrivals", DAY + dt.timedelta(days=day), 0, json.dumps({"arrivals": records}))
                                  for n, day, records in landed], FETCH_PAGES)


def schema_of(df):
    return {r.path: (r.type, r.records, r.first_seen.day) for r in df.collect()}


def test_schema_widens_and_keeps_stored_records(spark):
    base = work_path(spark, "schema-test")
    first = pages(spark, (1, 3, [{"id": "a", "miles": 5, "origin": {"code": "X"}, "gate": None, "codes": [1, 2]}, {"id": "b", "origin": None}]))
    assert schema_of(RS.add_pages(spark, base, first.union(first))) == {
        "id": ("string", 2, 4), "miles": ("long", 1, 4), "origin": ("null", 0, 4), "origin.code": ("string", 1, 4),
        "gate": ("null", 0, 4), "codes": ("list", 1, 4)}
    slices = store.slices_of(spark, base, "records")
    # a new field, and one that differs from another in case only: the stored records stay as they are
    more = first.union(pages(spark, (2, 1, [{"id": "c", "ID": True, "tail": {"no": "T1"}}])))
    found = schema_of(RS.add_pages(spark, base, more))
    assert found["ID"] == ("boolean", 1, 2) and found["tail.no"] == ("string", 1, 2) and found["id"] == ("string", 3, 2)
    assert "tail" not in found and found["miles"] == ("long", 1, 4)
    assert slices.items() <= store.slices_of(spark, base, "records").items()
    # wider types: the stored records are written again
    found = schema_of(RS.add_pages(spark, base, pages(spark, (3, 5, [{"id": 7, "miles": 2.5, "gate": False}, {"codes": "none"}]))))
    assert found["miles"] == ("double", 2, 2 + 2) and found["id"] == ("string", 4, 2)
    assert found["gate"] == ("boolean", 1, 4) and found["codes"] == ("string", 2, 4)
    rows = {(r.page_id, r.position): r.asDict() for r in RS.read_records(spark, base).collect()}
    assert len(rows) == 5
    assert (rows[1, 0]["miles"], rows[1, 0]["origin.code"], rows[1, 0]["codes"], rows[1, 0]["gate"]) == (5.0, "X", "[1, 2]", None)
    assert (rows[2, 0]["ID~2"], rows[2, 0]["id"], rows[2, 0]["tail.no"]) == (True, "c", "T1")
    assert (rows[3, 0]["id"], rows[3, 0]["miles"], rows[3, 0]["gate"], rows[3, 1]["codes"]) == ("7", 2.5, False, "none")


def test_page_order_does_not_matter(spark):
    landed = [(1, 0, [{"a": 1, "b": {"c": []}}]), (2, 1, [{"a": 1.5, "b": None}]), (3, 2, [{"a": None, "b": {"c": "x", "d": 2**70}}])]
    one, two = work_path(spark, "schema-test"), work_path(spark, "schema-test")
    for page in landed:
        forward = RS.add_pages(spark, one, pages(spark, page))
    for page in reversed(landed):
        backward = RS.add_pages(spark, two, pages(spark, page))
    expected = {"a": ("double", 2, 1), "b": ("null", 0, 1), "b.c": ("string", 2, 1), "b.d": ("long", 1, 3)}
    assert schema_of(forward) == schema_of(backward) == expected
    assert {r["b.d"] for r in RS.read_records(spark, one).collect()} == {None}


def test_no_pages_give_an_empty_schema(spark):
    base = work_path(spark, "schema-test")
    assert RS.add_pages(spark, base, spark.createDataFrame([], FETCH_PAGES)).count() == 0
    assert RS.read_records(spark, base).columns == ["page_id", "position", "airport", "feed"]


def test_flattened_fields_keep_their_values(spark):
    landed = pages(spark, (1, 0, [{"id": "a", "miles": 5, "origin": {"code": "X", "place": {"city": "Y"}}, "codes": ["p", "q"]}, {"id": "b"}]))
    first, second = sorted(P.flatten_records(P.page_records(landed)).collect(), key=lambda r: r.position)
    assert (first["id"], first["miles"], first["origin.code"], first["origin.place.city"], first["codes"]) == ("a", 5, "X", "Y", ["p", "q"])
    assert second["id"] == "b" and second["miles"] is None and second["origin.place.city"] is None
