"""From planned ranges over the provider's pages to the archive.  The answers are made up for the tests."""

import datetime as dt
import json

import pytest

from flightlens.plans import ingest
from flightlens.schemas import  PROVIDER_PAGES
from flightlens.sources import pages as P
from flightlens.sources import provider

PLAN = "airport string, feed string, range_start timestamp, range_end timestamp"


def day(n):
    return dt.datetime(2025, 4, n, tzinfo=dt.timezone.utc)


def body(link, *idents):
    records = [{"fa_flight_id": i, "ident": i, "actual_in": "2025-04-03T10:00:00Z"} for i in idents]
    return json.dumps({"arrivals": records, "links": link and {"next": link}})


WHOLE = [(0, body("/1", "a", "b")), (1, json.dumps({"links": {"next": "/2"}})), (1, json.dumps({"links": {"next": "/2"}})),
         (2, body(None, "c")), (3, body(None, "left over"))]


def answers(spark, pages, end=5):
    return spark.createDataFrame([("H", "arrivals", day(1), day(end), n, text) for n, text in pages], PROVIDER_PAGES)


def plan(spark, end=5):
    return spark.createDataFrame([("H", "arrivals", day(1), day(end))] * 2, PLAN)


def test_links_are_followed_to_the_end(spark):
    found = provider.answered_pages(plan(spark), answers(spark, WHOLE)).collect()
    assert sorted(r.page_seq for r in found) == [0, 1, 2]


@pytest.mark.parametrize("pages", [[(0, body("/1", "a"))], [(0, body(None, "a")[:-5])], [(0, body("/1")), (1, "{"), (2, body(None))], []])
def test_a_failed_page_fails_the_run(spark, pages):
    with pytest.raises(Exception, match="no whole answer for H arrivals"):
        provider.answered_pages(plan(spark), answers(spark, pages)).collect()


def test_every_planned_range_has_its_pages(spark, sf0001):
    pages = ingest.range_ingest(spark, sf0001)
    assert pages.count() == pages.select("page_id").distinct().count() > 0 and P.page_records(pages).count() > 0
    large = spark.createDataFrame([(2**40 + i, "H", "arrivals", day(1), 0, body(None, "a", "b")) for i in range(3)],
                                  "page_id long, airport string, feed string, fetched_at timestamp, page_seq long, body string")
    assert P.records_from_pages(large).select("fetch_seq").distinct().count() == 6
