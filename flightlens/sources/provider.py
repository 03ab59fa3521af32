"""Fetching the provider's paged responses for planned ranges, on the executors.

The provider answers one (hub, feed, start, end) question with a chain of
pages linked by ``links.next``.  ``range_ingest`` spreads the planned ranges
over ``concurrency`` tasks (which also caps the load on the provider); each
task follows every range's chain to the end with a caller-supplied page
reader.  A page that cannot be fetched raises, Spark retries the task, and
if it keeps failing the whole run fails, so no range is silently skipped.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.common import Instant, instant_lit
from flightlens.operators.ordering import number_rows
from flightlens.sources.pages import is_valid_page

#: reader(airport, feed, start_text, end_text, cursor) -> (body, next_cursor or None)
PageReader = Callable[[str, str, str, str, str | None], tuple[str, str | None]]

LANDED_SCHEMA = ("airport string, feed string, range_start timestamp, range_end timestamp, page_seq long, "
                 "fetched_at timestamp, body string")


def range_text(ts: pd.Timestamp) -> str:
    """A range bound as the provider expects it: UTC, seconds, trailing Z."""
    t = pd.Timestamp(ts)
    t = t.tz_localize("UTC") if t.tzinfo is None else t.tz_convert("UTC")
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


def range_ingest(plan: DataFrame, make_reader: Callable[[], PageReader], concurrency: int = 8) -> DataFrame:
    """Every page of every planned range (``airport, feed, range_start, range_end``).

    ``make_reader`` is called once per task on the executor, so a client
    with its own connection or credentials is built where it is used.
    """
    ranges = plan.select("airport", "feed", "range_start", "range_end").repartition(concurrency)
    # the fetch loop travels with the task, so executors need not have this package installed
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = make_reader()
        columns = ["airport", "feed", "range_start", "range_end", "page_seq", "fetched_at", "body"]
        for batch in batches:
            for row in batch.itertuples(index=False):
                start, end = range_text(row.range_start), range_text(row.range_end)
                cursor, seq = None, 0
                while True:
                    body, cursor = reader(row.airport, row.feed, start, end, cursor)
                    yield pd.DataFrame([(row.airport, row.feed, row.range_start, row.range_end, seq,
                                         pd.Timestamp(dt.datetime.now(dt.timezone.utc)), body)], columns=columns)
                    seq += 1
                    if cursor is None:
                        break

    return ranges.mapInPandas(fetch, LANDED_SCHEMA)


def next_link(body: str) -> str | None:
    """The ``links.next`` cursor of a page body, or None on the last page."""
    import json
    try:
        links = json.loads(body).get("links") or {}
    except (ValueError, AttributeError):
        return None
    return links.get("next") if isinstance(links, dict) else None


def answered_pages(plan: DataFrame, answers: DataFrame) -> DataFrame:
    """Every page of every planned range (``airport, feed, range_start, range_end``) from saved ``answers``.

    An answer's pages are numbered from 0 and end with the first one that links to no other.  Pages behind it
    belong to an older, longer answer and are left out.  A range without an answer, a page that is missing or
    one whose body is broken fails the run: no range is silently skipped.  Copies of a page count once.
    """
    key = ["airport", "feed", "range_start", "range_end"]
    asked = plan.select(*key).distinct()
    pages = answers.dropDuplicates([*key, "page"])
    linked = F.get_json_object("body", "$.links.next").isNotNull()
    ends = pages.groupBy(*key).agg(F.min(F.when(~linked, F.col("page"))).alias("last"))
    found = asked.join(ends, key, "left").join(pages, key, "left")
    found = found.where(F.col("last").isNull() | F.col("page").isNull() | (F.col("page") <= F.col("last")))
    whole = found.groupBy(*key).agg(F.count("page").alias("pages"), F.max("last").alias("last"), F.bool_and(is_valid_page()).alias("valid"))
    sound = F.coalesce(F.col("valid") & (F.col("pages") == F.col("last") + 1), F.lit(False))
    name = F.concat_ws(" ", "airport", "feed", F.col("range_start").cast("string"), F.col("range_end").cast("string"))
    failed = F.raise_error(F.concat(F.lit("no whole answer for "), name)).cast("boolean")
    whole = whole.where(F.when(sound, F.lit(True)).otherwise(failed)).select(*key)
    return found.join(whole, key).select(*key, F.col("page").alias("page_seq"), "body")


def as_landed_pages(fetched: DataFrame, fetched_at: Instant | None = None, first_page_id: int = 0) -> DataFrame:
    """Fetched pages shaped like the landed page table.

    Page ids count up from ``first_page_id`` in the order of range and page number, so a repeated task gives every
    page the same id again.  ``fetched_at`` is the instant of the run, unless the pages carry their own.
    """
    rows = fetched if fetched_at is None else fetched.withColumn("fetched_at", instant_lit(fetched_at))
    order = [F.col(c).asc_nulls_first() for c in ("airport", "feed", "range_start", "range_end", "page_seq")]
    numbered = number_rows(rows, [], order, name="n")
    return numbered.select((F.col("n") - 1 + F.lit(first_page_id)).cast("bigint").alias("page_id"),
                           "airport", "feed", "fetched_at", "page_seq", "body")
