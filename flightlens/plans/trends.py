"""Jobs that measure punctuality, late records and estimates over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import trends as TR
from flightlens.plans import duckdb_sql as Q
from flightlens.plans.archive import _MERGE
from flightlens.session import use_utc
from flightlens.sources import merge as M
from flightlens.sources import pages as P
from flightlens.sources import tables


def route_punctuality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time shares per route and week, and their change, to see routes getting worse."""
    use_utc(spark)
    return TR.route_punctuality(tables.flight_records(spark, data_dir), tables.hubs(spark, data_dir))


def _share(feed: str) -> str:
    return f"avg(CASE WHEN feed = '{feed}' THEN (d BETWEEN -5 AND 5)::INTEGER END) AS {feed}_on_time"


def _change(feed: str) -> str:
    return (f"{feed}_on_time - last_value({feed}_on_time IGNORE NULLS) OVER (PARTITION BY airport, code ORDER BY week_start ROWS BETWEEN "
            f"UNBOUNDED PRECEDING AND 1 PRECEDING) AS {feed}_change")


ROUTE_PUNCTUALITY_TREND_SQL = (
    f"{Q.ARCHIVE_CTES}, m AS (SELECT airport, feed, {Q.code_of(Q.counterpart())} AS code, {Q.side_ts('actual')} AS a, "
    f"{Q.delay(Q.side_ts('actual'), Q.side_ts('scheduled'))} AS d FROM latest WHERE feed IN ('arrivals', 'departures')), w AS (SELECT "
    "airport, code, CAST(date_trunc('week', timezone(h.time_zone, a)) AS DATE) AS week_start, count(*) FILTER (WHERE feed = 'arrivals') AS "
    f"arrivals, {_share('arrivals')}, count(*) FILTER (WHERE feed = 'departures') AS departures, {_share('departures')} FROM m JOIN hubs h "
    "USING (airport) WHERE code <> '' AND d IS NOT NULL GROUP BY ALL) SELECT airport, code, week_start, arrivals, arrivals_on_time, "
    f"{_change('arrivals')}, departures, departures_on_time, {_change('departures')} FROM w")


def refetch_buffer_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the refetch buffer must be to catch 99% of flights, and what two days catch."""
    use_utc(spark)
    records = M.landed_versions(tables.flight_records(spark, data_dir), [])
    return TR.refetch_buffer_need(records.unionByName(M.page_versions(P.distinct_pages(tables.fetch_pages(spark, data_dir)), [])))


REFETCH_BUFFER_NEED_SQL = (
    f"{_MERGE}, a AS (SELECT airport, feed, fa_flight_id, fetched_at FROM recs UNION ALL SELECT airport, feed, fa_flight_id, fetched_at "
    "FROM p), e AS (SELECT airport, feed, fa_flight_id, min(fetched_at) AS f FROM a WHERE feed IN ('arrivals', 'departures') AND "
    "fa_flight_id IS NOT NULL GROUP BY ALL), g AS (SELECT e.airport, e.feed, greatest(0, epoch_us(e.f) - epoch_us(n.t)) AS lag FROM e JOIN n "
    "USING (airport, feed, fa_flight_id) WHERE n.t IS NOT NULL), r AS (SELECT *, row_number() OVER (PARTITION BY airport, feed ORDER BY lag) "
    "AS i, count(*) OVER (PARTITION BY airport, feed) AS n FROM g) SELECT airport, feed, count(*) AS flights, avg((lag <= "
    "172800000000)::INTEGER) AS caught, CAST(ceil(min(lag) FILTER (WHERE i * 100 >= n * 99) / 3600000000.0) AS BIGINT) AS buffer_hours FROM r "
    "GROUP BY ALL")


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far estimated and scheduled times were off, by hours before the event."""
    use_utc(spark)
    return TR.estimate_accuracy(tables.flight_records(spark, data_dir))


_DIRECTION = "CASE WHEN feed IN ('arrivals', 'scheduled_arrivals') THEN 'arrival' ELSE 'departure' END AS direction"
ESTIMATE_ACCURACY_SQL = (
    f"{Q.ARCHIVE_CTES}, a AS (SELECT airport, {_DIRECTION}, fa_flight_id, {Q.side_ts('actual')} AS t FROM latest WHERE feed IN ('arrivals', "
    f"'departures') AND fa_flight_id <> ''), v AS (SELECT airport, {_DIRECTION}, fa_flight_id, fetched_at, {Q.side_ts('estimated')} AS e, "
    f"{Q.side_ts('scheduled')} AS s FROM recs) SELECT airport, direction, CAST(floor((epoch_us(t) - epoch_us(fetched_at)) / 3600000000.0) AS "
    "BIGINT) AS hours_ahead, count(*) AS forecasts, avg(abs(epoch_us(e) - epoch_us(t)) / 60000000.0) AS estimated_error, avg(abs(epoch_us(s) - "
    "epoch_us(t)) / 60000000.0) AS scheduled_error FROM v JOIN a USING (airport, direction, fa_flight_id) WHERE fetched_at < t AND e IS NOT "
    "NULL AND s IS NOT NULL GROUP BY ALL")
