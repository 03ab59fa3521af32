"""Archive, window, count, reconciliation and revision jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import counts as C
from flightlens.operators import revisions as R
from flightlens.operators import versions as V
from flightlens.operators import windows as W
from flightlens.operators.boards import history_rows as history_operator
from flightlens.operators.reconcile import classify_idents
from flightlens.plans import AS_OF
from flightlens.plans import duckdb_sql as Q
from flightlens.plans.boards import HISTORY_CTES
from flightlens.session import use_utc
from flightlens.sources import tables


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.flight_records(spark, data_dir)


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest fetched version per hub, feed and flight id; versions without an id all kept."""
    return V.latest_records(_records(spark, data_dir)).select("fetch_seq", "airport", "feed", "fa_flight_id",
                                                               "fetched_at")


LATEST_VERSION_SQL = f"{Q.ARCHIVE_CTES} SELECT fetch_seq, airport, feed, fa_flight_id, fetched_at FROM latest"


def window_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived latest versions whose event time lies in each request's window."""
    found = W.latest_in_requests(_records(spark, data_dir), tables.fetch_requests(spark, data_dir))
    return found.select("request_id", "fetch_seq", "effective_time")


WINDOW_FILTER_SQL = (f"{Q.ARCHIVE_CTES} SELECT r.request_id, e.fetch_seq, e.effective_time FROM ev e "
                     f"JOIN fetch_requests r ON e.airport = r.airport AND e.feed = r.feed "
                     f"AND e.effective_time BETWEEN r.window_start AND r.window_end")


def report_windows(spark: SparkSession, data_dir: str, now=AS_OF) -> DataFrame:
    """Request windows of the daily and history reports per hub and feed."""
    use_utc(spark)
    return W.report_windows(tables.hubs(spark, data_dir), now)


REPORT_WINDOWS_SQL = (
    f"SELECT airport, 'daily' AS report, f.feed, CASE WHEN f.live THEN {Q.AS_OF_SQL} - INTERVAL 24 HOUR "
    f"ELSE {Q.AS_OF_SQL} END AS window_start, CASE WHEN f.live THEN {Q.AS_OF_SQL} ELSE {Q.AS_OF_SQL} + "
    f"INTERVAL 24 HOUR END AS window_end, CASE WHEN f.live THEN 172800 ELSE 0 END::BIGINT AS buffer_seconds, "
    f"false AS clamped FROM hubs, (VALUES ('arrivals', true), ('departures', true), "
    f"('scheduled_arrivals', false), ('scheduled_departures', false)) f(feed, live) "
    f"UNION ALL SELECT airport, 'history', f.feed, {Q.AS_OF_SQL} - to_days(CAST(least(history_days, "
    f"lookback_limit_days) AS INTEGER)), {Q.AS_OF_SQL}, 172800::BIGINT, history_days > lookback_limit_days "
    f"FROM hubs, (VALUES ('arrivals'), ('departures')) f(feed)")


def feed_counts(spark: SparkSession, data_dir: str, now=AS_OF) -> DataFrame:
    """Flights in each of the four daily-report sections per hub, zeros included."""
    rows = W.latest_in_windows(_records(spark, data_dir), W.daily_windows(now))
    return C.feed_counts(rows, tables.hubs(spark, data_dir))


FEED_COUNTS_SQL = (
    f"{Q.ARCHIVE_CTES}, c AS (SELECT airport, feed, count(*) AS n FROM ev WHERE {Q.daily_window_pred()} "
    f"GROUP BY ALL) SELECT h.airport, f.feed, coalesce(c.n, 0)::BIGINT AS flights FROM hubs h CROSS JOIN "
    f"(VALUES ('arrivals'), ('departures'), ('scheduled_arrivals'), ('scheduled_departures')) f(feed) "
    f"LEFT JOIN c ON c.airport = h.airport AND c.feed = f.feed")


def ident_counts(spark: SparkSession, data_dir: str, now=AS_OF) -> DataFrame:
    """Distinct idents (null as one value) and rows per hub and feed over ten days."""
    return C.ident_counts(_records(spark, data_dir), now)


IDENT_COUNTS_SQL = (f"{Q.ARCHIVE_CTES} SELECT airport, feed, (count(DISTINCT ident) + max(CASE WHEN ident IS NULL "
                    f"THEN 1 ELSE 0 END))::BIGINT AS idents, count(*)::BIGINT AS rows FROM ev "
                    f"WHERE {Q.history_window_pred()} GROUP BY airport, feed")


def feed_reconciliation(spark: SparkSession, data_dir: str, now=AS_OF, days: int = 10) -> DataFrame:
    """Each ident of the window classed live only, scheduled only or both, per hub and direction."""
    rows = W.latest_in_windows(_records(spark, data_dir), W.trailing_windows(now, days), ["ident"])
    return classify_idents(rows)


FEED_RECONCILIATION_SQL = (
    f"{Q.ARCHIVE_CTES}, w AS (SELECT airport, CASE WHEN feed IN ('arrivals','scheduled_arrivals') THEN 'arrival' "
    f"ELSE 'departure' END AS direction, ident, feed IN ('arrivals','departures') AS live FROM ev "
    f"WHERE {Q.history_window_pred()}), g AS (SELECT airport, direction, ident, bool_or(live) AS l, "
    f"bool_or(NOT live) AS s FROM w GROUP BY airport, direction, ident) SELECT airport, direction, ident, "
    f"CASE WHEN l AND s THEN 'both' WHEN l THEN 'live_only' ELSE 'scheduled_only' END AS class FROM g")


def _ident_class(spark: SparkSession, data_dir: str, now, cls: str) -> DataFrame:
    return feed_reconciliation(spark, data_dir, now).where(F.col("class") == cls).select(
        "airport", "direction", "ident")


def idents_only_live(spark: SparkSession, data_dir: str, now=AS_OF) -> DataFrame:
    """Idents in a hub's live feed but not its schedule over ten days, per direction."""
    return _ident_class(spark, data_dir, now, "live_only")


def idents_only_scheduled(spark: SparkSession, data_dir: str, now=AS_OF) -> DataFrame:
    """Idents in a hub's schedule but never in its live feed over ten days, per direction."""
    return _ident_class(spark, data_dir, now, "scheduled_only")


def idents_in_both(spark: SparkSession, data_dir: str, now=AS_OF) -> DataFrame:
    """Idents in both a hub's live feed and its schedule over ten days, per direction."""
    return _ident_class(spark, data_dir, now, "both")


def _sets_sql(op: str, left: str, right: str) -> str:
    def side(live: bool) -> str:
        feeds = "('arrivals','departures')" if live else "('scheduled_arrivals','scheduled_departures')"
        return (f"SELECT airport, CASE WHEN feed IN ('arrivals','scheduled_arrivals') THEN 'arrival' "
                f"ELSE 'departure' END AS direction, ident FROM ev WHERE feed IN {feeds} "
                f"AND {Q.history_window_pred()}")
    return f"{Q.ARCHIVE_CTES} ({side(left == 'live')}) {op} ({side(right == 'live')})"


IDENTS_ONLY_LIVE_SQL = _sets_sql("EXCEPT", "live", "scheduled")
IDENTS_ONLY_SCHEDULED_SQL = _sets_sql("EXCEPT", "scheduled", "live")
IDENTS_IN_BOTH_SQL = _sets_sql("INTERSECT", "live", "scheduled")


def traffic_summary(spark: SparkSession, data_dir: str, now=AS_OF) -> DataFrame:
    """Arrivals, departures, distinct origins and destinations per hub over ten days."""
    hubs = tables.hubs(spark, data_dir)
    return C.traffic_summary(history_operator(_records(spark, data_dir), hubs, now), hubs)


TRAFFIC_SUMMARY_SQL = (
    f"{HISTORY_CTES}, s AS (SELECT airport, count(*) FILTER (WHERE direction = 'arrival') AS a, "
    f"count(*) FILTER (WHERE direction = 'departure') AS d, count(DISTINCT other_code) FILTER "
    f"(WHERE direction = 'arrival') AS o, count(DISTINCT other_code) FILTER (WHERE direction = 'departure') AS t "
    f"FROM histd GROUP BY airport) SELECT h.airport, coalesce(a, 0)::BIGINT AS arrivals, coalesce(d, 0)::BIGINT "
    f"AS departures, coalesce(o, 0)::BIGINT AS origins, coalesce(t, 0)::BIGINT AS destinations FROM hubs h "
    f"LEFT JOIN s USING (airport)")

_LIVE = (f"mv AS (SELECT fetch_seq, airport, feed, fa_flight_id, cancelled, registration, "
         f"CASE WHEN feed = 'arrivals' THEN 'arrival' ELSE 'departure' END AS direction, "
         f"{Q.side_ts('scheduled')} AS scheduled, {Q.side_ts('actual')} AS actual FROM latest "
         f"WHERE feed IN ('arrivals','departures')), "
         f"mvd AS (SELECT *, {Q.delay('actual', 'scheduled')} AS delay FROM mv)")
LIVE_CTES = f"{Q.ARCHIVE_CTES}, {_LIVE}"


def hub_punctuality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub, local day and direction: flights, on time, late, early, unknown, cancelled."""
    return C.hub_punctuality_daily(_records(spark, data_dir), tables.hubs(spark, data_dir))


HUB_PUNCTUALITY_DAILY_SQL = (
    f"{LIVE_CTES} SELECT m.airport, CAST(timezone(h.time_zone, coalesce(actual, scheduled)) AS DATE) AS local_date, "
    f"direction, count(*)::BIGINT AS flights, count(*) FILTER (WHERE delay BETWEEN -5 AND 5)::BIGINT AS on_time, "
    f"count(*) FILTER (WHERE delay > 5)::BIGINT AS late, count(*) FILTER (WHERE delay < -5)::BIGINT AS early, "
    f"count(*) FILTER (WHERE delay IS NULL)::BIGINT AS unknown, count(*) FILTER (WHERE cancelled)::BIGINT "
    f"AS cancelled FROM mvd m JOIN hubs h USING (airport) WHERE coalesce(actual, scheduled) IS NOT NULL "
    f"GROUP BY ALL")


def hourly_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals and departures per hub in one-hour windows of actual time."""
    return C.hourly_movements(_records(spark, data_dir)).select("airport", "hour_start", "arrivals",
                                                                 "departures", "movements")


HOURLY_MOVEMENTS_SQL = (
    f"{LIVE_CTES}, hm AS (SELECT airport, date_trunc('hour', actual) AS hour_start, "
    f"count(*) FILTER (WHERE direction = 'arrival')::BIGINT AS arrivals, count(*) FILTER (WHERE direction = "
    f"'departure')::BIGINT AS departures FROM mvd WHERE actual IS NOT NULL GROUP BY ALL) "
    f"SELECT airport, hour_start, arrivals, departures, arrivals + departures AS movements FROM hm")


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest one-hour windows of each hub by actual movements."""
    return C.busiest_hours(C.hourly_movements(_records(spark, data_dir)))


BUSIEST_HOURS_SQL = (
    f"WITH h AS ({HOURLY_MOVEMENTS_SQL}), r AS (SELECT airport, CAST(row_number() OVER (PARTITION BY airport "
    f"ORDER BY movements DESC, hour_start) AS INTEGER) AS rank, hour_start, movements FROM h) "
    f"SELECT * FROM r WHERE rank <= 3")


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live versions landed more than the two-day refetch buffer after their event."""
    return R.late_landings(_records(spark, data_dir))


LATE_LANDINGS_SQL = (
    f"WITH {Q.RECS}, l AS (SELECT fetch_seq, airport, feed, fa_flight_id, fetched_at, {Q.event_time()} AS event_time "
    f"FROM recs WHERE feed IN ('arrivals','departures')), f AS (SELECT airport, feed, fa_flight_id, "
    f"min(fetched_at) AS ff FROM recs WHERE feed IN ('arrivals','departures') AND fa_flight_id IS NOT NULL "
    f"GROUP BY ALL), x AS (SELECT l.*, CAST(floor((epoch_us(fetched_at) - epoch_us(event_time)) / 1000000.0) "
    f"AS BIGINT) AS lag_seconds FROM l) SELECT x.fetch_seq, x.airport, x.feed, x.fa_flight_id, x.event_time, "
    f"x.fetched_at, x.lag_seconds, (x.fa_flight_id IS NULL OR x.fetched_at <= f.ff) AS first_seen FROM x "
    f"LEFT JOIN f ON f.airport = x.airport AND f.feed = x.feed AND f.fa_flight_id = x.fa_flight_id "
    f"WHERE lag_seconds > 172800")


def flight_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight and feed: versions landed, first and last fetch, status changes, final status."""
    return R.flight_revisions(_records(spark, data_dir))


_PAIRS = ("o AS (SELECT *, lag(status) OVER (PARTITION BY airport, feed, fa_flight_id ORDER BY fetched_at, "
          "fetch_seq) AS prev, row_number() OVER (PARTITION BY airport, feed, fa_flight_id ORDER BY fetched_at, "
          "fetch_seq) AS n FROM recs WHERE fa_flight_id IS NOT NULL)")
FLIGHT_REVISIONS_SQL = (
    f"WITH {Q.RECS}, {_PAIRS} SELECT airport, feed, fa_flight_id, count(*)::BIGINT AS versions, "
    f"min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched, count(*) FILTER (WHERE n > 1 AND "
    f"prev IS DISTINCT FROM status)::BIGINT AS status_changes, arg_max_null(status, (fetched_at, fetch_seq)) "
    f"AS final_status FROM o GROUP BY ALL")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of status text moves between consecutive versions, per feed."""
    return R.status_transitions(_records(spark, data_dir))


STATUS_TRANSITIONS_SQL = (
    f"WITH {Q.RECS}, {_PAIRS} SELECT feed, prev AS from_status, status AS to_status, count(*)::BIGINT "
    f"AS transitions FROM o WHERE n > 1 GROUP BY ALL")


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's arrival at a hub paired with its next departure within a day."""
    return R.aircraft_turnarounds(_records(spark, data_dir))


AIRCRAFT_TURNAROUNDS_SQL = (
    f"{LIVE_CTES}, a AS (SELECT * FROM mv WHERE feed = 'arrivals' AND {Q.nonempty('registration')} "
    f"AND actual IS NOT NULL), d AS (SELECT * FROM mv WHERE feed = 'departures' AND "
    f"{Q.nonempty('registration')} AND actual IS NOT NULL), p AS (SELECT a.fetch_seq AS arrival_seq, "
    f"d.fetch_seq AS departure_seq, a.airport, a.registration, a.actual AS arrived, d.actual AS departed, "
    f"row_number() OVER (PARTITION BY a.fetch_seq ORDER BY d.actual, d.fetch_seq) AS k FROM a JOIN d "
    f"ON a.airport = d.airport AND a.registration = d.registration AND d.actual > a.actual "
    f"AND d.actual <= a.actual + INTERVAL 24 HOUR) SELECT arrival_seq, departure_seq, airport, registration, "
    f"arrived, departed, CAST(floor((epoch_us(departed) - epoch_us(arrived)) / 60000000.0) AS BIGINT) "
    f"AS ground_minutes FROM p WHERE k = 1")


def schedule_vs_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest scheduled version of each flight against its latest live version: schedule shift."""
    return R.schedule_vs_live(_records(spark, data_dir))


SCHEDULE_VS_LIVE_SQL = (
    f"{Q.ARCHIVE_CTES}, p AS (SELECT airport, feed, fa_flight_id, cancelled, CASE WHEN feed IN ('arrivals',"
    f"'scheduled_arrivals') THEN 'arrival' ELSE 'departure' END AS direction, {Q.side_ts('scheduled')} AS planned "
    f"FROM latest WHERE fa_flight_id IS NOT NULL) SELECT s.airport, s.direction, s.fa_flight_id, s.planned, "
    f"l.planned AS live_planned, {Q.delay('l.planned', 's.planned')} AS shift_minutes, coalesce(l.cancelled, "
    f"false) AS live_cancelled FROM p s JOIN p l ON s.airport = l.airport AND s.direction = l.direction AND "
    f"s.fa_flight_id = l.fa_flight_id AND s.feed LIKE 'scheduled%' AND l.feed NOT LIKE 'scheduled%'")
