"""Streaming jobs over the landed page table: late records, running counts, upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.plans.ingest import UPSERT_COLUMNS
from flightlens.session import use_utc, work_path
from flightlens.sources import merge as M
from flightlens.sources import tables
from flightlens.streaming import pages as S

PAGE_TABLE = "fetch_pages.parquet"


def stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live records flagged as the page stream is drained: landed over two days after their event."""
    use_utc(spark)
    stream = S.page_stream(spark, f"{data_dir.rstrip('/')}/{PAGE_TABLE}")
    base = work_path(spark, "late-records")
    return S.run_late_records(spark, stream, f"{base}/out", f"{base}/checkpoint")


def stream_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of pages, bad pages, records and distinct flights per hub and feed."""
    use_utc(spark)
    stream = S.page_stream(spark, f"{data_dir.rstrip('/')}/{PAGE_TABLE}")
    base = work_path(spark, "feed-counts")
    return S.run_feed_counts(spark, stream, f"{base}/state", f"{base}/checkpoint")


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages folded batch by batch into the archive that starts from the record table."""
    use_utc(spark)
    initial = M.record_versions(tables.flight_records(spark, data_dir))
    stream = S.page_stream(spark, f"{data_dir.rstrip('/')}/{PAGE_TABLE}")
    base = work_path(spark, "stream-upsert")
    return S.run_upsert(spark, stream, initial, f"{base}/state", f"{base}/checkpoint").select(*UPSERT_COLUMNS)


def stream_disruption_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for each flight that newly turns cancelled or diverted on the pages that stream in."""
    use_utc(spark)
    stream = S.page_stream(spark, f"{data_dir.rstrip('/')}/{PAGE_TABLE}", replays=True)
    base = work_path(spark, "alerts")
    return S.run_disruption_alerts(spark, stream, tables.flight_records(spark, data_dir), f"{base}/state", f"{base}/checkpoint")


def _reference_sql():
    from flightlens.plans import duckdb_sql as Q
    from flightlens.plans.ingest import _PAGES, _json_field

    ev = ("(CASE feed WHEN 'arrivals' THEN coalesce("
          + ", ".join(Q.ts(_json_field(f)) for f in ("actual_in", "actual_on", "scheduled_in", "scheduled_on"))
          + ") WHEN 'departures' THEN coalesce("
          + ", ".join(Q.ts(_json_field(f)) for f in ("actual_out", "actual_off", "scheduled_out", "scheduled_off"))
          + ") END)")
    late = (f"WITH {_PAGES}, e AS (SELECT page_id, position::INTEGER AS position, airport, feed, "
            f"{_json_field('fa_flight_id')} AS fa_flight_id, {ev} AS event_time, fetched_at FROM pr "
            f"WHERE feed IN ('arrivals','departures')), l AS (SELECT *, CAST(floor((epoch_us(fetched_at) - "
            f"epoch_us(event_time)) / 1000000.0) AS BIGINT) AS lag_seconds FROM e) SELECT page_id, position, "
            f"airport, feed, fa_flight_id, event_time, lag_seconds FROM l WHERE lag_seconds > 172800")
    counts = (
        "WITH d AS (SELECT DISTINCT * FROM fetch_pages), v AS (SELECT airport, feed, coalesce(json_valid(body) AND "
        "starts_with(ltrim(body), '{'), false) AS ok FROM d), c AS (SELECT airport, feed, count(*) FILTER (WHERE ok) "
        f"AS pages, count(*) FILTER (WHERE NOT ok) AS bad_pages FROM v GROUP BY ALL), {_PAGES}, "
        f"n AS (SELECT airport, feed, count(*) AS records, count(DISTINCT {_json_field('fa_flight_id')}) AS flights "
        "FROM pr GROUP BY ALL) SELECT c.airport, c.feed, c.pages::BIGINT AS pages, c.bad_pages::BIGINT AS bad_pages, "
        "coalesce(n.records, 0)::BIGINT AS records, coalesce(n.flights, 0)::BIGINT AS flights FROM c "
        "LEFT JOIN n USING (airport, feed)")
    return late, counts


STREAM_LATE_RECORDS_SQL, STREAM_FEED_COUNTS_SQL = _reference_sql()


def _upsert_sql():
    from flightlens.plans.ingest import ARCHIVE_UPSERT_SQL
    return ARCHIVE_UPSERT_SQL


STREAM_UPSERT_SQL = _upsert_sql()


def _alerts_sql():
    from flightlens.functions.display import STATUS_CLASSES
    from flightlens.plans.ingest import _PAGES, _json_field

    def alert(status: str, cancelled: str, diverted: str) -> str:
        words = {css: ", ".join(f"'{w}'" for w, c in STATUS_CLASSES.items() if c == css) or "''" for css in ("status-bad", "status-warn")}
        return (f"CASE WHEN {cancelled} THEN 'cancelled' WHEN {diverted} THEN 'diverted' WHEN lower({status}) IN "
                f"({words['status-bad']}) THEN 'cancelled' WHEN lower({status}) IN ({words['status-warn']}) THEN 'diverted' END")

    page = alert(_json_field("status"), f"coalesce({_json_field('cancelled')} = 'true', false)", f"coalesce({_json_field('diverted')} = 'true', false)")
    key = "airport, feed, fa_flight_id, alert"
    return (f"WITH {_PAGES}, a AS (SELECT airport, feed, {_json_field('fa_flight_id')} AS fa_flight_id, {page} AS alert, fetched_at, "
            f"page_id, position, {_json_field('ident')} AS ident FROM pr), k AS (SELECT airport, feed, fa_flight_id, "
            f"{alert('status', 'coalesce(cancelled, false)', 'coalesce(diverted, false)')} AS alert FROM flight_records), n AS (SELECT *, "
            f"row_number() OVER (PARTITION BY {key} ORDER BY fetched_at, page_id, position) AS i FROM a WHERE fa_flight_id IS NOT NULL "
            f"AND alert IS NOT NULL) SELECT {key}, fetched_at AS alerted_at, ident FROM n WHERE i = 1 AND ({key}) NOT IN (SELECT ({key}) "
            "FROM k WHERE fa_flight_id IS NOT NULL AND alert IS NOT NULL)")


STREAM_DISRUPTION_ALERTS_SQL = _alerts_sql()
