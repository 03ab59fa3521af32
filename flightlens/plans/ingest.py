"""Ingest and storage jobs: landed pages, archive merge, stored tables and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import sync as S
from flightlens.plans import AS_OF
from flightlens.plans import duckdb_sql as Q
from flightlens.schemas import AIRPORT_DIM, ARCHIVE, COVERAGE
from flightlens.session import stored, use_utc, work_path
from flightlens.sources import archive as AR
from flightlens.sources import export as EX
from flightlens.sources import merge as M
from flightlens.sources import pages as P
from flightlens.sources import provider as PR
from flightlens.sources import record_schema as RS
from flightlens.sources import store, tables


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flight record of every landed page, with the record's full JSON text."""
    use_utc(spark)
    return P.page_records(tables.fetch_pages(spark, data_dir)).select(
        "page_id", "position", "airport", "feed", "fetched_at", "record")


_PAGES = ("pg AS (SELECT DISTINCT * FROM fetch_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'), "
          "pl AS (SELECT *, json_extract(body, '$.\"' || feed || '\"') AS lst FROM pg), "
          "pr AS (SELECT page_id, page_seq, airport, feed, fetched_at, "
          "unnest(range(json_array_length(lst)::BIGINT)) AS position, "
          "unnest(CAST(lst AS JSON[])) AS record FROM pl WHERE json_type(lst) = 'ARRAY')")
PAGE_SCAN_SQL = (f"WITH {_PAGES} SELECT page_id, position::INTEGER AS position, airport, feed, fetched_at, "
                 f"record::VARCHAR AS record FROM pr")


def range_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page of the provider's answer to each range that is still to be fetched, landed as pages."""
    use_utc(spark)
    plan = S.clip_to_limits(S.fetch_plan(tables.fetch_requests(spark, data_dir), tables.coverage(spark, data_dir)), tables.hubs(spark, data_dir))
    ranges = plan.where("fetch_start IS NOT NULL").select("airport", "feed", F.col("fetch_start").alias("range_start"),
                                                          F.col("fetch_end").alias("range_end"))
    return PR.as_landed_pages(PR.answered_pages(ranges, tables.provider_pages(spark, data_dir)), AS_OF)


def page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows of every record on every valid landed page; bad pages are quarantined.

    Rows and quarantine are published as one version of a row table; pages
    already ingested are left out, so a replayed landing adds nothing.
    """
    use_utc(spark)
    pages = tables.fetch_pages(spark, data_dir)
    base = work_path(spark, "page-ingest")
    return ingest_pages(spark, base, pages)


def ingest_pages(spark: SparkSession, base: str, pages: DataFrame) -> DataFrame:
    """Add the rows of pages not yet ingested under ``base`` and return all rows read back."""
    rows = P.archive_rows_from_pages(pages)
    old = store.read_table(spark, base, "rows", rows.schema)
    new = rows.join(old.select("page_id").distinct(), "page_id", "left_anti")
    bad = P.quarantine(pages)
    old_bad = store.read_table(spark, base, "quarantine", bad.schema)
    new_bad = bad.join(old_bad.select("page_id").distinct(), "page_id", "left_anti")
    if not (new.isEmpty() and new_bad.isEmpty()):
        store.publish(spark, base, {"rows": old.unionByName(new), "quarantine": old_bad.unionByName(new_bad)})
    return store.read_table(spark, base, "rows", rows.schema)


def _json_field(f: str) -> str:
    return f"json_extract_string(record, '$.{f}')"


PAGE_INGEST_SQL = (
    f"WITH {_PAGES} SELECT page_id, page_seq, position::INTEGER AS position, airport, feed, fetched_at, "
    f"{_json_field('fa_flight_id')} AS fa_flight_id, {_json_field('ident')} AS ident, "
    f"{_json_field('status')} AS status, "
    + ", ".join(f"{Q.ts(_json_field(f))} AS {f}" for f in P.INGEST_TIME_FIELDS)
    + ", record::VARCHAR AS raw FROM pr")


def archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed page records merged into the archive of earlier versions; latest version wins."""
    use_utc(spark)
    base = work_path(spark, "archive-upsert")
    merged = merge_pages_into_archive(spark, base, tables.flight_records(spark, data_dir),
                                      tables.fetch_pages(spark, data_dir))
    return merged


UPSERT_COLUMNS = ("airport", "feed", "fa_flight_id", "source", "seq", "position", "fetched_at", "ident", "status")


def merge_pages_into_archive(spark: SparkSession, base: str, records: DataFrame, pages: DataFrame) -> DataFrame:
    """Merge the records of landed pages into the archive under ``base``, which starts from ``records``.

    Only event dates that change are written.  Without new records the archive stays as it is, and only bad pages
    that are not yet in quarantine are saved.  Returns the archive read back.
    """
    new = M.page_versions(P.distinct_pages(pages))
    if store.latest_committed(spark, base) is None:
        M.start(spark, base, M.record_versions(records))
    bad = P.quarantine(pages)
    known = store.read_table(spark, base, "quarantine", bad.schema)
    bad = stored(bad.join(known.select("page_id"), "page_id", "left_anti").select(*known.columns), "bad-pages")
    M.merge(spark, base, new, tables={} if bad.isEmpty() else {"quarantine": known.unionByName(bad)}, keep=["quarantine"])
    return M.read(spark, base, new).select(*UPSERT_COLUMNS)


_UPSERT_NEW = (f"{_PAGES}, nv AS (SELECT airport, feed, {_json_field('fa_flight_id')} AS fa_flight_id, "
               f"'pages' AS source, page_id AS seq, position::INTEGER AS position, fetched_at, "
               f"{_json_field('ident')} AS ident, {_json_field('status')} AS status FROM pr)")
_UPSERT_ALL = (f"{Q.RECS}, {_UPSERT_NEW}, al AS (SELECT airport, feed, fa_flight_id, 'records' AS source, "
               f"fetch_seq AS seq, NULL::INTEGER AS position, fetched_at, ident, status FROM recs "
               f"UNION ALL SELECT * FROM nv)")
ARCHIVE_UPSERT_SQL = (
    f"WITH {_UPSERT_ALL}, rk AS (SELECT *, row_number() OVER (PARTITION BY airport, feed, fa_flight_id ORDER BY "
    f"fetched_at DESC, source = 'pages' DESC, seq DESC, position DESC NULLS LAST) AS k FROM al "
    f"WHERE fa_flight_id IS NOT NULL) SELECT * EXCLUDE (k) FROM rk WHERE k = 1 UNION ALL "
    f"SELECT DISTINCT * FROM al WHERE fa_flight_id IS NULL")


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every nested field of every landed record as a dotted column, for exploration."""
    use_utc(spark)
    return P.flatten_records(P.page_records(tables.fetch_pages(spark, data_dir)))


def record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of all landed records, kept as one schema that later pages can only widen."""
    use_utc(spark)
    return RS.add_pages(spark, work_path(spark, "record-schema"), tables.fetch_pages(spark, data_dir))


RECORD_SCHEMA_SQL = (
    f"WITH RECURSIVE {_PAGES}, f AS (SELECT page_id, position, fetched_at, unnest(json_keys(record)) AS path, "
    f"unnest(json_keys(record)) AS k, record AS parent FROM pr WHERE json_type(record) = 'OBJECT' UNION ALL "
    f"SELECT page_id, position, fetched_at, path || '.' || unnest(json_keys(v)), unnest(json_keys(v)), v FROM "
    f"(SELECT *, json_extract(parent, '$.\"' || k || '\"') AS v FROM f) WHERE json_type(v) = 'OBJECT'), "
    f"t AS (SELECT *, json_type(json_extract(parent, '$.\"' || k || '\"')) AS kind FROM f), "
    f"s AS (SELECT path, list_sort(list(DISTINCT CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' "
    f"WHEN 'ARRAY' THEN 'list' WHEN 'DOUBLE' THEN 'double' ELSE 'long' END) FILTER (WHERE kind NOT IN ('NULL', 'OBJECT'))) AS kinds, "
    f"count(*) FILTER (WHERE kind NOT IN ('NULL', 'OBJECT'))::BIGINT AS records, min(fetched_at) AS first_seen "
    f"FROM t GROUP BY path HAVING bool_or(kind <> 'OBJECT')) SELECT path, CASE WHEN kinds IS NULL THEN 'null' "
    f"WHEN len(kinds) = 1 THEN kinds[1] WHEN kinds = ['double', 'long'] THEN 'double' ELSE 'string' END AS type, "
    f"records, first_seen FROM s")


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored record table read with its declared schema (empty if absent)."""
    use_utc(spark)
    from flightlens.schemas import FLIGHT_RECORDS
    stored = AR.scan(spark, f"{data_dir.rstrip('/')}/flight_records.parquet", FLIGHT_RECORDS)
    return stored.select("fetch_seq", "airport", "feed", "fetched_at", "fa_flight_id", "ident", "status")


ARCHIVE_SCAN_SQL = "SELECT fetch_seq, airport, feed, fetched_at, fa_flight_id, ident, status FROM flight_records"


def archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive of latest versions published as a new version and read back."""
    use_utc(spark)
    base = work_path(spark, "archive")
    AR.write_archive(spark, base, AR.archive_table(tables.flight_records(spark, data_dir)))
    return AR.read_archive(spark, base).select("fetch_seq", "airport", "feed", "fa_flight_id", "fetched_at",
                                               "event_date")


ARCHIVE_WRITE_SQL = (f"{Q.ARCHIVE_CTES} SELECT fetch_seq, airport, feed, fa_flight_id, fetched_at, "
                     f"CAST(timezone('UTC', effective_time) AS DATE) AS event_date FROM ev")


def coverage_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage published together with the archive it describes, and read back unchanged."""
    use_utc(spark)
    base = work_path(spark, "coverage")
    AR.write_archive(spark, base, AR.archive_table(tables.flight_records(spark, data_dir)),
                     tables.coverage(spark, data_dir).distinct())
    return AR.read_coverage(spark, base)


COVERAGE_ROUNDTRIP_SQL = "SELECT DISTINCT airport, feed, covered_start, covered_end FROM coverage"


def airport_dim_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lookups saved as the coordinate dimension (located rows only) and read back."""
    use_utc(spark)
    base = work_path(spark, "airport-dim")
    AR.save_airport_dim(spark, base, tables.airport_catalogue(spark, data_dir))
    return AR.load_airport_dim(spark, base)


AIRPORT_DIM_ROUNDTRIP_SQL = ("SELECT code, latitude, longitude FROM airport_catalogue "
                             "WHERE latitude IS NOT NULL AND longitude IS NOT NULL")


def snapshot_export(spark: SparkSession, data_dir: str, now=AS_OF) -> DataFrame:
    """Each hub's arrivals of the last day exported as CSV and raw JSON per hub, feed and run."""
    use_utc(spark)
    from flightlens.operators.common import to_instant
    import datetime as dt
    end = to_instant(now)
    rows = EX.window_rows(tables.flight_records(spark, data_dir), end - dt.timedelta(days=1), end,
                          ("arrivals", "scheduled_arrivals"))
    out = EX.export_snapshot(spark, rows, work_path(spark, "snapshot"), now)
    return out.select("fetch_seq", "airport", "feed", "snapshot")


SNAPSHOT_EXPORT_SQL = (
    f"WITH {Q.RECS}, e AS (SELECT *, {Q.event_time()} AS t FROM recs WHERE feed IN ('arrivals', "
    f"'scheduled_arrivals')) SELECT fetch_seq, airport, feed, airport || '_' || feed || '_20250412T000000Z' "
    f"AS snapshot FROM e WHERE t BETWEEN {Q.AS_OF_SQL} - INTERVAL 1 DAY AND {Q.AS_OF_SQL}")
