"""Jobs on the merged archive: what a merge changes, flights without an id, and boards of the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions import times as T
from flightlens.operators import revisions as R
from flightlens.operators.versions import VERSION_KEY, distinct_versions
from flightlens.plans import duckdb_sql as Q
from flightlens.plans.ingest import _PAGES, _json_field
from flightlens.session import stored, use_utc, work_path
from flightlens.sources import merge as M
from flightlens.sources import pages as P
from flightlens.sources import tables


def archive_partition_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages merged into the archive kept by event date, and what that changed under each date."""
    use_utc(spark)
    base = work_path(spark, "dated-archive")
    new = M.page_versions(P.distinct_pages(tables.fetch_pages(spark, data_dir)))
    M.start(spark, base, M.record_versions(tables.flight_records(spark, data_dir)))
    before = M.read(spark, base, new)
    changes = M.merge(spark, base, new)
    return M.changes_by_date(before, changes, M.read(spark, base, new))


def _json_event_time() -> str:
    from flightlens.config import EVENT_TIMES
    arms = " ".join(f"WHEN '{feed}' THEN coalesce({', '.join(Q.ts(_json_field(f)) for f in fields)})" for feed, fields in EVENT_TIMES.items())
    return f"(CASE feed {arms} END)"


_MERGE = (
    f"{Q.ARCHIVE_CTES}, {_PAGES}, o AS (SELECT airport, feed, fa_flight_id, 'records' AS source, fetch_seq AS seq, NULL::INTEGER AS "
    f"position, fetched_at, status, effective_time AS t FROM ev), p AS (SELECT airport, feed, {_json_field('fa_flight_id')} AS "
    f"fa_flight_id, 'pages' AS source, page_id AS seq, position::INTEGER AS position, fetched_at, {_json_field('status')} AS status, "
    f"{_json_event_time()} AS t FROM pr), b AS (SELECT * FROM o UNION ALL SELECT * FROM p), n AS (SELECT * EXCLUDE (k) FROM (SELECT *, "
    "row_number() OVER (PARTITION BY airport, feed, fa_flight_id ORDER BY fetched_at DESC, source = 'pages' DESC, seq DESC, position "
    "DESC NULLS LAST) AS k FROM b WHERE fa_flight_id IS NOT NULL) WHERE k = 1 UNION ALL SELECT * FROM b WHERE fa_flight_id IS NULL)")


def _day(t: str) -> str:
    return f"CAST(timezone('UTC', {t}) AS DATE)"


ARCHIVE_PARTITION_MERGE_SQL = (
    f"{_MERGE}, c AS (SELECT {_day('t')} AS d, 1 AS b, 0 AS r, 0 AS a, 0 AS n FROM o UNION ALL SELECT {_day('t')}, 0, 1, 0, 0 FROM o "
    f"WHERE seq NOT IN (SELECT seq FROM n WHERE source = 'records') UNION ALL SELECT {_day('t')}, 0, 0, (source = 'pages')::INTEGER, 1 "
    "FROM n) SELECT d AS event_date, sum(b)::BIGINT AS rows_before, sum(r)::BIGINT AS removed, sum(a)::BIGINT AS added, sum(n)::BIGINT "
    "AS rows_after, sum(r) > 0 OR sum(a) > 0 AS rewritten FROM c GROUP BY d")


def archive_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight that landed pages add or revise, with what the archive showed before and shows now.

    The merge is appended to the archive's log, which is then folded into the archive."""
    use_utc(spark)
    base = work_path(spark, "logged-archive")
    M.start(spark, base, M.record_versions(tables.flight_records(spark, data_dir)))
    changes = M.log(spark, base, M.page_versions(P.distinct_pages(tables.fetch_pages(spark, data_dir))))
    M.fold_log(spark, base, changes.drop("old"))
    same = F.col("status").eqNullSafe(F.col("old.status")) & F.col("event_time").eqNullSafe(F.col("old.event_time"))
    return changes.where(F.col("old").isNull() | ~same).select(
        F.col("seq").alias("page_id"), "position", *VERSION_KEY, F.when(F.col("old").isNull(), "new").otherwise("revised").alias("change"),
        F.col("old.status").alias("old_status"), F.col("old.event_time").alias("old_event_time"),
        F.col("status").alias("new_status"), F.col("event_time").alias("new_event_time"))


ARCHIVE_CHANGES_SQL = (
    f"{_MERGE} SELECT n.seq AS page_id, n.position, n.airport, n.feed, n.fa_flight_id, CASE WHEN o.seq IS NULL THEN 'new' ELSE 'revised' "
    "END AS change, o.status AS old_status, o.t AS old_event_time, n.status AS new_status, n.t AS new_event_time FROM n LEFT JOIN o ON "
    "o.airport = n.airport AND o.feed = n.feed AND o.fa_flight_id = n.fa_flight_id WHERE n.source = 'pages' AND (o.seq IS NULL OR "
    "o.status IS DISTINCT FROM n.status OR o.t IS DISTINCT FROM n.t)")


def archive_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions without a flight id given back to their flight; the repaired archive is written.

    Versions with an id go into the archive as they are.  Of the others it needs only those that are their flight's latest."""
    use_utc(spark)
    records = tables.flight_records(spark, data_dir)
    flights = stored(R.match_idless(records), "repaired-flights")
    fields, has_id = records.drop("extra_fields"), T.non_empty("fa_flight_id")
    latest = flights.where("idless > 0").select("fetch_seq", "fa_flight_id")
    repaired = distinct_versions(fields.where(~has_id)).drop("fa_flight_id").join(latest, "fetch_seq")
    rows = fields.where(has_id).unionByName(repaired)
    M.start(spark, work_path(spark, "repaired-archive"), M.record_versions(rows, M.RECORD_COLUMNS))
    return flights


ARCHIVE_REPAIR_SQL = (
    f"WITH {Q.RECS}, v AS (SELECT fetch_seq, airport, feed, nullif(fa_flight_id, '') AS id, ident, {Q.side_ts('scheduled')} AS s, "
    "fetched_at FROM recs), i AS (SELECT airport, feed, ident, s, min(id) AS one FROM v WHERE id IS NOT NULL GROUP BY ALL HAVING "
    "count(DISTINCT id) = 1), m AS (SELECT v.*, CASE WHEN id IS NOT NULL THEN id WHEN v.ident <> '' AND v.s IS NOT NULL THEN i.one END AS "
    "f FROM v LEFT JOIN i ON i.airport = v.airport AND i.feed = v.feed AND i.ident = v.ident AND i.s = v.s), g AS (SELECT *, CASE WHEN f "
    "IS NULL AND ident <> '' AND s IS NOT NULL THEN ident END AS gi, CASE WHEN f IS NULL AND ident <> '' AND s IS NOT NULL THEN s END AS "
    "gs, CASE WHEN f IS NULL AND (coalesce(ident, '') = '' OR s IS NULL) THEN fetch_seq END AS alone FROM m) SELECT "
    "arg_max(fetch_seq, (fetched_at, fetch_seq)) AS fetch_seq, airport, feed, f AS fa_flight_id, count(*)::BIGINT AS versions, "
    "count(*) FILTER (WHERE id IS NULL)::BIGINT AS idless FROM g GROUP BY airport, feed, f, gi, gs, alone")


def flight_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of validity of each flight's status and times, to rebuild a board as it stood at any moment."""
    use_utc(spark)
    return R.flight_timeline(tables.flight_records(spark, data_dir))


FLIGHT_TIMELINE_SQL = (
    f"WITH {Q.RECS}, u AS (SELECT airport, feed, fa_flight_id, fetched_at, status, {Q.side_ts('scheduled')} AS scheduled, "
    f"{Q.side_ts('estimated')} AS estimated, {Q.side_ts('actual')} AS actual FROM recs WHERE fa_flight_id IS NOT NULL QUALIFY row_number() "
    "OVER (PARTITION BY airport, feed, fa_flight_id, fetched_at ORDER BY fetch_seq DESC) = 1), c AS (SELECT *, (status, scheduled, "
    "estimated, actual) AS v FROM u), d AS (SELECT * FROM c WINDOW w AS (PARTITION BY airport, feed, fa_flight_id "
    "ORDER BY fetched_at) QUALIFY row_number() OVER w = 1 OR lag(v) OVER w IS DISTINCT FROM v) SELECT airport, feed, fa_flight_id, fetched_at AS valid_from, "
    "lead(fetched_at) OVER (PARTITION BY airport, feed, fa_flight_id ORDER BY fetched_at) AS valid_to, status, scheduled, estimated, "
    "actual FROM d")
