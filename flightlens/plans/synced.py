"""Reports built from the archive after the newest landed pages were merged into it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions import display as D
from flightlens.functions import times as T
from flightlens.operators import boards as B
from flightlens.operators import routes as RT
from flightlens.operators.common import Instant, join_dimension, to_instant
from flightlens.plans import duckdb_sql as Q
from flightlens.schemas import AIRPORT_DIM, FLIGHT_RECORDS
from flightlens.session import stored, use_utc, work_path
from flightlens.sources import merge as M
from flightlens.sources import pages as P
from flightlens.sources import store, tables

#: end of the span that landed pages reach
SYNCED_AS_OF = "2025-04-14T00:00:00Z"


def synced_records(spark: SparkSession, base: str, records: DataFrame, pages: DataFrame,
                   dates: Sequence[str] | None = None) -> DataFrame:
    """The archive under ``base``, which starts from ``records``, after ``pages`` were merged into it.

    Rows have the columns of the record table; the landing numbers of page records lie above those of records.
    With ``dates``, only flights of these event dates are read back."""
    if store.latest_committed(spark, base) is None:
        M.start(spark, base, M.record_versions(records, M.RECORD_COLUMNS))
    new = M.page_versions(P.distinct_pages(pages), M.RECORD_COLUMNS)
    M.merge(spark, base, new)
    number = F.when(F.col("source") == "pages", P.landing_number(F.col("seq"), F.col("position"))).otherwise(F.col("seq"))
    rows = M.read(spark, base, new, dates).withColumns({"fetch_seq": number, "extra_fields": F.lit(None).cast("string")})
    return rows.select(*FLIGHT_RECORDS.fieldNames())


def locate(routes: DataFrame, dim: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add coordinates and ``located_by`` by ``other_code``: its own position, else the dimension, else the catalogue."""
    known = dim.select(F.col("code").alias("other_code"), F.struct("latitude", "longitude").alias("dim"))
    listed = catalogue.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        F.col("code").alias("other_code"), F.struct("latitude", "longitude").alias("catalogue"))
    r = join_dimension(join_dimension(routes, known, "other_code"), listed, "other_code")
    own = F.when(D.is_position("other_code"), F.struct(D.position_latitude("other_code").alias("latitude"),
                                                       D.position_longitude("other_code").alias("longitude")))
    by = F.when(own.isNotNull(), "position").when(F.col("dim").isNotNull(), "dim").when(F.col("catalogue").isNotNull(), "catalogue")
    return r.withColumns({"located_by": by, "at": F.coalesce(own, "dim", "catalogue")}).select(
        *routes.columns, "at.latitude", "at.longitude", "located_by")


def known_airports(spark: SparkSession, base: str, dim: DataFrame) -> DataFrame:
    """The coordinate dimension kept under ``base``; before the first save it is ``dim``."""
    if store.latest_committed(spark, base) is None:
        return dim
    return store.read_table(spark, base, "airport_dim", AIRPORT_DIM)


def save_airports(spark: SparkSession, base: str, codes: DataFrame, dim: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Save ``dim`` with the catalogue's coordinates of new ``codes`` under ``base``, and read it back.

    Codes found nowhere are saved as ``rejects`` and looked up again by the next run."""
    found, rejects = RT.airport_dim_refresh(codes, dim, catalogue)
    store.publish(spark, base, {"airport_dim": found.drop("status"), "rejects": rejects})
    return known_airports(spark, base, dim)


def history_routes(spark: SparkSession, base: str, records: DataFrame, hubs: DataFrame, dim: DataFrame, catalogue: DataFrame,
                   now: Instant) -> DataFrame:
    """Located history routes with their first ten flights.

    Airports that only the catalogue knows are added to the coordinate dimension kept under ``base`` (it starts as
    ``dim``), so the next run finds them there."""
    dim = known_airports(spark, base, dim)
    rows = stored(RT.history_route_rows(B.history_rows(records, hubs, now)), "history-routes")
    routes = stored(locate(RT.route_counts(rows), dim, catalogue), "located-routes")
    codes = routes.where(T.non_empty("other_code")).select(F.col("other_code").alias("code"))
    save_airports(spark, base, codes, dim, catalogue)
    details = RT.route_details(rows).groupBy(*RT.ROUTE_KEY).agg(F.array_sort(F.collect_list(F.struct("rank", "detail"))).alias("d"))
    out = routes.where("located_by IS NOT NULL").join(details, [*RT.ROUTE_KEY])
    return out.select("airport", "direction", "route_key", "label", "flights", "latitude", "longitude", "located_by",
                      F.array_join("d.detail", "\n").alias("details"))


def synced_history_routes(spark: SparkSession, data_dir: str, now: Instant = SYNCED_AS_OF) -> DataFrame:
    """Each hub's history routes from the archive with the newest pages merged in."""
    use_utc(spark)
    base = work_path(spark, "synced")
    today = to_instant(now).date()
    dates = [str(today - dt.timedelta(days=d)) for d in range(B.HISTORY_DAYS_SHOWN + 1)]
    records = synced_records(spark, f"{base}/archive", tables.flight_records(spark, data_dir), tables.fetch_pages(spark, data_dir), dates)
    return history_routes(spark, f"{base}/airports", records, tables.hubs(spark, data_dir), tables.airport_dim(spark, data_dir),
                          tables.airport_catalogue(spark, data_dir), now)


def _reference_sql() -> str:
    from flightlens.plans.ingest import _PAGES
    from flightlens.schemas import RECORD_FIELDS

    shape = ", ".join(f'"{f.name}": "BOOLEAN"' if f.dataType.simpleString() == "boolean" else f'"{f.name}": "VARCHAR"'
                      if f.dataType.simpleString() == "string" else
                      f'"{f.name}": {{"code": "VARCHAR", "code_icao": "VARCHAR", "name": "VARCHAR", "city": "VARCHAR"}}' for f in RECORD_FIELDS.fields)
    names = ", ".join(RECORD_FIELDS.fieldNames())
    key = "CASE WHEN code IS NOT NULL AND code <> '' THEN code ELSE label END"
    position = f"regexp_extract(code, '{Q.POSITION_RE}', {{}})::DOUBLE"
    return (
        f"WITH {Q.RECS}, {_PAGES}, pj AS (SELECT airport, feed, fetched_at, page_id, position, from_json(record, '{{{shape}}}') AS r FROM pr), "
        f"b AS (SELECT airport, feed, fetched_at, 0 AS src, fetch_seq AS seq, 0 AS pos, {names} FROM recs UNION ALL SELECT airport, feed, "
        f"fetched_at, 1, page_id, position, {', '.join('r.' + n for n in RECORD_FIELDS.fieldNames())} FROM pj), l AS (SELECT * EXCLUDE (k) FROM "
        "(SELECT *, row_number() OVER (PARTITION BY airport, feed, fa_flight_id ORDER BY fetched_at DESC, src DESC, seq DESC, pos DESC) AS k "
        f"FROM b WHERE fa_flight_id IS NOT NULL) WHERE k = 1 UNION ALL SELECT * FROM b WHERE fa_flight_id IS NULL), h AS (SELECT l.*, "
        f"h.time_zone, CASE WHEN feed = 'arrivals' THEN 'arrival' ELSE 'departure' END AS direction, {Q.code_of(Q.counterpart())} AS code, "
        f"{Q.label(Q.counterpart(), 'h.highlight_prefix')} AS label, coalesce({Q.side_ts('actual')}, {Q.side_ts('scheduled')}) AS t FROM l "
        f"LEFT JOIN hubs h USING (airport) WHERE feed IN ('arrivals', 'departures') AND {Q.event_time()} BETWEEN TIMESTAMPTZ '2025-04-14 "
        f"00:00:00+00' - INTERVAL 10 DAY AND TIMESTAMPTZ '2025-04-14 00:00:00+00'), k AS (SELECT *, {key} AS route_key, row_number() OVER "
        f"(PARTITION BY airport, direction, {key} ORDER BY t DESC NULLS LAST, fa_flight_id ASC NULLS LAST, fetched_at, src, seq, pos) AS i, "
        f"CASE WHEN {Q.nonempty('ident')} THEN ident ELSE '—' END || ' — ' || coalesce({Q.local('t', 'time_zone', '%a %d %b')}, '—') AS detail "
        "FROM h), g AS (SELECT airport, direction, route_key, max(label) FILTER (WHERE i = 1) AS label, count(*) AS flights, max(code) FILTER "
        "(WHERE i = 1) AS code, string_agg(detail, chr(10) ORDER BY i) FILTER (WHERE i <= 10) AS details FROM k GROUP BY ALL), c AS (SELECT g.*, "
        f"CASE WHEN {Q.is_position('g.code')} THEN 'position' WHEN d.code IS NOT NULL THEN 'dim' WHEN a.latitude IS NOT NULL AND a.longitude "
        "IS NOT NULL THEN 'catalogue' END AS located_by, d.latitude AS dla, d.longitude AS dlo, a.latitude AS ala, a.longitude AS alo FROM g "
        "LEFT JOIN airport_dim d ON d.code = g.code LEFT JOIN airport_catalogue a ON a.code = g.code) SELECT airport, direction, route_key, "
        f"label, flights, CASE located_by WHEN 'position' THEN {position.format(1)} WHEN 'dim' THEN dla ELSE ala END AS latitude, CASE "
        f"located_by WHEN 'position' THEN {position.format(3)} WHEN 'dim' THEN dlo ELSE alo END AS longitude, located_by, details FROM c "
        "WHERE located_by IS NOT NULL")


SYNCED_HISTORY_ROUTES_SQL = _reference_sql()
