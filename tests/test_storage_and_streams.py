"""Versioned store, archive write, round trips, and stream restarts and replays."""

import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightlens.plans import ingest
from flightlens.schemas import FETCH_PAGES
from flightlens.session import work_path
from flightlens.sources import pages as P
from flightlens.sources import store, tables
from flightlens.streaming import pages as S
from tests.oracle import spark_rows


def test_failed_write_leaves_previous_version_readable(spark):
    base = work_path(spark, "versions")
    good = spark.createDataFrame([(1, "a")], "id long, v string")
    store.publish(spark, base, {"t": good})
    bad = spark.createDataFrame([(2, "b")], "id long, v string").select(
        "id", F.when(F.col("id") > 0, F.raise_error(F.lit("write fails"))).alias("v"))
    with pytest.raises(Exception):
        store.publish(spark, base, {"t": bad})
    assert [tuple(r) for r in store.read_table(spark, base, "t", good.schema).collect()] == [(1, "a")]
    store.publish(spark, base, {"t": good.union(good)}, batch=7)
    assert store.read_table(spark, base, "t", good.schema).count() == 2
    assert store.committed_batch(spark, base) == 7


def test_dimension_roundtrip_drops_unlocated(spark, sf0001):
    back = ingest.airport_dim_roundtrip(spark, sf0001)
    cat = tables.airport_catalogue(spark, sf0001)
    assert back.count() == cat.where("latitude IS NOT NULL AND longitude IS NOT NULL").count()


def _split_pages(spark, src, folder, parts):
    """Landed pages split into several files, plus one replayed file (copies of the first)."""
    pages = spark.read.schema(FETCH_PAGES).parquet(f"{src}/fetch_pages.parquet").orderBy("page_id").toPandas()
    pages["fetched_at"] = pages["fetched_at"].dt.tz_localize("UTC").astype("datetime64[us, UTC]")
    chunks = [pages.iloc[i::parts] for i in range(parts)]
    os.makedirs(folder, exist_ok=True)
    for i, c in enumerate(chunks):
        c.to_parquet(f"{folder}/pages-{i:03d}.parquet", index=False)
    return chunks


def test_stream_feed_counts_count_replays_once(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-")
    _split_pages(spark, sf001, landing, 3)
    shutil.copy(f"{landing}/pages-001.parquet", f"{landing}/pages-003.parquet")
    base = work_path(spark, "counts")
    stream = S.page_stream(spark, landing, "pages-*.parquet", max_files_per_trigger=1)
    out = S.run_feed_counts(spark, stream, f"{base}/state", f"{base}/checkpoint")
    from flightlens.plans.streams import STREAM_FEED_COUNTS_SQL
    from tests.oracle import duckdb_rows
    assert Counter(spark_rows(out)[1]) == Counter(duckdb_rows(sf001, STREAM_FEED_COUNTS_SQL)[1])


def test_page_validity_has_no_size_or_key_limits(spark):
    large = '{"arrivals": [' + ",".join('{"ident": "%s"}' % ("x" * 1000) for _ in range(20000)) + "]}"
    bodies = [large, '{"arrivals": [{"ident": "A1"}], "num_pages": 1, "num_pages": 1}', ' {"arrivals": []} ',
              '{"arrivals": [{"ident": "A1"}', '{"arrivals": []} trailing', '{"arrivals": []}}', "[]", "", None, "7"]
    df = spark.createDataFrame([(i, "H", "arrivals", None, 0, b) for i, b in enumerate(bodies)], FETCH_PAGES)
    assert [r.page_id for r in P.distinct_pages(df).where(P.is_valid_page()).orderBy("page_id").collect()] == [0, 1, 2]
    assert P.page_records(df).groupBy("page_id").count().orderBy("page_id").collect() == [(0, 20000), (1, 1)]


def test_streams_read_a_folder_of_pages_like_one_file(spark, sf0001):
    from flightlens.plans import streams
    folder = tempfile.mkdtemp(prefix="tables-")
    _split_pages(spark, sf0001, f"{folder}/fetch_pages.parquet", 3)
    tables.flight_records(spark, sf0001).write.parquet(f"{folder}/flight_records.parquet")
    for job in (streams.stream_feed_counts, streams.stream_late_records, streams.stream_upsert):
        one, many = job(spark, sf0001), job(spark, folder)
        assert one.count() > 0 and Counter(spark_rows(one)[1]) == Counter(spark_rows(many)[1])


def test_upsert_without_page_records_keeps_latest_versions_only(spark, sf0001):
    records, none = tables.flight_records(spark, sf0001), tables.fetch_pages(spark, sf0001).where("false")
    out = ingest.merge_pages_into_archive(spark, work_path(spark, "none"), records, none)
    keyed = out.where("fa_flight_id IS NOT NULL")
    assert keyed.count() == keyed.select("airport", "feed", "fa_flight_id").distinct().count() > 0


def test_quarantine_is_kept_and_also_written_alone(spark):
    page = lambda i, body: (i, "H", "arrivals", None, 0, body)
    base = work_path(spark, "quarantine")
    for batch in ([page(1, "{bad")], [page(2, '{"arrivals": [{}]}')], [page(3, "[")]):
        ingest.ingest_pages(spark, base, spark.createDataFrame(batch, FETCH_PAGES))
    schema = P.quarantine(spark.createDataFrame([], FETCH_PAGES)).schema
    assert {r.page_id for r in store.read_table(spark, base, "quarantine", schema).collect()} == {1, 3}
