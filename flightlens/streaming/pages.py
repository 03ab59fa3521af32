"""Streaming jobs over landed response pages.

Pages are read as a file stream with the declared page schema.  A replayed
landing (same ``page_id``) is dropped by streaming de-duplication, whose
state lives in the checkpoint, so a restart resumes without double counting.
Jobs whose result is a table (counts, archive) fold each micro-batch into a
versioned table with ``foreachBatch``; the version records the batch id, so a
batch replayed after a failure is recognised and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.config import LIVE_FEEDS, LIVE_REFETCH_BUFFER_SECONDS
from flightlens.functions import display as D
from flightlens.functions import times as T
from flightlens.operators.revisions import seconds_between
from flightlens.schemas import FETCH_PAGES, RECORD_FIELDS
from flightlens.sources import merge as M
from flightlens.sources import pages as P
from flightlens.sources import store


def page_stream(spark: SparkSession, landing_dir: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, replays: bool = False) -> DataFrame:
    """Landed pages (one file, or a folder of files) as a stream; replayed pages are dropped unless ``replays``."""
    reader = spark.readStream.schema(FETCH_PAGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, path = store._fs(spark, landing_dir)
    if fs.isFile(path):  # a file stream watches folders only
        reader, landing_dir = reader.option("pathGlobFilter", path.getName()), path.getParent().toString()
    pages = reader.parquet(landing_dir)
    return pages if replays else pages.dropDuplicates(["page_id"])


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def late_records(pages: DataFrame, buffer_seconds: int = LIVE_REFETCH_BUFFER_SECONDS) -> DataFrame:
    """Live records of de-duplicated pages landed more than ``buffer_seconds`` after their event."""
    recs = P.records_of(pages.where(F.col("feed").isin(*LIVE_FEEDS)))
    recs = recs.withColumn("r", F.from_json("record", RECORD_FIELDS))
    fields = {f: F.col(f"r.{f}") for f in ("actual_in", "actual_on", "scheduled_in", "scheduled_on",
                                           "actual_out", "actual_off", "scheduled_out", "scheduled_off")}
    recs = recs.select("page_id", "position", "airport", "feed", "fetched_at",
                       F.col("r.fa_flight_id").alias("fa_flight_id"), *[c.alias(n) for n, c in fields.items()])
    recs = recs.withColumn("event_time", T.event_time())
    out = recs.withColumn("lag_seconds", seconds_between("fetched_at", "event_time"))
    return out.where(F.col("lag_seconds") > buffer_seconds).select(
        "page_id", "position", "airport", "feed", "fa_flight_id", "event_time", "lag_seconds")


def run_late_records(spark: SparkSession, stream: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Drain the stream into the exactly-once Parquet sink at ``output``; return what it holds."""
    q = (late_records(stream).writeStream.format("parquet").option("path", output)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(output)


COUNT_SCHEMA = "airport string, feed string, pages long, bad_pages long, records long"
FLIGHT_SCHEMA = "airport string, feed string, fa_flight_id string"


def _fold_counts(spark: SparkSession, base: str):
    def fold(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.committed_batch(spark, base):
            return
        valid = P.is_valid_page()
        per_page = batch.select("airport", "feed", valid.alias("valid"),
                                F.when(valid, F.coalesce(F.size(P.feed_list()), F.lit(0))).otherwise(0)
                                .alias("n"))
        per_page = per_page.withColumn("n", F.greatest(F.col("n"), F.lit(0)))
        delta = per_page.groupBy("airport", "feed").agg(
            F.count_if("valid").alias("pages"), F.count_if(~F.col("valid")).alias("bad_pages"),
            F.sum("n").alias("records"))
        old = store.read_table(spark, base, "counts", spark.createDataFrame([], COUNT_SCHEMA).schema)
        counts = (old.unionByName(delta).groupBy("airport", "feed")
                  .agg(*[F.sum(c).cast("long").alias(c) for c in ("pages", "bad_pages", "records")]))
        ids = (P.records_of(batch).select("airport", "feed",
                                          F.from_json("record", RECORD_FIELDS)["fa_flight_id"].alias("fa_flight_id"))
               .where(F.col("fa_flight_id").isNotNull()))
        old_ids = store.read_table(spark, base, "flights", spark.createDataFrame([], FLIGHT_SCHEMA).schema)
        store.publish(spark, base, {"counts": counts, "flights": old_ids.unionByName(ids).distinct()}, batch=batch_id)
    return fold


def run_feed_counts(spark: SparkSession, stream: DataFrame, base: str, checkpoint: str) -> DataFrame:
    """Drain the stream, folding running counts per hub and feed into ``base``; return the counts."""
    q = stream.writeStream.foreachBatch(_fold_counts(spark, base)).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)
    counts = store.read_table(spark, base, "counts", spark.createDataFrame([], COUNT_SCHEMA).schema)
    flights = store.read_table(spark, base, "flights", spark.createDataFrame([], FLIGHT_SCHEMA).schema)
    per_feed = flights.groupBy("airport", "feed").agg(F.count(F.lit(1)).alias("flights"))
    return (counts.join(per_feed, ["airport", "feed"], "left")
            .select("airport", "feed", "pages", "bad_pages", "records",
                    F.coalesce("flights", F.lit(0)).cast("long").alias("flights")))


def _fold_upsert(spark: SparkSession, base: str):
    def fold(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.committed_batch(spark, base):
            return
        bad = batch.where(~P.is_valid_page()).select("page_id", "airport", "feed", "fetched_at")
        known = store.read_table(spark, base, "quarantine", bad.schema)
        M.merge(spark, base, M.page_versions(batch), batch=batch_id, tables={"quarantine": known.unionByName(bad)})
    return fold


def run_upsert(spark: SparkSession, stream: DataFrame, initial: DataFrame, base: str, checkpoint: str) -> DataFrame:
    """Drain the stream, merging each batch into the archive that starts as ``initial`` (see ``merge.record_versions``).

    Each batch publishes a complete version of the archive, but writes only the event dates that it changes.
    Returns the final archive, which equals the batch merge of all pages.
    """
    if store.latest_committed(spark, base) is None:
        M.start(spark, base, initial)
    q = stream.writeStream.foreachBatch(_fold_upsert(spark, base)).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)
    return M.read(spark, base, initial)


ALERT = ("airport", "feed", "fa_flight_id", "alert")


def disruption(status="status", cancelled="cancelled", diverted="diverted"):
    """``cancelled`` or ``diverted`` where a record shows it, else null."""
    shown = D.status_class(status, cancelled, diverted)
    return F.when(shown == "status-bad", "cancelled").when(shown == "status-warn", "diverted")


def disruptions(pages: DataFrame, records: DataFrame) -> DataFrame:
    """The first record of each flight that shows it cancelled or diverted, unless stored ``records`` show that too.

    On a stream the first record of each flight is state that Spark keeps in its state store and saves with the
    progress; pages may come twice and in any order.  Versions without a flight id raise no alert.
    """
    rows = P.records_of(pages).withColumn("r", F.from_json("record", RECORD_FIELDS))
    alert = disruption("r.status", "r.cancelled", "r.diverted").alias("alert")
    first = F.struct("fetched_at", "page_id", "position", F.col("r.ident").alias("ident")).alias("first")
    named = (F.col("fa_flight_id").isNotNull()) & F.col("alert").isNotNull()
    shown = rows.select("airport", "feed", F.col("r.fa_flight_id").alias("fa_flight_id"), alert, first).where(named)
    known = records.select("airport", "feed", "fa_flight_id", disruption().alias("alert")).where(named).distinct()
    return shown.join(known, [*ALERT], "left_anti").groupBy(*ALERT).agg(F.min("first").alias("first"))


def run_disruption_alerts(spark: SparkSession, stream: DataFrame, records: DataFrame, base: str, checkpoint: str) -> DataFrame:
    """Drain the stream and save the alerts that each batch raises or corrects; return all alerts, each once."""
    alerts = disruptions(stream, records)

    def save(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.committed_batch(spark, base):
            store.publish(spark, base, {"alerts": batch.withColumn("batch", F.lit(batch_id))}, batch=batch_id,
                          sliced={"alerts": ("batch", [str(batch_id)])})

    q = (alerts.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _run(q)
    saved = store.read_table(spark, base, "alerts", alerts.schema)
    return (saved.groupBy(*ALERT).agg(F.min("first").alias("first"))
            .select(*ALERT, F.col("first.fetched_at").alias("alerted_at"), F.col("first.ident").alias("ident")))
