"""Snapshot export: CSV with header and raw JSON lines per hub, feed and run instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions import display as D
from flightlens.functions import times as T
from flightlens.operators.common import Instant, instant_lit, to_instant
from flightlens.sources.archive import RECORD_COLUMNS

CSV_SCHEMA = ("fetch_seq long, ident string, counterpart string, scheduled timestamp, estimated timestamp, "
              "actual timestamp, status string, airport string, feed string, snapshot string")


def snapshot_name(now: Instant) -> F.Column:
    """``{airport}_{feed}_{yyyyMMdd'T'HHmmss'Z'}`` of the run instant."""
    stamp = to_instant(now).strftime("%Y%m%dT%H%M%SZ")
    return F.concat_ws("_", F.col("airport"), F.col("feed"), F.lit(stamp))


def export_snapshot(spark: SparkSession, rows: DataFrame, folder: str, now: Instant) -> DataFrame:
    """Write ``rows`` (flight-record versions) as ``csv/`` and ``json/`` folders, one
    sub-folder per hub, feed and snapshot, and return the CSV rows read back.

    Rows are rebalanced by hub and feed first: a small hub gets one file, a busy one several tasks."""
    named = rows.withColumn("snapshot", snapshot_name(now)).hint("rebalance", F.col("airport"), F.col("feed"))
    board = named.select(
        "fetch_seq", "ident", D.airport_code(D.counterpart()).alias("counterpart"),
        *[T.side_instant(k).alias(k) for k in ("scheduled", "estimated", "actual")],
        "status", "airport", "feed", "snapshot")
    board.write.mode("errorifexists").partitionBy("airport", "feed", "snapshot") \
        .option("header", True).csv(f"{folder}/csv")
    raw = named.select(F.to_json(F.struct(*RECORD_COLUMNS), {"ignoreNullFields": "false"}).alias("value"),
                       "airport", "feed", "snapshot")
    raw.write.mode("errorifexists").partitionBy("airport", "feed", "snapshot").text(f"{folder}/json")
    return spark.read.schema(CSV_SCHEMA).option("header", True).csv(f"{folder}/csv")


def window_rows(records: DataFrame, start: Instant, end: Instant, feeds) -> DataFrame:
    """Versions (copies once, no version deduplication) of ``feeds`` whose event time is in [start, end]."""
    df = records.where(F.col("feed").isin(*feeds) & T.event_time().between(instant_lit(start), instant_lit(end)))
    return df.dropDuplicates(["fetch_seq"])
