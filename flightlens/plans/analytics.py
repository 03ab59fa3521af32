"""Approximate aggregates, route-network graphs and the delay forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import approx as A
from flightlens.operators import forecast as FC
from flightlens.operators import graph as G
from flightlens.plans import AS_OF
from flightlens.plans import duckdb_sql as Q
from flightlens.session import use_utc
from flightlens.sources import tables

#: the forecast is tested on the week before the reporting instant
FORECAST_TEST_START = "2025-04-05T00:00:00Z"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.flight_records(spark, data_dir)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per hub and direction (rank error 1%)."""
    return A.approx_delay_quantiles(_records(spark, data_dir))


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct flights per hub and UTC event day, all feeds and versions."""
    return A.approx_distinct_flights(_records(spark, data_dir))


def approx_top_counterparts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counterparts carrying at least 2% of a hub's records, with their counts."""
    return A.top_counterparts(_records(spark, data_dir))


APPROX_TOP_COUNTERPARTS_SQL = (
    f"WITH c AS (SELECT DISTINCT fetch_seq, airport, {Q.code_of(Q.counterpart())} AS code FROM flight_records), "
    f"n AS (SELECT airport, code, count(*) AS n FROM c WHERE {Q.nonempty('code')} GROUP BY ALL), "
    f"t AS (SELECT airport, sum(n) AS total FROM n GROUP BY ALL) SELECT n.airport, n.code, n.n::DOUBLE AS "
    f"est_records FROM n JOIN t USING (airport) WHERE n.n >= 0.02 * t.total")


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected route networks: every airport with the smallest code of its network."""
    records = _records(spark, data_dir)
    edges = G.counterpart_edges(records)
    nodes = (records.select(F.col("airport").alias("code"))
             .unionByName(edges.select(F.col("a").alias("code")))
             .unionByName(edges.select(F.col("b").alias("code"))).distinct())
    return G.connected_components(nodes, edges)


def airport_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest flight legs from each hub to every airport reachable along observed routes."""
    records = _records(spark, data_dir)
    starts = tables.hubs(spark, data_dir).select(F.col("airport").alias("hub"))
    return G.reachability(starts, G.route_edges(records))


def delay_forecast(spark: SparkSession, data_dir: str, test_start=FORECAST_TEST_START, test_end=AS_OF) -> DataFrame:
    """Predicted arrival delay of every test-week arrival, fitted on the weeks before."""
    delays = FC.arrival_delays(_records(spark, data_dir))
    train, test = FC.split(delays, test_start, test_end)
    return FC.predict(FC.fit(train), test).select("fetch_seq", "predicted_delay")


def delay_forecast_quality(spark: SparkSession, data_dir: str, test_start=FORECAST_TEST_START,
                           test_end=AS_OF) -> DataFrame:
    """Test-week mean absolute error of the forecast and of the per-route median baseline."""
    delays = FC.arrival_delays(_records(spark, data_dir))
    train, test = FC.split(delays, test_start, test_end)
    return FC.evaluate(FC.fit(train), train, test)
