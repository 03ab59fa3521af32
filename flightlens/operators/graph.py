"""Route networks: connected components and fewest-leg reachability.

Both are iterative DataFrame jobs.  Each round is a join and a grouped
aggregate; the state is checkpointed to the shared checkpoint folder every
round, so lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions import display as D
from flightlens.functions import times as T
from flightlens.operators.versions import latest_records
from flightlens.session import checkpoint_root


def _valid(code) -> F.Column:
    return T.non_empty(code) & ~D.is_position(code)


def counterpart_edges(records: DataFrame) -> DataFrame:
    """Distinct undirected (airport, counterpart code) pairs of the latest versions."""
    latest = latest_records(records, ["origin", "destination"])
    e = latest.select(F.col("airport").alias("a"), D.airport_code(D.counterpart()).alias("b"))
    return e.where(_valid("b")).distinct()


def route_edges(records: DataFrame) -> DataFrame:
    """Distinct directed (origin code, destination code) pairs of the latest versions."""
    latest = latest_records(records, ["origin", "destination"])
    e = latest.select(D.airport_code(F.col("origin")).alias("src"), D.airport_code(F.col("destination")).alias("dst"))
    return e.where(_valid("src") & _valid("dst")).distinct()


def _stars(pairs: DataFrame) -> DataFrame:
    """One large-star and one small-star step: hang neighbours under smaller ones.

    ``pairs`` links each node ``hi`` to a smaller node ``lo``.  The first step hangs a node's larger
    neighbours under its smallest neighbour, the second one its smaller neighbours.  Both keep what is
    connected connected.
    """
    both = pairs.unionByName(pairs.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("root"))
    large = (both.join(least, "hi").where(F.col("lo") > F.col("hi"))
             .select(F.col("lo").alias("hi"), F.col("root").alias("lo")).distinct())
    least = large.groupBy("hi").agg(F.min("lo").alias("root"))
    under = large.join(least, "hi").where(F.col("lo") != F.col("root")).select(F.col("lo").alias("hi"), "root")
    return under.unionByName(least).withColumnRenamed("root", "lo").distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``component`` of each node: the smallest node code connected to it (itself included).

    ``nodes`` has a column ``code``, ``edges`` the columns ``a`` and ``b`` of any type that can be
    ordered.  Alternating star steps shorten every path by a constant factor each round, so the
    rounds grow with the logarithm of the longest path; they go on until nothing changes.
    """
    checkpoint_root(nodes.sparkSession)
    pairs = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct().checkpoint())
    seen = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")), F.bit_xor(F.xxhash64("lo", "hi"))).first()
        if state == seen:
            break
        seen = state
        pairs = _stars(pairs).checkpoint()
    return (nodes.select("code").distinct().join(pairs, F.col("code") == F.col("hi"), "left")
            .select("code", F.coalesce("lo", "code").alias("component")))


def reachability(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Fewest edges (``legs``) from each start to every other reachable node.

    Breadth-first: the frontier of round k joins the edges, minus everything
    already reached, until nothing new is found; the start itself is never listed.
    """
    spark = starts.sparkSession
    checkpoint_root(spark)
    edges = edges.select("src", "dst").checkpoint()
    visited = starts.select("hub", F.col("hub").alias("code")).distinct().checkpoint()
    frontier = visited
    found = None
    for legs in itertools.count(1):
        step = (frontier.join(edges, frontier.code == edges.src).select("hub", F.col("dst").alias("code"))
                .distinct().join(visited, ["hub", "code"], "left_anti").checkpoint())
        if step.limit(1).count() == 0:
            break
        layer = step.withColumn("legs", F.lit(legs))
        found = layer if found is None else found.unionByName(layer)
        visited = visited.unionByName(step).checkpoint()
        frontier = step
    if found is None:
        return starts.sparkSession.createDataFrame([], "hub string, code string, legs int")
    return found.select("hub", "code", F.col("legs").cast("int"))
