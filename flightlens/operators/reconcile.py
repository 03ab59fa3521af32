"""Reconciliation of the live feed against the schedule by ident."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.config import LIVE_FEEDS
from flightlens.functions import times as T


def classify_idents(rows: DataFrame) -> DataFrame:
    """One row per (airport, direction, ident) seen in ``rows``, classed ``live_only``,
    ``scheduled_only`` or ``both``.

    A single grouped aggregate (map-side combined) answers all three set
    questions at once; grouping treats null as one value, so a null ident is
    a member that matches null, and idents compare exactly.
    """
    live = F.col("feed").isin(*LIVE_FEEDS)
    g = (rows.withColumn("direction", T.direction_of())
         .groupBy("airport", "direction", "ident")
         .agg(F.bool_or(live).alias("in_live"), F.bool_or(~live).alias("in_scheduled")))
    cls = (F.when(F.col("in_live") & F.col("in_scheduled"), F.lit("both"))
           .when(F.col("in_live"), F.lit("live_only")).otherwise(F.lit("scheduled_only")))
    return g.select("airport", "direction", "ident", cls.alias("class"))
