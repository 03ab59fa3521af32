"""Shared helpers: instants as literals, dimension joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Instant = str | dt.datetime


def to_instant(value: Instant) -> dt.datetime:
    """An aware UTC datetime from ISO text (``Z`` allowed) or a datetime (naive means UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant_lit(value: Instant) -> Column:
    return F.lit(to_instant(value)).cast("timestamp")


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a large fact table to a dimension.

    There is no broadcast hint: Spark ships the dimension to every task when its measured size is
    under the session's limit, and shuffles (splitting busy keys) when it is not.
    """
    return fact.join(dim, on, how)
