"""Record versions: whole-row copies, latest version per flight, archive rows
and the merge of new page records into the archive.

A flight comes back from the provider many times.  The archive keeps, per
(airport, feed, flight id), the version fetched last; versions without a
flight id cannot be matched and are all kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.config import ARCHIVE_TIME_FIELDS
from flightlens.functions.times import event_time, parse_instant

VERSION_KEY = ("airport", "feed", "fa_flight_id")
VERSION_ORDER = ("fetched_at", "fetch_seq")


def distinct_versions(records: DataFrame) -> DataFrame:
    """Drop whole-row copies of one landing.

    Rows equal in ``fetch_seq`` are whole-row copies, so the distinct rows of
    any projection that includes ``fetch_seq`` are one per landing.  ``distinct``
    plans a hash aggregate with map-side combine and no sort.
    """
    return records.distinct()


def newest_of(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the greatest ``order`` of each ``key``."""
    values = [c for c in df.columns if c not in key]
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    newest = df.groupBy(*key).agg(F.max_by(F.struct(*values), order_struct).alias("_winner"))
    return newest.select(*key, "_winner.*").select(*df.columns)


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str],
                   id_col: str = "fa_flight_id") -> DataFrame:
    """Keep the row with the greatest ``order`` per ``key``; rows with a null ``id_col`` are all
    kept, whole-row copies once.

    Keyed rows are reduced with ``max_by`` in a grouped aggregate, which
    combines map-side before the shuffle: a flight (or a hub) with very many
    versions costs one row per map task, not one task holding them all.  The
    null-id rows share no key, so they are only freed of copies (``distinct``)
    instead of being funnelled into one group.
    """
    loose = df.where(F.col(id_col).isNull()).distinct()
    return newest_of(df.where(F.col(id_col).isNotNull()), key, order).unionByName(loose)


def latest_versions(records: DataFrame) -> DataFrame:
    """Latest version per (airport, feed, fa_flight_id): latest ``fetched_at``, then largest
    ``fetch_seq``.  The empty string is an ordinary id; null ids are all kept.
    Whole-row copies collapse too.  Select only the needed columns first."""
    return latest_per_key(records, VERSION_KEY, VERSION_ORDER)


def latest_records(records: DataFrame, columns: Sequence[str] = (), feeds: Sequence[str] = ()) -> DataFrame:
    """Latest versions restricted to ``feeds`` (all when empty), carrying the version
    columns plus ``columns``.  The feed filter and the projection reach the scan."""
    df = records
    if feeds:
        df = df.where(F.col("feed").isin(*feeds))
    base = ["fetch_seq", "airport", "feed", "fetched_at", "fa_flight_id"]
    return latest_versions(df.select(*base, *[c for c in columns if c not in base]))


def with_event_time(df: DataFrame, name: str = "effective_time") -> DataFrame:
    """Add the event time: first parseable field of the feed's priority list."""
    return df.withColumn(name, event_time())


def archive_rows(records: DataFrame) -> DataFrame:
    """Archive row of each landed version (copies once): id, ident, ten parsed time
    fields, event time and its UTC date."""
    df = distinct_versions(records.select("fetch_seq", "airport", "feed", "fetched_at", "fa_flight_id",
                                          "ident", *ARCHIVE_TIME_FIELDS))
    out = df.select("fetch_seq", "airport", "feed", "fetched_at", "fa_flight_id", "ident",
                    *[parse_instant(f).alias(f) for f in ARCHIVE_TIME_FIELDS],
                    event_time().alias("effective_time"))
    return out.withColumn("event_date", F.to_date("effective_time"))


def merge_page_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge versions from landed pages into earlier versions.

    Both inputs carry ``airport, feed, fa_flight_id, fetched_at, seq, position``
    and any payload columns; ``old`` rows from the record table have a null
    ``position`` (an earlier merge result, carrying ``source``, works too).  Per
    (airport, feed, non-null id) the latest ``fetched_at`` wins; on a tie a
    page record beats an old row, then a larger ``seq`` and ``position`` win.
    Null-id versions are all kept, once per (source, seq, position), so
    merging the same pages again changes nothing.
    """
    if "source" not in old.columns:
        old = old.withColumn("source", F.lit("records"))
    tagged = old.unionByName(new.withColumn("source", F.lit("pages")))
    return latest_per_key(tagged, VERSION_KEY, [merge_rank()])


def merge_rank(of: str = "") -> Column:
    """Orders the versions of a flight in a merge; ``of`` names a struct that holds the version."""
    c = {name: F.col(f"{of}.{name}" if of else name) for name in ("fetched_at", "source", "seq", "position")}
    return F.struct(c["fetched_at"], (c["source"] == "pages").alias("from_pages"), c["seq"], c["position"])


def merge_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The versions of ``new`` that a merge adds to the latest versions ``old``, each with the version it replaces.

    Both have the merge columns, ``source`` included.  The replaced version is the struct ``old`` with the columns
    that ``old`` has, null if the flight (or a version without a flight id) is new.  What is already there, or older,
    is left out, so the same rows merged again change nothing.  Each side has a flight once: no key is hot.
    """
    columns = new.columns
    named = F.col("fa_flight_id").isNotNull()
    latest = newest_of(new.where(named), VERSION_KEY, [merge_rank()])
    stored = old.where(named).select(*VERSION_KEY, F.struct(*old.columns).alias("old"))
    pairs = latest.join(stored, [*VERSION_KEY], "left").select(*columns, "old")
    changed = pairs.where(F.col("old").isNull() | (merge_rank() > merge_rank("old")))
    known = old.where(~named).select("source", "seq", "position")
    n, k = new.where(~named).distinct().alias("n"), known.alias("k")
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"k.{c}")) for c in known.columns]
    loose = n.join(k, same, "left_anti").withColumn("old", F.lit(None).cast(pairs.schema["old"].dataType))
    return changed.unionByName(loose)
