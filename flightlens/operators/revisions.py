"""How flights change between versions: late landings, revisions, status moves,
aircraft turnarounds and schedule shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.config import EVENT_FIELDS, LIVE_FEEDS, LIVE_REFETCH_BUFFER_SECONDS, SCHEDULED_FEEDS, TIME_FIELDS
from flightlens.functions import times as T
from flightlens.operators.ordering import number_rows, running, sorted_slices
from flightlens.operators.versions import VERSION_KEY, distinct_versions, latest_records, newest_of
from flightlens.session import stored


def seconds_between(later, earlier):
    """Whole seconds from ``earlier`` to ``later`` (rounded down)."""
    micros = F.unix_micros(T.col_of(later)) - F.unix_micros(T.col_of(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def late_landings(records: DataFrame, buffer_seconds: int = LIVE_REFETCH_BUFFER_SECONDS) -> DataFrame:
    """Live versions landed more than ``buffer_seconds`` after their event time.

    ``first_seen`` tells whether any version of the same flight was fetched
    earlier; the earliest fetch per flight comes from a map-side combined
    aggregate joined back on the flight key.  It is stored first, so that Spark
    can split the join where one id (such as an empty one) has very many versions.
    """
    versions = distinct_versions(records.where(F.col("feed").isin(*LIVE_FEEDS))
                                 .select("fetch_seq", *VERSION_KEY, "fetched_at", *EVENT_FIELDS))
    late = (versions.select("fetch_seq", *VERSION_KEY, "fetched_at", T.event_time().alias("event_time"))
            .withColumn("lag_seconds", seconds_between("fetched_at", "event_time"))
            .where(F.col("lag_seconds") > buffer_seconds))
    named = records.where(F.col("feed").isin(*LIVE_FEEDS) & F.col("fa_flight_id").isNotNull())
    first = stored(named.groupBy(*VERSION_KEY).agg(F.min("fetched_at").alias("first_fetched")), "first-fetches")
    out = late.join(first, list(VERSION_KEY), "left")
    first_seen = F.col("fa_flight_id").isNull() | (F.col("fetched_at") <= F.col("first_fetched"))
    return out.select("fetch_seq", "airport", "feed", "fa_flight_id", "event_time", "fetched_at",
                      "lag_seconds", first_seen.alias("first_seen"))


def consecutive_versions(records: DataFrame, columns=("status",)) -> DataFrame:
    """Pairs of consecutive versions of each flight (by ``fetched_at``, then ``fetch_seq``).

    Versions are numbered with the balanced :func:`number_rows` and paired by
    an equi-join on (flight, n) = (flight, n - 1 + 1), so even a flight with
    a huge number of versions is spread over many tasks.  Output has
    ``prev_*`` and ``next_*`` copies of ``columns``.
    """
    versions = distinct_versions(records.where(F.col("fa_flight_id").isNotNull())
                                 .select("fetch_seq", *VERSION_KEY, "fetched_at", *columns))
    numbered = number_rows(versions, list(VERSION_KEY), [F.col("fetched_at").asc(), F.col("fetch_seq").asc()],
                           name="n")
    prev = numbered.select(*VERSION_KEY, (F.col("n") + 1).alias("n"), *[F.col(c).alias(f"prev_{c}") for c in columns])
    nxt = numbered.select(*VERSION_KEY, "n", *[F.col(c).alias(f"next_{c}") for c in columns])
    return prev.join(nxt, [*VERSION_KEY, "n"])


def flight_revisions(records: DataFrame) -> DataFrame:
    """Per flight and feed: versions, first and last fetch, status changes, final status."""
    versions = distinct_versions(records.where(F.col("fa_flight_id").isNotNull())
                                 .select("fetch_seq", *VERSION_KEY, "fetched_at", "status"))
    summary = versions.groupBy(*VERSION_KEY).agg(
        F.count(F.lit(1)).alias("versions"), F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.max_by("status", F.struct("fetched_at", "fetch_seq")).alias("final_status"))
    changes = (consecutive_versions(records)
               .where(~F.col("prev_status").eqNullSafe(F.col("next_status")))
               .groupBy(*VERSION_KEY).agg(F.count(F.lit(1)).alias("status_changes")))
    out = summary.join(changes, list(VERSION_KEY), "left")
    return out.select(*VERSION_KEY, "versions", "first_fetched", "last_fetched",
                      F.coalesce("status_changes", F.lit(0)).cast("long").alias("status_changes"), "final_status")


def status_transitions(records: DataFrame) -> DataFrame:
    """How often status text moves from one value to the next between consecutive versions, per feed."""
    pairs = consecutive_versions(records)
    return (pairs.groupBy("feed", F.col("prev_status").alias("from_status"), F.col("next_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def aircraft_turnarounds(records: DataFrame, max_hours: int = 24) -> DataFrame:
    """Each arrival paired with the same aircraft's next departure from that hub within ``max_hours``.

    Departures are matched on (airport, registration, UTC day); an arrival
    looks at its own day and the following ones its window reaches, so the
    range condition becomes an equi-join plus a filter.  The earliest
    departure (then smallest ``fetch_seq``) wins via a map-side combined
    ``min_by``.
    """
    cols = ["registration", "actual_in", "actual_on", "actual_out", "actual_off"]
    latest = latest_records(records, cols, feeds=LIVE_FEEDS).where(T.non_empty("registration"))
    latest = latest.withColumn("instant", T.side_instant("actual"))
    arrivals = latest.where((F.col("feed") == "arrivals") & F.col("instant").isNotNull())
    departures = latest.where((F.col("feed") == "departures") & F.col("instant").isNotNull())
    span_days = max_hours // 24 + 1
    arr = arrivals.select(F.col("fetch_seq").alias("arrival_seq"), "airport", "registration",
                          F.col("instant").alias("arrived"),
                          F.explode(F.sequence(F.to_date("instant"),
                                               F.date_add(F.to_date("instant"), span_days))).alias("day"))
    dep = departures.select(F.col("fetch_seq").alias("departure_seq"), "airport", "registration",
                            F.col("instant").alias("departed"), F.to_date("instant").alias("day"))
    pairs = arr.join(dep, ["airport", "registration", "day"]).where(
        (F.col("departed") > F.col("arrived"))
        & (F.col("departed") <= F.col("arrived") + F.make_dt_interval(F.lit(0), F.lit(max_hours))))
    best = pairs.groupBy("arrival_seq", "airport", "registration", "arrived").agg(
        F.min_by(F.struct("departure_seq", "departed"), F.struct("departed", "departure_seq")).alias("d"))
    return best.select("arrival_seq", F.col("d.departure_seq").alias("departure_seq"), "airport", "registration",
                       "arrived", F.col("d.departed").alias("departed"),
                       F.floor((F.unix_micros("d.departed") - F.unix_micros("arrived")) / F.lit(60_000_000))
                       .cast("long").alias("ground_minutes"))


def schedule_vs_live(records: DataFrame) -> DataFrame:
    """Latest scheduled-feed version matched with the latest live version of the same flight id."""
    cols = ["cancelled", "scheduled_in", "scheduled_on", "scheduled_out", "scheduled_off"]
    latest = latest_records(records, cols, feeds=LIVE_FEEDS + SCHEDULED_FEEDS).where(
        F.col("fa_flight_id").isNotNull())
    latest = latest.select("airport", "feed", "fa_flight_id", "cancelled", T.direction_of().alias("direction"),
                           T.side_instant("scheduled").alias("planned"))
    sched = latest.where(F.col("feed").isin(*SCHEDULED_FEEDS)).select("airport", "direction", "fa_flight_id",
                                                                      "planned")
    live = latest.where(F.col("feed").isin(*LIVE_FEEDS)).select(
        "airport", "direction", "fa_flight_id", F.col("planned").alias("live_planned"),
        F.coalesce("cancelled", F.lit(False)).alias("live_cancelled"))
    out = sched.join(live, ["airport", "direction", "fa_flight_id"])
    return out.select("airport", "direction", "fa_flight_id", "planned", "live_planned",
                      T.minutes_between("live_planned", "planned").alias("shift_minutes"), "live_cancelled")


def shown_versions(records: DataFrame, columns=(), kinds=("scheduled", "estimated", "actual")) -> DataFrame:
    """Each landed version once, with its flight key, ``columns`` and the ``kinds`` of times a board shows for it."""
    times = [f for f in TIME_FIELDS if f in records.columns]
    rows = records.select("fetch_seq", *VERSION_KEY, "fetched_at", *columns, *times)
    shown = [T.side_instant(k).alias(k) for k in kinds]
    return distinct_versions(rows.select("fetch_seq", *VERSION_KEY, "fetched_at", *columns, *shown))


SHOWN = ("status", "scheduled", "estimated", "actual")


def flight_timeline(records: DataFrame) -> DataFrame:
    """Periods in which a flight showed the same status and times.

    Of versions fetched at the same instant the one landed last counts.  A period lasts from the first version
    that shows its values until the next period; the last one is open.  A flight's periods have no gaps and do not
    overlap, so the board of any moment is ``valid_from <= moment < valid_to``.
    """
    key = list(VERSION_KEY)
    versions = shown_versions(records.where(F.col("fa_flight_id").isNotNull()), ["status"])
    versions = newest_of(versions, [*key, "fetched_at"], ["fetch_seq"]).withColumn("shown", F.struct(*SHOWN))
    rows = sorted_slices(versions.select(*key, "fetched_at", "shown"), key, [F.col("fetched_at").asc()])
    # the row with the greatest position among the earlier ones is the one before
    rows = running(rows, key, "before", "max", F.struct("_pos", "shown"))
    starts = rows.where(F.col("before").isNull() | ~F.col("before.shown").eqNullSafe(F.col("shown")))
    periods = running(starts, key, "valid_to", "min", "fetched_at", later=True)
    return periods.select(*key, F.col("fetched_at").alias("valid_from"), "valid_to", "shown.*")


def match_idless(records: DataFrame) -> DataFrame:
    """One row per flight after versions without a flight id went back to their flight.

    Versions with equal hub, feed, ident and scheduled time are alike.  One without an id (null or empty) belongs to
    the flight whose id is the only one among those alike; with none or several, alike versions form a flight of
    their own, and one that lacks an ident or a scheduled time stands alone.  ``fetch_seq`` names the flight's latest
    version, ``versions`` counts all of them and ``idless`` those without an id.

    Versions are counted per flight, or per set of alike ones, before anything is joined: no busy key is left.
    Each part reads only the columns it needs.
    """
    alike = ["airport", "feed", "ident", "scheduled"]
    has_id, matched = T.non_empty("fa_flight_id"), T.non_empty("ident") & F.col("scheduled").isNotNull()
    sums = [F.count(F.lit(1)).alias("versions"), F.count_if(~has_id).alias("idless"), F.max(F.struct("fetched_at", "fetch_seq")).alias("latest")]
    named = distinct_versions(records.where(has_id).select("fetch_seq", *VERSION_KEY, "fetched_at")).groupBy(*VERSION_KEY).agg(*sums)
    # copies change neither the smallest nor the greatest id
    ids = (records.where(has_id).select("airport", "feed", "ident", T.side_instant("scheduled").alias("scheduled"), "fa_flight_id")
           .where(matched).groupBy(*alike).agg(F.min("fa_flight_id").alias("only"), F.max("fa_flight_id").alias("other"))
           .where("only = other").select(*alike, "only"))
    idless = shown_versions(records.where(~has_id), ["ident"], ["scheduled"])
    groups = idless.where(matched).groupBy(*alike).agg(*sums).join(ids, alike, "left").select(
        "airport", "feed", F.col("only").alias("fa_flight_id"), "versions", "idless", "latest")
    # groups without an id stay apart by their latest version
    apart = F.when(F.col("fa_flight_id").isNull(), F.col("latest.fetch_seq")).alias("apart")
    flights = named.unionByName(groups).groupBy(*VERSION_KEY, apart).agg(
        F.sum("versions").alias("versions"), F.sum("idless").alias("idless"), F.max("latest").alias("latest")).drop("apart")
    one = F.lit(1).cast("bigint")
    alone = idless.where(~matched).select("airport", "feed", F.lit(None).cast("string").alias("fa_flight_id"), one.alias("versions"),
                                          one.alias("idless"), F.struct("fetched_at", "fetch_seq").alias("latest"))
    return flights.unionByName(alone).select("latest.fetch_seq", "airport", "feed", "fa_flight_id", "versions", "idless")
