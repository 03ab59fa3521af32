"""The nearest airport to any place on Earth.

Places and airports are points on a unit sphere, sorted into cubes.  An airport
closer than a cube's edge lies in the same cube or one beside it, so a join on
cubes finds it.  Places without one that close are tried again with larger cubes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions import display as D
from flightlens.operators.versions import latest_records
from flightlens.session import stored

EARTH_RADIUS_KM = 6371.0
#: edges of the cubes, in Earth radii; the last ones are wider than the Earth, so nothing lies beyond their neighbours
EDGES = (0.01, 0.05, 0.3, 2.1)
#: airports whose distances differ by no more than this are equally near
TIE_KM = 0.001


def on_earth(latitude: Column | str = "latitude", longitude: Column | str = "longitude") -> Column:
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance between two places given in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def cube(latitude: str, longitude: str, edge: float) -> list[Column]:
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.floor(c / edge) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_airports(places: DataFrame, airports: DataFrame, edges: tuple[float, ...] = EDGES) -> DataFrame:
    """The nearest of ``airports`` (code, name, latitude, longitude) to each distinct place (latitude, longitude).

    Of equally near airports the one with the smallest code is taken.  Places and airports off the Earth are left out,
    and without any airport there are no rows.
    """
    left = stored(places.select("latitude", "longitude").where(on_earth()).distinct(), "places")
    known = airports.where(on_earth()).select("code", "name", F.col("latitude").alias("to_lat"), F.col("longitude").alias("to_lon"))
    beside = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    found = []
    for edge in edges:
        near = known
        for axis, at in zip("xyz", cube("to_lat", "to_lon", edge), strict=True):
            near = near.withColumn(axis, at).withColumn("step", F.explode(beside)).withColumn(axis, F.col(axis) + F.col("step"))
        near = near.drop("step")
        own = left.select("latitude", "longitude", *[c.alias(a) for a, c in zip("xyz", cube("latitude", "longitude", edge), strict=True)])
        pairs = own.join(near, ["x", "y", "z"]).withColumn("distance_km", distance_km("latitude", "longitude", "to_lat", "to_lon"))
        least = pairs.groupBy("latitude", "longitude").agg(F.min("distance_km").alias("least"))
        if edge < 2:
            # a cube's edge is a straight line through the Earth
            least = least.where(F.col("least") + 2 * TIE_KM < F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.lit(edge / 2)))
        best = (pairs.join(least, ["latitude", "longitude"]).where(F.col("distance_km") <= F.col("least") + TIE_KM)
                .groupBy("latitude", "longitude").agg(F.min(F.struct("code", "name", "distance_km")).alias("a"))
                .select("latitude", "longitude", "a.*"))
        found.append(stored(best, "nearest"))
        left = stored(left.join(found[-1], ["latitude", "longitude"], "left_anti"), "places")
        if left.isEmpty():
            break
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def flights_near_airports(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The airport nearest to the other end of each flight that names it only by a position in flight."""
    code = D.airport_code(D.counterpart())
    flights = latest_records(records, ["origin", "destination"]).select("fetch_seq", code.alias("other")).where(D.is_position("other"))
    flights = stored(flights.select("fetch_seq", D.position_latitude("other").alias("latitude"),
                                    D.position_longitude("other").alias("longitude")).where(on_earth()), "positions")
    near = nearest_airports(flights, catalogue)
    return flights.join(near, ["latitude", "longitude"], "left").select(
        "fetch_seq", "latitude", "longitude", "code", "name", "distance_km")
