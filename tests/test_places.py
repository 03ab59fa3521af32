"""Nearest airports against every distance, and the features of the route map.

Places, airports and routes below are made up for the test."""

import json
import math
import random

from flightlens.operators import nearest as N

AIRPORTS = "code string, name string, latitude double, longitude double"
PLACES = "latitude double, longitude double"


def distance(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    half = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))


def nearest(place, airports):
    far = [(distance(*place, lat, lon), code) for code, _, lat, lon in airports if lat is not None and abs(lat) <= 90]
    least = min(far)[0]
    return min((code, d) for d, code in far if d <= least + 0.001)


def check(spark, places, airports):
    found = N.nearest_airports(spark.createDataFrame(places, PLACES), spark.createDataFrame(airports, AIRPORTS)).collect()
    assert {(r.latitude, r.longitude) for r in found} == set(places) and len(found) == len(set(places))
    for r in found:
        code, km = nearest((r.latitude, r.longitude), airports)
        assert r.code == code and abs(r.distance_km - km) < 1e-6


def test_nearest_airport_equals_all_distances(spark):
    rng = random.Random(5)
    spots = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(330)]
    airports = [(f"A{n:03d}", f"Airport {n}", *spot) for n, spot in enumerate(spots[:250])]
    airports += [("B1", "same place", *spots[0]), ("A", "same place", *spots[1]), ("NO", "no place", None, None), ("OFF", "off", 95.0, 0.0)]
    places = [*spots[240:], spots[0], spots[1], (90.0, 0.0), (-90.0, 12.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0), (0.0, 0.0)]
    check(spark, places, airports)


def test_a_single_airport_is_nearest_to_the_whole_earth(spark):
    check(spark, [(-40.0, -179.9), (40.0, 0.1), (40.0, 0.0), (-89.9, 3.0)], [("ONE", "Only", 40.0, 0.1)])


def test_no_airports_give_no_rows(spark):
    places = spark.createDataFrame([(1.0, 2.0)], PLACES)
    assert N.nearest_airports(places, spark.createDataFrame([], AIRPORTS)).count() == 0
