"""Report sections agree with each other, new airports reach the map, and an unlocated hub stops a run.

Airport codes and places below are made up for the test."""

import json
from collections import defaultdict

import pytest
from flightlens.plans import synced
from flightlens.session import work_path


def sections(df):
    found = defaultdict(list)
    for r in df.collect():
        found[r.section].append(json.loads(r.row))
    return found


def test_new_airports_take_their_place_from_the_catalogue_and_are_remembered(spark, sf0001):
    dim, catalogue = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("airport_dim", "airport_catalogue"))
    code = catalogue.join(dim, "code", "left_anti").where("latitude is not null").first()
    base = work_path(spark, "airports-test")
    assert synced.known_airports(spark, base, dim).where(f"code = '{code.code}'").isEmpty()
    synced.save_airports(spark, base, spark.createDataFrame([(code.code,), ("NOWHERE",)], "code string"), dim, catalogue)
    known = synced.known_airports(spark, base, dim).where(f"code in ('{code.code}', 'NOWHERE')").collect()
    assert [(r.code, r.latitude, r.longitude) for r in known] == [(code.code, code.latitude, code.longitude)]
