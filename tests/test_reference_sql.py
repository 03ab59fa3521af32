"""Every job that has a DuckDB reference query returns exactly the reference rows,
on the sf0.01 tables and on the small table set with nulls and repeated rows."""

import importlib
import os

import pytest

from tests.conftest import data_root
from tests.oracle import compare

MODULES = ["boards", "columns", "traffic", "routes", "sync", "ingest", "analytics", "streams", "archive", "synced", "trends"]


def jobs_with_reference():
    found = []
    for mod in MODULES:
        try:
            m = importlib.import_module(f"flightlens.plans.{mod}")
        except ModuleNotFoundError:
            continue
        for name, sql in vars(m).items():
            if name.endswith("_SQL") and isinstance(sql, str):
                fn = getattr(m, name[:-4].lower(), None)
                if callable(fn):
                    found.append(pytest.param(fn, sql, id=f"{mod}.{fn.__name__}"))
    return found


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", jobs_with_reference())
def test_job_matches_reference(spark, job, sql, data):
    folder = os.path.join(data_root(), data)
    problems = compare(job(spark, folder), folder, sql)
    assert not problems, problems
