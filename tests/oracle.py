"""Compare a Spark job's rows with a DuckDB reference query over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

from flightlens.schemas import TABLES


def duckdb_connection(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def normalize(v):
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return "json:" + json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_connection(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(normalize(x) for x in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(normalize(x) for x in r) for r in df.collect()]


def compare(df, data_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the job's rows and the reference rows (empty when equal)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
    a, b = Counter(s_rows), Counter(d_rows)
    only_s, only_d = a - b, b - a
    if only_s or only_d:
        problems.append(f"{len(s_rows)} vs {len(d_rows)} rows; "
                        f"only in job: {list(only_s.elements())[:limit]}; "
                        f"only in reference: {list(only_d.elements())[:limit]}")
    return problems
