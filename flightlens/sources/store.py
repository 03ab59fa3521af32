"""Versioned table folders on any Hadoop-compatible file system.

Plain Parquet has no atomic replace, and overwriting a path that the same
job reads destroys the input first.  So every publish writes a new version
folder ``{base}/v{NNNNNNNN}-b{batch}/`` holding one or more tables, and only
then writes the ``_COMMITTED`` marker.  Readers take the newest committed
version; a failed or half-written version is never read.  Nothing is deleted.

A table can also be kept in slices, such as dates.  Then each version lists the
folder of every slice, writes only the slices that changed, and names the files
of earlier versions for the rest.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MARKER = "_COMMITTED"
#: ends the name of a file that holds the path of a table kept from an earlier version
LINK = ".kept"
#: ends the name of a file that lists the slices of a table: value and folder, one slice a line
SLICES = ".slices"
#: the slice of rows whose slicing column is null
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_VERSION = re.compile(r"^v(\d{8})-b(-?\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, base: str) -> list[tuple[int, int, bool, str]]:
    """(version, batch, committed, folder) of every version folder under ``base``."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory():
            folder = f"{base.rstrip('/')}/{name}"
            mfs, mp = _fs(spark, f"{folder}/{MARKER}")
            out.append((int(m.group(1)), int(m.group(2)), bool(mfs.exists(mp)), folder))
    return sorted(out)


def latest_committed(spark: SparkSession, base: str) -> tuple[int, int, str] | None:
    """(version, batch, folder) of the newest committed version, or None."""
    done = [(v, b, f) for v, b, c, f in _versions(spark, base) if c]
    return done[-1] if done else None


def _table_path(spark: SparkSession, folder: str, table: str) -> str | None:
    """Where a version's ``table`` lies: in its own folder, or in the earlier one that its link names."""
    fs, own = _fs(spark, f"{folder}/{table}")
    if fs.exists(own):
        return f"{folder}/{table}"
    fs, link = _fs(spark, f"{folder}/{table}{LINK}")
    return spark.read.text(f"{folder}/{table}{LINK}").first()[0] if fs.exists(link) else None


def slices_of(spark: SparkSession, base: str, table: str) -> dict[str, str] | None:
    """The folder of each slice of ``table`` in the newest committed version; None if it is not kept in slices."""
    latest = latest_committed(spark, base)
    return _slices(spark, latest[2], table) if latest else None


def _slices(spark: SparkSession, folder: str, table: str) -> dict[str, str] | None:
    fs, path = _fs(spark, f"{folder}/{table}{SLICES}")
    if not fs.exists(path):
        return None
    return dict(r[0].split("\t") for r in spark.read.text(f"{folder}/{table}{SLICES}").collect() if r[0])


def read_table(spark: SparkSession, base: str, table: str, schema: StructType, slices: Sequence[str] | None = None) -> DataFrame:
    """``table`` of the newest committed version, or an empty DataFrame with ``schema``.

    With ``slices``, only those of a sliced table are read.
    """
    latest = latest_committed(spark, base)
    found = latest and _slices(spark, latest[2], table)
    if found is not None:
        paths = [path for value, path in found.items() if slices is None or value in slices]
    else:
        path = latest and _table_path(spark, latest[2], table)
        paths = [path] if path else []
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, target = _fs(spark, path)
    out = fs.create(target, False)
    out.write(bytearray(text.encode()))
    out.close()


def _write_slices(spark: SparkSession, df: DataFrame, column: str, replaced: Sequence[str] | None, folder: str, table: str,
                  before: str | None) -> None:
    """Write the slices that ``df`` has, and list them with those of the version ``before`` that are not replaced."""
    df.withColumn("_slice", F.col(column).cast("string")).write.partitionBy("_slice").parquet(f"{folder}/{table}")
    known = (before and _slices(spark, before, table)) or {}
    listed = {value: path for value, path in known.items() if replaced is not None and value not in replaced}
    fs, path = _fs(spark, f"{folder}/{table}")
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("_slice="):
            listed[name.removeprefix("_slice=")] = f"{folder}/{table}/{name}"
    _write_text(spark, f"{folder}/{table}{SLICES}", "".join(f"{value}\t{path}\n" for value, path in sorted(listed.items())))


def publish(spark: SparkSession, base: str, tables: dict[str, DataFrame], batch: int = -1,
            partition_by: dict[str, list[str]] | None = None, keep: Sequence[str] = (),
            sliced: dict[str, tuple[str, Sequence[str] | None]] | None = None) -> str:
    """Write ``tables`` as one new version and commit it; returns the version folder.

    Tables named in ``keep`` that are not written again stay as the version before has them.  ``sliced`` names
    tables kept in slices: the slicing column (a date, number or plain word) and the slices that the given rows
    replace, as text (None: all).  A replaced slice without rows is gone.

    Timestamps are written as INT64 microseconds so Parquet statistics allow
    range filters to skip row groups.  The marker is created only after every
    table write succeeded.
    """
    existing, before = _versions(spark, base), latest_committed(spark, base)
    version = (existing[-1][0] + 1) if existing else 1
    folder = f"{base.rstrip('/')}/v{version:08d}-b{batch}"
    previous = spark.conf.get("spark.sql.parquet.outputTimestampType", None)
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    try:
        for name, df in tables.items():
            if name in (sliced or {}):
                _write_slices(spark, df, *sliced[name], folder, name, before and before[2])
                continue
            writer = df.write.mode("errorifexists")
            cols = (partition_by or {}).get(name)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(f"{folder}/{name}")
    finally:
        if previous is not None:
            spark.conf.set("spark.sql.parquet.outputTimestampType", previous)
    for name in keep:
        if before is None or name in tables:
            continue
        slices = _slices(spark, before[2], name)
        path = _table_path(spark, before[2], name)
        if slices is not None:
            _write_text(spark, f"{folder}/{name}{SLICES}", "".join(f"{value}\t{at}\n" for value, at in slices.items()))
        elif path:
            _write_text(spark, f"{folder}/{name}{LINK}", path)
    fs, marker = _fs(spark, f"{folder}/{MARKER}")
    fs.create(marker, False).close()
    return folder


def committed_batch(spark: SparkSession, base: str) -> int:
    """Batch id recorded with the newest committed version (-1 when none)."""
    latest = latest_committed(spark, base)
    return latest[1] if latest else -1
