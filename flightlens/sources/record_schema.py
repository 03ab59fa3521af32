"""One growing schema for flattened flight records.

Providers add fields over time.  Exploring records with columns inferred anew
on each run breaks queries that worked the day before, so the fields seen so far are kept as
a table.  Each run adds the pages it has not seen yet: a field can appear or get a
wider type, but never goes away or gets narrower.  The flattened records are stored
with these columns.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.session import stored
from flightlens.sources import pages as P
from flightlens.sources import store

#: kinds of value, as bits, so that the kinds of a field are combined with "or"
BOOLEAN, STRING, LIST, LONG, DOUBLE, OBJECT, NULL = (1 << k for k in range(7))
KIND_OF = {bool: BOOLEAN, str: STRING, list: LIST, int: LONG, float: DOUBLE, dict: OBJECT, type(None): NULL}
VALUES = BOOLEAN | STRING | LIST | LONG | DOUBLE

FIELDS = T.StructType().add("path", "string").add("kinds", "integer").add("records", "long").add("first_seen", "timestamp") \
    .add("column", "string")
KEPT = ("page_id", "position", "airport", "feed")
RECORD_KEYS = T.StructType().add("page_id", "long").add("position", "integer").add("airport", "string").add("feed", "string")
COLUMN_TYPES = {"boolean": T.BooleanType(), "long": T.LongType(), "double": T.DoubleType()}


def type_name(kinds: int) -> str:
    """The narrowest type that holds all these kinds of value."""
    single = {0: "null", BOOLEAN: "boolean", LIST: "list", LONG: "long", DOUBLE: "double", LONG | DOUBLE: "double"}
    return single.get(kinds & VALUES, "string")


def fields_of(record: str) -> Iterator[tuple[str, object]]:
    """Each dotted path of a record with its value; objects are given and then followed."""
    held = [("", json.loads(record, strict=False))]
    while held:
        prefix, value = held.pop()
        if isinstance(value, dict):
            for name, own in value.items():
                yield prefix + name, own
                held.append((f"{prefix}{name}.", own))


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each batch: the kinds, the records with a value and the earliest fetch of each path."""
    for batch in batches:
        seen: dict[str, list[int]] = {}
        for record, fetched in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            own: dict[str, int] = {}
            for path, value in fields_of(record):
                own[path] = own.get(path, 0) | KIND_OF[type(value)]
            for path, kinds in own.items():
                known = seen.setdefault(path, [0, 0, fetched])
                known[0] |= kinds
                known[1] += bool(kinds & VALUES)
                known[2] = min(known[2], fetched)
        rows = [(path, *known) for path, known in seen.items()]
        columns = zip(*rows, strict=True) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
            names=["path", "kinds", "records", "fetched"])


def count_fields(records: DataFrame) -> DataFrame:
    """``path``, ``kinds``, ``records`` (with a value there) and ``first_seen`` of each field of the ``record`` texts."""
    counted = (records.where(F.col("record").isNotNull()).select("record", F.unix_micros("fetched_at"))
               .mapInArrow(_count_fields, "path string, kinds int, records long, fetched long"))
    return counted.groupBy("path").agg(F.bit_or("kinds").alias("kinds"), F.sum("records").alias("records"),
                                       F.timestamp_micros(F.min("fetched")).alias("first_seen"))


def with_columns(fields: DataFrame) -> list[dict]:
    """All fields in the order of their columns.  New ones come last; one that differs from another only in case gets
    a number, since tables ignore the case of their columns.

    There is a row for each field name, however many records there are.
    """
    rows = sorted((r.asDict() for r in fields.collect()), key=lambda r: (r["column"] is None, r["path"]))
    taken = {r["column"].lower() for r in rows if r["column"]} | set(KEPT)
    for row in rows:
        if row["column"] is None:
            name, n = row["path"], 1
            while name.lower() in taken:
                n += 1
                name = f"{row['path']}~{n}"
            row["column"] = name
            taken.add(name.lower())
    return rows


def table_schema(fields: list[dict]) -> T.StructType:
    """The columns of flattened records; fields that only ever held objects have none."""
    own = [T.StructField(f["column"], COLUMN_TYPES.get(type_name(f["kinds"]), T.StringType()))
           for f in fields if f["kinds"] != OBJECT]
    return T.StructType([*RECORD_KEYS.fields, *own])


def flatten(records: DataFrame, fields: list[dict]) -> DataFrame:
    """Each field of the records in its own column.

    Lists, and numbers or booleans in a text column, are given as JSON text.  A whole number beyond 64 bits is null in
    a column of whole numbers.  A value of a field that is not in ``fields`` is left out.
    """
    schema = table_schema(fields)
    names = {f["path"]: (f["column"], type_name(f["kinds"])) for f in fields if f["kinds"] != OBJECT}
    arrow = {"boolean": pa.bool_(), "long": pa.int64(), "double": pa.float64()}

    def shown(value: object, kind: str) -> object:
        if kind == "long":
            return value if -2**63 <= value < 2**63 else None
        if kind == "double":
            return float(value)
        return value if kind == "boolean" or isinstance(value, str) else json.dumps(value, ensure_ascii=False)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {path: [None] * batch.num_rows for path in names}
            for row, record in enumerate(batch.column("record").to_pylist()):
                for path, value in fields_of(record):
                    if path in columns and value is not None and not isinstance(value, dict):
                        columns[path][row] = shown(value, names[path][1])
            values = [pa.array(columns[path], arrow.get(kind, pa.string())) for path, (_, kind) in names.items()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in KEPT), *values],
                                             names=[*KEPT, *(column for column, _ in names.values())])

    return records.where(F.col("record").isNotNull()).select(*KEPT, "record").mapInArrow(expand, schema)


def add_pages(spark: SparkSession, base: str, pages: DataFrame) -> DataFrame:
    """Add the pages that are not yet known under ``base`` and return its fields.

    The fields, the flattened records and the ids of the known pages are published as one version, so pages that land twice
    count once.  Old records are only written again when one of their columns gets a wider type.
    """
    known = store.read_table(spark, base, "pages", T.StructType().add("page_id", "long"))
    new = stored(P.distinct_pages(pages).join(known, "page_id", "left_anti"), "new-pages")
    if not new.isEmpty():
        records = stored(P.records_of(new), "new-records")
        before = store.read_table(spark, base, "fields", FIELDS)
        both = before.unionByName(count_fields(records).withColumn("column", F.lit(None).cast("string")))
        merged = both.groupBy("path").agg(F.bit_or("kinds").alias("kinds"), F.sum("records").alias("records"),
                                          F.min("first_seen").alias("first_seen"), F.max("column").alias("column"))
        old, fields = with_columns(before), with_columns(merged)
        flat, types = flatten(records, fields), {f.name: f.dataType for f in table_schema(fields)}
        stored_schema = table_schema(old)
        widened = any(types[f.name] != f.dataType for f in stored_schema)
        if widened:
            earlier = store.read_table(spark, base, "records", stored_schema)
            earlier = earlier.select(*[F.col(f"`{f.name}`").cast(types[f.name]).alias(f.name) for f in stored_schema])
            flat = flat.unionByName(earlier, allowMissingColumns=True)
        latest = store.latest_committed(spark, base)
        run = (latest[0] if latest else 0) + 1
        by_run = ("_run", None if widened else [str(run)])
        names = spark.createDataFrame([[f[c] for c in FIELDS.names] for f in fields], FIELDS)
        store.publish(spark, base, {"fields": names.coalesce(1), "records": flat.withColumn("_run", F.lit(run)),
                                    "pages": new.select("page_id", F.lit(run).alias("_run"))},
                      sliced={"records": by_run, "pages": ("_run", [str(run)])})
    return read_fields(spark, base)


def read_fields(spark: SparkSession, base: str) -> DataFrame:
    """Each field that ever held anything but an object: ``path``, ``type``, ``records`` and ``first_seen``."""
    kinds = F.col("kinds").bitwiseAND(VALUES)
    name = F.lit("string")
    for known in (0, BOOLEAN, LIST, LONG, DOUBLE, LONG | DOUBLE):
        name = F.when(kinds == known, type_name(known)).otherwise(name)
    fields = store.read_table(spark, base, "fields", FIELDS).where(F.col("kinds") != OBJECT)
    return fields.select("path", name.alias("type"), "records", "first_seen")


def read_records(spark: SparkSession, base: str) -> DataFrame:
    """The flattened records with all columns known by now."""
    return store.read_table(spark, base, "records", table_schema(with_columns(store.read_table(spark, base, "fields", FIELDS))))
