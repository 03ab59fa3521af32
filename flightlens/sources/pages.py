"""Landed provider response pages: validity, records, parsed archive rows, flattening.

A page body is a JSON object holding a list named after its feed.  Each list
element stays JSON text (every field kept, unknown and nested ones too) until
it is parsed with the declared record schema, so parsing stays inside the JVM
and nothing unknown is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from flightlens.functions import times as T
from flightlens.schemas import PAGE_LISTS, RECORD_FIELDS

#: a key that no page has
AFTER_PAGE = "end of page 5b1f0c"
PAGE_COLUMNS = ("page_id", "airport", "feed", "fetched_at", "page_seq", "body")


def is_valid_page(body: Column | str = "body") -> Column:
    """True for a body that is one whole JSON object, of any size and with repeated keys or not.

    The keys are listed by a parser that stops after the first object.  To notice text behind it, the
    body is read once more as a field that another field follows.
    """
    body = T.col_of(body)
    keys = F.json_object_keys(F.concat(F.lit('{"page":'), body, F.lit(f',"{AFTER_PAGE}":0}}')))
    whole = keys == F.array(F.lit("page"), F.lit(AFTER_PAGE))
    return F.coalesce(F.json_object_keys(body).isNotNull() & whole, F.lit(False))


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Replayed landings (rows equal in ``page_id``) once."""
    return pages.select(*PAGE_COLUMNS).distinct()


def quarantine(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a valid JSON object, with the reason."""
    return (distinct_pages(pages).where(~is_valid_page())
            .select("page_id", "airport", "feed", "fetched_at", F.lit("body is not a valid JSON object").alias("reason")))


def feed_list(feed: Column | str = "feed", body: Column | str = "body") -> Column:
    """The page's list named exactly like its feed, each element as JSON text."""
    lists = F.from_json(T.col_of(body), PAGE_LISTS)
    feed = T.col_of(feed)
    expr = None
    for name in PAGE_LISTS.fieldNames():
        expr = (F.when(feed == name, lists[name]) if expr is None else expr.when(feed == name, lists[name]))
    return expr


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of every valid page: page columns, ``position`` and ``record`` text."""
    return records_of(distinct_pages(pages))


def records_of(pages: DataFrame) -> DataFrame:
    """Records of already de-duplicated pages (works on streams too)."""
    valid = pages.where(is_valid_page())
    return (valid.select("page_id", "page_seq", "airport", "feed", "fetched_at",
                         F.posexplode(feed_list()).alias("position", "record"))
            .withColumn("position", F.col("position").cast("int")))


def parsed_records(pages: DataFrame) -> DataFrame:
    """Page records with every declared field parsed (times still text) as ``r``."""
    return page_records(pages).withColumn("r", F.from_json("record", RECORD_FIELDS))


INGEST_TIME_FIELDS = ("actual_in", "actual_on", "actual_out", "actual_off",
                      "scheduled_in", "scheduled_on", "scheduled_out", "scheduled_off")


def archive_rows_from_pages(pages: DataFrame) -> DataFrame:
    """Archive rows of landed pages: ids and status as sent, times parsed, ``raw`` JSON kept."""
    p = parsed_records(pages)
    return p.select("page_id", "page_seq", "position", "airport", "feed", "fetched_at",
                    F.col("r.fa_flight_id").alias("fa_flight_id"), F.col("r.ident").alias("ident"),
                    F.col("r.status").alias("status"),
                    *[T.parse_instant(F.col(f"r.{f}")).alias(f) for f in INGEST_TIME_FIELDS],
                    F.col("record").alias("raw"))


def inferred_record_schema(records: DataFrame, column: str = "record") -> T_.StructType:
    """A struct schema covering every field seen in the JSON text column.

    ``schema_of_variant_agg`` merges the shapes of all records in one
    distributed aggregate; only its one-line type description reaches the
    driver.  Mixed or null-only fields are read as JSON text.
    """
    ddl = records.select(F.schema_of_variant_agg(F.parse_json(column))).first()[0]
    ddl = ddl.replace("OBJECT<", "STRUCT<").replace("VOID", "STRING").replace("VARIANT", "STRING")
    wrapped = records.sparkSession.createDataFrame([], f"v {ddl}").schema["v"].dataType
    return wrapped


def _leaves(schema: T_.StructType, prefix: list[str]):
    for field in schema.fields:
        path = prefix + [field.name]
        if isinstance(field.dataType, T_.StructType):
            yield from _leaves(field.dataType, path)
        else:
            yield path


def flatten_records(records: DataFrame, keep=("page_id", "position", "airport", "feed"),
                    column: str = "record") -> DataFrame:
    """Every nested field as its own dotted column (``origin.code``); lists stay as values."""
    schema = inferred_record_schema(records, column)
    parsed = records.select(*keep, F.from_json(column, schema).alias("_r"))
    cols = []
    for path in _leaves(schema, []):
        c = F.col("_r")
        for part in path:
            c = c[part]
        cols.append(c.alias(".".join(path)))
    return parsed.select(*keep, *cols)


def landing_number(page_id: Column, position: Column) -> Column:
    """A landing number for a page's record, above every stored one (those are below 2**62) and its own.

    Page ids below 2**32 keep their order.  Larger ones leave no room for a position, so their records get a hash of
    both: still their own, but in no order.
    """
    ordered = F.lit(2**62) + page_id * F.lit(2**30) + position
    hashed = F.lit(2**62) + F.xxhash64(page_id, position).bitwiseAND(F.lit(2**62 - 1))
    return F.when(page_id.between(0, 2**32 - 1), ordered).otherwise(hashed)


def records_from_pages(pages: DataFrame) -> DataFrame:
    """Records of valid pages shaped like the stored record table, so every record
    operator runs on landed pages too; ``extra_fields`` keeps the whole record text."""
    from flightlens.schemas import FLIGHT_RECORDS

    p = parsed_records(pages)
    seq = landing_number(F.col("page_id"), F.col("position")).alias("fetch_seq")
    cols = [seq, "airport", "feed", "fetched_at",
            *[F.col(f"r.{f}").alias(f) for f in RECORD_FIELDS.fieldNames()],
            F.col("record").alias("extra_fields")]
    return p.select(*cols).select(*FLIGHT_RECORDS.fieldNames())
