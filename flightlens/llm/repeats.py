"""Remove every long byte string that occurs more than once in the corpus.

A suffix array of the whole corpus would compare each suffix with all others.
Here each text chooses anchors: short strings, picked by their content alone,
of which every window of the given length holds at least one.  Equal windows
choose the same anchor at the same place, so only texts around anchors that
occur more than once have to be compared, and they can be laid over each other
with their anchors in one column.

What lies around the anchors (regions) is compared by building a
Burrows-Wheeler transform column by column, from the last to the first.  Each
round puts one more symbol in front of every region; the order of the regions
and the common prefix of neighbours follow from those of the round before and
the new symbols.  Regions lie in a temporary file that is read one column at a
time, so memory grows with the number of regions only, not with their length.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm import spans
from flightlens.session import work_path

U64 = np.uint64
#: a byte that UTF-8 never uses marks columns outside a text
OUTSIDE = 255
#: regions of one anchor that meet in one transform; those of a more frequent anchor are split into pairs of parts
PART = 250_000
#: bytes of text in which anchors are looked for at once
STRETCH = 1 << 18


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    n = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, 2**64 - 1, U64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[size - 1:size - 1 + n])


def anchors(texts: pa.Array, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each anchor, the hash of its region, its byte position in its text, and the n + 1 bounds of each text's.

    An anchor is the string of ``anchor`` bytes with the least hash in some window of ``length`` bytes.
    """
    data, offsets = spans.utf8(texts)
    found = [(np.zeros(0, U64), np.zeros(0, U64), np.zeros(0, np.int64))]
    for start in range(0, len(data), STRETCH):
        # with all windows and regions of the anchors that begin in this stretch
        first, end = max(0, start - length + anchor), min(len(data), start + STRETCH + length)
        hashes, region, place = anchors_within(data[first:end], np.clip(offsets, first, end) - first, length, anchor)
        place = place + first
        own = slice(*np.searchsorted(place, (start, start + STRETCH)))
        found.append((hashes[own], region[own], place[own]))
    hashes, region, place = (np.concatenate(x) for x in zip(*found, strict=True))
    bounds = np.searchsorted(place, offsets)
    return hashes, region, place - np.repeat(offsets[:-1], np.diff(bounds)), bounds


def anchors_within(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, region and place of the anchors of all texts in ``data``; takes over a hundred bytes per byte."""
    if len(data) < length:
        return np.zeros(0, U64), np.zeros(0, U64), np.zeros(0, np.int64)
    window = length - anchor + 1
    ends = np.repeat(offsets[1:], np.diff(offsets))
    sums = spans.all_sums(data)
    starts = np.arange(len(data) - anchor + 1)
    every = spans.between(sums, starts, starts + anchor) | U64(1)
    least = sliding_min(every, window)
    least[starts[:len(least)] + length > ends[:len(least)]] = 0
    around = np.zeros(len(every) + window - 1, U64)
    around[window - 1:window - 1 + len(least)] = least
    place = np.flatnonzero(~sliding_min(~around, window) == every)
    begins = np.repeat(offsets[:-1], np.diff(offsets))[place]
    left = np.maximum(begins, place + anchor - length)
    region = spans.between(sums, left, np.minimum(ends[place], place + length))
    return every[place], spans.mix(region + (place - left).astype(U64)), place


def cut_regions(length: int, anchor: int):
    """The bytes around each anchor, ``length`` to either side counted with the anchor itself."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = length - anchor
        for batch in batches:
            for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                data = np.concatenate([np.full(before, OUTSIDE, np.uint8), data, np.full(length, OUTSIDE, np.uint8)])
                rows = places.values.flatten()
                for k in range(0, len(places), 8192):
                    own = [column.slice(k, 8192) for column in rows]
                    regions = [data[p:p + before + length].tobytes() for p in own[0].to_pylist()]
                    yield pa.RecordBatch.from_arrays([*own[1:], pa.array(regions, pa.binary())],
                                                     names=["anchor", "region", "copies", "members", "bytes"])

    return cut


def repeated_windows(columns: Iterator[np.ndarray], count: int, width: int, length: int
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that two of ``count`` rows share in the same place: the row, and the first and last start of each run.

    ``columns`` gives the symbols of all rows, last column first.
    """
    order, common = np.arange(count), np.zeros(count + 1, np.int32)
    last, found = np.full(count, -1), []
    for place, column in zip(range(width - 1, -1, -1), columns, strict=True):
        symbols = column[order]
        new = np.argsort(symbols, kind="stable")
        symbols = symbols[new]
        equal = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != OUTSIDE))
        bounds = np.stack([new[equal] + 1, new[equal + 1] + 1], axis=1).ravel()
        order, before, common = order[new], common, np.zeros(count + 1, np.int32)
        if len(equal):
            common[equal + 1] = np.minimum.reduceat(before, bounds)[::2] + 1
        if place <= width - length:
            long = common >= length
            repeated = np.zeros(count, bool)
            repeated[order[long[:-1] | long[1:]]] = True
            begun, over = np.flatnonzero(repeated & (last < 0)), np.flatnonzero(~repeated & (last >= 0))
            found.append((over, np.full(len(over), place + 1), last[over]))
            last[begun], last[over] = place, -1
    over = np.flatnonzero(last >= 0)
    found.append((over, np.zeros(len(over), np.int64), last[over]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def bounded_runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[pa.RecordBatch]]:
    """Rows sorted by ``anchor``, ``part`` and ``other``, in runs of whole groups that end once they have ``size`` rows.

    Two groups of one anchor hold some of the same regions, which must not be taken for repeats, so they
    are never in one run.
    """
    held, count, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(c).to_numpy() for c in ("anchor", "part", "other")])
        before = np.concatenate([key[:, :1] if last is None else last, key[:, :-1]], axis=1)
        cuts, start = np.flatnonzero((key != before).any(axis=0)), 0
        for cut, split in zip(cuts.tolist(), (key[0] == before[0])[cuts].tolist(), strict=True):
            if split or count + cut - start >= size:
                yield [*held, batch.slice(start, cut - start)]
                held, count, start = [], 0, cut
        held.append(batch.slice(start))
        count += batch.num_rows - start
        last = key[:, -1:]
    if held:
        yield held


def compare_regions(length: int, anchor: int, size: int):
    """The repeated parts of each region, as offsets from its anchor; about ``size`` regions are compared at once."""
    before, width = length - anchor, 2 * length - anchor

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryFile() as file:
            for run in bounded_runs(laid_down(batches, file), size):
                yield from transform(run, file)

    def laid_down(batches: Iterator[pa.RecordBatch], file: BinaryIO) -> Iterator[pa.RecordBatch]:
        """The batches with the bytes of their regions in the file, column by column: ``at`` is where a region's first
        byte lies, and ``step`` how far each next one is from it."""
        for batch in (b for b in batches if b.num_rows):
            count, start = batch.num_rows, file.seek(0, os.SEEK_END)
            rows = np.frombuffer(b"".join(batch.column("bytes").to_pylist()), np.uint8).reshape(-1, width)
            file.write(np.ascontiguousarray(rows.T))
            keys = ["anchor", "part", "other", "region"]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(keys).columns, pa.array(np.arange(start, start + count)), pa.array(np.full(count, count))],
                names=[*keys, "at", "step"])

    def transform(batches: list[pa.RecordBatch], file: BinaryIO) -> Iterator[pa.RecordBatch]:
        blocks = [(b["at"][0].as_py(), b["step"][0].as_py(), b.num_rows) for b in batches if b.num_rows]

        def columns() -> Iterator[np.ndarray]:
            for place in range(width - 1, -1, -1):
                parts = []
                for start, step, count in blocks:
                    file.seek(start + place * step)
                    parts.append(np.frombuffer(file.read(count), np.uint8))
                yield np.concatenate(parts)

        if blocks:
            row, first, last = repeated_windows(columns(), sum(count for *_, count in blocks), width, length)
            own = pa.Table.from_batches(batches).select(["anchor", "region"]).take(pa.array(row))
            for part in own.append_column("start", pa.array(first - before)) \
                    .append_column("end", pa.array(last - before + length)).to_batches(100_000):
                yield part

    return compare


def remove_repeats(df: DataFrame, length: int = 400, anchor: int = 128, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``removed`` (spans of bytes, merged) and ``kept`` (the remaining bytes).

    A byte goes if it is in any string of ``length`` bytes that also starts anywhere else, in the same text
    or another one, whether or not the places overlap.  Texts are judged as they come in and never across
    their ends.  ``kept`` is binary, since a span may end within a character.  A null text is empty.  Rows
    that repeat another row are texts of their own, so both lose what they share.  Other columns stay.
    """
    spark = df.sparkSession
    struct = "anchor:bigint,region:bigint,place:bigint"

    @F.arrow_udf(f"array<struct<{struct}>>")
    def find(texts: pa.Array) -> pa.Array:
        *columns, bounds = anchors(texts, length, anchor)
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(c.view(np.int64)) for c in columns], names=["anchor", "region", "place"]))

    def saved(frame: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, f"repeats-{name}")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    # never null, so that both joins below can read one shuffle of the texts
    name = F.coalesce(F.unhex(F.md5(F.concat_ws("\n", F.col(doc_id).cast("string"), F.col(text)))), F.lit(b""))
    doc, places, spans_found, result = (spans.free_name(df.columns, c) for c in ("_doc", "_places", "_found", "_result"))
    named = df.withColumn(doc, name)
    found = saved(named.where(F.octet_length(text) >= length)
                  .select(F.col(doc).alias("doc"), F.inline(find(F.col(text)))), "anchors")
    # stored before the join, so that Spark can split it where very many texts have an anchor
    often = saved(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    found = saved(found.join(often, "anchor"), "shared-anchors")
    # equal regions are compared with others once; two of them are kept, so that they find each other
    regions = found.groupBy("anchor", "region").agg(
        F.min(F.struct("doc", "place")).alias("at"), F.least(F.count(F.lit(1)), F.lit(2)).alias("copies"))
    # read from a file, so that its size is known and the few frequent anchors are not joined by a shuffle
    frequent = saved(regions.groupBy("anchor").agg(F.sum("copies").alias("members")).where(F.col("members") > PART),
                     "frequent-anchors")
    regions = regions.join(frequent, "anchor", "left").withColumn("members", F.coalesce("members", F.lit(1)))
    wanted = (regions.groupBy(F.col("at.doc").alias(doc))
              .agg(F.collect_list(F.struct("at.place", "anchor", "region", "copies", "members")).alias(places)))
    # all columns are handed on, under plain names, so that this join and the last one read one shuffle of the texts
    plain = {text: "text", places: "places"}
    beside = named.join(wanted, doc)
    cut = (beside.select(*[F.col(f"`{c}`").alias(plain.get(c, f"_{i}")) for i, c in enumerate(beside.columns)])
           .mapInArrow(cut_regions(length, anchor),
                       "anchor bigint, region bigint, copies bigint, members bigint, bytes binary"))
    cut = cut.select("anchor", "region", "members", "bytes", F.explode(F.sequence(F.lit(1), "copies")))
    dealt = spans.in_parts(cut, "anchor", "region", PART).select("anchor", "part", "other", "region", "bytes")
    repeated = dealt.mapInArrow(
        compare_regions(length, anchor, PART), "anchor bigint, region bigint, start bigint, end bigint").distinct()
    removed = (found.join(repeated, ["anchor", "region"]).groupBy(F.col("doc").alias(doc))
               .agg(F.collect_set(F.struct((F.col("place") + F.col("start")).alias("start"),
                                           (F.col("place") + F.col("end")).alias("end"))).alias(spans_found)))

    @F.arrow_udf("struct<n_bytes:bigint,removed:array<struct<start:bigint,end:bigint>>,kept:binary>")
    def without(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for value, own in zip(texts, found, strict=True):
            data = (value.as_py() or "").encode()
            row = {"n_bytes": len(data), "removed": [], "kept": data}
            if own.is_valid and len(own):
                change = np.zeros(len(data) + 1, np.int64)
                start, end = (x.to_numpy() for x in own.values.flatten())
                np.add.at(change, start, 1)
                np.add.at(change, end, -1)
                gone = np.cumsum(change[:-1]) > 0
                row["removed"] = [{"start": a, "end": b} for a, b in zip(*spans.runs(gone, np.array([0, len(gone)])))]
                row["kept"] = np.frombuffer(data, np.uint8)[~gone].tobytes()
            rows.append(row)
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.binary())]))

    new = ("n_bytes", "removed", "kept")
    columns = [F.col(f"`{c}`") for c in df.columns if c not in new]
    return (named.join(removed, doc, "left")
            .select(*columns, without(F.col(text), F.col(spans_found)).alias(result))
            .select("*", *(f"{result}.{c}" for c in new)).drop(result))
