"""UTF-8 texts as flat byte arrays, and hashes of many byte spans at once.

The operators that compare words, lines or passages work on whole Arrow
columns: one byte array with document offsets, in which words or lines are
found and hashed without a Python loop over them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

U64 = np.uint64
#: odd multiplier of the polynomial hash (mod 2**64)
BASE = 0x9E3779B97F4A7C15
CHUNK = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % 2**64, U64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_LOW, _HIGH = _powers(BASE, CHUNK), _powers(pow(BASE, CHUNK, 2**64), CHUNK)
_INVERSE = pow(BASE, -1, 2**64)
_LOW_INV, _HIGH_INV = _powers(_INVERSE, CHUNK), _powers(pow(_INVERSE, CHUNK, 2**64), CHUNK)

#: A-Z to a-z, every other byte unchanged
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def free_name(columns: list[str], name: str) -> str:
    """``name``, made longer until none of the ``columns`` has it in any case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True for bytes within the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: space and the control characters from tab to carriage return
BLANK = byte_set((0x20, 0x20), (0x09, 0x0D))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and their n + 1 offsets; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(texts: pa.Array, size: int = 4 << 20) -> Iterator[pa.Array]:
    """The column in runs of about ``size`` bytes, so that work arrays stay small; a longer text stands alone."""
    lengths = np.diff(utf8(texts)[1])
    start = total = 0
    for i, n in enumerate(lengths.tolist()):
        if total and total + n > size:
            yield texts.slice(start, i - start)
            start, total = i, 0
        total += n
    yield texts.slice(start)


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of True in ``member``, cut where a document ends."""
    padded = np.zeros(len(member) + 2, bool)
    padded[1:-1] = member
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    inner = np.unique(offsets[1:-1])
    inner = inner[(inner > 0) & (inner < len(member))]
    inner = inner[member[inner - 1] & member[inner]]
    edges = np.sort(np.concatenate([edges, inner, inner]), kind="stable")
    return edges[::2], edges[1::2]


def positions(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places of the spans start:end, one span after the other; spans may overlap."""
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def prefix_sums(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Polynomial sums of data[:p] for each p of the ascending positions ``at``."""
    out = np.empty(len(at), U64)
    carry = np.zeros(1, U64)
    cuts = np.searchsorted(at, np.arange(0, len(data) + CHUNK + 1, CHUNK))
    for k in range(len(cuts) - 1):
        part = data[k * CHUNK:(k + 1) * CHUNK]
        sums = np.zeros(len(part) + 1, U64)
        np.cumsum((part.astype(U64) + U64(1)) * _LOW[:len(part)], out=sums[1:])
        sums = sums * _HIGH[k] + carry
        out[cuts[k]:cuts[k + 1]] = sums[at[cuts[k]:cuts[k + 1]] - k * CHUNK]
        carry = sums[-1:]
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each data[start:end]; the spans are ascending and do not overlap."""
    at = np.empty(2 * len(starts), np.int64)
    at[::2], at[1::2] = starts, ends
    sums = prefix_sums(data, at)
    shift = _LOW_INV[starts & (CHUNK - 1)] * _HIGH_INV[starts >> 16]
    return mix((sums[1::2] - sums[::2]) * shift + (ends - starts).astype(U64))


def all_sums(data: np.ndarray) -> np.ndarray:
    """Polynomial sums of data[:p] for every p; takes eight bytes per byte."""
    return prefix_sums(data, np.arange(len(data) + 1))


def between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each data[start:end], for any spans of the data that ``sums`` belongs to."""
    shift = _LOW_INV[starts & (CHUNK - 1)] * _HIGH_INV[starts >> 16]
    return mix((sums[ends] - sums[starts]) * shift + (ends - starts).astype(U64))


def word_hashes(texts: pa.Array, member: np.ndarray, longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words (runs of ``member`` bytes) of all texts, and the n + 1 bounds of each text's.

    With ``longest``, only so many bytes of each word's beginning count.
    """
    data, offsets = utf8(texts)
    starts, ends = runs(member[data], offsets)
    if longest:
        ends = np.minimum(ends, starts + longest)
    return span_hashes(LOWER[data], starts, ends), np.searchsorted(starts, offsets)


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column with ``counts[i]`` consecutive values in row i."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def groups(batches: Iterator[pa.RecordBatch], columns: Sequence[str]) -> Iterator[pa.Table]:
    """The rows of each group in turn, from batches that are sorted by the group's ``columns`` (integers)."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        key = np.stack([table[c].to_numpy() for c in columns])
        cuts = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1).tolist(), len(table)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            own = key[:, start].tolist()
            if held and own != last:
                yield pa.concat_tables(held)
                held = []
            last = own
            held.append(table.slice(start, end - start))
    if held:
        yield pa.concat_tables(held)


def in_parts(rows: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """Deal groups out so that each pair of a group's members meets, and no task gets more than 2 * ``size`` of them.

    ``rows`` has the number of members of its ``group`` in ``members``.  A group of more than ``size`` is cut
    into parts by ``member``; every two parts, and every part alone, are a group of their own, named by
    ``group``, ``part`` and ``other``.  ``own`` is the member's part.  Rows come sorted by these groups.
    """
    parts = F.ceil(F.col("members") / size).cast("int")
    rows = rows.withColumn("own", F.pmod(F.xxhash64(member), parts).cast("int"))
    rows = rows.withColumn("beside", F.explode(F.sequence(F.lit(0), parts - 1)))
    rows = rows.withColumns({"part": F.least("own", "beside"), "other": F.greatest("own", "beside")}).drop("beside")
    return rows.repartition(group, "part", "other").sortWithinPartitions(group, "part", "other")
