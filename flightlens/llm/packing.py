"""Token ids packed into sequences of equal length, ready to be read as matrices.

Documents longer than a sequence are cut, without loss, into full sequences
and a rest.  All pieces of a pool are then placed by best fit, longest first:
each goes where the least room is left over.  A segment tree over the possible
amounts of room finds that place in a few steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: tokens packed together by a task; bounds its memory
POOL_TOKENS = 4_000_000

SCHEMA = ("token_ids binary, n_tokens int, cumulative_lengths array<int>, position_resets array<int>, "
          "doc_ids array<{doc_id}>, doc_offsets array<bigint>")


class Rooms:
    """Sequences by the room they have left."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.waiting = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(self.size)]

    def _count(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.waiting[node] += by
            node >>= 1

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room of at least ``need``."""
        node, waiting = need + self.size, self.waiting
        while not waiting[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if waiting[2 * node] else 2 * node + 1
        room = node - self.size
        self._count(room, -1)
        return room, self.rows[room].pop()


def place(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """The pieces of each sequence; no length is over ``capacity``."""
    rooms, rows = Rooms(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        room, row = rooms.take(need) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > need:
            rooms.add(room - need, row)
    return rows


def stored_ids(column: pa.Array) -> Iterator[bytes]:
    return (value.as_py() or b"" for value in column)


def pack(df: DataFrame, capacity: int, padding: int, doc_id: str = "doc_id", ids: str = "token_ids",
         encode: Callable[[pa.Array], Iterator[bytes]] = stored_ids, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """One row per packed sequence of ``capacity`` tokens.

    ``ids`` holds little-endian unsigned 32-bit integers, or anything that ``encode`` turns into such, as texts;
    then encoding and packing share a worker and its memory.  ``token_ids`` holds ``capacity`` ids in the
    same form, filled up with ``padding``; stacked rows are a matrix.  ``cumulative_lengths`` starts at 0
    and has the end of each segment; ``position_resets`` has the places where positions start anew.
    ``doc_ids`` and ``doc_offsets`` say from which document, and from which of its tokens on, each segment
    comes, so that every document can be put together again.  Documents without tokens (or with null ids)
    take no place; a null document id stays null.  Pieces are packed by partition, in pools of about
    ``pool_tokens``, so no data is shuffled and each task's memory is bounded.
    """
    empty = np.full(capacity, padding, "<u4")

    def sequences(pool: list[tuple[object, int, np.ndarray]], doc_kind: pa.DataType) -> pa.RecordBatch:
        rows = []
        for pieces in place(np.array([len(piece) for _, _, piece in pool], np.int64), capacity):
            docs, offsets, parts = zip(*(pool[i] for i in pieces))
            ends = np.cumsum([0, *map(len, parts)])
            matrix = empty.copy()
            matrix[:ends[-1]] = np.concatenate(parts)
            rows.append((matrix.tobytes(), ends[-1], ends, ends[:-1], docs, offsets))
        kinds = (pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(doc_kind),
                 pa.list_(pa.int64()))
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, held = [], 0
        for batch in batches:
            for doc, own in zip(batch.column(0).to_pylist(), encode(batch.column(1)), strict=False):
                tokens = np.frombuffer(own, "<u4")
                for start in range(0, len(tokens), capacity):
                    pool.append((doc, start, tokens[start:start + capacity]))
                    held += len(pool[-1][2])
                    if held >= pool_tokens:
                        yield sequences(pool, batch.schema.types[0])
                        pool, held = [], 0
        if pool:
            yield sequences(pool, batch.schema.types[0])

    rows = df.select(F.col(doc_id), F.col(ids))
    return rows.mapInArrow(packed, SCHEMA.format(doc_id=rows.dtypes[0][1]))
