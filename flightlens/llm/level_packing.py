"""Online packing of token ids into windows by the sum of squares.

Documents are placed one by one, in the order they come.  ``Levels`` counts the
partly filled windows by how full they are.  A document goes to the level where
the sum of the squared counts becomes smallest: that keeps windows of every
level at hand, so that most documents soon find one they fill up exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: tokens in partly filled windows at which a task closes them; bounds its memory
OPEN_TOKENS = 8_000_000

#: a document, where the piece starts in it, and the piece's ids
Piece = tuple[int, int, np.ndarray]


class Levels:
    """Partly filled windows by fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(capacity + 1)]

    def level_for(self, size: int) -> int:
        """The level to place ``size`` tokens on (0: a new window), the fullest among equals.

        Taking a window from level h changes the sum by 1 - 2 counts[h], putting it on level h + size by
        1 + 2 counts[h + size].  Full windows leave the array and count nothing.
        """
        change = 1 + 2 * self.counts[size:]
        change[-1] = 0
        change[1:] += np.where(self.counts[1:len(change)] > 0, 1 - 2 * self.counts[1:len(change)], 1 << 60)
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece into a window; returns the window if that fills it up."""
        size = len(piece[2])
        level = self.level_for(size)
        window = []
        if level:
            window = self.windows[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        if level + size == self.capacity:
            return window
        self.windows[level + size].append(window)
        self.counts[level + size] += 1
        return None

    def close(self) -> Iterator[list[Piece]]:
        """Empty all levels, fullest windows first: their pieces are cut where a window is full.  The tokens
        left at the end go to shorter windows, each as long as a power of two."""
        left = [p for level in reversed(self.windows) for window in level for p in window]
        total = sum(len(ids) for _, _, ids in left)
        self.__init__(self.capacity)
        sizes = [self.capacity] * (total // self.capacity)
        sizes += [1 << k for k in reversed(range(self.capacity.bit_length())) if total % self.capacity >> k & 1]
        left.reverse()
        for size in sizes:
            window = []
            while size:
                doc, start, ids = left.pop()
                if len(ids) > size:
                    left.append((doc, start + size, ids[size:]))
                window.append((doc, start, ids[:size]))
                size -= len(window[-1][2])
            yield window


def stored_ids(column: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_py() or b"", "<u4") for value in column)


def pack(df: DataFrame, capacity: int, doc_id: str = "doc_id", ids: str = "token_ids",
         encode: Callable[[pa.Array], Iterator[np.ndarray]] = stored_ids, open_tokens: int = OPEN_TOKENS) -> DataFrame:
    """One row per piece of a document: where it starts there, its ids, and its place in a sequence.

    ``ids`` holds little-endian unsigned 32-bit integers, or anything that ``encode`` turns into ids, such as
    texts; then encoding and packing share a task.  ``token_ids`` of the result holds such integers too, and
    ``doc_tokens`` counts those of the whole document.  ``sequence_id`` names a sequence and ``offset`` the place in it.
    All sequences have ``capacity`` tokens, but for a few at the end of each task whose lengths are powers
    of two: none needs padding.  Documents longer than a sequence fill some of their own first; only the
    windows still open at the end of a task, or beyond ``open_tokens``, cut shorter ones.  Documents
    without ids (or with null) have no pieces.  An id column of any type stays as it is, nulls included; equal
    documents are packed each on its own.  Other columns are left out.
    """
    source = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{ids}`").alias("ids"))
    schema = (f"doc_id {source.schema['doc_id'].dataType.simpleString()}, start bigint, token_ids binary, "
              "doc_tokens bigint, sequence_id bigint, offset bigint")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, sequence, held = Levels(capacity), TaskContext.get().partitionId() << 36, 0
        rows: list[tuple] = []
        kind = None

        def add(window: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for (doc, total), start, own in window:
                rows.append((doc, start, own.tobytes(), total, sequence, offset))
                offset += len(own)
            sequence += 1

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "start", "token_ids", "doc_tokens", "sequence_id", "offset")
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

        for batch in batches:
            kind = batch.schema.field(0).type
            for doc, own in zip(batch.column(0).to_pylist(), encode(batch.column(1)), strict=False):
                own = own.astype("<u4", copy=False)
                for start in range(0, len(own), capacity):
                    piece = ((doc, len(own)), start, own[start:start + capacity])
                    full = levels.place(piece)
                    held += len(piece[2])
                    if full:
                        add(full)
                        held -= capacity
                if held > open_tokens:
                    for window in levels.close():
                        add(window)
                    held = 0
                if len(rows) >= 2000:
                    yield batch_of(rows)
                    rows.clear()
        for window in levels.close():
            add(window)
        if rows:
            yield batch_of(rows)

    return source.mapInArrow(packed, schema)
