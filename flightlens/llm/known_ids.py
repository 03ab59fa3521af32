"""Token ids of pieces of text that come back again and again.

Most pieces (words, say) of a batch repeat.  The batch is reduced to its distinct
pieces, only new ones are encoded, and each text's ids are put together from
those of its pieces without a loop over them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from flightlens.llm import spans

#: bytes of pieces that each Python worker remembers; each piece takes about 40 bytes more
REMEMBERED = 5_000_000
#: bytes of text cut into pieces at a time, and bytes whose new pieces are encoded together
SLICE, TOGETHER = 1 << 20, 8 << 20


class KnownIds:
    """``encode`` gives the ids of a list of new pieces, one after the other, and how many each has.

    Known pieces are numbered; piece n is ``data[starts[n]:starts[n + 1]]`` and has the ids
    ``ids[bounds[n]:bounds[n + 1]]``.  They are found by their hashes, which are sorted, and then compared.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.data, self.starts = np.zeros(0, np.uint8), np.zeros(1, np.int64)
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def find(self, data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The number of each piece, -1 if it is not known."""
        own = np.full(len(hashes), -1, np.int64)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            like, number = self.hashes[at] == hashes, self.numbers[at]
            like &= self.starts[number + 1] - self.starts[number] == np.diff(offsets)
            like, number = np.flatnonzero(like), number[like]
            differ = self.data[spans.positions(self.starts[number], self.starts[number + 1])] \
                != data[spans.positions(offsets[like], offsets[like + 1])]
            ends = np.cumsum(offsets[like + 1] - offsets[like])
            differ = np.append(0, np.cumsum(differ))[np.append(0, ends)]
            same = differ[1:] == differ[:-1]
            own[like[same]] = number[same]
        return own

    def learn(self, pieces: pa.Array) -> np.ndarray:
        """The number of each of the distinct ``pieces``."""
        if len(self.data) > REMEMBERED:
            self.forget()
        data, offsets = spans.utf8(pieces)
        hashes = spans.span_hashes(data, offsets[:-1], offsets[1:])
        own = self.find(data, offsets, hashes)
        new = np.flatnonzero(own < 0)
        if len(new):
            ids, sizes = self.encode(pieces.take(pa.array(new)).to_pylist())
            own[new] = np.arange(len(self.starts) - 1, len(self.starts) - 1 + len(new))
            self.ids = np.append(self.ids, ids.astype(np.uint32))
            self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(sizes))
            self.data = np.append(self.data, data[spans.positions(offsets[new], offsets[new + 1])])
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(np.diff(offsets)[new]))
            hashes, numbers = np.append(self.hashes, hashes[new]), np.append(self.numbers, own[new].astype(np.int32))
            order = np.argsort(hashes, kind="stable")
            self.hashes, self.numbers = hashes[order], numbers[order]
        return own

    def texts(self, texts: pa.Array, cut: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]
              ) -> Iterator[np.ndarray]:
        """The ids of each text.

        ``cut`` gives the UTF-8 ``data`` of some texts, the ``ends`` of its pieces, and the n + 1 bounds of each
        text's pieces.
        """
        for together in spans.slices(texts, TOGETHER):
            coded, last = [], []
            for part in spans.slices(together, SLICE):
                data, ends, bounds = cut(part)
                pieces = pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(np.append(0, ends)), pa.py_buffer(data))
                coded.append(pieces.dictionary_encode())
                last.append(bounds)
            coded = pa.chunked_array(coded).unify_dictionaries().chunks
            numbers = self.learn(coded[0].dictionary)
            for part, bounds in zip(coded, last, strict=True):
                own = numbers[part.indices.to_numpy()]
                starts, ends = self.bounds[own], self.bounds[own + 1]
                ids = self.ids[spans.positions(starts, ends)]
                bounds = np.append(0, np.cumsum(ends - starts))[bounds]
                for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    yield ids[start:end]
            del coded, part
            pa.default_memory_pool().release_unused()  # other workers share the machine's memory
