"""Byte-level BPE: whole texts to token ids and back.

The vocabulary is a rank file (one base64 token and its rank a line).  A text
is split by the vocabulary's pattern; each part is merged on its own, lowest
rank first and leftmost first among equals.

Merging uses a rank queue over all parts of many texts at once.  The tokens
form a linked list; the places of adjacent pairs are kept in one bucket per
merge rank, and a two-level bitmap marks the buckets in use, so the next rank is
found with two find-first-set steps.  A merge leaves outdated places behind;
they are skipped when they come up.  The work grows with the number of merges,
also in parts of a million characters.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import spans
from flightlens.llm.known_ids import KnownIds

#: the split pattern of the 50k byte-level vocabularies
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: characters split at a time, and bytes of parts merged together
BLOCK, TOGETHER = 1 << 18, 1 << 20
#: white space after something else always starts a new part
CUT = regex.compile(r"(?<=\S)\s")
#: ASCII letters, and the ASCII characters that are neither letters nor white space
LETTER = spans.byte_set((0x41, 0x5A), (0x61, 0x7A))
MARK = spans.byte_set((0x21, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


class RankQueue:
    """Places by rank; the lowest rank comes first."""

    def __init__(self, ranks: int):
        self.used, self.blocks, self.buckets = 0, [0] * (ranks // 256 + 1), {}

    def put(self, ranks: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for start, end, rank in zip(cuts, [*cuts[1:], len(ranks)], ranks[cuts].tolist(), strict=True):
            if rank in self.buckets:
                self.buckets[rank].append(places[start:end])
            else:
                self.buckets[rank] = [places[start:end]]
                self.blocks[rank >> 8] |= 1 << (rank & 255)
                self.used |= 1 << (rank >> 8)

    def take(self) -> tuple[int, np.ndarray]:
        block = (self.used & -self.used).bit_length() - 1
        bits = self.blocks[block]
        rank = block << 8 | (bits & -bits).bit_length() - 1
        self.blocks[block] = bits & (bits - 1)
        if not self.blocks[block]:
            self.used &= self.used - 1
        places = self.buckets.pop(rank)
        return rank, places[0] if len(places) == 1 else np.concatenate(places)


class Numbers(dict):
    """Gives each new key the next number."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Codec:
    """Encodes and decodes with one vocabulary; ids travel as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.split, self.ranks = regex.compile(pattern), ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        pairs = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.lengths = np.array([len(t) for t in self.tokens])
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], np.int32)
        self.first = self.rank_of(np.repeat(self.bytes, 256), np.tile(self.bytes, 256)).astype(np.int32)
        self.known = KnownIds(self.new_pieces)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, -1 if they do not merge."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], -1)

    def merge(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each part.

        All places of a rank merge together: a merged token only takes part in merges of higher rank.
        """
        data = np.frombuffer(b"".join(parts), np.uint8)
        size, ends = len(data), np.cumsum([len(p) for p in parts])
        starts = np.append(0, ends[:-1])
        # behind each part comes the place ``size``, whose token merges with none; in front of it comes -1
        token = np.append(self.bytes[data], np.int32(-1))
        after, before = np.arange(1, size + 2, dtype=np.int32), np.arange(-1, size, dtype=np.int32)
        after[ends - 1], before[starts] = size, -1
        pair, queue = np.full(size + 1, -1, np.int32), RankQueue(len(self.tokens))
        pair[:size - 1] = self.first[data[:-1].astype(np.uint16) << 8 | data[1:]]
        pair[ends - 1] = -1
        found = np.flatnonzero(pair >= 0).astype(np.int32)
        if len(found):
            queue.put(pair[found], found)
        while queue.used:
            rank, places = queue.take()
            places = places[pair[places] == rank]
            if not len(places):
                continue
            if len(places) > 1:
                places.sort()
                places = places[np.append(True, places[1:] != places[:-1])]
                begins = np.append(True, places[1:] != after[places[:-1]])
                if not begins.all():  # of pairs that overlap, as in a run of one letter, every second one merges
                    at = np.arange(len(places))
                    places = places[(at - np.maximum.accumulate(np.where(begins, at, 0))) % 2 == 0]
            gone = after[places]
            end = after[gone]
            token[places], after[places], before[end] = rank, end, places
            pair[gone] = token[gone] = -1
            left = before[places]
            changed = np.concatenate([places, left[left >= 0]])
            ranks = self.rank_of(token[changed], token[after[changed]])
            pair[changed] = ranks
            found = ranks >= 0
            if found.any():
                queue.put(ranks[found], changed[found])
        kept = token[:size] >= 0
        ends = np.append(0, np.cumsum(kept))[ends] * 4
        ids = token[:size][kept].astype("<u4").tobytes()
        return [ids[a:b] for a, b in itertools.pairwise([0, *ends.tolist()])]

    def parts(self, text: str) -> list[str]:
        """A text's parts; blocks cut no part."""
        found, start = [], 0
        while start < len(text):
            cut = CUT.search(text, start + BLOCK) if len(text) - start > BLOCK else None
            end = cut.start() if cut else len(text)
            found += self.split.findall(text[start:end])
            start = end
        return found

    def merge_in_turn(self, parts: list[bytes]) -> Iterator[bytes]:
        """The ids of each part, in merges of bounded size; a longer part stands alone."""
        start = size = 0
        for i, part in enumerate(parts):
            if size and size + len(part) > TOGETHER:
                yield from self.merge(parts[start:i])
                start, size = i, 0
            size += len(part)
        if size:
            yield from self.merge(parts[start:])

    def new_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces of text, and how many each has.  Every distinct part is merged once."""
        numbers, split = Numbers(), self.split.findall
        found = [split(p) if len(p) <= BLOCK else self.parts(p) for p in pieces]
        own = np.fromiter(map(numbers.__getitem__, itertools.chain.from_iterable(found)), np.int64)
        parts = [p.encode() for p in numbers]
        whole = [self.ranks.get(p) for p in parts]
        merged = self.merge_in_turn([p for p, rank in zip(parts, whole, strict=True) if rank is None])
        ids = [next(merged) if rank is None else rank.to_bytes(4, "little") for rank in whole]
        bounds = np.append(0, np.cumsum([len(x) // 4 for x in ids]))
        flat = np.frombuffer(b"".join(ids), "<u4")[spans.positions(bounds[own], bounds[own + 1])]
        sizes = np.append(0, np.cumsum(bounds[own + 1] - bounds[own]))[np.append(0, np.cumsum([len(x) for x in found]))]
        return flat, np.diff(sizes)

    @staticmethod
    def pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all texts, the ends of their pieces, and the n + 1 bounds of each text's pieces.

        A new part always starts at a single space between two other characters, and at a mark or digit behind
        a letter; so the pieces between such places can be encoded each on its own.
        """
        data, offsets = spans.utf8(texts)
        blank = np.ones(len(data) + 2, bool)
        blank[1:-1] = spans.BLANK[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[:-1] = (data == 0x20) & ~blank[:-2] & ~blank[2:]
        # letters of Latin-1 take two bytes; the first is 0xC3
        letter = LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cut[1:-1] |= letter[:-1] & MARK[data[1:]]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        return data, cuts[1:], np.searchsorted(cuts, offsets)

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; a null text has none."""
        return (ids.astype("<u4").tobytes() for ids in self.known.texts(texts, self.pieces))

    def encode(self, texts: list[str]) -> list[bytes]:
        return list(self.encode_column(pa.array(texts, pa.string())))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def codec(name: str) -> Codec:
    """The codec of a rank file that the session has shipped, built once in each Python worker."""
    with open(SparkFiles.get(name), "rb") as lines:
        return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def ship(spark: SparkSession, rank_file: str) -> str:
    """Send the rank file (under a few MB, whatever the data) to every executor; returns its name there."""
    spark.sparkContext.addFile(rank_file)
    return os.path.basename(rank_file)


def column_encoder(spark: SparkSession, rank_file: str) -> Callable[[pa.Array], Iterator[bytes]]:
    """A function for the tasks of ``spark``: the token ids of each text of a column, as ``encode`` gives them."""
    name = ship(spark, rank_file)
    return lambda texts: codec(name).encode_column(texts)


def encode(df: DataFrame, rank_file: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Add ``to``: the token ids of ``text`` as little-endian unsigned 32-bit integers.

    A null or empty text has no tokens (an empty value).  Every other column
    stays; a column that is already named ``to`` is replaced.
    """
    own = column_encoder(df.sparkSession, rank_file)

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array(own(texts), pa.binary(), size=len(texts))

    return df.withColumn(to, ids(F.col(text)))


def decode(df: DataFrame, rank_file: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add ``to``: the bytes that the token ids stand for; null ids give no bytes (an empty value)."""
    name = ship(df.sparkSession, rank_file)

    @F.arrow_udf("binary")
    def texts(column: pa.Array) -> pa.Array:
        own = codec(name)
        return pa.array((own.decode(x.as_py() or b"") for x in column), pa.binary(), size=len(column))

    return df.withColumn(to, texts(F.col(ids)))


def round_trip(df: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add ``ids`` as ``encode`` does and ``decoded`` as ``decode`` does, with one encoding of each text."""
    name = ship(df.sparkSession, rank_file)

    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def both(texts: pa.Array) -> pa.Array:
        own = codec(name)
        found = pa.array(own.encode_column(texts), pa.binary(), size=len(texts))
        back = pa.array((own.decode(x.as_py()) for x in found), pa.binary(), size=len(texts))
        return pa.StructArray.from_arrays([found, back], names=["ids", "decoded"])

    pair = both(F.col(text))
    return df.withColumns({ids: pair["ids"], decoded: pair["decoded"]})
