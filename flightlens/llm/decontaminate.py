"""Find passages of test questions and answers in documents.

Both sides are reduced to lower-case words.  Every run of 13 words of a test
item (or the whole item if it is shorter) becomes a pattern of one Aho-Corasick
automaton, which scans each document once for all patterns; matches are mapped
back to character positions of the original text.
"""

from __future__ import annotations

import functools
import itertools

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm import spans

#: digits, letters and everything outside ASCII make up words
WORD = spans.byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
TO_WORDS = bytes(np.where(WORD, spans.LOWER, 32).astype(np.uint8))
#: patterns sent to the executors as one automaton; a larger test set is scanned for in several
PATTERNS = 500_000

FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:bigint,end:bigint>>>"


def words(text: str | None) -> list[str]:
    return (text or "").encode().translate(TO_WORDS).decode().split(" ")


def patterns(text: str | None, size: int) -> set[str]:
    """Runs of ``size`` words, with a blank around each word."""
    own = [w for w in words(text) if w]
    return {f" {' '.join(own[i:i + size])} " for i in range(max(1, len(own) - size + 1))} if own else set()


@functools.lru_cache(maxsize=1)
def automaton(shipped: Broadcast) -> ahocorasick.Automaton:
    built = ahocorasick.Automaton()
    for pattern, items in shipped.value:
        built.add_word(pattern, (pattern.count(" ") - 1, items))
    built.make_automaton()
    return built


def word_spans(text: str) -> np.ndarray:
    """The character span of each word of the original text."""
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends = spans.runs(WORD[data], np.array([0, len(data)]))
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return np.stack([characters[starts], characters[ends]], axis=1)


def ship_patterns(benchmark: DataFrame, size: int, item_id: str, text: str) -> list[Broadcast]:
    """The test items' distinct patterns, found on the executors, in broadcasts of at most ``PATTERNS``."""

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(patterns(value.as_py(), size)) for value in texts], pa.list_(pa.string()))

    found = (benchmark.select(F.col(item_id).cast("string").alias("item"), F.explode(cut(F.col(text))).alias("pattern"))
             .groupBy("pattern").agg(F.collect_set("item").alias("items")))
    rows = ((pattern, tuple(items)) for pattern, items in found.toLocalIterator())
    shipped = []
    while part := list(itertools.islice(rows, PATTERNS)):
        shipped.append(benchmark.sparkSession.sparkContext.broadcast(part))
    return shipped


def find_passages(df: DataFrame, benchmark: DataFrame, size: int = 13, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", to: str = "found") -> DataFrame:
    """Add ``to``: ``n_words``, ``n_hit`` (words inside any occurrence of a test passage), ``items`` (sorted
    ids, as text, of the test items found) and ``spans`` (character spans of the passages found).

    A null or empty text has no words.  Null or empty test items match nothing; an item without an id
    counts in ``n_hit`` only.  Repeated items count once.  Other columns stay.
    """
    shipped = ship_patterns(benchmark, size, item_id, item_text)

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        rows, originals = [], [value.as_py() or "" for value in texts]
        lines = [f" {' '.join(w for w in words(original) if w)} " for original in originals]
        found = [[] for _ in lines]
        # all texts meet one automaton before the next is built
        for part in shipped:
            for line, matches in zip(lines, found, strict=True):
                matches += [(end, *hit) for end, hit in automaton(part).iter(line)]
        for original, line, matches in zip(originals, lines, found, strict=True):
            own = [w for w in line.split(" ") if w]
            row = {"n_words": len(own), "n_hit": 0, "items": [], "spans": []}
            if matches:
                last = np.searchsorted(np.cumsum([len(w) + 1 for w in own]), [m[0] for m in matches])
                change = np.zeros(len(own) + 1, np.int64)
                np.add.at(change, last + 1 - [m[1] for m in matches], 1)
                np.add.at(change, last + 1, -1)
                hit = np.cumsum(change[:-1]) > 0
                first, end = spans.runs(hit, np.array([0, len(hit)]))
                at = word_spans(original)
                row = {"n_words": len(own), "n_hit": int(hit.sum()), "items": sorted({i for m in matches for i in m[2]}),
                       "spans": [{"start": at[a, 0], "end": at[b - 1, 1]} for a, b in zip(first, end, strict=True)]}
            rows.append(row)
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                                         ("items", pa.list_(pa.string())), ("spans", pa.list_(span))]))

    return df.withColumn(to, scan(F.col(text)))


def is_contaminated(found: str = "found", one_in: int = 20) -> F.Column:
    """True where test passages cover at least one in ``one_in`` of a document's words."""
    hit, total = F.col(f"{found}.n_hit"), F.col(f"{found}.n_words")
    return (hit > 0) & (one_in * hit >= total)
