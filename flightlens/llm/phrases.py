"""Phrase collocation mining: word sequences that occur together more often than their parts suggest.

All counts come from one sorted stream.  Each word starts a window of up to
four words that ends with its piece of text; windows are counted per batch,
dealt out by range and sorted.  Phrases that begin alike then lie next to each
other, so the counts of all phrases fall out of one pass over neighbours,
without a table of phrases in memory.  Counts of the parts are found by merge
joins of sorted streams: first parts in prefix order, last parts in suffix order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm import spans
from flightlens.session import stored

#: words of the longest phrase
LONGEST = 4
#: bytes of text whose windows are counted together before the shuffle
SLICE = 1 << 20
#: marks that end a piece of text, and white space between words
STOPS = spans.byte_set((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
GAPS = spans.byte_set((0x20, 0x20), (0x09, 0x09))
#: texts whose windows show where to cut the sorted order, one of so many windows, and the bytes of each that count
SHOWN, EVERY, WIDTH = 2000, 20, 32


def windows(texts: pa.Array) -> pa.Table:
    """For each word, the ``row`` of its text and the ``phrase`` of up to four words of its piece that starts with
    it; a space follows every word."""
    data, offsets = spans.utf8(texts)
    stop = STOPS[data]
    member = ~(stop | GAPS[data])
    starts, ends = spans.runs(member, offsets)
    row = np.searchsorted(offsets, starts, side="right") - 1
    # words of the same text with no stop between them share a piece
    stops = np.append(0, np.cumsum(stop))
    piece = stops[starts] if len(starts) else starts
    new = np.append(True, (row[1:] != row[:-1]) | (piece[1:] != piece[:-1])) if len(starts) else starts.astype(bool)
    last = np.append(np.flatnonzero(new)[1:], len(starts))[np.cumsum(new) - 1] if len(starts) else starts
    # every word followed by one space, so that a window is one run of bytes
    sizes = ends - starts + 1
    at = np.append(0, np.cumsum(sizes))
    text = np.full(int(at[-1]), 0x20, np.uint8)
    text[spans.positions(at[:-1], at[1:] - 1)] = spans.LOWER[data[member]]
    until = at[np.minimum(np.arange(len(starts)) + LONGEST, last)]
    bounds = np.append(0, np.cumsum(until - at[:-1]))
    phrases = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds),
                                               pa.py_buffer(text[spans.positions(at[:-1], until)]))
    return pa.table({"row": row, "phrase": phrases})


def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct windows with their counts, from batches of (lang, text); ``key`` is the language, a line break and
    the window."""
    for batch in batches:
        start = 0
        for part in spans.slices(batch.column(1), SLICE):
            found = windows(part)
            lang = batch.column(0).slice(start, len(part)).take(found["row"])
            start += len(part)
            key = pc.binary_join_element_wise(lang.cast(pa.large_string()), found["phrase"], pa.scalar("\n", pa.large_string()))
            counts = pa.table({"key": key, "n": np.ones(len(found), np.int64)}).group_by("key", use_threads=False).aggregate([("n", "sum")])
            for piece in counts.select(["key", "n_sum"]).rename_columns(["key", "n"]).to_batches(20_000):
                yield piece.cast(pa.schema([("key", pa.string()), ("n", pa.int64())]))


def beginnings(keys: pa.Array) -> np.ndarray:
    """The first ``WIDTH`` bytes of each string; they sort like the strings."""
    data, at = spans.utf8(keys)
    place = at[:-1, None] + np.arange(WIDTH)
    return (np.append(data, np.zeros(WIDTH, np.uint8))[place] * (place < at[1:, None])).view(f"S{WIDTH}").ravel()


def range_cuts(texts: DataFrame, parts: int) -> np.ndarray:
    """Where to cut the order of all windows into about equal ``parts``, as the windows of some texts suggest.

    The cuts only balance the tasks.  Spark would find its own by making all windows once more.
    """
    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in count_windows(batches):
            yield batch.select(["key"]).take(pa.array(np.arange(0, len(batch), EVERY)))

    share = min(1.0, SHOWN / max(texts.count(), 1))
    keys = texts.sample(share, seed=0).mapInArrow(some, "key string").toArrow()["key"].combine_chunks()
    found = np.sort(beginnings(keys))
    return found[np.arange(1, parts) * len(found) // parts] if len(found) else found


def shared_bytes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many bytes each string has in common with the start of the one before it (0 for the first)."""
    sizes = np.diff(at)
    most = np.append(0, np.minimum(sizes[1:], sizes[:-1]))
    shared = np.zeros(len(sizes), np.int64)
    active, step = np.flatnonzero(most), 0
    while len(active):
        if step == 64:  # the few with very long words
            for i in active.tolist():
                a, b = (data[at[j] + step:at[j] + most[i]] for j in (i - 1, i))
                differ = np.flatnonzero(a != b)
                shared[i] = step + (differ[0] if len(differ) else len(a))
            break
        active = active[data[at[active] + step] == data[at[active - 1] + step]]
        step += 1
        shared[active] = step
        active = active[most[active] > step]
    return shared


def pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings data[start:end]."""
    bounds, text = np.append(0, np.cumsum(ends - starts)), data[spans.positions(starts, ends)]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(text)).cast(pa.string())


def count_phrases(least: int):
    """From windows sorted by ``key``: the counts of all phrases that they begin with.

    A phrase's windows are neighbours.  One that touches neither end of the batch is complete and passes
    only with ``least`` occurrences; of others the count so far passes.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data, at = spans.utf8(batch.column(0))
            n, text = batch.column(1).to_numpy(), np.flatnonzero(data == 0x0A) + 1
            shared = at[:-1] + shared_bytes(data, at)
            spaces = np.flatnonzero(data == 0x20)
            first = np.searchsorted(spaces, at[:-1])
            words = np.searchsorted(spaces, at[1:]) - first
            alike = np.searchsorted(spaces, shared) - first
            rows, ends, sums, sizes = [], [], [], []
            for k in range(1, LONGEST + 1):
                begins = np.flatnonzero(alike < k)
                total = np.add.reduceat(n, begins)
                long = words[begins] >= k
                keep = long & (total >= least)
                keep[[0, -1]] = long[[0, -1]]
                rows.append(begins[keep])
                ends.append(spaces[first[begins[keep]] + k - 1])
                sums.append(total[keep])
                sizes.append(np.full(int(keep.sum()), k))
            begins = np.flatnonzero(shared < text)  # all words of each language
            rows.append(begins)
            ends.append(text[begins])
            sums.append(np.add.reduceat(n, begins))
            sizes.append(np.zeros(len(begins), np.int64))
            row, end = np.concatenate(rows), np.concatenate(ends)
            yield pa.RecordBatch.from_arrays([pieces(data, at[row], text[row] - 1), pieces(data, text[row], end),
                                              pa.array(np.concatenate(sizes), pa.int32()), pa.array(np.concatenate(sums), pa.int64())],
                                             names=["lang", "phrase", "words", "f"])
    return count


def phrase_counts(docs: DataFrame, least: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang, phrase, words, f`` of all phrases of one to four words with ``least`` occurrences, and a row of no
    words for each language with the number of all its words."""
    # encoded, a language holds no space or line break
    name = F.url_encode(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")))
    texts = docs.select(name, F.col(f"`{text}`"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = range_cuts(texts, parts)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in count_windows(batches):
            part = np.searchsorted(cuts, beginnings(batch.column(0)), side="right")
            yield batch.append_column("part", pa.array(part, pa.int32()))

    found = texts.mapInArrow(dealt, "key string, n bigint, part int").repartitionById(parts, "part")
    counted = (found.select("key", "n").sortWithinPartitions("key").mapInArrow(count_phrases(least), "lang string, phrase string, words int, f bigint")
               .groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).withColumn("lang", F.url_decode("lang")))
    return counted.where((F.col("f") >= least) | (F.col("words") == 0))


def exact(count: str) -> Column:
    """A count as a decimal: products of counts may pass 64 bits."""
    return F.col(count).cast("decimal(20,0)")


def first_words(k: Column) -> Column:
    """The first k words of ``phrase``, or its last -k ones."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), k)


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose words stick together most.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; phrases do not cross a cut.  A phrase
    with a >= ``least`` occurrences is cut in two; with l and r occurrences of the two parts the cut scores
    2,000,000 a / (l + r), rounded down, and the lowest-scoring cut counts (the first among equals).
    Phrases of which a longer one covers ``covered`` percent or more are left out.  Result:
    ``lang, rank, phrase, a, l, r, n, score``, where n is the number of all words of the language.

    A null language is ``und``; null and empty texts have no words.  Repeated documents count each time.  Other
    columns are left out.  Without any phrase the result is empty.
    """
    counts = stored(phrase_counts(docs, least, text, lang), "phrase-counts")
    total = counts.where(F.col("words") == 0).select("lang", F.col("f").alias("n"))
    phrases = counts.where(F.col("words") > 0)
    words = F.col("words")

    # every longer phrase holds a phrase one word longer that occurs at least as often
    longer = phrases.where(words > 2)
    ends = F.explode(F.array(first_words(words - 1), first_words(1 - words)))
    longest = longer.select("lang", ends.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("inside"))

    candidates = phrases.where(words > 1).join(longest.hint("merge"), ["lang", "phrase"], "left")
    hidden = 100 * exact("inside") >= covered * exact("f")
    candidates = candidates.where(~F.coalesce(hidden, F.lit(False)))
    cuts = candidates.select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), words - 1)).alias("k"))
    cuts = cuts.select("*", first_words(F.col("k")).alias("left"), first_words(F.col("k") - words).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        parts = phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(count))
        cuts = cuts.join(parts.hint("merge"), ["lang", side])
    parts = (exact("l") + exact("r")).cast("decimal(38,0)")
    cuts = cuts.withColumn("score", F.call_function("div", (2_000_000 * exact("a")).cast("decimal(38,0)"), parts))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
