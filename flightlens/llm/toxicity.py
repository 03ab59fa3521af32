"""Toxicity as an ordered severity, by cumulative-link regression on word stems.

A word counts by its first 5 and its first 8 bytes, so that inflected and
compound forms share a weight.  One weight per stem is shared by all grades;
ordered thresholds cut the sum of a text's weights into grades.  The result is
the expected severity.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm import spans

#: letters and everything outside ASCII make up words
LETTERS = spans.byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: bytes of a word's beginning that count
STEMS = (5, 8)
#: stems with a weight, and graded texts that the weights are fitted on
WORDS, FIT_ROWS = 4_000, 20_000


def stems(texts: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of the distinct stems of each text, ascending."""
    for part in spans.slices(texts):
        short, long = (spans.word_hashes(part, LETTERS, size) for size in STEMS)
        for start, end in itertools.pairwise(short[1].tolist()):
            yield np.unique(np.concatenate([short[0][start:end], long[0][start:end]]).view(np.int64))


def telling_stems(labelled: DataFrame, limit: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (ascending) and log-odds of the ``limit`` stems that tell most about ``toxic`` (0 or 1).

    The stems are counted over all labelled rows; those in fewer than five texts are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [own for _, own in zip(range(len(part)), stems(part.column(0)))]
                words, place = np.unique(np.concatenate(found), return_inverse=True)
                toxic = np.repeat(part.column(1).to_numpy(), [len(own) for own in found])
                sums = np.bincount(place, toxic, len(words)).astype(np.int64), np.bincount(place, minlength=len(words))
                yield pa.RecordBatch.from_arrays([pa.array(words), *map(pa.array, sums)], names=["word", "bad", "all"])

    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("rows")).first()
    toxic, clean = (totals.toxic or 0) + 1, totals.rows - (totals.toxic or 0) + 1
    words = (labelled.select("text", "toxic").mapInArrow(count, "word bigint, bad bigint, all bigint").groupBy("word")
             .agg(F.sum("bad").alias("bad"), F.sum("all").alias("all")).where(F.col("all") >= 5))
    odds = F.log((F.col("bad") + 0.5) / toxic) - F.log((F.col("all") - F.col("bad") + 0.5) / clean)
    words = words.withColumn("odds", odds).orderBy((F.abs("odds") * F.sqrt("all")).desc(), "word").limit(limit)
    found = words.select("word", "odds").toPandas().sort_values("word")
    return found["word"].to_numpy(np.int64), found["odds"].to_numpy(float)


@dataclass(frozen=True)
class Model:
    """``words`` ascending, with ``weights``; a text above k of the ``thresholds`` is likelier of grade k or more."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, own: np.ndarray) -> np.ndarray:
        """The chance of a grade above 0, above 1, ..."""
        total = self.weights[np.searchsorted(self.words, own[np.isin(own, self.words, assume_unique=True)])].sum()
        return 1 / (1 + np.exp(np.clip(self.thresholds - total, -30, 30)))


def fit_grades(rows: list[np.ndarray], grades: np.ndarray, size: int, levels: int, decay: float = 1e-4,
               rounds: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ascending thresholds, by gradient steps of adapted length on the whole sample."""
    row, word = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate([np.zeros(0, int), *rows])
    word = word.astype(np.int64)
    state = np.zeros(size + levels - 1)  # weights, first threshold, logs of the steps between thresholds
    state[size] = 1.0
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    one = np.arange(levels - 1)
    for t in range(1, rounds + 1):
        cuts = np.cumsum(np.append(state[size], np.exp(state[size + 1:])))
        total = np.bincount(row, state[word], len(rows))
        below = 1 / (1 + np.exp(-np.clip(cuts - total[:, None], -30, 30)))
        low = np.concatenate([np.zeros((len(rows), 1)), below], axis=1)[np.arange(len(rows)), grades]
        high = np.concatenate([below, np.ones((len(rows), 1))], axis=1)[np.arange(len(rows)), grades]
        share = np.maximum(high - low, 1e-12)
        up = high * (1 - high) / share
        down = low * (1 - low) / share
        by_cut = -((one == grades[:, None]) * up[:, None] - (one == grades[:, None] - 1) * down[:, None]).mean(axis=0)
        slope = np.empty_like(state)
        slope[:size] = np.bincount(word, (up - down)[row], size) / len(rows) + decay * state[:size]
        later = np.cumsum(by_cut[::-1])[::-1]
        slope[size:] = np.append(later[0], later[1:] * np.exp(state[size + 1:]))
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        state -= 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
    return state[:size], np.cumsum(np.append(state[size], np.exp(state[size + 1:])))


def graded(labelled: DataFrame, words: np.ndarray, odds: np.ndarray, severe_from: int = 4,
           strong: float = 3.0) -> DataFrame:
    """Add ``grade`` where labels only say ``toxic`` or not: 0 clean, 1 toxic, 2 toxic with at least
    ``severe_from`` different stems whose log-odds are ``strong``."""
    signs = words[odds >= strong]

    @F.arrow_udf("int")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array((int(np.isin(own, signs).sum()) for _, own in zip(range(len(texts)), stems(texts))),
                        pa.int32(), size=len(texts))

    severe = F.when(count("text") < severe_from, 1).otherwise(2)
    return labelled.withColumn("grade", F.when(F.col("toxic") == 0, 0).otherwise(severe))


def fit(rows: DataFrame, words: np.ndarray, levels: int = 3, fit_rows: int = FIT_ROWS) -> Model:
    """Fit on columns ``doc_id``, ``text`` and ``grade`` (0 to ``levels`` - 1), with one weight for each of ``words``.

    ``fit_rows`` bounds the rows used, chosen by a hash of the id.  Without rows every text is of grade 0.
    """

    @F.arrow_udf("array<int>")
    def places(texts: pa.Array) -> pa.Array:
        own = (np.flatnonzero(np.isin(words, x, assume_unique=True))
               for _, x in zip(range(len(texts)), stems(texts)))
        return pa.array(own, pa.list_(pa.int32()), size=len(texts))

    chosen = (rows.where(F.col("grade").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
              .limit(fit_rows).select("grade", places("text").alias("own")).toArrow())
    if not len(chosen):
        return Model(words, np.zeros(len(words)), np.full(levels - 1, 30.0))
    found = [x.values.to_numpy() for x in chosen["own"]]
    return Model(words, *fit_grades(found, chosen["grade"].to_numpy(), len(words), levels))


def score(df: DataFrame, model: Model, text: str = "text", to: str = "toxicity") -> DataFrame:
    """Add ``to``: ``severity`` (expected grade) and ``toxic`` (a grade above 0 is likelier than not).

    A null or empty text has no words and is judged by the thresholds alone.  Other columns stay.
    """
    shipped = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<severity:double,toxic:boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        own = np.array([[*(above := shipped.value.above(x))[:1], above.sum()]
                        for _, x in zip(range(len(texts)), stems(texts))]).reshape(-1, 2)
        return pa.StructArray.from_arrays([pa.array(own[:, 1]), pa.array(own[:, 0] >= 0.5)], names=["severity", "toxic"])

    return df.withColumn(to, judge(F.col(text)))
