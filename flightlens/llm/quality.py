"""Quality classifier: a support vector machine on naive-Bayes features.

A text is described by which byte trigrams it holds.  Each trigram is scaled by
how much more often good texts hold it than bad ones (the log-count ratio of
the two classes); a linear model with hinge loss is then fitted by dual
coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm import spans

#: trigrams are hashed to so many features
FEATURES = 1 << 16
#: labelled texts that the linear model is fitted on; the class counts come from all of them
FIT_ROWS = 10_000


def trigrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text, ascending."""
    seen = np.zeros(FEATURES, bool)
    for part in spans.slices(texts, 1 << 18):  # the codes take sixteen times their text
        data, offsets = spans.utf8(part)
        wide = data.astype(np.uint32)
        codes = ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(16)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            own = codes[start:max(start, end - 2)]
            seen[own] = True
            found = np.flatnonzero(seen)
            seen[own] = False
            yield found


def descend(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, size: int, cost: float = 1.0,
            rounds: int = 15) -> np.ndarray:
    """Weights of a linear model with hinge loss, by dual coordinate descent over sparse rows."""
    weights, dual = np.zeros(size), np.zeros(len(rows))
    square = np.array([float(v @ v) for v in values])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            if square[i]:
                slope = signs[i] * (weights[rows[i]] @ values[i]) - 1
                new = min(max(dual[i] - slope / square[i], 0.0), cost)
                if new != dual[i]:
                    weights[rows[i]] += (new - dual[i]) * signs[i] * values[i]
                    dual[i] = new
    return weights


def logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities, by Newton's method with a little damping."""
    x, at = np.stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-(at @ x).clip(-30, 30)))
        curve = (x * (chance * (1 - chance))) @ x.T + 1e-3 * np.eye(2)
        at -= np.linalg.solve(curve, x @ (chance - good) + 1e-3 * (at - [1, 0]))
    return float(at[0]), float(at[1])


@dataclass(frozen=True)
class Model:
    """``ratios`` scale the features; the last weight belongs to a constant one."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float

    def values(self, own: np.ndarray) -> np.ndarray:
        """The scaled features of one text, at length 1."""
        scaled = self.ratios[own]
        return np.append(scaled / max(float(np.linalg.norm(scaled)), 1e-9), 1.0)

    def margin(self, own: np.ndarray) -> float:
        return float(self.weights[np.append(own, FEATURES)] @ self.values(own))

    def score(self, own: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(own) + self.shift, -30, 30))))


def class_counts(labelled: DataFrame) -> np.ndarray:
    """How many texts of each class hold each feature, over all labelled rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            for label, own in zip(batch.column(1).to_pylist(), trigrams(batch.column(0)), strict=False):
                held[label, own] += 1
        used = np.flatnonzero(held.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(h[used]) for h in held)], names=["feature", "bad", "good"])

    sums = (labelled.select("text", "label").mapInArrow(count, "feature bigint, bad bigint, good bigint")
            .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas())
    counts = np.zeros((2, FEATURES))
    counts[:, sums["feature"].to_numpy(np.int64)] = sums[["bad", "good"]].to_numpy(float).T
    return counts


def flat_rows(own: pa.ListArray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of all rows one after the other, their scaled values, and where each row ends.

    As in ``Model.values``, each row has length 1 and the constant feature behind it."""
    sizes = np.diff(own.offsets.to_numpy())
    ends = np.cumsum(sizes + 1)
    places = np.insert(own.flatten().to_numpy(), np.cumsum(sizes), np.int32(FEATURES))
    values = np.append(ratios, 0.0).astype(np.float32)[places]
    length = np.sqrt(np.add.reduceat(values**2, ends - sizes - 1))
    values /= np.repeat(np.maximum(length, np.float32(1e-9)), sizes + 1)
    values[ends - 1] = 1
    return places, values, ends


def fit(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """Fit on columns ``doc_id``, ``text`` and ``label`` (1: good, 0: bad; others are left out).

    The class counts cover every labelled row.  The linear model is fitted on ``fit_rows`` rows, chosen by
    a hash of the id, of which a fifth sets the scale of the scores.  Without rows of both classes, every
    text scores the share of good ones (0.5 without any).
    """
    labelled = labelled.where(F.col("label").isin(0, 1)).select("doc_id", "text", F.col("label").cast("int"))
    counts = class_counts(labelled) + 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array((own for _, own in zip(range(len(texts)), trigrams(texts))), pa.list_(pa.int32()), size=len(texts))

    chosen = (labelled.orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text")).limit(fit_rows)
              .select(F.xxhash64("doc_id").alias("place"), "label", features("text").alias("own")).toArrow())
    chosen = chosen.sort_by("place")  # the fit depends on the order
    labels = chosen["label"].to_numpy()
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return Model(ratios, np.zeros(FEATURES + 1), 0.0, float(np.log(share / (1 - share))))
    places, values, ends = flat_rows(chosen["own"].combine_chunks(), ratios)
    del chosen
    places, values = np.split(places, ends[:-1]), np.split(values, ends[:-1])
    cut = len(places) - len(places) // 5
    weights = descend(places[:cut], values[:cut], np.where(labels[:cut] == 1, 1.0, -1.0), FEATURES + 1)
    margins = np.array([weights[p] @ v for p, v in zip(places[cut:], values[cut:], strict=True)])
    return Model(ratios, weights, *logistic(margins, labels[cut:]))


def score(df: DataFrame, model: Model, text: str = "text", to: str = "score") -> DataFrame:
    """Add ``to``: how likely the text is good, from 0 to 1.  A null text counts as empty.  Other columns stay."""
    shipped = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        own = shipped.value
        return pa.array((own.score(x) for _, x in zip(range(len(texts)), trigrams(texts))), pa.float64(), size=len(texts))

    return df.withColumn(to, scores(F.col(text)))
