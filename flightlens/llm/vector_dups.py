"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; it holds the vectors within a cap around it.  The
directions come in rotations: those of one rotation are the sums of two random
codes in orthogonal subspaces, so a vector's filters are found from the scores
of two small codes instead of all directions.  Rotations are independent of
each other, and there are as many as it takes for nearly every two similar
vectors to share a filter.  Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm import spans
from flightlens.operators.graph import connected_components
from flightlens.session import stored, work_path

#: vectors of one filter that meet in one task; a larger filter is split into pairs of parts
PART = 2048
#: random vectors that a filter holds on average, whatever the size of the table
MEMBERS = 1024
#: random pairs that tell how many rotations are needed
TRIALS = 4096


def scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def random_pairs(random: np.random.Generator, count: int, size: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in random directions, and for each another one at the given ``cosine``."""
    one, other = (scaled(random.standard_normal((count, size))) for _ in range(2))
    across = scaled(other - (other * one).sum(axis=1, keepdims=True) * one)
    return one, scaled(cosine * one + math.sqrt(max(0, 1 - cosine**2)) * across) if size > 1 else one


class Caps:
    """The filters for ``count`` vectors of ``size`` components.

    Two vectors at ``cosine`` have no filter in common with a chance of about ``missed``; closer ones
    with a smaller chance.  Few vectors are all in one filter.
    """

    def __init__(self, size: int, count: int, cosine: float, missed: float):
        self.side, self.least, self.codes = 1, 0.0, []
        if count <= MEMBERS:
            self.codes.append((np.zeros((size, 1)), np.zeros((size, 1))))
            return
        random = np.random.default_rng(size)
        one, other = random_pairs(random, TRIALS, size, cosine)
        # a cap narrower than the pairs are wide would hold none of them
        self.least = min(NormalDist().inv_cdf(1 - MEMBERS / count) / math.sqrt(size), cosine)
        share = max(MEMBERS / count, (one[:, 0] >= self.least).mean())
        # half a filter a rotation: many small rotations depend less on how a vector lies to each
        self.side = math.ceil(math.sqrt(0.5 / share))
        # a third of the rotations leaves the cube root of the chance, which fewer trials tell well
        while len(one) > missed ** (1 / 3) * TRIALS:
            self.codes.append(self.rotation(random, size))
            a, b = (row * self.side**2 + cap for row, cap in (self.turn(v, *self.codes[-1]) for v in (one, other)))
            apart = np.ones(len(one), bool)
            apart[np.intersect1d(a, b) // self.side**2] = False
            one, other = one[apart], other[apart]
        self.codes += [self.rotation(random, size) for _ in range(2 * len(self.codes))]

    def rotation(self, random: np.random.Generator, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Two codes whose sums are unit vectors."""
        basis = np.linalg.qr(random.standard_normal((size, min(size, 2 * self.side))))[0]
        half, codes = (basis.shape[1] + 1) // 2, []
        for part in (basis[:, :half], basis[:, half:]):
            code = random.standard_normal((part.shape[1], self.side))
            code /= np.maximum(np.linalg.norm(code, axis=0), 1e-300)
            codes.append(part @ code * math.sqrt(part.shape[1] / basis.shape[1]))
        return codes[0], codes[1]

    def turn(self, unit: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``unit`` and numbers of the filters of one rotation that they are in."""
        left, right = unit @ first, unit @ second
        row, i = np.nonzero(left >= self.least - right.max(axis=1, keepdims=True))
        at, j = np.nonzero(left[row, i][:, None] + right[row] >= self.least)
        return row[at], i[at] * self.side + j

    def of(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``unit`` and numbers of the filters that they are in."""
        found = [self.turn(unit, *codes) for codes in self.codes]
        return (np.concatenate([row for row, _ in found]),
                np.concatenate([cap + k * self.side**2 for k, (_, cap) in enumerate(found)]))


def unit_vectors(column: pa.Array) -> np.ndarray:
    """The vectors, all of one length, as rows."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def filter_links(least: float):
    """For rows sorted by filter: how many vectors each one is linked with, and a root for what hangs together.

    A pair that shares several filters counts in the first of them only.
    """

    def earlier(before: pa.Array) -> np.ndarray:
        """For each two members: whether they also share one of the filters ``before`` this one."""
        members = np.arange(len(before))
        at, flat = np.repeat(members, before.value_lengths().to_numpy()), before.flatten().to_numpy()
        _, column, count = np.unique(flat, return_inverse=True, return_counts=True)
        at, column = at[count[column] > 1], np.unique(column[count[column] > 1], return_inverse=True)[1]
        seen = np.zeros((len(members), len(members)), bool)
        for k in range(0, column.max(initial=-1) + 1, 4096):
            block = np.zeros((len(members), 4096), np.float32)
            now = (column >= k) & (column < k + 4096)
            block[at[now], column[now] - k] = 1
            seen |= block @ block.T > 0
        return seen

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in spans.groups(batches, ("cap", "part", "other")):
            if len(rows) < 2:
                continue
            unit, part = unit_vectors(rows["embedding"].combine_chunks()), rows["own"].to_numpy()
            near = np.triu(unit @ unit.T >= least, 1)
            if rows["part"][0] != rows["other"][0]:
                near &= part[:, None] != part
            i, j = np.nonzero(near)
            if not len(i):
                continue
            root = np.arange(len(unit))
            while True:
                low = np.minimum(root[i], root[j])
                new = root.copy()
                np.minimum.at(new, i, low)
                np.minimum.at(new, j, low)
                new = new[new]
                if (new == root).all():
                    break
                root = new
            members, place = np.unique(np.concatenate([i, j]), return_inverse=True)
            seen = earlier(rows["before"].combine_chunks().take(pa.array(members)))
            fresh = ~seen[place[:len(i)], place[len(i):]]
            i, j = i[fresh], j[fresh]
            copies = rows["copies"].to_numpy()
            others = (np.bincount(i, copies[j], len(unit)) + np.bincount(j, copies[i], len(unit))).astype(np.int64)
            ids = rows["id"].combine_chunks()
            yield pa.RecordBatch.from_arrays([ids, pa.array(others), ids.take(pa.array(root))], names=["id", "links", "root"])

    return links


def near_duplicates(df: DataFrame, least: float = 0.9, missed: float = 0.001, vec_id: str = "vec_id",
                    embedding: str = "embedding") -> DataFrame:
    """``n_links``, ``component_id`` and ``kept`` of each vector, beside its ``vec_id``.

    Vectors are linked when their cosine is at least ``least``; every link is computed exactly, and pairs
    that share no filter are missed: about ``missed`` of those at ``least`` itself, fewer of the closer ones,
    in tables of any size.  The number of filters follows the number of vectors, so a filter's size does not
    grow with the table.  ``component_id`` is the smallest id that links lead to, ``kept`` marks the vector
    with that id.  Equal vectors are linked with each other and compared with others only once.

    Only vectors of one length are compared.  Vectors that are null, zero, or hold null or non-finite
    components have no links, and so have rows without an id (their component is null and ``kept`` false).
    Different vectors with one id are one vector that has the links of both.
    """
    spark = df.sparkSession
    all_rows = df.select(F.col(vec_id).alias("id"), F.col(embedding).alias("embedding"))
    sound = (F.col("id").isNotNull() & F.exists("embedding", lambda x: x != 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    sets = (all_rows.where(sound).groupBy("embedding")
            .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    sets = stored(sets, "vectors")
    lengths = sets.groupBy(F.size("embedding").alias("size")).count().orderBy("size").collect()
    filters, first, total = {}, {}, 0
    for size, count in lengths:
        filters[size], first[size] = Caps(size, count, least, missed), total
        total += len(filters[size].codes) * filters[size].side**2

    @F.arrow_udf("array<int>")
    def caps(vectors: pa.Array) -> pa.Array:
        """The ascending filters of each vector; each length has its own."""
        sizes = vectors.value_lengths().to_numpy()
        rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            row, cap = filters[size].of(unit_vectors(vectors.take(pa.array(own))))
            rows.append(own[row])
            found.append(cap + first[size])
        row, cap = np.concatenate(rows), np.concatenate(found)
        order = np.lexsort((cap, row))
        return spans.lists(cap[order], np.bincount(row, minlength=len(vectors)), pa.int32())

    members = sets.select(F.explode(caps("embedding")).alias("cap")).groupBy("cap").agg(F.count(F.lit(1)).alias("members"))
    # read from a file, so that its size is known and a small table is not joined by a shuffle of the vectors
    shared = stored(members.where(F.col("members") > 1), "vector-filters")
    listed = sets.withColumn("caps", caps("embedding")).select("*", F.posexplode("caps").alias("place", "cap"))
    listed = listed.withColumn("before", F.slice("caps", F.lit(1), F.col("place"))).drop("caps", "place")
    dealt = spans.in_parts(listed.join(shared, "cap"), "cap", "id", PART)
    kind = dict(sets.dtypes)["id"]
    path = work_path(spark, "vector-links")
    dealt.mapInArrow(filter_links(least), f"id {kind}, links bigint, root {kind}").write.parquet(path)
    found = spark.read.parquet(path)
    groups = connected_components(sets.select(F.col("id").alias("code")),
                                  found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (sets.join(totals, "id", "left").join(groups, F.col("id") == F.col("code"))
             .select("embedding", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    whole = all_rows.withColumn("match", F.when(sound, F.col("embedding")))
    return (whole.join(named, F.col("match") == named["embedding"], "left")
            .select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(vec_id) == F.col("component_id"), F.lit(False))))
