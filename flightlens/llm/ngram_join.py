"""Join of documents whose word n-gram sets are similar (Jaccard).

The sets are compared in groups of documents that agree in one of many short
MinHash keys, so that unlike documents rarely meet.  Within a group the pairs
are found with a signature tree: each node holds the combined token bitmap and
the size range of the sets below it, and two trees are walked together,
leaving out every pair of nodes whose sets cannot overlap enough.  What
remains is decided on the n-grams themselves.

Two passes find out which documents hang together.  The first compares each
document with the most typical one of each of its groups.  The second walks the
trees, but only between documents that the first pass has not connected.  All
links lie within what hangs together, so a last walk over a tree of each such
component counts them, without a row for each link.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm import spans
from flightlens.operators.graph import connected_components
from flightlens.session import work_path

U64 = np.uint64
#: A pair of similarity 0.8 shares none of 64 keys of 5 values with probability (1 - 0.8**5)**64, below 1e-11
KEYS, VALUES = 64, 5
_FACTORS = np.random.default_rng(7).integers(0, 2**31, KEYS * VALUES, np.uint32) * np.uint32(2) + np.uint32(1)
#: bits of a signature, and documents below an inner node of a tree
BITS, FAN_OUT = 2048, 8
#: documents of a group that meet in one task; a larger group is split into pairs of parts
PART = 4096
#: node pairs looked at together
FRONTIER = 1 << 14


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, ascending; a text of fewer words is one n-gram."""
    for part in spans.slices(texts):
        words, bounds = spans.word_hashes(part, ~spans.BLANK)
        grams = np.zeros(max(0, len(words) - size + 1), U64)
        for k in range(size):
            grams = grams * U64(spans.BASE) + words[k:k + len(grams)]
        grams = spans.mix(grams)
        for first, last in itertools.pairwise(bounds.tolist()):
            if last - first >= size:
                yield np.unique(grams[first:last - size + 1])
            else:
                whole = np.array([last - first], U64)
                for word in words[first:last]:
                    whole = whole * U64(spans.BASE) + word
                yield spans.mix(whole)[:last - first]


def min_keys(grams: np.ndarray) -> np.ndarray:
    """Keys that two sets share the more often, the more similar they are."""
    least = np.full(KEYS * VALUES, 2**32 - 1, np.uint32)
    for i in range(0, len(grams), 1024):
        low = grams[i:i + 1024].astype(np.uint32)
        np.minimum(least, (_FACTORS[:, None] * low).min(axis=1), out=least)
    keys = np.arange(KEYS, dtype=U64)
    for column in least.reshape(KEYS, VALUES).T:
        keys = spans.mix(keys * U64(spans.BASE) + column)
    return keys


def signature(grams: np.ndarray) -> bytes:
    bits = np.zeros(BITS, np.uint8)
    bits[grams >> U64(64 - BITS.bit_length() + 1)] = 1
    return np.packbits(bits).tobytes()


def set_key(grams: np.ndarray) -> bytes:
    """A name that only equal sets have."""
    return np.array([grams.sum(dtype=U64), spans.mix(grams ^ U64(spans.BASE)).sum(dtype=U64)], U64).tobytes()


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both > 0 and 100 * both >= percent * (len(a) + len(b) - both)


class SignatureTree:
    """Sets by size, in levels of nodes; level 0 has one node per set."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, known: np.ndarray):
        extra = sizes - np.bitwise_count(bits).sum(axis=1)
        self.levels = [(bits, sizes, sizes, extra, known)]
        while len(sizes) > 1:
            cuts = np.arange(0, len(sizes), FAN_OUT)
            bits, low, high, extra, known = self.levels[-1]
            sizes = low = np.minimum.reduceat(low, cuts)
            one = np.minimum.reduceat(known, cuts) == np.maximum.reduceat(known, cuts)
            self.levels.append((np.bitwise_or.reduceat(bits, cuts), low, np.maximum.reduceat(high, cuts),
                                np.maximum.reduceat(extra, cuts), np.where(one, known[cuts], -1)))

    def possible(self, level: int, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """False where no two sets below the nodes can be similar, or all are known to be connected.

        Tokens that share a bit with another one of their set (``extra``) may overlap unseen.
        """
        bits, low, high, extra, known = self.levels[level]
        both = np.bitwise_count(bits[i] & bits[j]).sum(axis=1) + np.minimum(extra[i], extra[j])
        return (((100 + percent) * both >= percent * (low[i] + low[j])) & (100 * high[i] >= percent * low[j])
                & (100 * high[j] >= percent * low[i]) & ((known[i] != known[j]) | (known[i] < 0)))

    def pairs(self, percent: int, bottom: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of nodes of level ``bottom`` that may hold similar sets."""
        top = np.zeros(1, np.int64)
        stack = [(len(self.levels) - 1, top, top)]
        while stack:
            level, i, j = stack.pop()
            if len(i) > FRONTIER:
                stack += [(level, i[:FRONTIER], j[:FRONTIER]), (level, i[FRONTIER:], j[FRONTIER:])]
                continue
            keep = self.possible(level, i, j, percent)
            i, j = i[keep], j[keep]
            if level == bottom:
                yield i, j
            elif len(i):
                step = np.arange(FAN_OUT)
                left = np.repeat((i[:, None] * FAN_OUT + step), FAN_OUT, axis=1).ravel()
                right = np.tile(j[:, None] * FAN_OUT + step, FAN_OUT).ravel()
                real = (left <= right if level > 1 else left < right) & (right < len(self.levels[level - 1][1]))
                stack.append((level - 1, left[real], right[real]))


def tree_pairs(percent: int):
    """For rows sorted by group: the pairs of documents that a walk over the group's tree leaves."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in spans.groups(batches, ("key", "part", "other")):
            rows = group.sort_by("n_shingles")
            docs = rows["doc"].combine_chunks()
            bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), U64).reshape(len(rows), -1)
            known = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
            for i, j in SignatureTree(bits, rows["n_shingles"].to_numpy(), known).pairs(percent):
                if len(i):
                    yield pa.RecordBatch.from_arrays([docs.take(pa.array(i)), docs.take(pa.array(j))], names=["a", "b"])

    return walk


def linked_blocks(sets: list[np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of similar sets; ``sets`` are in the order of their sizes.

    The tree leaves pairs of blocks, whose overlaps are products of their incidence matrices.
    """
    sizes = np.array([len(s) for s in sets])
    bits = np.frombuffer(b"".join(map(signature, sets)), U64).reshape(len(sets), -1)
    tree = SignatureTree(bits, sizes, np.full(len(sets), -1))
    bottom = min(2, len(tree.levels) - 1)
    block = FAN_OUT**bottom
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)[count[column] > 1]
    column = column[count[column] > 1]
    order = np.lexsort((column, row // block))
    row, column = row[order], column[order]
    bounds = np.searchsorted(row // block, np.arange(-(-len(sets) // block) + 1))
    place = np.full(len(count), -1)

    def incidence(rows: np.ndarray, places: np.ndarray, first: int, width: int) -> np.ndarray:
        a, b = np.searchsorted(places, [first, first + width])
        out = np.zeros((block, width), np.float32)
        out[rows[a:b] % block, places[a:b] - first] = 1
        return out

    for left, right in tree.pairs(percent, bottom):
        order = np.argsort(left, kind="stable")
        left, right = left[order], right[order]
        for i in np.unique(left).tolist():
            own = slice(bounds[i], bounds[i + 1])
            names = np.unique(column[own])
            place[names] = np.arange(len(names))
            width = max(1, min(len(names), 4096))
            for j in right[np.searchsorted(left, i):np.searchsorted(left, i, "right")].tolist():
                other = slice(bounds[j], bounds[j + 1])
                places = place[column[other]]
                rows, places = row[other][places >= 0], places[places >= 0]
                both = np.zeros((block, block))
                for k in range(0, len(names), width):
                    both += incidence(row[own], place[column[own]], k, width) @ incidence(rows, places, k, width).T
                a, b = np.nonzero(both)
                both, a, b = both[a, b], a + i * block, b + j * block
                near = (a < b) & (100 * both >= percent * (sizes[a] + sizes[b] - both))
                yield a[near], b[near]
            place[names] = -1


def count_links(size: int, percent: int):
    """For rows sorted by component: with how many rows of other sets each set is linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in spans.groups(batches, ("key", "part", "other")):
            found = {}
            names = rows["set_key"].to_pylist()
            for k, grams in enumerate(shingle_sets(rows["text"].combine_chunks(), size)):
                # an id that several rows share brings texts of other sets along
                if names[k] not in found and set_key(grams) == names[k]:
                    found[names[k]] = k, grams
            if len(found) < 2:
                continue
            at, sets = zip(*sorted(found.values(), key=lambda x: len(x[1])), strict=True)
            part, copies = (rows[c].to_numpy()[list(at)] for c in ("own", "copies"))
            links = np.zeros(len(at), np.int64)
            for i, j in linked_blocks(sets, percent):
                if rows["part"][0] != rows["other"][0]:
                    i, j = i[part[i] != part[j]], j[part[i] != part[j]]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
            yield pa.RecordBatch.from_arrays([pa.array([names[k] for k in at], pa.binary()), pa.array(links)],
                                             names=["set_key", "links"])

    return count


def verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts are similar."""

    @F.arrow_udf("boolean")
    def same(left: pa.Array, right: pa.Array) -> pa.Array:
        both = zip(shingle_sets(left, size), shingle_sets(right, size), strict=False)
        return pa.array([similar(a, b, percent) for a, b in both][:len(left)], pa.bool_())

    left, right = (texts.select(F.col("doc").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").where(same("text_a", "text_b")).select("a", "b")


def similar_groups(df: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``n_shingles``, ``component_id`` and ``n_links`` of each row, beside its ``doc_id``.

    Two documents are linked when 100 * (n-grams in both) >= ``percent`` * (n-grams in either);
    ``component_id`` is the smallest id that links lead to, a document's own id included.  ``percent`` is
    80 or more.  Null, empty and blank texts have no n-grams and no links.  A row without an id has no
    links and a null component.  Rows with one id are one document, which has the links of all of them.
    ``n_links`` counts the other rows with an id that a row's own text is similar to, equal ones included.
    """
    spark = df.sparkSession

    @F.arrow_udf("struct<n_shingles:bigint,set_key:binary,keys:array<bigint>,bits:binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, sets, keys, bits = [], [], [np.zeros(0, U64)], []
        for _, grams in zip(range(len(texts)), shingle_sets(texts, size)):
            sizes.append(len(grams))
            sets.append(set_key(grams))
            keys.append(min_keys(grams) if len(grams) else keys[0])
            bits.append(signature(grams))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
             spans.lists(np.concatenate(keys).view(np.int64), np.array([len(k) for k in keys[1:]], np.int64), pa.int64()),
             pa.array(bits, pa.binary())], names=["n_shingles", "set_key", "keys", "bits"])

    def saved(frame: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, f"ngram-join-{name}")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    rows = df.select(F.col(doc_id).alias("doc"), sketch(F.col(text)).alias("s"))
    rows = saved(rows.select("doc", "s.*"), "rows")
    # documents with equal sets stand together behind the one with the smallest id
    real = rows.where(F.col("doc").isNotNull() & (F.col("n_shingles") > 0))
    first = real.groupBy("set_key").agg(F.min("doc").alias("doc"), F.count(F.lit(1)).alias("copies"))
    sets = real.join(first.drop("copies"), ["set_key", "doc"]).dropDuplicates(["set_key"])
    keyed = sets.select("doc", "n_shingles", F.explode("keys").alias("key")).repartition("key")
    count = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    shared = saved(keyed.join(count, "key"), "shared")
    texts = df.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))

    typical = shared.groupBy("doc").agg(F.sum("members").alias("weight"))
    centre = shared.join(typical, "doc").groupBy("key").agg(
        F.max(F.struct("weight", "doc", "n_shingles")).alias("centre"))
    near = 100 * F.least("n_shingles", "centre.n_shingles") >= percent * F.greatest("n_shingles", "centre.n_shingles")
    tried = (shared.join(centre, "key").where(near & (F.col("doc") != F.col("centre.doc")))
             .select(F.least("doc", "centre.doc").alias("a"), F.greatest("doc", "centre.doc").alias("b")).distinct())
    tried = saved(tried, "centres")
    links = saved(verified(tried, texts, size, percent), "links")
    known = connected_components(shared.select(F.col("doc").alias("code")), links)
    known = saved(known.withColumnRenamed("code", "doc"), "components")

    grouped = shared.join(known, "doc")
    apart = grouped.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    left = grouped.join(apart.select("key"), "key").join(sets.select("doc", "bits"), "doc")
    left = spans.in_parts(left, "key", "doc", PART).select("key", "part", "other", "doc", "n_shingles", "component", "bits")
    kind = dict(shared.dtypes)["doc"]
    more = left.mapInArrow(tree_pairs(percent), f"a {kind}, b {kind}")
    more = more.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = verified(more.join(tried, ["a", "b"], "left_anti"), texts, size, percent)

    groups = connected_components(sets.select(F.col("doc").alias("code")), links.unionByName(more))
    named = saved(first.join(groups, F.col("doc") == F.col("code"))
                  .select("set_key", "doc", "copies", "component", F.xxhash64("component").alias("key")), "sets")
    several = named.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    held = spans.in_parts(named.join(several, "key").join(texts, "doc"), "key", "set_key", PART)
    counted = (held.select("key", "part", "other", "own", "set_key", "copies", "text")
               .mapInArrow(count_links(size, percent), "set_key binary, links bigint")
               .groupBy("set_key").agg(F.sum("links").alias("links")))
    # an id that several rows share may stand in several sets
    n_links = F.when(F.col("doc").isNotNull(), F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
    return (rows.join(named.drop("doc", "key"), "set_key", "left").join(counted, "set_key", "left")
            .select(F.col("doc").alias(doc_id), "n_shingles", F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component_id"),
                    F.coalesce(n_links, F.lit(0)).alias("n_links")))
