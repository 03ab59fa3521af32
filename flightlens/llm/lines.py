"""Drop lines that many documents share (menus, notices, licence lines).

Each line's key is the line without white space at its ends and with A-Z in
lower case.  Keys are counted over distinct documents; lines whose key is in
enough documents go everywhere, the others stay in their order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.llm import spans
from flightlens.session import stored


def line_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each line's key, 0 for a blank line, and the number of lines of each text."""
    data, offsets = spans.utf8(texts)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([offsets[1:], breaks]))
    solid = np.flatnonzero(~spans.BLANK[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends) - 1
    full = first <= last
    keys = np.zeros(len(starts), np.uint64)
    keys[full] = spans.span_hashes(spans.LOWER[data], solid[first[full]], solid[last[full]] + 1) | np.uint64(1)
    counts = np.diff(np.searchsorted(breaks, offsets)) + 1
    return keys.view(np.int64), counts


@F.arrow_udf(T.ArrayType(T.LongType()))
def distinct_keys(texts: pa.Array) -> pa.Array:
    """The distinct keys of a text's lines, without the blank ones."""
    found, counts = [np.zeros(0, np.int64)], []
    for part in spans.slices(texts):
        keys, lines = line_keys(part)
        for own in np.split(keys, np.cumsum(lines)[:-1]):
            own = np.unique(own)
            found.append(own[own != 0])
            counts.append(len(found[-1]))
    return spans.lists(np.concatenate(found), np.array(counts[:len(texts)]), pa.int64())


@F.arrow_udf(T.StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long"))
def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines that have one of its ``dropped`` keys."""
    kept, total, gone, at = [], [], [], 0
    for part in spans.slices(texts):
        keys, lines = line_keys(part)
        ends = np.cumsum(lines)
        for i, value in enumerate(part):
            text, common = value.as_py(), dropped[at + i].values
            n = 0
            if common is not None and len(common):
                stays = ~np.isin(keys[ends[i] - lines[i]:ends[i]], common.to_numpy())
                n = int(len(stays) - stays.sum())
                text = "\n".join(np.array(text.split("\n"), object)[stays])
            kept.append(text)
            gone.append(n)
        total.extend(lines.tolist())
        at += len(part)
    size = len(texts)
    return pa.StructArray.from_arrays(
        [pa.array(kept[:size], pa.string()), pa.array(total[:size], pa.int64()), pa.array(gone[:size], pa.int64())],
        names=["text", "n_lines", "n_dropped"])


def drop_common_lines(df: DataFrame, min_documents: int = 10, text: str = "text") -> DataFrame:
    """``text`` without its common lines; ``n_lines`` (before) and ``n_dropped`` are added.

    A line counts once for each row that has it, so rows that repeat each other count as documents of
    their own.  Blank lines always stay.  A null or empty text is one empty line; a null stays null, and
    a text that loses all its lines becomes empty.  Other columns stay, apart from ones named as the two
    new ones, which are replaced.
    """
    # without a filter on the keys, for which Spark would work them out a second time
    keys = df.select(F.xxhash64(F.col(text)).alias("doc"), distinct_keys(F.col(text)).alias("keys"))
    lines = stored(keys, "line-keys").select("doc", F.explode("keys").alias("key"))
    # stored, so that Spark knows its size and can split the join where very many documents have a line
    common = stored(lines.groupBy("key").count().where(F.col("count") >= min_documents).select("key"), "common-lines")
    # rows with one hash share their keys; if different texts ever do, the added keys are common ones too
    dropped = lines.join(common, "key").groupBy("doc").agg(F.collect_set("key").alias("dropped"))
    columns = [F.col(f"d.`{c}`") for c in df.columns if c not in {text, "n_lines", "n_dropped"}]
    joined = df.alias("d").join(dropped.alias("k"), F.xxhash64(F.col(f"d.`{text}`")) == F.col("k.doc"), "left")
    new = spans.free_name(df.columns, "_lines")
    result = joined.select(*columns, without_lines(F.col(f"d.`{text}`"), F.col("k.dropped")).alias(new))
    out = result.select("*", F.col(f"{new}.text").alias(text), f"{new}.n_lines", f"{new}.n_dropped").drop(new)
    return out.select(*[F.col(f"`{c}`") for c in df.columns if c not in {"n_lines", "n_dropped"}], "n_lines", "n_dropped")
