"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections one by one counts tokens that the document never has, since
a token may cross a section's end.  Here the whole text is encoded once, each
token's span is joined with the spans of the sections, and a token that
crosses an end is given to one section by a stated rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm import bpe

RULES = ("first", "most")


def shares(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section.  ``first``: a token belongs to the section that holds its first byte;
    ``most``: to the one that holds most of its bytes, the earlier one if equal."""
    token_starts = np.concatenate([[0], token_ends[:-1]]).astype(np.int64)
    owner = np.searchsorted(section_ends, token_starts, side="right")
    if rule == "most":
        last = np.searchsorted(section_ends, token_ends - 1, side="right")
        for i in np.flatnonzero(last > owner):
            ends = section_ends[owner[i]:last[i] + 1].clip(max=token_ends[i])
            owner[i] += np.argmax(np.diff(ends, prepend=token_starts[i]))
    return np.bincount(owner, minlength=len(section_ends))


def count_by_line(df: DataFrame, rank_file: str, text: str = "text", rule: str = "most") -> DataFrame:
    """One row per line of ``text``: ``section`` from 0, its character span ``start`` to ``end`` (its line
    break included) and ``n_tokens``.

    The counts of a text's lines add up to the tokens of the whole text.  A null or empty text has one
    empty line without tokens.  Of the input's columns all but ``text`` stay, apart from columns that
    are named as one of the four new ones, which are replaced.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    name = bpe.ship(df.sparkSession, rank_file)
    kind = pa.struct([("section", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.int64())])

    @F.arrow_udf("array<struct<section:int,start:bigint,end:bigint,n_tokens:bigint>>")
    def sections(texts: pa.Array) -> pa.Array:
        own, columns, counts = bpe.codec(name), [], []
        for value, ids in zip(texts, own.encode_column(texts), strict=True):
            whole = value.as_py() or ""
            data = np.frombuffer(whole.encode(), np.uint8)
            ends = np.flatnonzero(data == 10) + 1
            if not len(ends) or ends[-1] < len(data):
                ends = np.append(ends, len(data))
            tokens = own.lengths[np.frombuffer(ids, "<u4")].cumsum()
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[ends]
            columns.append((np.arange(len(ends)), np.concatenate([[0], characters[:-1]]), characters,
                            shares(tokens, ends, rule) if len(tokens) else np.zeros(len(ends), np.int64)))
            counts.append(len(ends))
        flat = [pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*columns), kind, strict=True)]
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(flat, fields=list(kind)))

    rest = [F.col(f"`{c}`") for c in df.columns if c not in {text, *(f.name for f in kind)}]
    return df.select(*rest, F.inline(sections(F.col(text))))
