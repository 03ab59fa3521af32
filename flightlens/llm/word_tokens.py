"""Token ids by a vocabulary whose tokens never cross white space.

So a text's ids are those of its words, and only new words go through the tokenizer.
"""

from __future__ import annotations

import functools
import itertools
import os
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import spans
from flightlens.llm.bpe import ship
from flightlens.llm.known_ids import KnownIds


#: marks that are a part of their own behind letters; an apostrophe may start one that ends with letters
MARKS = string.punctuation.replace("'", "")


class Marks(dict):
    """The ids of a run of marks, encoded when first asked for."""

    def __init__(self, tokenizer):
        super().__init__({"": []})
        self.tokenizer = tokenizer

    def __missing__(self, run: str) -> list[int]:
        ids = self.tokenizer.encode(run, add_special_tokens=False).ids
        if len(run) <= 8:  # few enough to remember them all
            self[run] = ids
        return ids


class WordEncoder:
    """Encodes columns of texts; the strings of special tokens count as ordinary text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.marks = Marks(self.tokenizer)
        # the vocabulary writes every byte of a letter as one character
        spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {c: spelled(chr(c))[0][0] for c in range(0x80, 0x100) if chr(c).isalpha()}
        self.known = KnownIds(self.new_words)

    def new_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has.

        Letters of Latin-1, with or without marks behind them, only need lower case, so they go straight to the merges.
        """
        own: list[list[int]] = [[]] * len(words)
        merge, other = self.tokenizer.model.tokenize, []
        for i, word in enumerate(words):
            letters = word.rstrip(MARKS)
            if letters.isalpha() and (letters.isascii() or max(letters) <= "ÿ"):
                lower = letters.lower()
                own[i] = [token.id for token in merge(lower if letters.isascii() else lower.translate(self.spelling))]
                if len(letters) < len(word):
                    own[i] += self.marks[word[len(letters):]]
            else:
                other.append(i)
        for start in range(0, len(other), 5000):
            part = other[start:start + 5000]
            for i, found in zip(part, self.tokenizer.encode_batch_fast([words[i] for i in part], add_special_tokens=False), strict=True):
                own[i] = found.ids
        return np.fromiter(itertools.chain.from_iterable(own), np.uint32), np.array(list(map(len, own)))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        return self.known.texts(texts, self.words)

    @staticmethod
    def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = spans.utf8(texts)
        member = ~spans.BLANK[data]
        starts, ends = spans.runs(member, offsets)
        return data[member], np.cumsum(ends - starts), np.searchsorted(starts, offsets)


@functools.lru_cache(maxsize=2)
def encoder(name: str) -> WordEncoder:
    return WordEncoder(SparkFiles.get(name))


def column_encoder(spark: SparkSession, tokenizer_file: str, end: int | None = None) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """A function for the tasks of ``spark``: the token ids of each text of a column, then the id ``end``.

    A null or empty text has no ids but ``end``.  Tokens of the vocabulary must not cross white space, and white
    space itself must have no tokens.
    """
    name = ship(spark, tokenizer_file)
    last = np.array([] if end is None else [end], np.uint32)
    return lambda texts: (np.append(ids, last) for ids in encoder(name).encode(texts))


def encode(df: DataFrame, tokenizer_file: str, end: int | None = None, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Add ``to``: the ids that ``column_encoder`` gives ``text``, as little-endian unsigned 32-bit integers.

    Other columns stay; one that is already named ``to`` is replaced.
    """
    own = column_encoder(df.sparkSession, tokenizer_file, end)

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array((x.astype("<u4").tobytes() for _, x in zip(range(len(texts)), own(texts))), pa.binary(), size=len(texts))

    return df.withColumn(to, ids(F.col(f"`{text}`")))
