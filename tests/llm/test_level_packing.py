"""Online packing: an exact round trip, and levels chosen as by a plain search."""

import os
import random
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from flightlens.llm import level_packing as P
from flightlens.llm import word_tokens


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_like_whole_texts(spark):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(vocabulary())
    plain.encode_special_tokens = True
    texts = ["Don't  stop,\nit's 1234!", "", None, " \t", "été ÉTÉ", "<|endoftext|> x", "a b 　c", "x" * 30000,
             "İstanbul ΣΑΣ", ",'s 'S don' t"] * 3
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "n int, text string, `token.ids` string")
    for row in word_tokens.encode(df, vocabulary(), end=1, to="ids").collect():
        expected = plain.encode(texts[row["n"]] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected and row["token.ids"] == "kept"


def test_accents_and_marks_go_straight_to_the_merges():
    encoder = word_tokens.WordEncoder(vocabulary())
    words = ["Été%%%", "plain", "straße!!", "ñandú", "A_", "ÀÿªµÝ", "x" * 300 + "!" * 300]
    want = [encoder.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    encoder.tokenizer = SimpleNamespace(model=encoder.tokenizer.model)  # cannot encode whole words
    ids, sizes = encoder.new_words(words)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want


def test_level_makes_squared_counts_smallest():
    chance = random.Random(4)
    levels = P.Levels(16)
    for i in range(3000):
        size = chance.choice([1, 2, 3, 5, 7, 11, 13, 16])
        counts = levels.counts.tolist()

        def squares(level, size=size, counts=counts):
            after = counts[:]
            after[level] -= level > 0
            after[level + size] += level + size < 16
            return sum(c * c for c in after)

        possible = [h for h in range(17 - size) if h == 0 or counts[h]]
        assert levels.level_for(size) == min(possible, key=lambda h: (squares(h), -h))
        window = levels.place(((i, size), 0, np.zeros(size, "<u4")))
        assert window is None or sum(len(ids) for _, _, ids in window) == 16


@pytest.mark.parametrize("open_tokens", [100, P.OPEN_TOKENS])
def test_every_token_has_one_place(spark, open_tokens):
    chance = random.Random(6)
    docs = {f"d{i}": np.array([chance.randrange(1 << 32) for _ in range(chance.choice([0, 1, 5, 9, 31, 32, 33, 100]))], "<u4")
            for i in range(400)}
    rows = [(d, ids.tobytes(), 1) for d, ids in docs.items()] + [("null", None, 1), (None, np.arange(3, dtype="<u4").tobytes(), 1)]
    docs[None] = np.arange(3)
    df = spark.createDataFrame(rows, "doc_id string, token_ids binary, start int").repartition(3)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in P.pack(df, 32, open_tokens=open_tokens).collect():
        ids = np.frombuffer(r["token_ids"], "<u4")
        pieces[r["doc_id"]].append((r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], len(ids)))
        assert r["doc_tokens"] == len(docs[r["doc_id"]]) and len(ids)
    assert set(pieces) == {d for d, ids in docs.items() if len(ids)}
    for doc, own in pieces.items():
        own.sort(key=lambda p: p[0])
        assert np.concatenate([ids for _, ids in own]).tolist() == docs[doc].tolist()
        assert [s for s, _ in own] == [0, *np.cumsum([len(ids) for _, ids in own])[:-1].tolist()]
    for own in sequences.values():
        own.sort()
        assert [at for at, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1].tolist()]
        total = sum(n for _, n in own)
        assert total <= 32 and total & (total - 1) == 0


def test_no_documents_no_pieces(spark):
    assert P.pack(spark.createDataFrame([], "doc_id int, token_ids binary"), 32).collect() == []
    assert list(word_tokens.WordEncoder(vocabulary()).encode(pa.array([], pa.string()))) == []
