"""Encoding against tiktoken, exact round trips, token counts of lines, packed sequences."""

import base64
import os
import tracemalloc

import numpy as np
import pytest
import tiktoken

from flightlens.llm import bpe, packing, queries, token_counts

# texts made up for the test
TEXTS = ["", None, "Hello world, it's 42 o'clock.\n\n\n  Two  lines \n", "a" * 5000, " " * 3000 + "x", "é　ü 漢字漢字 👍🏽\r\n\t",
         " \x1c don't DON'T 'S \x00", "ababab" * 700 + "!?" * 900, "the same row", "the same row", "<|endoftext|>"]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")


@pytest.fixture(scope="module")
def other():
    with open(queries.rank_file(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, rows, other):
    got = bpe.decode(bpe.encode(rows, queries.rank_file()), queries.rank_file()).collect()
    assert len(got) == len(TEXTS)
    for row in got:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == other.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_documents_equal_tiktoken(spark, sf001, other):
    docs = queries.read(spark, sf001, "documents")
    for row in bpe.encode(docs, queries.rank_file()).select("text", "token_ids").collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == other.encode_ordinary(row.text or "")


def test_blocks_do_not_change_the_ids(monkeypatch, other):
    codec = bpe.Codec({token: rank for token, rank in other._mergeable_ranks.items()})
    text = "one  two\n\n three 'll x" * 40
    monkeypatch.setattr(bpe, "BLOCK", 7)
    assert np.frombuffer(codec.encode([text])[0], "<u4").tolist() == other.encode_ordinary(text)


def test_cuts_within_words_do_not_change_the_ids(other):
    codec, random = bpe.Codec(other._mergeable_ranks), np.random.default_rng(3)
    signs = list("aTsédñ÷×Ωß7½.,'!\"(_ \n\t\u0301…") + ["'s", "'ll", "  ", "the", " a"]
    texts = ["".join(random.choice(signs, 60)) for _ in range(2000)]
    for ids, text in zip(codec.encode(texts), texts, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)


def test_a_word_is_encoded_once_whatever_marks_follow(monkeypatch, other):
    codec, merged = bpe.Codec(other._mergeable_ranks), []
    merge = codec.merge
    monkeypatch.setattr(codec, "merge", lambda parts: merged.extend(parts) or merge(parts))
    for text in ("so zorblify, zorblify. zorblify", "zorblify! zorblify;", "a zorblify?"):
        codec.encode([text])
    assert merged.count(b" zorblify") == 1


def test_remembered_words_take_little_memory(other):
    codec = bpe.Codec(other._mergeable_ranks)
    words = [f"{chr(97 + i % 26)}q{i:x}z".translate(str.maketrans("0123456789", "ghijklmnop")) for i in range(100_000)]
    tracemalloc.start()
    try:
        codec.encode([" ".join(words)])
        assert tracemalloc.get_traced_memory()[0] < 100 * len(words)
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_line_counts_add_up(spark, rows, other, rule):
    got = token_counts.count_by_line(rows, queries.rank_file(), rule=rule).orderBy("doc_id", "section").collect()
    for i, text in enumerate(TEXTS):
        own = [r for r in got if r.doc_id == i]
        text = text or ""
        assert "".join(text[r.start:r.end] for r in own) == text
        # every byte of every token votes for its line
        owner = np.repeat([r.section for r in own], [len(text[r.start:r.end].encode()) for r in own])
        want, at = [0] * len(own), 0
        for token in other.encode_ordinary(text):
            votes = owner[at:at + len(other.decode_single_token_bytes(token))].tolist()
            want[votes[0] if rule == "first" else max(sorted(set(votes)), key=votes.count)] += 1
            at += len(votes)
        assert [r.n_tokens for r in own] == want


def test_a_crossing_token_follows_the_rule():
    ends, sections = np.array([4, 10]), np.array([5, 10])
    assert token_counts.shares(ends, sections, "first").tolist() == [2, 0]
    assert token_counts.shares(ends, sections, "most").tolist() == [1, 1]


def test_packed_sequences_hold_every_token_once(spark, rows):
    ids = bpe.encode(rows, queries.rank_file())
    packed = packing.pack(ids, capacity=64, padding=50256, pool_tokens=700).collect()
    back = {}
    for row in packed:
        tokens = np.frombuffer(row.token_ids, "<u4")
        assert len(tokens) == 64 and row.cumulative_lengths[0] == 0 and row.cumulative_lengths[-1] == row.n_tokens
        assert row.position_resets == row.cumulative_lengths[:-1] and (tokens[row.n_tokens:] == 50256).all()
        for doc, offset, a, b in zip(row.doc_ids, row.doc_offsets, row.cumulative_lengths, row.cumulative_lengths[1:],
                                     strict=False):
            back.setdefault(doc, []).append((offset, tokens[a:b].tobytes()))
    want = {r.doc_id: bytes(r.token_ids) for r in ids.collect() if r.token_ids}
    assert {doc: b"".join(part for _, part in sorted(parts)) for doc, parts in back.items()} == want


def test_texts_are_encoded_and_packed_by_one_worker(spark, rows, sf0001):
    def both(df):
        return sorted((bytes(r.token_ids), r.doc_ids) for r in df.collect())

    one = packing.pack(rows, 64, 50256, ids="text", encode=bpe.column_encoder(spark, queries.rank_file()))
    assert both(one) == both(packing.pack(bpe.encode(rows, queries.rank_file()), 64, 50256))
    plan = queries.packed_sequences(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan


def test_documents_may_have_text_ids_and_columns_with_dots(spark, rows):
    named = rows.select(rows.doc_id.cast("string").alias("doc_id"), "text", rows.doc_id.alias("a.b"))
    packed = packing.pack(bpe.encode(named, queries.rank_file()), capacity=4096, padding=50256).collect()
    assert {doc for row in packed for doc in row.doc_ids} == {str(i) for i, text in enumerate(TEXTS) if text}
    assert {r["a.b"] for r in token_counts.count_by_line(named, queries.rank_file()).collect()} == set(range(len(TEXTS)))


def test_best_fit_puts_each_piece_where_least_room_is_left():
    lengths = np.array([6, 5, 4, 3, 2])
    assert [sorted(lengths[row].tolist()) for row in packing.place(lengths, 10)] == [[4, 6], [2, 3, 5]]
    random = np.random.default_rng(1).integers(1, 101, 3000)
    placed = packing.place(random, 100)
    assert sorted(i for row in placed for i in row) == list(range(3000))
    assert max(random[row].sum() for row in placed) <= 100 and len(placed) <= 1.02 * random.sum() / 100 + 1


def test_empty_table(spark, rows):
    none = rows.where("false")
    assert bpe.decode(bpe.encode(none, queries.rank_file()), queries.rank_file()).collect() == []
    assert token_counts.count_by_line(none, queries.rank_file()).collect() == []
    assert packing.pack(none.withColumn("token_ids", none.text.cast("binary")), 8, 0).collect() == []


def test_digests_of_documents(spark, sf0001):
    assert os.path.exists(queries.rank_file())
    assert queries.tokenize(spark, sf0001).columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
