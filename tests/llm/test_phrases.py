"""Phrases against counts by plain loops."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flightlens.llm import phrases


def by_loops(rows, least, top, covered):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, min(4, len(words) - i) + 1):
                    counts[lang, tuple(words[i:i + k])] += 1
    found = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    out = []
    for (lang, p), a in found.items():
        inside = [f for (other, q), f in found.items() if other == lang and len(q) > len(p)
                  and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
        if any(100 * f >= covered * a for f in inside):
            continue
        cuts = [(2_000_000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    rows, rank = set(), Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            rows.add((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return rows


def mixed_texts(n):
    """Made-up texts of few words, so that phrases repeat, with odd separators."""
    chance = random.Random(5)
    words = ["New", "york", "city", "a", "the", "é", "the\x01", "x" * 70 + "a", "x" * 70 + "b"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ; "]
    rows = [(chance.choice(["en", "en", "fr", None, "", "en\nnew york", "e n"]),
             "".join(chance.choice(words) + chance.choice(gaps) for _ in range(chance.randrange(40)))) for _ in range(n)]
    return rows + [("en", None), ("en", ""), ("de", " ., "), ("en", "new york city " * 500)]


@pytest.mark.parametrize("least,top", [(3, 2000), (10, 7)])
def test_phrases_equal_plain_counts(spark, monkeypatch, least, top):
    rows = mixed_texts(300)
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "n int, lang string, text string").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        found = {tuple(r) for r in phrases.collocations(df, least, top).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == by_loops(rows, least, top, 80)


def test_windows_of_most_texts_are_made_once(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHOWN", 20)
    made = spark.sparkContext.accumulator(0)
    plain = phrases.count_windows

    def counted(batches):
        for batch in plain(batches):
            made.add(sum(batch.column(1).to_pylist()))
            yield batch

    monkeypatch.setattr(phrases, "count_windows", counted)
    df = spark.range(400).selectExpr("'en' AS lang", "concat('some words ', id % 7, ' and more') AS text")
    assert phrases.phrase_counts(df, 3).where("words = 0").first()["f"] == 2000
    assert 2000 <= made.value < 2400


def test_beginnings_sort_like_the_strings():
    texts = sorted(["", "a", "a\x00b", "ab", "é", "x" * 40, "x" * 31 + "y", "b"], key=str.encode)
    begin = phrases.beginnings(pa.array(texts)).tolist()
    assert begin == sorted(begin) and begin[:2] == [b"", b"a"]


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_shared_bytes_of_neighbours():
    texts = ["", "a", "ab", "b", "x" * 100 + "a", "x" * 100 + "b", "x" * 100 + "b"]
    data, at = phrases.spans.utf8(pa.array(texts))
    assert phrases.shared_bytes(data, at).tolist() == [0, 0, 1, 0, 0, 100, 101]
    assert phrases.shared_bytes(np.zeros(0, np.uint8), np.zeros(2, np.int64)).tolist() == [0]
