"""Line, passage, document and vector duplicates against brute-force versions on small made-up rows."""

import itertools
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightlens.llm import decontaminate, lines, ngram_join, queries, repeats, vector_dups

LOWER = {c: c + 32 for c in range(65, 91)}


def sentence(random, words, pool=400):
    return " ".join(f"w{n}" for n in random.integers(0, pool, words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd ones, near and exact copies, shared lines and passages."""
    random = np.random.default_rng(5)
    out = {0: None, 1: "", 2: " \n\t ", 3: "One", 4: "ONE ", 5: "a" * 1500, 6: "ab" * 450, 7: "é" * 700, 8: "one two three"}
    passage, notice = sentence(random, 120), "  All Rights reserved\t"
    for i in range(10, 40):
        base = sentence(random, 90 + i).split(" ")
        out[i] = "\n".join([" ".join(base), notice if i % 2 else notice.upper(), "", passage if i % 3 else "x"])
        for k in range(1, i % 5):
            copy = list(base)
            for place in random.integers(0, len(base), k * 2):
                copy[place] = "changed"
            out[100 * i + k] = out[i].replace(" ".join(base), " ".join(copy))
    out[9000] = out[9001] = out[12]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n_lines long").repartition(3)


def components(nodes, links):
    label = {n: n for n in nodes}
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return set(zip(*(words[k:] for k in range(5)), strict=False)) if len(words) >= 5 else {tuple(words)} - {()}


def check_groups(got, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = components(sets, links)
    assert links and {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}
    count = Counter(i for link in links for i in link)
    assert {r.doc_id: r.n_links for r in got} == {i: count[i] for i in sets}


def test_similar_groups(docs, texts):
    check_groups(ngram_join.similar_groups(docs).collect(), texts)


def test_similar_groups_when_every_group_is_split(docs, texts, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART", 2)
    monkeypatch.setattr(ngram_join, "FRONTIER", 8)
    check_groups(ngram_join.similar_groups(docs).collect(), texts)


def test_tree_finds_every_similar_pair():
    random = np.random.default_rng(2)
    start = [np.unique(random.integers(0, 2**63, random.integers(5, 200)).astype(np.uint64)) for _ in range(40)]
    sets = sorted((s[random.random(len(s)) > cut] for s in start for cut in (0, 0.03, 0.1, 0.2)), key=len)
    sets = [s for s in sets if len(s)]
    bits = np.frombuffer(b"".join(map(ngram_join.signature, sets)), np.uint64).reshape(len(sets), -1)
    tree = ngram_join.SignatureTree(bits, np.array([len(s) for s in sets]), np.arange(len(sets)))
    got = {(int(a), int(b)) for i, j in tree.pairs(80) for a, b in zip(i, j, strict=True)}
    want = {(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if ngram_join.similar(sets[a], sets[b], 80)}
    assert want <= got and len(got) < len(sets) ** 2 / 8


def test_links_between_blocks_of_sets():
    random = np.random.default_rng(12)
    start = [np.unique(random.integers(0, 2**63, n).astype(np.uint64)) for n in (30, 60, 3000)]
    sets = sorted((s[random.random(len(s)) > cut] for s in start for cut in np.linspace(0, 0.3, 70)), key=len)
    got = [(int(a), int(b)) for i, j in ngram_join.linked_blocks(sets, 80) for a, b in zip(i, j, strict=True)]
    want = {(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if ngram_join.similar(sets[a], sets[b], 80)}
    assert len(got) == len(want) and set(got) == want


def test_rows_without_or_with_equal_ids(spark):
    text = "a b c d e f g h"
    rows = spark.createDataFrame([(None, text), (7, text), (7, "other words of the same id"), (9, "other words of the same id")],
                                 "doc_id long, text string")
    got = sorted((str(r.doc_id), r.component_id) for r in ngram_join.similar_groups(rows).collect())
    assert got == [("7", 7), ("7", 7), ("9", 7), ("None", None)]


def test_the_keys_of_lines_are_worked_out_once(docs, monkeypatch):
    plans, stored = [], lines.stored
    monkeypatch.setattr(lines, "stored", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString())
                        or stored(df, name))
    lines.drop_common_lines(docs)
    assert plans[0].count("ArrowEvalPython") == 1


def test_common_lines(docs, texts):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    seen = Counter(k for t in texts.values() for k in {key(x) for x in (t or "").split("\n")} if k)
    got = {r.doc_id: r for r in lines.drop_common_lines(docs).collect()}
    assert set(got) == set(texts)
    for i, text in texts.items():
        own = (text or "").split("\n")
        kept = [x for x in own if seen[key(x)] < 10]
        assert (got[i].n_lines, got[i].n_dropped, got[i].key) == (len(own), len(own) - len(kept), "clash")
        assert got[i].text == (None if text is None else "\n".join(kept))


def test_repeated_strings(docs, texts):
    size, seen = 400, Counter()
    data = {i: (t or "").encode() for i, t in texts.items()}
    for b in data.values():
        seen.update(b[k:k + size] for k in range(len(b) - size + 1))
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, size).collect()}
    assert set(got) == set(texts)
    for i, b in data.items():
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - size + 1):
            if seen[b[k:k + size]] > 1:
                gone[k:k + size] = True
        assert bytes(got[i].kept) == np.frombuffer(b, np.uint8)[~gone].tobytes()
        assert got[i].n_bytes == len(b) and sum(x.end - x.start for x in got[i].removed) == gone.sum()


def test_repeated_strings_around_frequent_anchors(docs, texts, monkeypatch):
    monkeypatch.setattr(repeats, "PART", 40)
    test_repeated_strings(docs, texts)


def test_regions_are_compared_in_bounded_runs():
    groups = [(1, 0, 0)] * 3 + [(1, 0, 1)] * 4 + [(k, 0, 0) for k in range(2, 30)]
    table = pa.table(dict(zip(("anchor", "part", "other"), map(list, zip(*groups, strict=True)), strict=True)))
    for size in (1, 5, 100):
        got = [pa.Table.from_batches(r).to_pylist() for r in repeats.bounded_runs(iter(table.to_batches(size)), 5)]
        assert [tuple(row.values()) for run in got for row in run] == groups
        assert len(got[0]) == 3 and max(map(len, got)) == 5


def test_anchors_take_little_memory_whatever_the_texts_hold():
    letters = np.random.default_rng(5).integers(97, 123, 3_000_000, np.uint8).tobytes().decode()
    for texts in (pa.array([letters]), pa.array([letters[k:k + 3000] for k in range(0, len(letters), 3000)])):
        tracemalloc.start()
        found = tuple(repeats.anchors(texts, 400, 128))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert found and peak < 60e6


def test_anchors_are_the_same_in_short_stretches(texts, monkeypatch):
    column = pa.array([*texts.values(), "".join(t or "" for t in texts.values()), None, "ab" * 3000])
    whole = repeats.anchors(column, 400, 128)
    assert len(whole[0]) and len(whole[3]) == len(column) + 1
    for size in (300, 1000):
        monkeypatch.setattr(repeats, "STRETCH", size)
        for one, other in zip(repeats.anchors(column, 400, 128), whole, strict=True):
            assert one.tolist() == other.tolist()


def test_compared_regions_do_not_stay_in_memory():
    rng, held, width = np.random.default_rng(6), [], 672

    def batches():
        for k in range(10):
            rows = rng.integers(0, 200, (1000, width), np.uint8)
            rows[0, 100:600] = 7  # one region of each batch shares 500 bytes with those of the others
            rows[0, [99, 600]] = k + 10
            keys = [pa.array(np.full(1000, x)) for x in (1, 0, 0)]
            yield pa.record_batch([*keys, pa.array(np.arange(1000) + 1000 * k), pa.array([r.tobytes() for r in rows], pa.binary())],
                                  names=["anchor", "part", "other", "region", "bytes"])
            held.append(pa.total_allocated_bytes())

    found = [row for batch in repeats.compare_regions(400, 128, 20_000)(batches()) for row in batch.to_pylist()]
    assert sorted(r["region"] for r in found) == list(range(0, 10_000, 1000))
    assert {(r["start"], r["end"]) for r in found} == {(100 - 272, 600 - 272)}
    assert max(held) - held[0] < 3 * 1000 * width


@pytest.mark.parametrize("limit", [decontaminate.PATTERNS, 7])
def test_test_items_are_found(spark, docs, texts, monkeypatch, limit):
    monkeypatch.setattr(decontaminate, "PATTERNS", limit)
    items = {1: " ".join(texts[10].split(" ")[5:40]).upper(), 2: "One, two & three!", 3: None, 4: "", 5: "never in any text at all",
             20: " ".join(texts[11].split(" ")[:13])}
    table = spark.createDataFrame([*items.items(), (None, "ab" * 450), (1, items[1])], "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = defaultdict(set)
    for item, text in [*items.items(), (None, "ab" * 450)]:
        own = words(text)
        for k in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[k:k + 13])].add(item)
    for row in decontaminate.find_passages(docs, table).collect():
        own, hit, found = words(texts[row.doc_id]), set(), set()
        for window, who in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= who
        assert (row.found.n_words, row.found.n_hit) == (len(own), len(hit))
        assert row.found["items"] == sorted(str(i) for i in found if i is not None)
        inside = [w for s in row.found.spans for w in words(texts[row.doc_id][s.start:s.end])]
        assert inside == [own[k] for k in sorted(hit)]


def test_each_automaton_is_built_once_for_a_batch(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PATTERNS", 2)
    items = spark.createDataFrame([(i, f"item number{i}") for i in range(6)], "item_id long, text string")
    texts = spark.createDataFrame([(i, f"an item number{i % 6}") for i in range(60)], "doc_id long, text string").coalesce(1)
    changes, last, build = spark.sparkContext.accumulator(0), [None, None], decontaminate.automaton.__wrapped__

    def watched(shipped):
        if shipped is not last[0]:
            changes.add(1)
            last[:] = shipped, build(shipped)
        return last[1]

    monkeypatch.setattr(decontaminate, "automaton", watched)
    found = decontaminate.find_passages(texts, items).collect()
    assert [r.found["items"] for r in found] == [[str(i % 6)] for i in range(60)]
    assert changes.value == 3


def test_vectors(spark):
    random = np.random.default_rng(3)
    start = random.standard_normal((150, 24))
    near = [v + s * random.standard_normal(24) for v in start[:60] for s in (0.05, 0.2, 0.4)]
    good = np.array([*start, *near, *start[:20], 5 * start[3], 1e-200 * start[4]])
    rows = [(i, v.tolist()) for i, v in enumerate(good)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    unit = good / np.abs(good).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = np.triu(unit @ unit.T >= 0.9, 1)
    got = {r.vec_id: r for r in vector_dups.near_duplicates(table).collect()}
    assert len(got) == len(rows) + len(odd)
    true, found = linked.sum() * 2, sum(r.n_links for r in got.values())
    assert 0.97 * true <= found <= true
    exact = linked | linked.T
    assert all(got[i].n_links <= exact[i].sum() for i in range(len(good)))
    assert all(got[1000 + i][1:] == (0, 1000 + i, True) for i in range(len(odd)))


def test_pairs_in_several_filters_count_once(spark, monkeypatch):
    monkeypatch.setattr(vector_dups, "PART", 3)
    random = np.random.default_rng(4)
    centre = random.standard_normal(16)
    table = spark.createDataFrame([(i, (centre + 0.02 * random.standard_normal(16)).tolist()) for i in range(40)],
                                  "vec_id long, embedding array<double>")
    assert {(r.n_links, r.component_id, r.kept) for r in vector_dups.near_duplicates(table).collect()} == \
        {(39, 0, True), (39, 0, False)}


@pytest.mark.parametrize("count", [2_000, 50_000, 1_000_000])
def test_isolated_pairs_share_a_filter_in_tables_of_any_size(count):
    pairs = 20_000
    one, other = vector_dups.random_pairs(np.random.default_rng(8), pairs, 64, 0.9)
    assert np.allclose((one * other).sum(axis=1), 0.9)
    filters = vector_dups.Caps(64, count, 0.9, 0.001)
    a, b = (row * 2**32 + cap for row, cap in map(filters.of, (one, other)))
    assert len(np.unique(np.intersect1d(a, b) // 2**32)) >= 0.997 * pairs


def test_links_found_in_many_filters(spark, monkeypatch):
    monkeypatch.setattr(vector_dups, "MEMBERS", 20)
    one, other = vector_dups.random_pairs(np.random.default_rng(9), 300, 32, 0.92)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate([*one, *other])], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dups.near_duplicates(table).collect()}
    assert sum(got[i] == got[i + 300] == (1, i) for i in range(300)) >= 297


def test_vectors_of_each_length_are_compared(spark, monkeypatch):
    monkeypatch.setattr(vector_dups, "MEMBERS", 4)
    random = np.random.default_rng(6)
    start = random.standard_normal((6, 16))
    rows = [*start, *2 * start, random.standard_normal(17), *(v[:5] for v in start[:1]), 3 * start[0, :5], [2.0], [3.0]]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dups.near_duplicates(table).collect()}
    assert got == {i: (1, i % 6) for i in range(12)} | {12: (0, 12), 13: (1, 13), 14: (1, 13), 15: (1, 15), 16: (1, 15)}


def test_columns_may_have_any_name(docs):
    """Columns named as the ones that a step adds for itself, in another case or with a dot, come out as they went in."""
    extra = ["_lines", "_DOC", "_places", "_found", "_Result", "a.b"]
    few = docs.where("doc_id < 12").select("doc_id", "text")
    named = few.select("*", *[F.lit(name).alias(name) for name in extra])
    for job in (lines.drop_common_lines, repeats.remove_repeats):
        plain, got = job(few), job(named)
        assert got.select(plain.columns).orderBy("doc_id").collect() == plain.orderBy("doc_id").collect()
        assert {tuple(r) for r in got.select([f"`{name}`" for name in extra]).collect()} == {tuple(extra)}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert ngram_join.similar_groups(none).collect() == lines.drop_common_lines(none).collect() == []
    assert repeats.remove_repeats(none).collect() == []
    items = spark.createDataFrame([], "item_id long, text string")
    assert {r.found.n_hit for r in decontaminate.find_passages(docs, items).collect()} == {0}
    assert vector_dups.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_jobs_on_documents_with_nulls_and_repeats(spark, odd):
    count = queries.read(spark, odd, "documents").count()
    for job in (queries.common_lines, queries.benchmark_overlap, queries.repeated_passages):
        assert job(spark, odd).count() == count
