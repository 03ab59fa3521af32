"""Conversation repairs against all possible edits.  The conversations are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from flightlens.llm import conversations as C

SOUND = re.compile(r"(s?(ua)+)?")


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        if not re.search(r"[^\x20\x09-\x0D]", text):
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append(None if text.rstrip(" \t\n\x0b\x0c\r")[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """The best of all edits with up to one inserted turn between two others, and what they make of the turns."""
    found = []
    for edits in itertools.product(*[[i + e for i in ("", "Iu", "Ia") for e in ("K", "Ru", "Ra", "D")] for _ in turns], ["", "Iu", "Ia"]):
        cost, audit, out = 0, "", []
        for edit, turn, fault in itertools.zip_longest(edits, turns, faults(turns)):
            if edit[:1] == "I":
                cost, audit = cost + 5, audit + "I"
                out.append(({"u": "user", "a": "assistant"}[edit[1]], ""))
                edit = edit[2:]
            if not edit:
                continue
            audit += edit[0]
            if edit == "D":
                cost += 2
                continue
            if fault in ("blank", "duplicate"):
                break
            cost += (fault == "truncated") * 5 + (edit[0] == "R")
            out.append((turn[0] if edit == "K" else {"u": "user", "a": "assistant"}[edit[1]], turn[1]))
        else:
            if SOUND.fullmatch("".join(role[:1] or "?" for role, _ in out)):
                found.append((cost, audit, out))
    return min(found, key=lambda x: x[:2])


def random_conversations(n, longest, seed):
    chance = random.Random(seed)
    for conv in range(n):
        yield conv, [(chance.choice(["user", "assistant", "assistant", "system", "tool", ""]),
                      chance.choice(["Yes.", "No!", "Why? \n", "cut", " ", "", "It is so.", "Well"])) for _ in range(chance.randrange(longest + 1))]


def test_repairs_are_the_cheapest(spark):
    made = dict(random_conversations(120, 4, seed=1))
    rows = [(conv, turn * 2, role, text, 1) for conv, turns in made.items() for turn, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, digest int").repartition(7)
    for block in (4096, 3):
        plans = C.plan_repairs(df, block=block)
        found = {r["conv_id"]: r for r in plans.collect()}
        digests = {r["conv_id"]: r["sha256"] for r in C.text_digests(C.repaired_turns(df, plans)).collect()}
        assert set(found) == {conv for conv, turns in made.items() if turns}
        for conv, turns in made.items():
            if turns:
                cost, audit, out = cheapest(turns)
                row, kinds = found[conv], faults(turns)
                assert (row["cost"], row["audit"]) == (cost, audit), turns
                assert [row[k] for k in ("blank", "duplicate", "truncated")] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
                initials = [role[:1] for role, _ in turns]
                assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
                assert row["gaps"] == len(turns) - 1
                whole = "\n".join(f"{role}:{text}" for role, text in out)
                assert digests.get(conv, hashlib.sha256().hexdigest()) == hashlib.sha256(whole.encode()).hexdigest()


def test_long_conversation_is_planned_in_blocks(spark):
    """One conversation with most of the rows, nulls in every column and repeated rows."""
    chance = random.Random(3)
    texts = ["Yes.", "No.", "cut", None, "So?"]
    rows = [("long", chance.choice([None, *range(3000)]), chance.choice(["user", "assistant", None]), chance.choice(texts) or None)
            for _ in range(4000)] + [(None, None, "user", "Hi."), (None, 1, "assistant", "Hi!")]
    df = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    small = {r["conv_id"]: r for r in C.plan_repairs(df, block=64).collect()}
    large = {r["conv_id"]: r for r in C.plan_repairs(df, block=100_000).collect()}
    assert small == large and set(small) == {"long", None}
    assert small[None]["audit"] == "KK" and small[None]["cost"] == 0
    turns = {t for c, t, _, _ in rows if c == "long" and t is not None}
    assert small["long"]["gaps"] == max(turns) - min(turns) + 1 - len(turns)


def test_hash_collisions_are_verified(monkeypatch):
    plain = [C.finish(plan(turns)) for _, turns in random_conversations(200, 9, seed=2)]
    monkeypatch.setattr(C, "HASH_SIZE", 2)
    assert plain == [C.finish(plan(turns)) for _, turns in random_conversations(200, 9, seed=2)]


def plan(turns):
    cells = {C.EMPTY: (0, C.History(None, ""))}
    for (role, _), fault in zip(turns, faults(turns), strict=True):
        cells = C.plan_turn(cells, role[:1], fault)
    return cells


@pytest.mark.parametrize("schema", ["conv_id int, turn int, role string, text string"])
def test_no_turns_no_conversations(spark, schema):
    empty = spark.createDataFrame([], schema)
    plans = C.plan_repairs(empty)
    assert plans.collect() == [] and C.text_digests(C.repaired_turns(empty, plans)).collect() == []
