"""Repair of conversations whose turns are missing, repeated, empty, cut off or out of order.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn.  The cheapest edits that make it so are found by a dynamic
program over the turns.  Its cells share their histories: each holds the last
edit and a link to the cell before, with links to ancestors 2, 4, 8, ... turns
back and a rolling hash of all edits so far.  When two histories cost the same,
a search over the ancestors finds where they part, and the alphabet decides.

Turns are planned in blocks of bounded size, for every state that a block may
begin in; the blocks of a conversation are then joined by the same program.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.session import stored

#: turns planned together by a task
BLOCK = 4096
#: what an edit costs, and what a cut-off turn costs that stays
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: states of a repaired conversation by its last turn
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: the user or assistant turn that may follow in each state
NEXT = (USER, USER, ASSISTANT, USER)
INITIALS = {USER: "u", ASSISTANT: "a"}
#: pairs of role initials that may follow each other
LEGAL = ("su", "ua", "au")
HASH_BASE, HASH_SIZE = 1_000_003, (1 << 61) - 1

COUNTS = ("blank", "duplicate", "truncated", "illegal")


class History:
    """The edits up to some turn, as the last ones and a link to those before.  Equal histories are one object."""

    __slots__ = ("edits", "back", "code")

    def __init__(self, before: History | None, edits: str):
        self.edits = edits
        self.back = []
        self.code = 0
        if before is not None:
            self.code = (before.code * HASH_BASE + hash(edits)) % HASH_SIZE
            self.back.append(before)
            while len(self.back) <= len(self.back[-1].back):
                self.back.append(self.back[-1].back[len(self.back) - 1])

    def parts(self) -> list[str]:
        out, at = [], self
        while at.back:
            out.append(at.edits)
            at = at.back[0]
        return out[::-1]


def same(a: History, b: History) -> bool:
    """Whether two histories of equal length are equal; a match of hashes is verified."""
    return a is b or (a.code == b.code and a.parts() == b.parts())


def precedes(a: tuple[History, str], b: tuple[History, str]) -> bool:
    """Whether history ``a`` comes first in the alphabet; both are (all but the last edits, the last edits).

    Both cover the same turns at the same cost, so that neither can be the beginning of the other.
    """
    (x, last_x), (y, last_y) = a, b
    if same(x, y):
        return last_x < last_y
    for step in reversed(range(len(x.back))):
        if step < len(x.back) and not same(x.back[step], y.back[step]):
            x, y = x.back[step], y.back[step]
    return x.edits < y.edits


def better(best: dict, state: int, cost: int, before: History, edits: str) -> None:
    known = best.get(state)
    if known is None or cost < known[0] or (cost == known[0] and precedes((before, edits), known[1:])):
        best[state] = (cost, before, edits)


def settle(best: dict) -> dict[int, tuple[int, History]]:
    return {state: (cost, History(before, edits)) for state, (cost, before, edits) in best.items()}


def plan_turn(cells: dict[int, tuple[int, History]], initial: str, fault: str | None) -> dict[int, tuple[int, History]]:
    """The best history for each state after one more turn; edits are Insert, Delete, Keep and Rerole."""
    best: dict = {}
    for start, (cost, before) in cells.items():
        for state, paid, inserted in ((start, cost, ""), (NEXT[start], cost + INSERT, "I")):
            better(best, state, paid + DELETE, before, inserted + "D")
            if fault in ("blank", "duplicate"):
                continue
            if fault == "truncated":
                paid += TRUNCATED
            following = NEXT[state]
            if initial == INITIALS[following]:
                better(best, following, paid, before, inserted + "K")
            elif initial == "s" and state == EMPTY:
                better(best, SYSTEM, paid, before, inserted + "K")
            better(best, following, paid + REROLE, before, inserted + "R")
    return settle(best)


def finish(cells: dict[int, tuple[int, History]]) -> tuple[int, str]:
    """The cheapest way to end as a sound conversation: its cost and all edits."""
    best: dict = {}
    for state, (cost, before) in cells.items():
        if state in (EMPTY, ASSISTANT):
            better(best, 0, cost, before, "")
        elif state == USER:
            better(best, 0, cost + INSERT, before, "I")
        else:
            better(best, 0, cost + 2 * INSERT, before, "II")
    cost, before, last = best[0]
    return cost, "".join(before.parts()) + last


def blank(text: Column) -> Column:
    return ~text.rlike(r"[^\x20\x09-\x0D]")


def clean(df: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns as ``conv_id, turn, role, text`` with the ``digest`` that fixes their order among equal turns."""
    rows = df.select(F.col(f"`{conv_id}`").alias("conv_id"), F.col(f"`{turn}`").cast("bigint").alias("turn"),
                     F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    return rows.withColumn("digest", F.sha2("text", 256))


ORDER = ("turn", "role", "digest")


def plan_repairs(df: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                 block: int = BLOCK) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    Turns are taken by ``turn``, nulls first; among equal turns by role and text.  A turn is *blank* without
    anything but white space, else a *duplicate* if an earlier turn has its role and text, else *truncated*
    if it does not end with a full stop, question or exclamation mark.  Result: ``conv_id``; ``gaps``, the
    numbers missing among its turns; the number of turns with each fault; ``illegal``, neighbours whose
    roles must not follow each other; ``cost``; and ``audit``, one letter for each edit: Keep, Rerole, Delete,
    Insert.  Of equally cheap repairs the first in the alphabet counts.

    A null role is no known role and a null text is blank.  All turns without a ``conv_id`` are one
    conversation.  Other columns are left out.  Without turns there are no conversations.
    """
    rows = clean(df, conv_id, turn, role, text)
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    codes = rows.select("conv_id", *ORDER, F.substring("role", 1, 1).alias("initial"), blank(F.col("text")).alias("blank"),
                        (~ended).alias("truncated"))
    # a long conversation is spread over many sorted slices; places ascend over all of them
    placed = stored(codes.orderBy(F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "digest")
                    .withColumn("place", F.monotonically_increasing_id()), "conversation-turns")
    first = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(False).alias("again"))
    turns = placed.join(first, "place", "left").select(
        F.call_function("div", F.col("place"), F.lit(block)).alias("block"), "place", "conv_id", "turn", "initial",
        F.when(F.col("blank"), "blank").when(F.col("again").isNull(), "duplicate").when(F.col("truncated"), "truncated").alias("fault"))
    key = placed.schema["conv_id"].dataType.simpleString()
    numbers = ", ".join(f"{c} bigint" for c in (*COUNTS, "low", "high", "turns"))
    blocks = (turns.repartition("block").sortWithinPartitions("block", "place")
              .mapInArrow(plan_blocks, f"conv_id {key}, block bigint, {numbers}, first string, last string, "
                                       "ways array<struct<start: int, state: int, cost: bigint, edits: string>>"))
    return (blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block")
            .mapInArrow(join_blocks, f"conv_id {key}, gaps bigint, " + ", ".join(f"{c} bigint" for c in COUNTS)
                        + ", cost bigint, audit string"))


def to_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 2000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


NUMBERS = [(c, pa.int64()) for c in (*COUNTS, "low", "high", "turns")]
WAY = pa.struct([("start", pa.int32()), ("state", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])


class Stretch:
    """Neighbouring turns of one conversation: counts, and the best edits from each possible start to each state."""

    def __init__(self, conv_id, block: int, starts: tuple[int, ...]):
        self.row = dict.fromkeys((c for c, _ in NUMBERS), 0) | {"conv_id": conv_id, "block": block, "low": None, "high": None,
                                                               "first": None, "last": None}
        self.cells = {s: {s: (0, History(None, ""))} for s in starts}

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        row = self.row
        if fault:
            row[fault] += 1
        if row["first"] is None:
            row["first"] = initial
        elif row["last"] + initial not in LEGAL:
            row["illegal"] += 1
        row["last"] = initial
        if turn is not None and turn != row["high"]:
            row["turns"] += 1
            row["low"] = turn if row["low"] is None else row["low"]
            row["high"] = turn
        self.cells = {s: plan_turn(cells, initial, fault) for s, cells in self.cells.items()}

    def result(self) -> dict:
        return self.row | {"ways": [{"start": start, "state": state, "cost": cost, "edits": "".join(history.parts())}
                                    for start, cells in self.cells.items() for state, (cost, history) in cells.items()]}


def batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def plan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted turns: one row for each conversation's stretch of each block."""
    batches = iter(batches)
    head = next(batches, None)
    if head is None:
        return
    schema = pa.schema([("conv_id", head.schema.field("conv_id").type), ("block", pa.int64()), *NUMBERS, ("first", pa.string()),
                        ("last", pa.string()), ("ways", pa.list_(WAY))])

    def found() -> Iterator[dict]:
        last, own = None, None
        for block, _, conv_id, turn, initial, fault in batch_rows(itertools.chain([head], batches)):
            if last is None or (block, conv_id) != last:
                if own:
                    yield own.result()
                # only the first stretch of a block may go on from the block before
                own = Stretch(conv_id, block, (EMPTY,) if last and last[0] == block else (EMPTY, SYSTEM, USER, ASSISTANT))
                last = (block, conv_id)
            own.add(turn, initial, fault)
        if own:
            yield own.result()

    yield from to_batches(found(), schema)


def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted stretches: one row for each conversation."""
    batches = iter(batches)
    head = next(batches, None)
    if head is None:
        return
    kind = head.schema.field("conv_id").type
    schema = pa.schema([("conv_id", kind), ("gaps", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("cost", pa.int64()),
                        ("audit", pa.string())])
    names = head.schema.names

    def result(whole: dict, cells: dict) -> dict:
        cost, audit = finish(cells)
        gaps = 0 if whole["low"] is None else whole["high"] - whole["low"] + 1 - whole["turns"]
        return {c: whole[c] for c in ("conv_id", *COUNTS)} | {"gaps": gaps, "cost": cost, "audit": audit}

    def found() -> Iterator[dict]:
        whole, cells = None, {}
        for values in batch_rows(itertools.chain([head], batches)):
            row = dict(zip(names, values, strict=True))
            if whole is None or row["conv_id"] != whole["conv_id"]:
                if whole:
                    yield result(whole, cells)
                whole, cells = row, {EMPTY: (0, History(None, ""))}
            else:
                for c in (*COUNTS, "turns"):
                    whole[c] += row[c]
                whole["illegal"] += whole["last"] + row["first"] not in LEGAL
                whole["turns"] -= whole["high"] is not None and whole["high"] == row["low"]
                whole["low"] = row["low"] if whole["low"] is None else whole["low"]
                whole["high"] = whole["high"] if row["high"] is None else row["high"]
                whole["last"] = row["last"]
            best: dict = {}
            for way in row["ways"]:
                if way["start"] in cells:
                    cost, before = cells[way["start"]]
                    better(best, way["state"], cost + way["cost"], before, way["edits"])
            cells = settle(best)
        if whole:
            yield result(whole, cells)

    yield from to_batches(found(), schema)


def repaired_turns(df: DataFrame, plans: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """The turns of the repaired conversations, ``conv_id, role, text, edit``, each conversation's in order within one
    partition.  ``plans`` comes from ``plan_repairs`` over the same rows.  Inserted turns have an empty text."""
    rows = clean(df, conv_id, turn, role, text).select("conv_id", F.lit(1).alias("kind"), *ORDER, "text")
    audits = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"),
                          F.lit("").alias("digest"), F.col("audit").alias("text"))
    key = rows.schema["conv_id"].dataType.simpleString()
    return (rows.unionByName(audits).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER)
            .select("conv_id", "kind", "role", "text").mapInArrow(apply_edits, f"conv_id {key}, role string, text string, edit string"))


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    head = next(batches, None)
    if head is None:
        return
    schema = pa.schema([("conv_id", head.schema.field("conv_id").type), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
    names = {USER: "user", ASSISTANT: "assistant"}

    def inserted(conv_id, audit: str, at: int, state: int) -> Iterator[tuple[dict, int]]:
        while audit[at:at + 1] == "I":
            state, at = NEXT[state], at + 1
            yield {"conv_id": conv_id, "role": names[state], "text": "", "edit": "I"}, state

    def found() -> Iterator[dict]:
        audit, at, state, own = "", 0, EMPTY, None
        for conv_id, kind, role, text in batch_rows(itertools.chain([head], batches)):
            if kind == 0:
                yield from (row for row, _ in inserted(own, audit, at, state))
                audit, at, state, own = text, 0, EMPTY, conv_id
                continue
            for row, state in inserted(conv_id, audit, at, state):
                at += 1
                yield row
            edit = audit[at]
            at += 1
            if edit != "D":
                state = SYSTEM if edit == "K" and role[0] == "s" else NEXT[state]
                yield {"conv_id": conv_id, "role": role if edit == "K" else names[state], "text": text, "edit": edit}
        yield from (row for row, _ in inserted(own, audit, at, state))

    yield from to_batches(found(), schema)


def text_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines, from turns ordered as by ``repaired_turns``.  The text
    streams through the hash and is never held together."""
    key = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        head = next(batches, None)
        if head is None:
            return
        schema = pa.schema([("conv_id", head.schema.field("conv_id").type), ("sha256", pa.string())])

        def found() -> Iterator[dict]:
            state, own = None, None
            for conv_id, role, text in batch_rows(itertools.chain([head], batches)):
                if state is None or conv_id != own:
                    if state is not None:
                        yield {"conv_id": own, "sha256": state.hexdigest()}
                    state, own = hashlib.sha256(), conv_id
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            if state is not None:
                yield {"conv_id": own, "sha256": state.hexdigest()}

        yield from to_batches(found(), schema)

    return turns.select("conv_id", "role", "text").mapInArrow(digest, f"conv_id {key}, sha256 string")
