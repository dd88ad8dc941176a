"""Repair of damaged conversations with the cheapest edits.

A sound conversation opens with at most one system turn and then alternates between
user and assistant, ending with the assistant.  Repair keeps turns (K), gives them
another role (R), deletes them (D) and inserts empty ones (I).  Blank turns and
repeated turns must go; keeping a turn that breaks off has a price.

Which edits are cheapest depends on four states (nothing yet, after system, after
user, after assistant).  Hirschberg's divide and conquer finds them in memory
linear in the number of turns: costs computed forwards from the start and backwards
from the end meet mid-conversation, the best crossing is chosen, and both halves
are solved in the same way.  Of equally cheap edits the alphabetically first win; the
forward pass therefore also ranks its four states by their edits.

No task holds a conversation's texts.  A first pass sees one small row per turn and
finds each conversation's edits, one letter each; a second one reads the turns in
order beside those letters.

Turns are ordered by number, those without one first, equal numbers by role and by the
opening of the text.  A null role or text is empty.  Rows without conv_id are one
conversation.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
#: Price of keeping a turn that breaks off.
TRUNCATED = 5
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a turn of the given role initial.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The only role that a new or changed turn can have in each state.
ROLES = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
FAR = 1 << 60
FAULTS = ("", "blank", "duplicate", "truncated")
SPACE = r"\x20\x09-\x0D"

Step = tuple[int, str]      # cost and edits


def inserted(state: int) -> Iterator[tuple[int, Step]]:
    """States reached by inserting none, one or two turns."""
    for number in range(3):
        yield state, (INSERT * number, "I" * number)
        state = NEXT[state, ROLES[state][0]]


def steps_over(initial: str, fault: str) -> list[list[Step | None]]:
    """For a turn, the best edits that lead from each state to each state; edits end with the turn's own letter."""
    table: list[list[Step | None]] = [[None] * 4 for _ in range(4)]
    for start in range(4):
        for state, (cost, letters) in inserted(start):
            ways = [(state, DELETE, "D")]
            if fault not in ("blank", "duplicate"):
                price = TRUNCATED if fault == "truncated" else 0
                ways.append((NEXT[state, ROLES[state][0]], REROLE + price, "R"))
                if (state, initial) in NEXT:
                    ways.append((NEXT[state, initial], KEEP + price, "K"))
            for end, more, letter in ways:
                step = (cost + more, letters + letter)
                if table[start][end] is None or step < table[start][end]:
                    table[start][end] = step
    return table


#: A turn's kind, as one byte: 4 * role (system, user, assistant, other) + fault.
STEPS = [steps_over(initial, fault) for initial in "sua?" for fault in FAULTS]


Vector = tuple[int, ...]    # one number for each state


def lowered(costs: list[int]) -> tuple[int, Vector]:
    """The least of the costs, and all costs above it."""
    least = min(costs)
    return least, tuple(cost - least if cost < FAR else FAR for cost in costs)


@lru_cache(maxsize=1 << 16)
def step_forwards(kind: int, costs: Vector, ranks: Vector) -> tuple[int, Vector, Vector]:
    """Costs and ranks after one more turn; few different ones occur, since costs never differ by more than a few edits."""
    table, found = STEPS[kind], []
    for end in range(4):
        ways = [(costs[s] + table[s][end][0], ranks[s], table[s][end][1], end)
                for s in range(4) if costs[s] < FAR and table[s][end]]
        if ways:
            found.append(min(ways))
    after, places = [FAR] * 4, [0] * 4
    for rank, (cost, _, _, end) in enumerate(sorted(found, key=lambda way: way[1:])):
        after[end], places[end] = cost, rank
    return *lowered(after), tuple(places)


@lru_cache(maxsize=1 << 16)
def step_backwards(kind: int, costs: Vector) -> tuple[int, Vector]:
    return lowered([min((step[0] + cost for step, cost in zip(row, costs) if step), default=FAR) for row in STEPS[kind]])


def forwards(kinds: bytes, start: int) -> tuple[int, Vector, Vector]:
    """From `start`: the least cost, each state's cost above it, and the states' order by their first cheapest edits."""
    total, costs, ranks = 0, tuple(0 if state == start else FAR for state in range(4)), (0,) * 4
    for kind in kinds:
        more, costs, ranks = step_forwards(kind, costs, ranks)
        total += more
    return total, costs, ranks


def backwards(kinds: bytes, end: int) -> Vector:
    """Each state's cost of reaching `end`, above the least of them."""
    costs = tuple(0 if state == end else FAR for state in range(4))
    for kind in reversed(kinds):
        _, costs = step_backwards(kind, costs)
    return costs


def edits_between(kinds: bytes, start: int, end: int) -> Iterator[str]:
    """First of the cheapest edits that lead over the turns from one state to another."""
    if len(kinds) == 1:
        yield STEPS[kinds[0]][start][end][1]
    elif kinds:
        middle = len(kinds) // 2
        _, costs, ranks = forwards(kinds[:middle], start)
        rest = backwards(kinds[middle:], end)
        crossing = min(range(4), key=lambda state: (costs[state] + rest[state], ranks[state]))
        yield from edits_between(kinds[:middle], start, crossing)
        yield from edits_between(kinds[middle:], crossing, end)


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation sound; empty is sound."""
    total, costs, ranks = forwards(kinds, START)
    cost, _, tail, last = min(
        (costs[state] + more, ranks[state], letters, state) for state in range(4) if costs[state] < FAR
        for end, (more, letters) in inserted(state) if end == ASSISTANT or (end == START and not letters))
    return total + cost, "".join(edits_between(kinds, START, last)) + tail


class Conversation:
    """What is gathered from one conversation's turns in order: a byte and a hash for each."""

    def __init__(self) -> None:
        self.kinds, self.seen = bytearray(), set()
        self.turns, self.first, self.last, self.illegal, self.before = 0, None, None, 0, None

    def add(self, turn: int | None, initial: str, said: tuple[int, int], fault: str) -> None:
        if turn is not None and turn != self.last:
            self.turns, self.last = self.turns + 1, turn
            self.first = turn if self.first is None else self.first
        if not fault == "blank" and said in self.seen:
            fault = "duplicate"
        self.seen.add(said)
        self.kinds.append(4 * ("sua".find(initial) % 4 if initial else 3) + FAULTS.index(fault))
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial

    def report(self) -> dict:
        cost, audit = cheapest_edits(bytes(self.kinds))
        faults = [kind % 4 for kind in self.kinds]
        return {"gaps": self.last - self.first + 1 - self.turns if self.turns else 0,
                **{name: faults.count(i) for i, name in enumerate(FAULTS) if name},
                "illegal": self.illegal, "cost": cost, "audit": audit}


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _in_order(rows: DataFrame, *first: Column) -> DataFrame:
    return (rows.repartition("conv_id")
            .sortWithinPartitions("conv_id", *first, "turn", F.substring("role", 1, 40), "opening", "said", "also"))


def _fault(text: Column) -> Column:
    return (F.when(~text.rlike(f"[^{SPACE}]"), "blank")
            .when(~text.rlike(rf"[.!?][{SPACE}]*\z"), "truncated").otherwise(""))


def _turns(conversations: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                                F.substring(text, 1, 40).alias("opening"), F.xxhash64(F.lit(0), role, text).alias("said"),
                                F.xxhash64(F.lit(1), role, text).alias("also"))


def audits(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults and the cheapest edits.

    `conversations` has conv_id, turn, role and text; other columns are ignored.  Returns conv_id, gaps (missing turn
    numbers), blank, duplicate and truncated (turns by their first fault), illegal (neighbouring roles that cannot
    follow each other), cost, and audit, the letters of the edits in order.
    """
    rows = _turns(conversations)
    kind = rows.schema["conv_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, key = None, None
        for batch in batches:
            reports = []
            for conv_id, *turn, said, also, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != key:
                    if current:
                        reports.append({"conv_id": key, **current.report()})
                    current, key = Conversation(), conv_id
                current.add(*turn, (said, also), fault)
            if reports:
                yield pa.RecordBatch.from_pylist(reports, schema)
        if current:
            yield pa.RecordBatch.from_pylist([{"conv_id": key, **current.report()}], schema)

    small = rows.select("conv_id", "turn", "role", "opening", "said", "also",
                        _fault(F.col("text")).alias("fault"))
    schema = _arrow_schema(small, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], ["audit"])
    ordered = _in_order(small).select("conv_id", "turn", F.substring("role", 1, 1), "said", "also", "fault")
    return ordered.mapInArrow(judge, f"conv_id {kind}, {REPORT}")


def _arrow_schema(rows: DataFrame, longs: list[str], strings: list[str]) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_type
    return pa.schema([("conv_id", to_arrow_type(rows.schema["conv_id"].dataType)), *[(n, pa.int64()) for n in longs],
                      *[(n, pa.string()) for n in strings]])


def edited(letters: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Apply edits to turns (role, text) in order."""
    state = START
    for letter in letters:
        role, text = (ROLES[state], "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        role = role if letter == "K" else ROLES[state]
        state = NEXT[state, role[0]]
        yield role, text


def repair(conversations: DataFrame, found: DataFrame, digests: bool = False) -> DataFrame:
    """Conversations after the edits of `found` (see `audits`).

    Returns conv_id, turn (from 0), role and text; with `digests` one row per conversation instead, with
    repaired_sha256 of its lines `role:text`.
    """
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    letters = found.select("conv_id", *[F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in turns.columns[1:-1]], "audit")
    rows = _in_order(letters.union(turns), F.col("audit").desc_nulls_last())
    rows = rows.select("conv_id", "role", "text", "audit")
    schema = _arrow_schema(rows, [] if digests else ["turn"], ["repaired_sha256"] if digests else ["role", "text"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, out, size = read(batches), [], 0
        for conv_id, _, _, audit in stream:
            if audit is None:
                continue        # a turn after the last edit; there is none in a complete pair of tables
            sha = hashlib.sha256()
            for turn, (role, text) in enumerate(edited(audit, ((r, t) for _, r, t, _ in stream))):
                if digests:
                    sha.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
                    continue
                out.append({"conv_id": conv_id, "turn": turn, "role": role, "text": text})
                size += len(text)
                if size > 4_000_000 or len(out) > 10_000:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
            if digests:
                out.append({"conv_id": conv_id, "repaired_sha256": sha.hexdigest()})
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(write, f"conv_id {kind}, repaired_sha256 string" if digests
                           else f"conv_id {kind}, turn long, role string, text string")
