"""Repair of conversations whose turns do not alternate: the cheapest edits, found while each conversation streams by."""

from __future__ import annotations

import hashlib
import tempfile
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What each edit costs; a cut-off message that stays adds TRUNCATED_COST.
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: A partial repair this much dearer than the cheapest one can be turned into the cheaper one's continuation, so it is dropped.
SLACK = DELETE_COST + INSERT_COST
#: Backpointers of one conversation that are held in memory; the rest lie in a temporary file of the task.
HELD_STEPS = 1 << 20

_WHITE = " \t\n\v\f\r"
_ROLES = ("", "system", "user", "assistant")
# State: what the repaired conversation ends with (0 nothing, 1 system, 2 user, 3 assistant).
_AFTER = (2, 2, 3, 2)  # the state after one more message that is the user's or the assistant's
_KEEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}  # states in which a message may stay, by role initial
_ENDINGS = ("", "II", "I", "")  # messages to insert at the end
_OK, _TRUNCATED, _REMOVED = range(3)

_REPAIR = (
    "key string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


class _Steps:
    """Edit choices: the table of all that can occur, and how partial repairs go on from each.

    A front holds (cost above the cheapest, place in ASCII order) of the best partial repair in each state.  Fronts recur, so
    each step is worked out once and then looked up.
    """

    def __init__(self) -> None:
        self.known: dict[tuple, tuple] = {}
        self.back: list[tuple] = []

    def advance(self, front: tuple, initial: str, fault: int) -> tuple[tuple, int, int]:
        """The front after one more message, the rise of the cheapest cost, and the number of the step in `back`."""
        key = (front, initial if initial in _KEEPS else "", fault)
        if key not in self.known:
            self.known[key] = self._work_out(*key)
        return self.known[key]

    def _work_out(self, front: tuple, initial: str, fault: int) -> tuple[tuple, int, int]:
        best: list[tuple | None] = [None] * 4
        for before, entry in enumerate(front):
            if entry is None:
                continue
            for inserts in ("", "I"):
                at, spent = (_AFTER[before], entry[0] + INSERT_COST) if inserts else (before, entry[0])
                options = [("D", DELETE_COST, at)]
                if fault != _REMOVED:
                    extra = TRUNCATED_COST if fault == _TRUNCATED else 0
                    options.append(("R", REROLE_COST + extra, _AFTER[at]))
                    if at in _KEEPS.get(initial, {}):
                        options.append(("K", extra, _KEEPS[initial][at]))
                for letter, cost, state in options:
                    found = (spent + cost, entry[1], inserts + letter, before)
                    if best[state] is None or found < best[state]:
                        best[state] = found
        low = min(b[0] for b in best if b)
        kept = [b if b and b[0] <= low + SLACK else None for b in best]
        places = {order: i for i, order in enumerate(sorted(b[1:3] for b in kept if b))}
        self.back.append(tuple(b and (b[3], b[2]) for b in kept))
        return tuple(b and (b[0] - low, places[b[1:3]]) for b in kept), low, len(self.back) - 1


class _Trail:
    """Step numbers of one conversation, read back from the last to the first."""

    def __init__(self) -> None:
        self.held, self.file = array("I"), None

    def append(self, step: int) -> None:
        self.held.append(step)
        if len(self.held) >= HELD_STEPS:
            self.file = self.file or tempfile.TemporaryFile()
            self.held.tofile(self.file)
            self.held = array("I")

    def backwards(self) -> Iterator[int]:
        yield from reversed(self.held)
        size = HELD_STEPS * self.held.itemsize
        for at in range(self.file.tell() - size if self.file else -1, -1, -size):
            self.file.seek(at)
            block = array("I")
            block.frombytes(self.file.read(size))
            yield from reversed(block)


class _Conversation:
    """Running repair of one conversation."""

    def __init__(self, key: str | None) -> None:
        self.key, self.front, self.cost, self.trail = key, ((0, 0), None, None, None), 0, _Trail()
        self.texts = [hashlib.sha256(), None, None, None]
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first_turn = self.last_turn = None
        self.turns, self.initial = 0, None

    def add(self, steps: _Steps, turn: int | None, role: str, text: str, seen: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        initial, end = role[:1], text.rstrip(_WHITE)[-1:]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        fault = _OK
        if not end:
            self.blank, fault = self.blank + 1, _REMOVED
        elif seen:
            self.duplicate, fault = self.duplicate + 1, _REMOVED
        elif end not in ".!?":
            self.truncated, fault = self.truncated + 1, _TRUNCATED
        self.front, rise, step = steps.advance(self.front, initial, fault)
        self.cost += rise
        self.trail.append(step)
        self.texts = [b and self._text(b[0], b[1], role, text) for b in steps.back[step]]

    def _text(self, state: int, edits: str, role: str | None = None, text: str = ""):
        """Digest of a repaired text after some more edits."""
        digest = self.texts[state]
        if edits == "D":
            return digest
        digest = digest.copy()
        for edit in edits.replace("D", ""):
            to = _KEEPS[role[:1]][state] if edit == "K" else _AFTER[state]
            line = f"{role if edit == 'K' else _ROLES[to]}:{'' if edit == 'I' else text}"
            digest.update((("\n" if state else "") + line).encode("utf-8", "replace"))
            state = to
        return digest

    def row(self, steps: _Steps) -> tuple:
        endings = [(e[0] + INSERT_COST * len(_ENDINGS[s]), e[1], s) for s, e in enumerate(self.front) if e]
        spent, _, state = min(endings)
        digest = self._text(state, _ENDINGS[state])
        edits = [_ENDINGS[state]]
        for step in self.trail.backwards():
            state, letters = steps.back[step][state]
            edits.append(letters)
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (
            self.key, gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost + spent,
            "".join(reversed(edits)), digest.hexdigest(),
        )


def _repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repairs of conversations whose messages follow one another in order, over however many batches."""
    names = [c.split()[0] for c in _REPAIR.split(", ")]
    steps, current = _Steps(), None
    for frame in frames:
        done = []
        for key, known, turn, role, text, seen in frame.itertuples(index=False, name=None):
            if current is None or key != current.key:
                if current:
                    done.append(current.row(steps))
                current = _Conversation(key)
            current.add(steps, turn if known else None, role, text, seen)
        yield pd.DataFrame(done, columns=names)
    if current:
        yield pd.DataFrame([current.row(steps)], columns=names)


def _messages(conversations: DataFrame) -> DataFrame:
    """The messages, nulls read as one blank, with the order that all parts of a repair use in `place`."""
    return conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )


def repair_conversations(conversations: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation and the cheapest edits that make it alternate.

    conversations holds conv_id, turn, role and text.  A conversation's messages count by turn, nulls first, ties by role and
    text.  The result is an optional system message and then any number of pairs of user and assistant message.  Edits: keep (K)
    costs 0, changing the role to user or assistant (R) 3, deletion (D) 4, inserting an empty message (I) 3, keeping a cut-off
    message 3 more; blank and repeated messages must go.  Of equally cheap edits the first in ASCII order count.

    Returns per conv_id: gaps (turn numbers missing between the first and the last), blank, duplicate, truncated (messages by first
    fault), illegal (neighbours that must not follow each other), cost, audit (the edits in order) and
    repaired_sha256 (of the repaired `role:text` lines).  A null conv_id is a conversation of its own; null roles and texts
    are one blank.  `expected` may list further conv_id; those without messages get zeros and empty texts.

    Repeated messages are marked first, dealt by their text.  Then each conversation goes to one task in
    order, which holds one message, four partial repairs and a compact trail of choices that spills to disk.
    """
    rows = _messages(conversations)
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    marked = rows.withColumn("seen", earlier).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "seen")
    ordered = marked.select(
        F.col("conv_id").cast("string").alias("key"), F.col("turn").isNotNull().alias("known"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"), "role", "text", "seen",
    )
    kind = conversations.schema["conv_id"].dataType
    repaired = ordered.mapInPandas(_repair, _REPAIR).withColumn("conv_id", F.col("key").cast(kind)).drop("key")
    columns = ["conv_id", *[c for c in repaired.columns if c != "conv_id"]]
    if expected is None:
        return repaired.select(columns)
    ids = expected.select(F.col("conv_id").alias("id")).distinct()
    joined = ids.join(repaired, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("id", "conv_id")
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return joined.select("conv_id", *[F.coalesce(c, empty.get(c, F.lit(0))).alias(c) for c in columns[1:]])


def repaired_messages(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0), role and text of every message that stays or is new.

    repairs comes from repair_conversations over the same messages.
    """
    inside = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = _messages(conversations).withColumn("place", F.row_number().over(inside) - 1)
    edits = F.regexp_extract_all("audit", F.lit("(I*[KRD]|I+$)"), F.lit(1))
    placed = repairs.select(F.col("conv_id").alias("id"), F.posexplode(edits).alias("at", "edits"))
    joined = placed.join(rows, F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("place")), "left")
    letters = joined.select(F.col("id").alias("conv_id"), "at", "role", "text", F.posexplode(F.split("edits", "")).alias("nth", "edit"))
    letters = letters.where("edit in ('I', 'K', 'R')")
    order = Window.partitionBy("conv_id").orderBy("at", "nth")
    system = F.max((F.col("edit") == "K") & F.startswith("role", F.lit("s"))).over(order)
    counted = letters.withColumn("position", F.row_number().over(order) - 1).withColumn("pair", F.col("position") - system.cast("int"))
    due = F.when(F.col("pair") % 2 == 0, "user").otherwise("assistant")
    return counted.select(
        "conv_id", "position", F.when(F.col("edit") == "K", F.col("role")).otherwise(due).alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
    )
