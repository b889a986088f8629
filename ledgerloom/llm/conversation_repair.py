"""Repair the turn order of conversations with the fewest edits.

A repaired conversation alternates user and assistant, from a user to an assistant,
after a system message or none. A Viterbi search keeps, for each role that may come
last, the cheapest edits so far. These survivors share their past in a tree of back
pointers that counts its references. Once all of them descend from one edit, that
edit is certain and leaves the tree, so a task holds only the rows it can't decide
yet, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = {"u": "user", "a": "assistant"}
EDITS = {"K": "Keep", "R": "Rerole", "D": "Delete", "I": "Insert"}
COST = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1  # more, for a truncated message that stays
#: The initials of the roles that may follow each one; "" is the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")  # what a conversation may end with
#: A survivor that costs more than this above the cheapest one can't win: the cheapest can insert an
#: answer and delete a system message (2 + 3), and then go on as the other would.
DETOUR = COST["I"] + COST["D"]
_BLANKS = " \t\n\x0b\f\r"
_ROWS, _CHARACTERS = 10_000, 4 << 20  # most in a batch that a task returns, but for a single longer text

REPAIRS = "step long, edit string, turn long, was string, role string, text string, fault string, illegal boolean, cost long"


def _inserts(last: str) -> Iterator[tuple[str, str]]:
    """New messages that may follow ``last``, and what then comes last; more of them would lead back."""
    seen, letters = {last}, ""
    yield letters, last
    while (last := NEXT[last][-1]) not in seen:
        seen.add(last)
        letters += "I"
        yield letters, last


def _moves(fault: str | None, initial: str) -> dict[str, list[tuple[str, str, int]]]:
    """For what comes last before a message: what may come last after it, with the cheapest edits and their cost."""
    moves = {}
    for last in NEXT:
        best: dict[str, tuple[int, str]] = {}
        for new, before in _inserts(last):
            options = [("D", before)]
            if fault not in ("blank", "duplicate"):
                options += [("K", role) for role in NEXT[before] if role == initial]
                options += [("R", role) for role in NEXT[before] if role in ROLES]
            for letter, after in options:
                cost = sum(map(COST.get, new + letter)) + TRUNCATED_COST * (fault == "truncated" and letter != "D")
                best[after] = min(best.get(after, (cost, new + letter)), (cost, new + letter))
        moves[last] = [(after, letters, cost) for after, (cost, letters) in best.items()]
    return moves


_MOVES = {(fault, initial): _moves(fault, initial) for fault in (None, "blank", "duplicate", "truncated") for initial in ("s", "u", "a", "")}


class _Edit:
    """The edits of one message, and of new ones before it, as one survivor or several have them."""

    __slots__ = ("parent", "letters", "message", "references")

    def __init__(self, parent: _Edit | None, letters: str, message: tuple) -> None:
        self.parent, self.letters, self.message, self.references = parent, letters, message, 0


def _suffixes(one: _Edit, other: _Edit) -> tuple[str, str]:
    """The undecided letters of two survivors since they parted."""
    first, second = [], []
    while one is not other:
        first.append(one.letters)
        second.append(other.letters)
        one, other = one.parent, other.parent
    return "".join(reversed(first)), "".join(reversed(second))


class Repair:
    """The search over one conversation. ``add`` and ``end`` return edits that are certain, in order."""

    def __init__(self) -> None:
        self.root = _Edit(None, "", ())
        self.survivors: dict[str, tuple[int, _Edit]] = {"": (0, self.root)}

    def add(self, fault: str | None, initial: str, message: tuple) -> list[tuple[str, tuple]]:
        """The next message: ``message`` comes back with its letters."""
        moves = _MOVES[fault, initial if initial in NEXT else ""]
        best: dict[str, tuple[int, _Edit, str]] = {}
        for last, (cost, edit) in self.survivors.items():
            for after, letters, more in moves[last]:
                known = best.get(after)
                if known is None or cost + more < known[0] or (cost + more == known[0] and self._first(edit, letters, *known[1:])):
                    best[after] = cost + more, edit, letters
        most = min(cost for cost, _, _ in best.values()) + DETOUR
        old, self.survivors = self.survivors, {}
        for after, (cost, edit, letters) in best.items():
            if cost <= most:
                edit.references += 1
                self.survivors[after] = cost, _Edit(edit, letters, message)
        for _, edit in old.values():
            while not edit.references and edit is not self.root:
                edit = edit.parent
                edit.references -= 1
        return self._certain() if self.root.references == 1 else []

    @staticmethod
    def _first(one: _Edit, letters: str, other: _Edit, others: str) -> bool:
        """Whether the one's letters come before the other's, which cost as much."""
        first, second = _suffixes(one, other)
        return first + letters < second + others

    def _certain(self) -> list[tuple[str, tuple]]:
        """Take off the tree what all survivors have in common."""
        path = [next(iter(self.survivors.values()))[1]]
        while path[-1].parent is not self.root:
            path.append(path[-1].parent)
        certain = []
        while path and self.root.references == 1:
            self.root = path.pop()
            self.root.parent = None
            certain.append((self.root.letters, self.root.message))
        return certain

    def end(self) -> list[tuple[str, tuple]]:
        """The rest of the cheapest edits. New messages at the end stand alone, without a message."""
        best: tuple[int, _Edit, str] | None = None
        for last, (cost, edit) in self.survivors.items():
            letters = next(new for new, after in _inserts(last) if after in COMPLETE)
            cost += COST["I"] * len(letters)
            if best is None or cost < best[0] or (cost == best[0] and self._first(edit, letters, *best[1:])):
                best = cost, edit, letters
        _, edit, letters = best
        rest = [(letters, ())] if letters else []
        while edit is not self.root:
            rest.append((edit.letters, edit.message))
            edit = edit.parent
        return rest[::-1]


def _written(edits: list[tuple[str, tuple]], step: int, last: str) -> tuple[list[tuple], int, str]:
    """Rows of ``REPAIRS`` for edits that are certain, after ``step`` others that end with role ``last``."""
    rows = []
    for letters, message in edits:
        for i, letter in enumerate(letters, 1):
            step += 1
            if letter == "I" or letter == "R":
                last = NEXT[last][-1]
            if letter == "I":
                rows.append((step, EDITS["I"], None, None, ROLES[last], "", None, False, COST["I"]))
                continue
            turn, was, text, fault, illegal = message
            if letter == "K":
                last = was[0]
            role = {"K": was, "R": ROLES.get(last), "D": None}[letter]
            cost = COST[letter] + TRUNCATED_COST * (fault == "truncated" and letter != "D")
            rows.append((step, EDITS[letter], turn, was, role, text, fault, illegal, cost))
    return rows, step, last


def _repair(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """All conversations of a task, each one's messages together and in order."""
    out: list[tuple] = []
    size = 0

    def write(edits: list[tuple[str, tuple]]) -> None:
        nonlocal step, said, size
        rows, step, said = _written(edits, step, said)
        out.extend((current, *row) for row in rows)
        size += sum(len(row[5] or "") for row in rows)

    current: Any = None
    repair, step, said, before = None, 0, "", None
    for batch in batches:
        for conversation, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if repair is None or conversation != current:
                if repair:
                    write(repair.end())
                current, repair, step, said, before = conversation, Repair(), 0, "", None
            initial = (role or "")[:1]
            illegal = before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            write(repair.add(fault, initial, (turn, role, text, fault, illegal)))
            if len(out) >= _ROWS or size >= _CHARACTERS:
                yield _batch(out, schema)
                out, size = [], 0
    if repair:
        write(repair.end())
    yield _batch(out, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Every message with its edit, and new messages where one is missing.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. Messages follow each
    other by ``turn``, null first; equal turns by role and text. Each has at most one
    ``fault``: blank (null, or only ASCII blanks), duplicate (role and text occur earlier
    in the conversation) or truncated (doesn't end with ``.``, ``!`` or ``?``). Blank and
    duplicate messages are deleted. Of the cheapest ways to repair a conversation, the one
    whose edits' initials come first in the alphabet is taken.

    Returns ``conv_id``; ``step``, from 1; ``edit`` (Keep, Rerole, Delete or Insert);
    ``turn``; the role as it ``was`` and the new ``role``, null for deleted messages;
    ``text``; ``fault``; ``illegal``, whether the role couldn't follow the one before it;
    and ``cost``. The repaired conversation is what isn't deleted. Unknown and null roles
    are changed or deleted. A null ``conv_id`` is a conversation too. An empty table gives
    an empty result, and other columns are ignored.
    """
    columns = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    by_turn = [F.col("turn").asc_nulls_first(), "role", "text"]
    # One shuffle serves both orders: equal messages next to each other, then the conversation's own.
    equal = Window.partitionBy("conv_id", "role", "text").orderBy(by_turn[0])
    counted = columns.repartition("conv_id").withColumn("nth", F.row_number().over(equal))
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(_BLANKS)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("nth") > 1, "duplicate").when(~end.isin(*".!?"), "truncated")
    ordered = counted.select("conv_id", "turn", "role", "text", fault.alias("fault")).sortWithinPartitions("conv_id", *by_turn)
    schema = f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, {REPAIRS}"
    arrow = _arrow_schema(messages, schema)
    return ordered.mapInArrow(lambda batches: _repair(batches, arrow), schema)


def _arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    return df.sparkSession.createDataFrame([], schema).toArrow().schema


class _Report:
    """What one conversation's repairs add up to."""

    def __init__(self) -> None:
        self.first = self.turn = None
        self.turns = self.cost = self.illegal = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.audit: list[str] = []
        self.hash = hashlib.sha256()
        self.between = b""

    def add(self, edit: str, turn: int | None, role: str | None, text: str, fault: str | None, illegal: bool, cost: int) -> None:
        self.audit.append(edit[0])
        self.cost += cost
        self.illegal += illegal
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn = turn
            self.turns += 1
        if role is not None:
            self.hash.update(self.between + f"{role}:{text}".encode())
            self.between = b"\n"

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()


def _report(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    current, report = None, None
    for batch in batches:
        for conversation, *edit in zip(*(column.to_pylist() for column in batch.columns)):
            if report is None or conversation != current:
                if report:
                    out.append((current, *report.row()))
                current, report = conversation, _Report()
            report.add(*edit)
        yield _batch(out, schema)
        out = []
    if report:
        yield _batch([(current, *report.row())], schema)


def report_repairs(messages: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and what ``repair_conversations`` does about them.

    ``gaps``, turn numbers missing between the first and the last; ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` messages; ``cost``; ``audit``, the edits'
    initials; ``repaired_sha256`` of the repaired messages as ``role:text`` lines. The
    repairs are read as they are found, so no conversation is held in memory.
    """
    schema = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    schema = f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, {schema}"
    arrow = _arrow_schema(messages, schema)
    repairs = repair_conversations(messages).select("conv_id", "edit", "turn", "role", "text", "fault", "illegal", "cost")
    return repairs.mapInArrow(lambda batches: _report(batches, arrow), schema)
