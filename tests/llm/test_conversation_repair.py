from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby, product

from ledgerloom.llm.conversation_repair import Repair, repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string, step string, fault string"
BLANK = r"[\x20\x09-\x0D]"


def faults(rows):
    seen = set()
    for _, role, text in rows:
        last = re.sub(f"{BLANK}+$", "", text or "")[-1:]
        yield "blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated"
        seen.add((role, text))


def cheapest(rows):
    """Every way to edit up to a few rows, with up to two new messages at each place."""
    found = list(faults(rows))
    new = ["", "u", "a", "ua", "au"]
    best = None

    def search(i, cost, audit, roles, out):
        nonlocal best
        if best and cost > best[0]:
            return
        if not re.fullmatch(r"(s?(ua)*u?)?", roles):
            return
        if i > len(rows):
            if re.fullmatch(r"(s?(ua)+)?", roles):
                best = min(best or (cost, audit, out), (cost, audit, out))
            return
        for names in new:
            added = [("user:" if name == "u" else "assistant:") for name in names]
            state = cost + 2 * len(names), audit + "I" * len(names), roles + names, [*out, *added]
            if i == len(rows):
                search(i + 1, *state)
                continue
            _, role, text = rows[i]
            search(i + 1, state[0] + 3, state[1] + "D", state[2], state[3])
            if found[i] not in ("blank", "duplicate"):
                more = found[i] == "truncated"
                search(i + 1, state[0] + more, state[1] + "K", state[2] + (role or " ")[0], [*state[3], f"{role}:{text}"])
                for name in ("user", "assistant"):
                    search(i + 1, state[0] + 2 + more, state[1] + "R", state[2] + name[0], [*state[3], f"{name}:{text}"])

    search(0, 0, "", "", [])
    return best


def expected(rows):
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "", row[2] or ""))
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    found = list(faults(rows))
    initials = [(role or "")[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, out = cheapest(rows)
    counts = [found.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_repairs_match_all_ways_to_edit(spark):
    draw = random.Random(4)
    # Made-up messages; several are blank, cut off or repeated on purpose.
    texts = ["Yes.", "No!", "Why?", "cut off", "cut off ", "", " \n", None, "Well.\t", "Ja。"]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None]
    talks = {i: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 5))] for i in range(150)}
    talks |= {1000 + i: [(n, f"{role}", f"{n}.") for n, role in enumerate(said)] for i, said in enumerate(product(["user", "assistant"], repeat=5))}
    rows = [(i, *row, "own", "own") for i, talk in talks.items() for row in talk]
    found = report_repairs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == {i: expected(talk) for i, talk in talks.items()}


def test_repaired_conversations_alternate(spark):
    draw = random.Random(5)
    said = lambda i: draw.choice(["user", "assistant", "tool"] if i else ["system", "user"])
    rows = [(conv, i, said(i), f"{i}, made up for the test.", "", "") for conv in range(3) for i in range(3000)]
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "step").collect()
    for _, talk in groupby(repaired, key=lambda row: row.conv_id):
        talk = list(talk)
        assert [row.step for row in talk] == list(range(1, len(talk) + 1))
        assert [row.turn for row in talk if row.edit != "Insert"] == list(range(3000))
        assert re.fullmatch("(s?(ua)+)?", "".join(row.role[0] for row in talk if row.edit != "Delete"))


def test_certain_edits_leave_the_tree():
    draw, repair, edits, most = random.Random(6), Repair(), [], 0
    for i in range(20_000):
        edits += repair.add(None, draw.choice("uuaa") if i % 50 == 0 else "ua"[i % 2], (i,))
        most = max(most, i + 1 - len(edits))
    edits += repair.end()
    assert [message[0] for _, message in edits if message] == list(range(20_000)) and most < 200


def test_no_messages(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(empty).count() == 0 and report_repairs(empty).count() == 0
