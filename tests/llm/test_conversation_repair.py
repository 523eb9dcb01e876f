"""Repairs equal those of a plain dynamic program over each whole conversation."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import defaultdict

from panelcast.llm.conversation_repair import COMPLETE, START, cheapest_edits
from panelcast.llm.queries import repaired_conversations

NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
EMPTY = hashlib.sha256(b"").hexdigest()


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        found.append("b" if not end else "r" if (role, text) in seen else " " if end in ".!?" else "t")
        seen.add((role, text))
    return found


def plain_repair(rows):
    """(cost, audit, turns) from the last turn back, for each state before it."""
    never = (10**9, "", ())

    def with_added(ends):
        for _, state, role in itertools.product(range(4), range(4), ("user", "assistant")):
            after = NEXT.get((state, role[0]))
            if after is not None and ends[after][0] < never[0]:
                cost, audit, turns = ends[after]
                ends[state] = min(ends[state], (cost + 2, "I" + audit, ((role, ""), turns)), key=lambda e: e[:2])
        return ends

    ends = with_added([(0, "", ()) if state in (0, 3) else never for state in range(4)])
    for (_, role, text), fault in reversed([*zip(rows, faults(rows))]):
        before = []
        for state in range(4):
            ways = [(ends[state][0] + 3, "D" + ends[state][1], ends[state][2])]
            if fault in " t":
                for edit, price, name in (("K", 0, role), ("R", 2, "user"), ("R", 2, "assistant")):
                    after = NEXT.get((state, name[:1]))
                    if after is not None:
                        ways.append((ends[after][0] + price + (fault == "t"), edit + ends[after][1], ((name, text), ends[after][2])))
            before.append(min(ways, key=lambda e: e[:2]))
        ends = with_added(before)
    return ends[0]


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    cost, audit, chain = plain_repair(rows)
    lines = []
    while chain:
        (role, text), chain = chain
        lines.append(f"{role}:{text}")
    turns, found = {t for t, _, _ in rows if t is not None}, faults(rows)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, found.count("b"), found.count("r"), found.count("t"), illegal, cost, audit, digest


def test_equals_a_plain_dynamic_program(spark):
    draw = random.Random(3)  # turns made up for the test; conversation 1 has a third of them
    roles, texts = ["user", "assistant", "system", "tool", ""], ["a.", "b!", "c", " ", "d?", "e. ", "é"]
    rows = [
        (draw.choice([1] * 30 + [*range(2, 62)]), draw.choice([None, *range(300)]), draw.choice(roles), draw.choice([*texts, f"f{draw.random()}."]))
        for _ in range(1500)
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, report string")
    ids = spark.createDataFrame([(i,) for i in range(1, 63)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repaired_conversations(turns.repartition(5), ids).collect()}
    groups = defaultdict(list)
    for conversation, *row in rows:
        groups[conversation].append(tuple(row))
    assert got == {i: expected(groups[i]) if groups[i] else (0, 0, 0, 0, 0, 0, "", EMPTY) for i in range(1, 63)}


def test_nulls_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, None, None, None), (1, 0, "user", "a.")], "conv_id long, turn long, role string, text string")
    (row,) = repaired_conversations(turns, turns.select("conv_id")).collect()
    assert (row.blank, row.cost, row.audit) == (1, 5, "DKI")
    assert repaired_conversations(turns.limit(0), turns.limit(0).select("conv_id")).count() == 0


def test_equal_costs_give_the_least_audit():
    assert cheapest_edits(["a "], START, COMPLETE) == (2, "IK")
    assert cheapest_edits(["u ", "u "], START, COMPLETE) == (2, "KR")
    assert cheapest_edits(["s "], START, COMPLETE) == (3, "D")
