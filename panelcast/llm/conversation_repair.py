"""Repairing the structure of conversations with the cheapest edits.

A conversation should hold pairs of a user's and an assistant's turn, after one system turn at
most. Turns can be kept (K), given another role (R, costs 2) or deleted (D, 3), and empty ones
inserted (I, 2). Blank turns and repeated ones must go; a truncated turn that stays costs 1.

The cheapest edits are found by depth-first branch and bound. Long conversations are cut into
segments: the search runs for every state in which a segment can begin and end, and the
segments' results are joined from the last to the first. So no task holds a whole long one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.common import SPACES, stored

# What stands last: nothing, the system's turn, a user's or an assistant's, and what may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER,
}
ADDED = (USER, USER, ASSISTANT, USER)  # what an added or changed turn becomes after each
COMPLETE = (START, ASSISTANT)
LEGAL_PAIRS = ("su", "ua", "au")
NEVER = (float("inf"), "")

# The marks of a turn besides its role's initial.
BLANK, REPEATED, TRUNCATED, FINE = "brt "
SEGMENT_TURNS, SEGMENT_CHARS = 64, 1 << 20


def fault(text: str) -> str:
    """BLANK, TRUNCATED (the last visible character ends no sentence) or FINE."""
    end = text.rstrip(SPACES)[-1:]
    return FINE if end and end in ".!?" else TRUNCATED if end else BLANK


def edits_from(state: int, mark: str) -> list[tuple[int, str, int]]:
    """(cost, edit, next state) of what can be done with a turn; a mark is its role's initial and a fault."""
    initial, flaw = mark[:-1], mark[-1]
    steps = [(3, "D", state)]
    if flaw in (FINE, TRUNCATED):
        stays = int(flaw == TRUNCATED)
        steps.append((2 + stays, "R", ADDED[state]))
        if (state, initial) in NEXT:
            steps.append((stays, "K", NEXT[state, initial]))
    return steps


def least_costs(marks: list[str], exits: tuple[int, ...]) -> list[list[float]]:
    """What the edits from each turn on cost at least, by the state before it."""
    costs = [[0 if state in exits else NEVER[0] for state in range(4)]]
    while True:
        for state in (USER, ASSISTANT, START, SYSTEM, USER):  # turns may be added before any other
            costs[-1][state] = min(costs[-1][state], 2 + costs[-1][ADDED[state]])
        if len(costs) > len(marks):
            return costs[::-1]
        mark = marks[-len(costs)]
        costs.append([min(cost + costs[-1][after] for cost, _, after in edits_from(state, mark)) for state in range(4)])


def cheapest_edits(marks: list[str], entry: int, exits: tuple[int, ...]) -> tuple:
    """(cost, audit) of the cheapest edits that lead from ``entry`` to one of ``exits``, the least
    audit of equal ones; NEVER if there are none."""
    least = least_costs(marks, exits)
    best, reached = NEVER, {(0, entry): (0, "")}
    stack = [(0, entry, 0, "")]
    while stack:
        at, state, cost, audit = stack.pop()
        bound = cost + least[at][state]
        if (cost, audit) > reached[at, state] or bound > best[0] or bound == best[0] and audit > best[1][: len(audit)]:
            continue
        if at == len(marks) and state in exits:
            best = min(best, (cost, audit))
        steps = [(2, "I", ADDED[state], at)]
        if at < len(marks):
            steps += [(*step, at + 1) for step in edits_from(state, marks[at])]
        # The most promising edit is tried first, so later ones meet a good incumbent.
        for _, edit, price, after, then in sorted(((c + least[t][a], e, c, a, t) for c, e, a, t in steps), reverse=True):
            found = (cost + price, audit + edit)
            # Of two ways to the same place, every end of the better one is better too.
            if least[then][after] < NEVER[0] and found < reached.get((then, after), NEVER):
                reached[then, after] = found
                stack.append((then, after, *found))
    return best


def edited(roles: list[str], texts: list[str], entry: int, audit: str) -> list[dict]:
    """The turns that the edits in ``audit`` leave."""
    state, turns, rows = entry, [], zip(roles, texts)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = "user" if ADDED[state] == USER else "assistant"
        turns.append({"role": role, "text": text})
        state = NEXT[state, role[0]]
    return turns


def summary(turns: list, marks: list[str], routes: dict) -> dict:
    """What the report needs to know of a segment; ``routes`` has (cost, audit) by entry and exit."""
    numbers = [t for t in turns if t is not None]
    initials = [m[:-1] for m in marks]
    return {
        "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None), "turns": len({*numbers}),
        "first": initials[0], "last": initials[-1],
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
        **{name: sum(m[-1] == flaw for m in marks) for name, flaw in (("blank", BLANK), ("duplicate", REPEATED), ("truncated", TRUNCATED))},
        "routes": [{"entry": a, "exit": b, "cost": cost, "audit": audit} for (a, b), (cost, audit) in routes.items() if audit is not None],
    }


def joined(segments: list[dict]) -> tuple[dict, list[tuple[int, str]]]:
    """The report of a conversation, and the entry state and the edits of each of its segments."""
    ends = {state: (0, "", None) for state in COMPLETE}  # by entry state: cost, audit, (exit, own edits)
    choices = []
    for segment in reversed(segments):
        ways: dict = {}
        for r in segment["routes"]:
            if r["exit"] in ends:
                cost, audit, _ = ends[r["exit"]]
                way = (r["cost"] + cost, r["audit"] + audit, (r["exit"], r["audit"]))
                ways[r["entry"]] = min(ways.get(r["entry"], way), way)
        choices.append({entry: way[2] for entry, way in ways.items()})
        ends = ways
    state, edits = START, []
    for choice in reversed(choices):
        edits.append((state, choice[state][1]))
        state = choice[state][0]
    report = {name: sum(s[name] for s in segments) for name in ("blank", "duplicate", "truncated", "illegal")}
    report["illegal"] += sum(a["last"] + b["first"] not in LEGAL_PAIRS for a, b in zip(segments, segments[1:]))
    numbered = [s for s in segments if s["turns"]]
    shared = sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
    turns = sum(s["turns"] for s in numbered) - shared
    report["gaps"] = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - turns if numbered else 0
    return report | {"cost": ends[START][0], "audit": ends[START][1]}, edits


TEXTS = pa.list_(pa.string())
REPORT = pa.struct([(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())])
REPORT_DDL = "struct<gaps: long, blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string>"
TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
TURNS_DDL = "array<struct<role: string, text: string>>"
SUMMARY = pa.struct(
    [(n, pa.int64()) for n in ("first_turn", "last_turn", "turns", "illegal", "blank", "duplicate", "truncated")]
    + [("first", pa.string()), ("last", pa.string())]
    + [("routes", pa.list_(pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])))]
)
SUMMARY_DDL = (
    "struct<first_turn: long, last_turn: long, turns: long, illegal: long, blank: long, duplicate: long, truncated: long, "
    "first: string, last: string, routes: array<struct<entry: int, exit: int, cost: long, audit: string>>>"
)
EDITS_DDL = "array<struct<place: long, entry: int, audit: string>>"
EDITS = pa.list_(pa.struct([("place", pa.int64()), ("entry", pa.int32()), ("audit", pa.string())]))


def segments(turns: DataFrame) -> DataFrame:
    """``(conversation, place, whole, turns, roles, texts, marks)``: sorted turns in segments.

    ``place`` orders the segments; ``whole`` says that the segment is surely all of its conversation.
    """
    order = [F.asc_nulls_first("conversation"), F.asc_nulls_first("turn"), F.col("role")]
    # A part of the text suffices to spread the turns of one number.
    ranges = turns.repartitionByRange(*order, F.left("text", F.lit(32))).sortWithinPartitions(*order, "text")
    ddl = f"conversation {turns.schema['conversation'].dataType.simpleString()}, place long, whole boolean, turns array<long>, roles array<string>, texts array<string>, marks array<string>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        conversation, parts, size, opened, kind = None, 0, 0, False, pa.int64()
        first = True  # the range's first conversation may have begun in the range before
        done: list[dict] = []

        def close(ended: bool) -> None:
            nonlocal rows, size, place, parts
            numbers, roles, texts = zip(*rows)
            whole = ended and not first and parts == 0
            marks = [role[:1] + fault(text) for role, text in zip(roles, texts)]
            done.append(dict(conversation=conversation, place=place, whole=whole, turns=numbers, roles=roles, texts=texts, marks=marks))
            rows, size, place, parts = [], 0, place + 1, parts + 1

        def batch_of(found: list[dict]) -> pa.RecordBatch:
            kinds = [kind, pa.int64(), pa.bool_(), pa.list_(pa.int64()), TEXTS, TEXTS, TEXTS]
            names = ["conversation", "place", "whole", "turns", "roles", "texts", "marks"]
            return pa.RecordBatch.from_arrays([pa.array([f[n] for f in found], k) for n, k in zip(names, kinds)], names=names)

        for batch in batches:
            kind = batch.column(0).type
            for key, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if opened and key != conversation:
                    if rows:
                        close(ended=True)
                    first, parts = False, 0
                elif len(rows) == SEGMENT_TURNS or size >= SEGMENT_CHARS:
                    close(ended=False)
                conversation, opened = key, True
                rows.append((turn, role, text))
                size += len(text)
            if done:
                yield batch_of(done)
                done = []
        if rows:
            close(ended=False)
            yield batch_of(done)

    return ranges.mapInArrow(cut, ddl)


def repair_short(found: DataFrame) -> DataFrame:
    """Report and repaired turns of conversations that are one segment."""

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports, turns = [], []
            for numbers, roles, texts, marks in zip(*(c.to_pylist() for c in batch.columns[1:])):
                seen: set = set()
                for i, turn in enumerate(zip(roles, texts)):
                    if turn in seen and marks[i][-1] != BLANK:
                        marks[i] = marks[i][:-1] + REPEATED
                    seen.add(turn)
                cost, audit = cheapest_edits(marks, START, COMPLETE)
                # Which of the complete states it ends in makes no difference.
                report, edits = joined([summary(numbers, marks, {(START, START): (cost, audit)})])
                reports.append(report)
                turns.append(edited(roles, texts, *edits[0]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(reports, REPORT), pa.array(turns, TURNS)], names=["conversation", "report", "turns"])

    source = found.select("conversation", "turns", "roles", "texts", "marks")
    kind = found.schema["conversation"].dataType.simpleString()
    return source.mapInArrow(repair, f"conversation {kind}, report {REPORT_DDL}, turns {TURNS_DDL}")


def repair_long(found: DataFrame) -> DataFrame:
    """Report (with a conversation's first segment) and repaired turns, segment by segment."""
    kind = found.schema["conversation"].dataType.simpleString()
    listed = found.select("conversation", "place", F.posexplode(F.arrays_zip("roles", "texts")).alias("at", "turn"))
    same = listed.groupBy("conversation", "turn.roles", F.md5("turn.texts")).agg(F.min(F.struct("place", "at")).alias("first"))
    firsts = same.groupBy("first.place").agg(F.collect_list("first.at").alias("firsts"))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for numbers, marks, new in zip(*(c.to_pylist() for c in batch.columns[2:])):
                new = {*(new or ())}
                marks = [m if i in new or m[-1] == BLANK else m[:-1] + REPEATED for i, m in enumerate(marks)]
                routes = {(a, b): cheapest_edits(marks, a, (b,)) for a in range(4) for b in range(4)}
                rows.append(summary(numbers, marks, {k: r for k, r in routes.items() if r != NEVER}))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, SUMMARY)], names=["conversation", "place", "summary"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports, edits = [], []
            for parts in batch.column(1).to_pylist():
                report, steps = joined([p["summary"] for p in parts])
                reports.append(report)
                edits.append([{"place": p["place"], "entry": e, "audit": a} for p, (e, a) in zip(parts, steps)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(reports, REPORT), pa.array(edits, EDITS)], names=["conversation", "report", "edits"])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [edited(*row) for row in zip(*(c.to_pylist() for c in batch.columns[3:]))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(turns, TURNS)], names=["conversation", "place", "report", "turns"])

    marked = found.select("place", "conversation", "turns", "marks").join(firsts, "place", "left")
    parts = marked.select("conversation", "place", "turns", "marks", "firsts").mapInArrow(summarize, f"conversation {kind}, place long, summary {SUMMARY_DDL}")
    # A conversation's summaries take some bytes a turn, like the audit that it returns.
    whole = parts.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("place", "summary"))).alias("parts"))
    reports = whole.mapInArrow(join, f"conversation {kind}, report {REPORT_DDL}, edits {EDITS_DDL}")
    steps = stored(reports, "conversation-edits").select(F.posexplode("edits").alias("n", "edit"), "report")
    steps = steps.select("edit.*", F.when(F.col("n") == 0, F.col("report")).alias("report"))
    source = found.join(steps, "place").select("conversation", "place", "report", "roles", "texts", "entry", "audit")
    return source.mapInArrow(edit, f"conversation {kind}, place long, report {REPORT_DDL}, turns {TURNS_DDL}")


def repair_conversations(
    turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Repaired conversations: ``(conversation, report, turns)`` of most, one row each, and
    ``(conversation, place, report, turns)`` of the others, one row per segment in the order of
    ``place``, the report with the first one only.

    ``report`` has the missing turn numbers (``gaps``), the turns that are ``blank``, ``duplicate``
    (equal in role and text to an earlier one) or ``truncated``, each counted by its first
    fault, ``illegal`` neighbours, and the ``cost`` and ``audit`` (initials) of the edits. Turns
    are ordered by number, missing ones first, then by role and text. A null role or text is one
    blank. Repeated rows are repeated turns; an empty table gives no rows.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit(" "))
    rows = turns.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
        text(role_col).alias("role"), text(text_col).alias("text"),
    )
    found = stored(segments(rows), "conversation-segments")
    return repair_short(found.where("whole")), repair_long(found.where("not whole"))


def turns_text(turns: Column) -> Column:
    """``role:text`` of each turn, on lines of their own."""
    return F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")


def text_digests(parts: DataFrame) -> DataFrame:
    """``(conversation, sha256)`` of the lines of ``turns`` over all segments in order.

    A digest needs all text of a conversation in order, so one task reads it, a row at a time.
    """
    from hashlib import sha256

    kind = parts.schema["conversation"].dataType.simpleString()
    lines = parts.where(F.size("turns") > 0).select("conversation", "place", turns_text(F.col("turns")).alias("text"))
    lines = lines.repartition("conversation").sortWithinPartitions("conversation", "place")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done, id_type = None, None, [], pa.int64()
        for batch in batches:
            id_type = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(2)):
                if digest is None or key != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = key, sha256()
                else:
                    digest.update(b"\n")
                digest.update(text.as_buffer())
        if digest is not None:
            done.append((current, digest.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], id_type), pa.array([d[1] for d in done])], names=["conversation", "sha256"])

    return lines.mapInArrow(digests, f"conversation {kind}, sha256 string")
