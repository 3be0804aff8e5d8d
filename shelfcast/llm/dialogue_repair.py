"""Repair of conversations whose turns were lost, repeated, cut or mislabelled.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user's and an assistant's turn. The cheapest edits that lead there are
found by depth-first branch and bound: an explicit stack of partial edits, a
lower bound on what the remaining turns cost if the conversation might end
anywhere, the best complete edits so far, and a table of the least cost at which
each (turn, last role) was reached, which rules out all worse ways to get there.

Long conversations are cut into segments that tasks solve side by side, once
for every role they may start and end on; the segments' answers are then
joined in order. The search reads one small code per turn. Texts are
shuffled once and streamed past the edits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

#: Roles by their initial, and which may follow which; "" stands for the start.
ROLES = {"s": "system", "u": "user", "a": "assistant"}
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Which may come at any time later, the state itself included.
LEADS_TO = {"": ("", "s", "u", "a"), "s": ("s", "u", "a"), "u": ("u", "a"), "a": ("u", "a")}
#: A conversation may end after these.
COMPLETE = ("", "a")

#: White space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)

#: Turns of a segment.
SEGMENT = 1024

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_WAYS = "array<struct<start:string,stop:string,cost:long,audit:string>>"
_SEGMENT = f"low long, high long, turns long, blank long, duplicate long, truncated long, illegal long, first string, last string, ways {_WAYS}"

Turn = tuple[str, int]


def _edits(turn: Turn, state: str) -> list[tuple[str, str, int]]:
    """What can be done with a turn after ``state``: (edit, next state, cost)."""
    role, fault = turn
    if fault >= BLANK:
        return [(DELETE, state, DELETE_COST)]
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    found = [(REROLE, _inserted(state), REROLE_COST + extra)]
    if role and role in FOLLOWS[state]:
        found.append((KEEP, role, extra))
    return [*found, (DELETE, state, DELETE_COST)]


def least_costs(turns: list[Turn]) -> list[dict[str, int]]:
    """For each turn and role before it, what it and all later turns cost at least, wherever they may end."""
    least = [dict.fromkeys(FOLLOWS, 0)]
    for turn in reversed(turns):
        after = least[-1]
        now = {state: min(more + after[found] for _, found, more in _edits(turn, state)) for state in FOLLOWS}
        for _ in range(2):
            now = {state: min(cost, INSERT_COST + now[_inserted(state)]) for state, cost in now.items()}
        least.append(now)
    return least[::-1]


def _inserted(state: str) -> str:
    """The role that an inserted turn has after ``state``."""
    return "a" if state == "u" else "u"


def cheapest_edits(turns: list[Turn], start: str = "", stops: tuple[str, ...] = COMPLETE, least: list[dict[str, int]] | None = None) -> tuple[int, str] | None:
    """The least (cost, edits) that lead from ``start`` over all turns to one of ``stops``.

    A turn is its role's initial ("" if no role) and its fault. Of equally
    cheap edits the first in text order wins. None if no edits lead there.
    ``least`` can be given if it is known from another search.

    Edits are tried in text order. So of two equally cheap ways to one place
    the first found is the better one, and only a cheaper one opens it again.
    """
    least = least or least_costs(turns)
    on_the_way = {state for state in FOLLOWS if any(stop in LEADS_TO[state] for stop in stops)}
    # Two inserted turns at the end lead from any role to a user's or an assistant's turn.
    best, limit = None, least[0][start] + 2 * INSERT_COST + 1 if {"u", "a"} & set(stops) else math.inf
    reached: dict[tuple[int, str], int] = {}
    stack = [(0, start, 0, "")]
    while stack:
        i, state, cost, audit = stack.pop()
        if state not in on_the_way or cost + least[i][state] >= limit or cost >= reached.get((i, state), math.inf):
            continue
        reached[i, state] = cost
        if i == len(turns) and state in stops:
            best, limit = (cost, audit), cost
            continue
        options = [(INSERT, _inserted(state), INSERT_COST)]
        if i < len(turns):
            options += _edits(turns[i], state)
        for edit, after, more in sorted(options, reverse=True):
            stack.append((i + (edit != INSERT), after, cost + more, audit + edit))
    return best


def _solved(turns: list[Turn], numbers: list[int | None], opens: bool, closes: bool) -> dict:
    """What a conversation's other segments and its report need to know of a segment."""
    known = [x for x in numbers if x is not None]
    roles, faults = [t[0] for t in turns], [t[1] for t in turns]
    ways, least = [], least_costs(turns)
    for start in ("",) if opens else FOLLOWS:
        for stops in (COMPLETE,) if closes else [(s,) for s in FOLLOWS]:
            if found := cheapest_edits(turns, start, stops, least):
                ways.append({"start": start, "stop": stops[-1], "cost": found[0], "audit": found[1]})
    return {
        "low": min(known, default=None), "high": max(known, default=None), "turns": len(set(known)),
        "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
        "illegal": sum(not _legal(*pair) for pair in zip(roles, roles[1:])), "first": roles[0], "last": roles[-1], "ways": ways,
    }


def _legal(role: str, after: str) -> bool:
    return role != "" and after != "" and after in FOLLOWS[role]


def _solve_segments(schema: pa.Schema):
    """Cut the sorted turns of a partition into segments and solve each.

    The first and the last conversation of a partition may go on in the
    partitions beside it, so their segments are solved for all roles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        conv, turns, numbers, opens = None, [], [], False
        started = False

        def segment(closes: bool) -> dict:
            nonlocal place, turns, numbers
            place += 1
            row = {"conv_id": conv, "place": (part << 32) + place, "segment": _solved(turns, numbers, opens, closes)}
            turns, numbers = [], []
            return row

        for batch in batches:
            rows = []
            for found, number, role, fault, copies in zip(*[c.to_pylist() for c in batch.columns]):
                if not started or found != conv:
                    if turns:
                        rows.append(segment(closes=True))
                    conv, opens, started = found, started, True
                for copy in range(copies):
                    if len(turns) == SEGMENT:
                        rows.append(segment(closes=False))
                        opens = False
                    turns.append((role, DUPLICATE if copy and fault < BLANK else fault))
                    numbers.append(number)
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
        if turns:
            yield pa.RecordBatch.from_pylist([segment(closes=False)], schema)

    return run


def _joined(segments: list[dict]) -> dict:
    """The report of a conversation from its segments in order."""
    best = {"": (0, "")}
    report = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    distinct, low, high, last = 0, None, None, None
    for s in segments:
        ends: dict[str, tuple[int, str]] = {}
        for way in s["ways"]:
            if way["start"] in best:
                cost, audit = best[way["start"]]
                found = cost + way["cost"], audit + way["audit"]
                ends[way["stop"]] = min(found, ends.get(way["stop"], found))
        best = ends
        for name in ("blank", "duplicate", "truncated", "illegal"):
            report[name] += s[name]
        report["illegal"] += last is not None and not _legal(last, s["first"])
        distinct += s["turns"] - (s["low"] is not None and s["low"] == high)
        low, high, last = s["low"] if low is None else low, s["high"] if s["high"] is not None else high, s["last"]
    report["cost"], report["audit"] = min(best[stop] for stop in COMPLETE if stop in best)
    report["gaps"] = 0 if low is None else high - low + 1 - distinct
    return report


def _apply_edits(schema: pa.Schema):
    """Stream each conversation's texts past its edits. Its segments come first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started, conv, segments, audit = False, None, [], None
        at = position = 0
        state = ""
        rows: list[dict] = []

        def say(edit: str, role: str | None, text: str) -> None:
            nonlocal position, state
            position += 1
            state = (role or ("assistant" if state == "u" else "user"))[0]
            rows.append({"conv_id": conv, "position": position, "edit": edit, "role": role or ROLES[state], "text": text, "report": None})

        def insert() -> None:
            nonlocal at
            while at < len(audit) and audit[at] == INSERT:
                say(INSERT, None, "")
                at += 1

        def report() -> None:
            nonlocal audit
            found = _joined(segments)
            audit = found["audit"]
            rows.append({"conv_id": conv, "position": 0, "edit": None, "role": None, "text": None, "report": found})

        for batch in batches:
            for found, segment, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if not started or found != conv:
                    if started:
                        insert()
                    started, conv, segments, audit = True, found, [], None
                    at, position, state = 0, 0, ""
                if segment:
                    segments.append(segment)
                    continue
                if audit is None:
                    report()
                insert()
                edit = audit[at]
                at += 1
                if edit != DELETE:
                    say(edit, role if edit == KEEP else None, text)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows.clear()
        if started:
            insert()
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def _fault(text: Column) -> Column:
    ends = F.rtrim(text, F.lit(SPACES))
    return F.when(ends == "", BLANK).when(F.right(ends, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repaired turns of all conversations, each conversation led by its report.

    ``turns`` has conv_id, turn (a whole number), role and text; other columns
    are ignored. Turns are taken in order of ``turn``, those without one first,
    equal ones by role and then by a digest of role and text. A turn is blank
    without any text, else a duplicate if its role and text came earlier in the
    conversation, else truncated unless it ends in a full stop, exclamation or
    question mark. Blank and duplicate turns go; others are kept, get another
    role, or go, and empty turns are put in, whatever costs least in all.

    Returns (conv_id, position, edit, role, text, report). Position 0 holds the
    ``report``: turn numbers missing between the first and the last, turns per
    fault, neighbours that may not follow each other, the cost, and the edits
    as letters (K keep, R other role, D delete, I insert). Positions from 1 hold
    the repaired turns. A conversation's rows lie side by side in one partition,
    in order. Null roles and texts count as empty ones; rows without a conv_id
    are one conversation. An empty table gives no rows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.sha2(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.length(role), role, text).cast("binary"), 256))
    data = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), said.alias("said"))
    order = [F.col("turn").asc_nulls_first(), "role", "said"]

    initial = F.when(F.left("role", F.lit(1)).isin(*ROLES), F.left("role", F.lit(1))).otherwise("")
    coded = data.groupBy("conv_id", "turn", "role", "said", initial.alias("initial"), _fault(F.col("text")).alias("fault")).agg(F.count("*").alias("copies"))
    since = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn"))
    repeated = coded.groupBy("said").agg(F.min(since).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    again = F.col("first").isNotNull() & (since != F.col("first"))
    marked = coded.join(repeated, "said", "left").withColumn("fault", F.when(again & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")))

    ids = turns.select("conv_id").schema["conv_id"].dataType.simpleString()
    solved_as = f"conv_id {ids}, place long, segment struct<{_SEGMENT}>"
    ranged = marked.repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", *order)
    solved = ranged.select("conv_id", "turn", "initial", "fault", "copies").mapInArrow(_solve_segments(_arrow(solved_as)), solved_as)

    both = solved.unionByName(data, allowMissingColumns=True)
    lined = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("place").asc_nulls_last(), *order)
    repaired_as = f"conv_id {ids}, position long, edit string, role string, text string, report struct<{REPORT}>"
    return lined.select("conv_id", "segment", "role", "text").mapInArrow(_apply_edits(_arrow(repaired_as)), repaired_as)


def _arrow(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
