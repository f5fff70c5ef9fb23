"""Conversations brought back into shape: an optional system turn, then user and assistant in turns.

Every turn is kept, given another role or deleted, and turns without text may be inserted. Which
edits are cheapest is decided by dynamic programming over a graph whose paths are edit lists. The weight
of a path is one whole number: its high digits hold the cost, its low digits the initials of the edits in order,
each in a place of its own and with zeros after the last. The least number is thus the cheapest path and,
among equally cheap ones, the one whose initials come first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.llm.text import added

BLANKS = " \t\n\v\f\r"
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
#: Initials as digits in their order; zero is left for places after the last edit.
DIGITS = {letter: k for k, letter in enumerate(sorted(COSTS), 1)}
BITS = 3
#: What a conversation may go on with, by what it has so far: nothing, a system turn, a user turn, an answer.
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): ASKED, (SYSTEM, "u"): ASKED, (ANSWERED, "u"): ASKED, (ASKED, "a"): ANSWERED}
ROLES = {"u": "user", "a": "assistant"}
LEGAL = ("su", "ua", "au")

RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>"
OUTPUT_BYTES = 1 << 20


class Turn(NamedTuple):
    role: str
    text: str
    fault: str


def fault(role: str, text: str, seen: set[tuple[str, str]]) -> str:
    """The first fault of a turn, given those before it."""
    words = text.strip(BLANKS)
    return "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""


def _least(turns: list[Turn], inserts: int) -> tuple[int, str]:
    """Cost and initials of the cheapest edits with at most ``inserts`` new turns."""
    size = len(turns) + inserts

    def weight(letter: str, place: int, extra: int = 0) -> int:
        return (COSTS[letter] + extra << BITS * size) + (DIGITS[letter] << BITS * (size - 1 - place))

    def reach(nodes: dict[tuple[int, int], int], node: tuple[int, int], total: int) -> None:
        if node not in nodes or total < nodes[node]:
            nodes[node] = total

    nodes = {(0, EMPTY): 0}  # by inserted turns and what the conversation has so far
    for k, turn in enumerate([*turns, None]):
        for new in range(inserts):
            for (_, state), total in [x for x in nodes.items() if x[0][0] == new]:
                for initial in ROLES:
                    if (state, initial) in NEXT:
                        reach(nodes, (new + 1, NEXT[state, initial]), total + weight("I", k + new))
        if turn is None:
            break
        following: dict[tuple[int, int], int] = {}
        extra = TRUNCATED_COST if turn.fault == "truncated" else 0
        for (new, state), total in nodes.items():
            reach(following, (new, state), total + weight("D", k + new))
            if turn.fault in ("blank", "duplicate"):
                continue
            for letter, initials in (("K", turn.role[:1]), ("R", ROLES)):
                for initial in initials:
                    if (state, initial) in NEXT:
                        reach(following, (new, NEXT[state, initial]), total + weight(letter, k + new, extra))
        nodes = following
    best = min(total for (_, state), total in nodes.items() if state in (EMPTY, ANSWERED))
    letters = {digit: letter for letter, digit in DIGITS.items()}
    places = (best >> BITS * k & (1 << BITS) - 1 for k in reversed(range(size)))
    return best >> BITS * size, "".join(letters[p] for p in places if p)


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits.

    Without new turns the cost is soon found. New ones can only compete if they fit between it and
    what the faults cost in any case, which bounds their number.
    """
    cost, audit = _least(turns, 0)
    due = sum(min(COSTS["D"], TRUNCATED_COST) if turn.fault == "truncated" else COSTS["D"] for turn in turns if turn.fault)
    inserts = (cost - due) // COSTS["I"]
    return _least(turns, inserts) if inserts else (cost, audit)


def edited(turns: Iterable[Turn], audit: str) -> list[dict[str, str]]:
    """The turns that the edits leave."""
    out, rest, state = [], iter(turns), EMPTY
    for letter in audit:
        turn = None if letter == "I" else next(rest)
        if letter == "D":
            continue
        initial = turn.role[:1] if letter == "K" else "a" if state == ASKED else "u"
        state = NEXT[state, initial]
        out.append({"role": turn.role if letter == "K" else ROLES[initial], "text": turn.text if turn else ""})
    return out


def repaired(rows: Iterable[tuple[int | None, str, str, int]]) -> dict[str, object]:
    """Faults, edits and repaired turns of one conversation, given as (turn, role, text, copies) in order."""
    turns, seen, numbers = [], set(), set()
    for number, role, text, copies in rows:
        turns.append(Turn(role, text, fault(role, text, seen)))
        seen.add((role, text))
        turns.extend([Turn(role, text, fault(role, text, seen))] * (copies - 1))
        if number is not None:
            numbers.add(number)
    cost, audit = cheapest_edits(turns)
    count = lambda kind: sum(t.fault == kind for t in turns)
    illegal = sum(a.role[:1] + b.role[:1] not in LEGAL for a, b in zip(turns, turns[1:], strict=False))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return {"gaps": gaps, "blank": count("blank"), "duplicate": count("duplicate"), "truncated": count("truncated"), "illegal": illegal, "cost": cost, "audit": audit, "repaired": edited(turns, audit)}


def repair(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row for each conversation of ``turns`` (``id_col``, turn, role, text): its faults, the edits and what they leave.

    Turns come in order of their number, those without one first, and equal numbers by role and text. A null role
    or text counts as one space; other columns are ignored. Equal rows are counted before they are
    shuffled, so a conversation that was stored many times is no larger than one. A conversation has to fit into one
    value of the result, and so into the task that repairs it; tasks hold one at a time.
    """
    space = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = turns.select(F.col(id_col).alias("_id"), F.col("turn").cast("long").alias("turn"), space("role"), space("text"))
    rows = rows.groupBy("_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.repartition("_id").sortWithinPartitions("_id", F.asc_nulls_first("turn"), "role", "text")
    schema = added(rows.select(F.col("_id").alias(id_col)).schema, RESULT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        kind, out, size = to_arrow_schema(schema), [], 0
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for key, group in groupby(stream, key=lambda row: row[0]):
            out.append({id_col: key} | repaired(row[1:] for row in group))
            size += sum(len(t["text"]) for t in out[-1]["repaired"]) + 100
            if size > OUTPUT_BYTES:
                yield pa.RecordBatch.from_pylist(out, kind)
                out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, kind)

    return rows.mapInArrow(run, schema)
