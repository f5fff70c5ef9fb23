"""Repaired conversations against all possible edit lists. All turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from ticklens.llm import conversations as c

SHAPE = re.compile(r"(s?(ua)+)?")


def by_trying_all(turns: list[c.Turn], inserts: int) -> tuple[int, str]:
    """The cheapest edits, and among them the least initials, found by trying every list."""
    found = []
    options = []
    for turn in turns:
        extra = 5 if turn.fault == "truncated" else 0
        mine = [("D", 2, "")]
        if turn.fault not in ("blank", "duplicate"):
            mine += [("K", extra, turn.role[:1] or "?"), ("R", 1 + extra, "u"), ("R", 1 + extra, "a")]
        options.append(mine)
    for new in range(inserts + 1):
        for places in itertools.combinations_with_replacement(range(len(turns) + 1), new):
            for initials in itertools.product("ua", repeat=new):
                for chosen in itertools.product(*options):
                    edits = []
                    for k in range(len(turns) + 1):
                        edits += [("I", 5, initial) for place, initial in zip(places, initials, strict=True) if place == k]
                        edits += chosen[k : k + 1]
                    if SHAPE.fullmatch("".join(e[2] for e in edits)):
                        found.append((sum(e[1] for e in edits), "".join(e[0] for e in edits)))
    return min(found)


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(5)
    for _ in range(150):
        turns = [c.Turn(rng.choice(["user", "assistant", "system", " ", ""]), "x", rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(6))]
        assert c.cheapest_edits(turns) == by_trying_all(turns, 1 if len(turns) > 3 else 2), turns


def test_new_turns_are_used_where_they_are_cheapest(monkeypatch):
    monkeypatch.setattr(c, "COSTS", {"K": 0, "R": 9, "D": 9, "I": 1})
    turns = [c.Turn("user", "Why?", ""), c.Turn("user", "Who?", "")]
    assert c.cheapest_edits(turns) == (2, "KIKI")
    assert c.edited(turns, "KIKI") == [{"role": "user", "text": "Why?"}, {"role": "assistant", "text": ""}, {"role": "user", "text": "Who?"}, {"role": "assistant", "text": ""}]


def test_faults_edits_and_what_is_left(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"),
        (1, 1, "user", "Why?", "x"),
        (1, 2, "user", "Because.", "x"),
        (1, 2, "user", "Because.", "x"),
        (1, 5, "user", " \t\n", "x"),
        (2, None, None, None, "x"),
        (3, 7, "user", "So what", "x"),
        (4, 1, "assistant", "Yes.", "x"),
        (4, 0, "user", "Is it?", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: r for r in c.repair(turns).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 1, 1, 0, 3, 5, "KKRDD")
    assert [tuple(t) for t in one.repaired] == [("system", "Be kind."), ("user", "Why?"), ("assistant", "Because.")]
    assert (found[2].gaps, found[2].blank, found[2].audit, found[2].repaired) == (0, 1, "D", [])
    assert (found[3].truncated, found[3].cost, found[3].audit) == (1, 2, "D")
    assert [t.text for t in found[4].repaired] == ["Is it?", "Yes."] and found[4].cost == 0


def test_no_turns_give_no_conversations(spark):
    assert c.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


@pytest.mark.parametrize("n", [1500])
def test_long_conversations_keep_every_good_turn(n):
    rows = [(k, ("user", "assistant")[k % 2], f"Turn {k}.", 1) for k in range(n)]
    out = c.repaired(rows)
    assert out["cost"] == 0 and out["audit"] == "K" * n and len(out["repaired"]) == n
