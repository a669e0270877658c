"""Conversation repair against trying all edits, and odd rows. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from scholarlake.llm.conversation_repair import apply_edits, cheapest_edits, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def cheapest_of_all(turns):
    """Try every edit of every turn with up to two new turns in each gap."""
    gaps = [""] + ["u", "a"] + ["ua", "au", "uu", "aa"]
    kinds = []
    for role, fault in turns:
        extra = fault == "truncated"
        options = [("D", "", 3)]
        if fault not in ("blank", "duplicate"):
            options += [("K", role[0], extra), ("R", "u", 2 + extra), ("R", "a", 2 + extra)]
        kinds.append(options)
    best = None
    for added in product(gaps, repeat=len(turns) + 1):
        for chosen in product(*kinds):
            roles = added[0] + "".join(c[1] + g for c, g in zip(chosen, added[1:]))
            if SOUND.fullmatch(roles):
                edits = "I" * len(added[0]) + "".join(c[0] + "I" * len(g) for c, g in zip(chosen, added[1:]))
                path = (sum(c[2] for c in chosen) + 2 * edits.count("I"), edits)
                best = path if best is None else min(best, path)
    return best


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(5)
    for n in (0, 1, 1, 1, 2, 2, 2, 2, 2, 2, 3, 3, 3, 3, 3, 3):
        turns = [(rng.choice(["system", "user", "assistant", "tool"]),
                  rng.choice([None, None, "truncated", "blank", "duplicate"])) for _ in range(n)]
        assert cheapest_edits(turns) == cheapest_of_all(turns), turns


def test_long_conversations_stay_cheap_and_right():
    turns = [("user", None), ("assistant", None)] * 50_000
    turns[70_000] = ("assistant", None)
    cost, edits = cheapest_edits(turns)
    assert cost == 2 and edits == "K" * 70_000 + "R" + "K" * 29_999
    assert [r for r, _ in apply_edits([(r, "") for r, _ in turns], edits)] == ["user", "assistant"] * 50_000


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi?"), (2, 3, "user", "Hi?"), (2, 4, "assistant", "Well"), (2, None, "user", " \n"),
        (3, None, None, None),
        (4, 5, "tool", "Ok."), (4, 5, "tool", "Ok."),
    ]
    found = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    return {r["conv_id"]: r for r in found.collect()}


def test_sound_conversation_is_kept(repaired):
    row = repaired[1]
    assert tuple(row)[1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert [t["text"] for t in row["turns"]] == ["Be kind.", "Hi?", "Hello."]


def test_each_turn_counts_for_its_first_fault(repaired):
    row = repaired[2]  # read as: blank, question, the same question, an answer cut short
    assert (row["gaps"], row["blank"], row["duplicate"], row["truncated"], row["illegal"]) == (2, 1, 1, 1, 2)
    assert (row["cost"], row["audit"]) == (7, "DKDK")
    assert [tuple(t) for t in row["turns"]] == [("user", "Hi?"), ("assistant", "Well")]


def test_nulls_repeats_and_unknown_roles(repaired):
    assert tuple(repaired[3])[1:] == (0, 1, 0, 0, 0, 3, "D", [])
    # The second row repeats the first; deleting both costs 6, as does keeping one with an answer added (3+2+2).
    assert (repaired[4]["cost"], repaired[4]["audit"], repaired[4]["turns"]) == (6, "DD", [])


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
