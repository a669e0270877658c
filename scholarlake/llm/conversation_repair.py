"""Finds faults in conversations and repairs them with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then one or
more exchanges of a user and an assistant turn. A generalised LR parser reads
the turns over that grammar and, beside shifting a turn as it is, may delete
it, give it another role, or insert an empty one. Its stack is a graph: ways
to read the turns so far that leave equal stack tops have the same future, so
they merge, and only the cheapest (of equally cheap ones, the one with the
smallest list of edits) goes on. That keeps at most four tops at any time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
SETTLE = 256  # turns after which edits that all stack tops share are put aside

# Stack tops and what a turn with a role of that initial leaves on the stack. A
# finished exchange is reduced at once, so the stack never grows with the turns.
SHIFTS = {
    "start": {"s": "system", "u": "user"},
    "system": {"u": "user"},
    "user": {"a": "exchanges"},
    "exchanges": {"u": "user"},
}
# The role a new or changed turn takes on each top, as it can't be a system turn.
FITTING = {"start": "user", "system": "user", "user": "assistant", "exchanges": "user"}
ACCEPTED = ("start", "exchanges")

Path = tuple[int, str]  # cost and edits: Keep, Rerole, Delete, Insert
Turn = tuple[str, str | None]  # role and its fault


def _offer(tops: dict[str, Path], top: str, path: Path) -> bool:
    """Merge ``path`` into the equal top, if there is one; tell whether it is the best."""
    if top in tops and tops[top] <= path:
        return False
    tops[top] = path
    return True


def _insert(tops: dict[str, Path]) -> None:
    """Add what inserted turns make of the tops."""
    open_tops = list(tops)
    while open_tops:
        top = open_tops.pop()
        cost, edits = tops[top]
        after = SHIFTS[top][FITTING[top][0]]
        if _offer(tops, after, (cost + INSERT_COST, edits + "I")):
            open_tops.append(after)


def cheapest_edits(turns: Sequence[Turn]) -> Path:
    """Cost and initials of the cheapest edits that make ``turns`` sound.

    Blank and duplicate turns must go; a truncated one that stays costs extra.
    Equally cheap edits are decided by the smallest initials.
    """
    tops: dict[str, Path] = {"start": (0, "")}
    _insert(tops)
    settled = ""
    for place, (role, fault) in enumerate(turns):
        after: dict[str, Path] = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for top, (cost, edits) in tops.items():
            _offer(after, top, (cost + DELETE_COST, edits + "D"))
            if fault in ("blank", "duplicate"):
                continue
            if role[:1] in SHIFTS[top]:
                _offer(after, SHIFTS[top][role[:1]], (cost + extra, edits + "K"))
            _offer(after, SHIFTS[top][FITTING[top][0]], (cost + REROLE_COST + extra, edits + "R"))
        _insert(after)
        tops = after
        if place % SETTLE == SETTLE - 1:
            shared = len(os.path.commonprefix([edits for _, edits in tops.values()]))
            settled += next(iter(tops.values()))[1][:shared]
            tops = {top: (cost, edits[shared:]) for top, (cost, edits) in tops.items()}
    cost, edits = min(tops[top] for top in ACCEPTED if top in tops)
    return cost, settled + edits


def apply_edits(turns: Sequence[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired (role, text) turns."""
    repaired, top, rest = [], "start", iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = FITTING[top]
        repaired.append((role, text))
        top = SHIFTS[top][role[:1]]
    return repaired


def find_faults(turns: Sequence[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text) turn: blank, duplicate, truncated or none."""
    faults, seen = [], set()
    for turn in turns:
        text = turn[1].rstrip(WHITE_SPACE)
        faults.append("blank" if not text else "duplicate" if turn in seen
                      else None if text[-1] in SENTENCE_ENDS else "truncated")
        seen.add(turn)
    return faults


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and repaired turns of each conversation of ``conversations``.

    Rows have conv_id, turn, role and text. Turns follow their number; null
    numbers come first and ties go by role and text. Null roles and texts are
    empty, and rows with a null conv_id make one conversation. A conversation
    is assumed to fit in a row; time grows with its length.

    Returns conv_id, gaps (turn numbers missing between the first and the
    last), how many turns are blank, duplicate and truncated (each turn counts
    for its first fault), illegal (neighbours whose roles can't follow each
    other), cost and audit (the initials of the edits), and turns (the
    repaired roles and texts).
    """
    schema = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
              "cost long, audit string, turns array<struct<role: string, text: string>>")
    arrow = pa.schema([("conv_id", pa.int64()),
                       *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                       ("audit", pa.string()),
                       ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    def describe(conv_id: int | None, listed: list[dict]) -> dict:
        numbers = {t["turn"] for t in listed} - {None}
        turns = [(t["role"], t["text"]) for t in listed]
        faults = find_faults(turns)
        initials = [role[:1] for role, _ in turns]
        cost, edits = cheapest_edits([(role, fault) for (role, _), fault in zip(turns, faults)])
        return {"conv_id": conv_id,
                "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                **{kind: faults.count(kind) for kind in ("blank", "duplicate", "truncated")},
                "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                "cost": cost, "audit": edits,
                "turns": [{"role": role, "text": text} for role, text in apply_edits(turns, edits)]}

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256).to_pylist()
                yield pa.RecordBatch.from_pylist([describe(r["conv_id"], r["listed"]) for r in rows], arrow)

    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    listed = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("listed"))
    return listed.mapInArrow(repair, schema)
