"""Line deduplication against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import tempfile
from collections import defaultdict

import pytest

from scholarlake.llm import line_dedup

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line: str) -> str:
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def expected(documents):
    holders = defaultdict(set)
    last = max((i for i, _ in documents if i is not None), default=0) + 1
    rows = [(last if i is None else i, i, text or "") for i, text in documents]
    for holder, _, text in rows:
        for line in text.split("\n"):
            holders[key(line)].add(holder)
    result = []
    for holder, doc_id, text in rows:
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == holder]
        result.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result, key=repr)


def dropped(spark, rows):
    documents = spark.createDataFrame([(i, t, b"x", "y") for i, t in rows],
                                      "doc_id long, text string, print binary, holder string")
    found = line_dedup.drop_repeated_lines(documents, tempfile.mkdtemp(prefix="lines-"))
    return sorted(map(tuple, found.collect()), key=repr)


@pytest.fixture(params=[line_dedup.MAX_BITS, 64])
def crowded(request, monkeypatch):
    """Also with filters so full that they suspect nearly every line."""
    monkeypatch.setattr(line_dedup, "MAX_BITS", request.param)


def test_equals_brute_force(spark, crowded):
    rng = random.Random(2)
    pool = [f"shared line number {k}" for k in range(40)] + ["SHARED line Number 7 ", "short", "", " ", "é" * 9, "é" * 10,
                                                             "É" * 10, "x " + "y" * 9, "\x1c" + "z" * 10, "z" * 10]
    rows = [(k, "\n".join(rng.choice([rng.choice(pool), f"own line {k} {rng.random()}"])
                          for _ in range(rng.randint(1, 12)))) for k in range(300)]
    rows += [(5, "another part\nshared line number 3"), (None, "shared line number 3\nonly without an id"),
             (None, "only without an id"), (400, None), (401, ""), (402, "long " * 50_000 + "\n" + "shared line number 1")]
    assert dropped(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert dropped(spark, []) == []
