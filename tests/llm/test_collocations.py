"""Collocation mining against brute force, and its filters' exactness. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest

from scholarlake.llm import collocations as C

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least, top=2000):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + m] for p, a in frequent.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
                 if 100 * a >= 80 * f[p[i:i + m]]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inner:
                score, _, left, right = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]],
                                             f[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        n = sum(a for p, a in f.items() if len(p) == 1)
        found += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def mined(spark, rows, **options):
    documents = spark.createDataFrame([(lang, text, 1, 2) for lang, text in rows], "lang string, text string, n long, id long")
    return sorted(map(tuple, C.find_collocations(documents, tempfile.mkdtemp(prefix="phrases-"), **options).collect()))


@pytest.fixture(params=[False, True])
def tight(request, monkeypatch):
    """Also with so little room that filters are passed on early and merged in many ranges."""
    if request.param:
        monkeypatch.setattr(C, "FLUSH", 50)
        monkeypatch.setattr(C, "WORDS_PER_RANGE", 100)


def test_equals_brute_force(spark, tight):
    rng = random.Random(4)
    parts = ["new york", "New York City", "in the", "the end", "é è", "x", "y z x", " w", "a\x1cb", "one\ttwo"]
    rows = [(rng.choice(["en", "fr", None, "und"]),
             "".join(rng.choice(parts) + rng.choice([" ", " ", "  ", ", ", ".", "\n", "\v"]) for _ in range(rng.randint(1, 60))))
            for _ in range(200)]
    rows += [("en", None), ("en", ""), ("en", " ., \n"), ("de", "in the " * 3000)]
    assert mined(spark, rows, least=12, top=20) == expected(rows, 12, 20)


def test_empty_table(spark):
    assert mined(spark, []) == []


@pytest.mark.parametrize("range_bits", [0, 3, 13, 17])
def test_filters_lose_nothing(range_bits):
    rng = np.random.default_rng(3)
    for size in (2, 4):
        words = rng.integers(0, 1 << 64, (size, 500), dtype="u8")
        counts = rng.choice([1, 2, 254, 255, 256, 1 << 40], 500)
        assert (C.restore(C.permute(words)) == words).all()
        lanes, totals = C.combine(np.tile(C.permute(words), 2), np.tile(counts, 2))
        read = [C.decode(row, range_bits) for row in C.encode(lanes, totals, range_bits)]
        assert (np.concatenate([x for x, _ in read], axis=1) == lanes).all()
        assert (np.concatenate([x for _, x in read]) == totals).all()
        assert dict(zip(map(tuple, C.restore(lanes).T), totals)) == dict(zip(map(tuple, words.T), 2 * counts))


def test_phrases_that_share_a_first_lane_stay_apart():
    lanes = np.array([[7, 7, 7, 7], [1, 2, 1, 2]], "u8")
    merged, counts = C.combine(lanes, np.array([1, 10, 100, 1000]))
    assert merged.tolist() == [[7, 7], [1, 2]] and counts.tolist() == [101, 1010]
