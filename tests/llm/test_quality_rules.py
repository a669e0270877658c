"""Quality rules against brute force. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from scholarlake.llm.quality_rules import apply_quality_rules, likelihood_ratios

SPACE = r"[\x20\x09-\x0D]+"


def words(text):
    return [w for w in re.split(SPACE, text or "") if w]


def expected_form(text):
    found = words(text)
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def expected_scores(rows, trusted):
    """With so many buckets, n-grams of a small corpus hardly ever share one."""
    def grams(text):
        return words(text) + list(zip(words(text), words(text)[1:]))

    raw, target = Counter(), Counter()
    for doc_id, text in rows:
        raw.update(grams(text))
        if doc_id in trusted:
            target.update(grams(text))
    n, scores = 1 << 16, []
    for _, text in rows:
        logs = [math.log((target[g] + 1) / (target.total() + n)) - math.log((raw[g] + 1) / (raw.total() + n))
                for g in grams(text)]
        scores.append(sum(logs) / len(logs) if logs else 0.0)
    return scores


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    good, bad = "the calm river runs by stones".split(), "buy $$$ now #1 <b> cheap & fast".split()
    made = [(k, " ".join(rng.choices(bad if k % 3 == 0 else good, k=60))) for k in range(60)]
    line = "one line that comes back again and again\n"
    return made + [(100, None), (101, ""), (102, " \n\t"), (103, line * 6), (104, line + "x | y %\n" + line),
                   (105, "\n".join(["a b", "a b", "", "", "a  b"]))]


def test_equals_brute_force(spark, rows):
    trusted = {k for k in range(60) if k % 3 and k % 2}
    documents = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, trusted int, words string")
    labels = spark.createDataFrame([(k,) for k in [*trusted, *trusted, None, 9999]], "doc_id long")
    found = {r["doc_id"]: r for r in apply_quality_rules(documents, labels, min_score=-2.0).collect()}
    assert len(found) == len(rows)
    for (doc_id, text), score in zip(rows, expected_scores(rows, trusted)):
        row, form = found[doc_id], expected_form(text)
        assert tuple(row)[1:6] == form, doc_id
        failed = form[0] < 20 or 100 * form[4] > 30 * form[0]
        assert row["base_failed"] == failed
        assert row["score"] == pytest.approx(score, abs=2e-3)
        if abs(score + 2) > 2e-3:
            assert row["kept"] == (not failed and score >= -2)
    assert {row["kept"] for row in found.values() if not row["base_failed"]} == {True, False}


def test_texts_are_not_moved_to_find_trusted_documents(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = likelihood_ratios(documents, documents.select("doc_id"))
    plan = ratios._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "text" in line]
    assert "BroadcastHashJoin [doc_id" in plan
