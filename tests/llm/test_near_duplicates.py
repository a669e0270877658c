"""Near duplicates among rows that repeat an id or have none, and what is dropped. All texts are made up."""

from __future__ import annotations

import random
import tempfile

import pytest

from scholarlake.llm.near_duplicates import drop_near_duplicates, near_duplicates


def text(seed: int, changed: int = 0) -> str:
    words = [f"word{random.Random(seed * 1000 + k).randrange(500)}" for k in range(120)]
    return " ".join(f"new{k}" if k < changed else w for k, w in enumerate(words))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [
        (1, text(1)), (5, text(5)), (5, text(1, 3)),  # the second text of 5 is a near copy of 1
        (6, text(5, 3)), (7, text(7)), (7, text(7)), (None, text(7, 2)),
        (None, text(8)), (None, text(8, 3)), (9, None), (10, ""), (11, " \n"), (12, "two words"), (13, "Two  words"),
    ]
    return spark.createDataFrame([(i, t, "x", -1) for i, t in rows], "doc_id long, text string, mark string, node int")


def work() -> str:
    return tempfile.mkdtemp(prefix="near-")


def test_each_text_of_a_repeated_id_is_linked(documents):
    found = near_duplicates(documents, work()).collect()
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in found if r.n_shingles), key=repr)
    nameless = [x for x in got if x[:2] == (None, None)]
    assert sorted(kept for *_, kept in nameless) == [False, True]
    assert [x for x in got if x not in nameless] == sorted([
        (1, 1, True), (5, 5, True), (5, 1, False), (6, 5, False), (7, 7, True), (7, 7, True), (None, 7, False),
        (12, 12, True), (13, 12, False)], key=repr)
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found if not r.n_shingles) == [
        (9, 9, True), (10, 10, True), (11, 11, True)]


def test_one_row_of_each_group_stays(documents):
    left = drop_near_duplicates(documents, work())
    assert left.columns == documents.columns
    rows = left.collect()
    assert sorted(r.doc_id for r in rows if r.doc_id) == [1, 5, 7, 9, 10, 11, 12]
    assert {r.text for r in rows if r.doc_id == 5} == {text(5)}
    assert [r.doc_id for r in rows if r.doc_id is None] == [None]
    assert drop_near_duplicates(documents.where("false"), work()).count() == 0
