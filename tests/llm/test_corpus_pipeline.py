"""The corpus pipeline, stage by stage and as a whole. All texts, insults and keys are made up for the tests."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline as P

WORDS = [f"{a}{b}" for a in "ri sto clou am fie qui nor pa lan cop".split() for b in "ver ne d ber ld et th per tern".split()]
ITEM = "the seventh moon of the painted giant turns once in every forty days"
KEY = "AKIA" + "Q7Z2M9K4X1B8V5N3"


def prose(seed: int, n: int = 80) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="corpus-")
    bad = " grumbok zulfrat" * 3 + " vexnorp"  # made-up words stand in for insults
    rows = [(k, prose(k)) for k in range(200)] + [(k, prose(k) + bad) for k in range(200, 260)]
    rows += [(300, prose(1)), (301, f"{prose(301)} {ITEM} {prose(302)}"), (302, f"Paris {prose(303)}"),
             (303, f"{prose(304)} key {KEY} {prose(305)}"), (304, None), (305, "")]
    rows += [(None, prose(400)), (None, prose(2)), (None, prose(401) + bad), (None, f"{prose(402)} {ITEM}")]
    spark.createDataFrame([(i, t, len(t or ""), "a", 5) for i, t in rows],
                          "doc_id long, text string, n_chars long, _spans string, fault int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 200), int(k >= 200)) for k in range(100, 230)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, "Paris")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def lost(before, after):
    """Ids and how many rows without one a stage drops; its columns must stay."""
    assert after.columns == before.columns and after.schema == before.schema
    old, new = ([r.doc_id for r in df.select("doc_id").collect()] for df in (before, after))
    return {i for i in old if i is not None} - set(new), old.count(None) - new.count(None)


def test_faulty_documents_go(spark, documents, folder):
    gone, nameless = lost(documents, P.reject_faulty(spark, documents, folder))
    assert nameless == 1 and len(gone & set(range(200, 260))) >= 57 and len(gone - set(range(200, 260))) <= 2


def test_one_of_each_group_stays(spark, documents, folder):
    gone, nameless = lost(documents, P.drop_near_duplicates(spark, documents, folder))
    assert 300 in gone and 1 not in gone and nameless == 1


def test_benchmark_passages_go_but_single_words_stay(spark, documents, folder):
    assert lost(documents, P.drop_benchmark_leaks(spark, documents, folder)) == ({301}, 1)


def test_secrets_are_blanked_out(spark, documents, folder):
    clean = P.redact_secrets(spark, documents, folder)
    assert lost(documents, clean) == (set(), 0)
    row = clean.where("doc_id = 303").first()
    assert KEY not in row.text and "[SECRET]" in row.text and row.n_chars == len(row.text) and row._spans == "a"
    assert clean.where("doc_id = 7").first().text == prose(7)


def test_all_stages_together(spark, folder):
    packed = P.run(spark, folder).collect()
    ids = {r.doc_id for r in packed}
    assert not ids & {300, 301} and {1, 302, 303} <= ids
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048


def test_empty_tables(spark, documents, folder):
    for _, stage in P.STAGES:
        assert stage(spark, documents.where("false"), folder).count() == 0
