"""Quality checks and the validated load on tables with planted faults.

The rows are made up for the test; each planted fault is named beside it.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from scholarlake.operators import loading
from scholarlake.operators import quality as Q
from scholarlake.operators.loading import load_research_tables
from tests.builders import evaluation, lab, project, publication, researcher, tables


def _faulty(spark):
    return tables(
        spark,
        lab=[lab(1, "L", "Bio"), lab(2, "X" * 256, "Bio")],                  # 2: name too long
        researcher=[
            researcher(1, "Ana", labs=[1, 7], email="same@x.example"),      # lab 7 missing
            researcher(2, "Bia", labs=[2], email="same@x.example"),         # e-mail taken by 1
            researcher(3, "Cid", labs=[1]), researcher(3, "Cid", labs=[1]),  # exact copy: kept once
            researcher(4, "Duo", email="d@x.example"),
            {**researcher(4, "Duo 2"), "email": "e@x.example"},             # key 4 on two rows
            {**researcher(5, "Eva"), "degree": None},                       # required null
        ],
        project=[project(1, "P")],
        evaluation=[evaluation(1, 1, 1, 6),                                  # out of range
                    evaluation(2, 5, 1, 3),                                  # researcher rejected
                    evaluation(3, 3, 1, 4), evaluation(3, 3, 1, 4)],         # copies: one row
        publication=[publication(10, "T", [1, 4, 9])],                       # 4 rejected, 9 missing
        researcher_project=[{"researcher_id": 3, "project_id": 1},
                            {"researcher_id": 3, "project_id": 1},
                            {"researcher_id": 3, "project_id": 2}],          # project 2 missing
    )


def test_checks_find_planted_faults(spark):
    t = _faulty(spark)
    required = {tuple(r) for r in Q.check_required_fields(t).collect()}
    assert ("researcher", "degree", 5) in required
    dups = {(r.relation, r.id_1, r.id_2, r.copies) for r in Q.check_duplicate_keys(t).collect()}
    assert ("researcher", 4, None, 2) in dups and ("researcher", 3, None, 2) in dups
    assert ("evaluation", 3, None, 2) in dups and ("researcher_project", 3, 1, 2) in dups
    emails = {tuple(r) for r in Q.check_duplicate_emails(t["researcher"]).collect()}
    # Rows are counted, so the delivered copy of researcher 3 repeats its address too.
    assert emails == {("same@x.example", 2), ("r3@uni.example", 2)}
    orphans = {tuple(r) for r in Q.check_orphans(t).collect()}
    assert {("researcher.lab_ids", 1, 7), ("publication.author_ids", 10, 9),
            ("researcher_project.project_id", 3, 2)} <= orphans
    assert {tuple(r) for r in Q.check_score_range(t["evaluation"]).collect()} == {(1, 6)}
    limits = {tuple(r) for r in Q.check_field_limits(t).collect()}
    assert limits == {("lab", "lab_name", 2, 256)}


def test_load_rejects_with_first_reason_and_cascades(spark):
    t = _faulty(spark)
    out = tempfile.mkdtemp(prefix="load-")
    q = {tuple(r) for r in load_research_tables(t, out).collect()}
    assert ("researcher", 5, None, "required") in q
    assert ("lab", 2, None, "limit") in q
    assert ("evaluation", 1, None, "range") in q
    assert ("researcher", 4, None, "duplicate_key") in q
    assert ("researcher", 2, None, "duplicate_email") in q
    assert ("evaluation", 2, None, "orphan") in q
    assert ("researcher_lab", 1, 7, "orphan") in q
    assert ("researcher_lab", 2, 2, "orphan") in q
    assert ("authorship", 10, 4, "orphan") in q and ("authorship", 10, 9, "orphan") in q
    assert ("researcher_project", 3, 2, "orphan") in q
    assert ("researcher", 1, None, "duplicate_email") not in q
    clean = lambda name: spark.read.parquet(f"{out}/clean/{name}")
    assert sorted(r.researcher_id for r in clean("researcher").collect()) == [1, 3]
    assert [tuple(r) for r in clean("authorship").collect()] == [(10, 1)]
    assert clean("researcher_project").count() == 1
    assert sorted(r.evaluation_id for r in clean("evaluation").collect()) == [3]
    # A rerun replaces the output with the same result.
    again = {tuple(r) for r in load_research_tables(t, out).collect()}
    assert again == q


def test_rows_are_read_once_to_decide_them(spark):
    rows = tables(spark)["publication"]
    for stored in (None, spark.range(1).select(F.col("id").alias("publication_id"))):
        plan = loading._decide_rows(rows, "publication", stored)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ExistingRDD[publication_id") == 1


def test_orphans_among_copies_repeated_keys_and_nulls(spark):
    t = tables(
        spark, researcher=[researcher(1, "Ana")], project=[project(1, "P")],
        evaluation=[evaluation(1, 9, 1, 3), evaluation(1, 9, 1, 3),          # copies of one orphan
                    evaluation(2, 9, 1, 3), evaluation(2, 1, 1, 3),          # key 2 on two rows, one an orphan
                    evaluation(3, 1, 9, 3), evaluation(4, 1, None, 3),
                    evaluation(None, 1, 1, 3), evaluation(None, 9, 1, 4), evaluation(5, 1, 1, 3)])
    out = tempfile.mkdtemp(prefix="load-")
    assert sorted(map(tuple, load_research_tables(t, out).collect()), key=repr) == sorted([
        ("evaluation", 1, None, "orphan"), ("evaluation", 2, None, "duplicate_key"), ("evaluation", 3, None, "orphan"),
        ("evaluation", 4, None, "required"), ("evaluation", None, None, "required")], key=repr)
    assert [r.evaluation_id for r in spark.read.parquet(f"{out}/clean/evaluation").collect()] == [5]


def test_type_check_finds_values_that_do_not_fit(spark):
    # Made-up incoming batch with text-typed columns, as a front-end export delivers it.
    batch = spark.createDataFrame(
        [("1", "P", "12.50", "2024-02-30", "A"),
         ("2", "Q", "12345678901234.00", "2024-02-28", "AB"),
         ("x", "R", "abc", "2024-03-01", None)],
        "project_id string, project_name string, budget string, start_date string, status string")
    got = {(r.row_key, r.column_name, r.reason) for r in Q.check_types(batch, "project").collect()}
    assert got == {("1", "start_date", "type"), ("2", "budget", "type"), ("2", "status", "limit"),
                   ("x", "project_id", "type"), ("x", "budget", "type")}


def test_typed_scan_rejects_missing_and_mistyped_columns(spark):
    import pytest
    from scholarlake.sources.tables import SchemaMismatch, read_table
    folder = tempfile.mkdtemp(prefix="schema-")
    spark.createDataFrame([(1, "L", "U")], "lab_id long, lab_name string, university string") \
        .write.parquet(f"{folder}/missing")
    spark.createDataFrame([("1", "L", "U", "A", "S")],
                          "lab_id string, lab_name string, university string, area string, "
                          "active string").write.parquet(f"{folder}/mistyped")
    with pytest.raises(SchemaMismatch, match="missing column area"):
        read_table(spark, f"{folder}/missing", "lab")
    with pytest.raises(SchemaMismatch, match="column lab_id is string"):
        read_table(spark, f"{folder}/mistyped", "lab")
