"""Row-level helpers: defaults, ids, insert/update/delete, rule chains, bulk load.

All rows are made up for the tests.
"""

from __future__ import annotations


from pyspark.sql import functions as F

from scholarlake.operators import rows as R
from tests.builders import frame, lab, project, researcher, tables


def test_defaults_fill_only_omitted_columns(spark):
    given = spark.createDataFrame([(1, "P", None)], "project_id long, project_name string, active string")
    row = R.apply_defaults(given, "project").collect()[0]
    assert row.status == "A" and row.active is None and row.end_date is None


def test_ids_continue_from_highest_and_keep_supplied(spark):
    existing = frame(spark, "lab", [lab(5, "L", "A")])
    batch = spark.createDataFrame([(None, 30), (9, 10), (None, 20)], "lab_id long, seq long")
    got = sorted((r.seq, r.lab_id) for r in R.assign_ids(batch, existing, "lab_id", "seq").collect())
    assert got == [(10, 9), (20, 10), (30, 11)]


def test_insert_update_delete(spark):
    labs = frame(spark, "lab", [lab(1, "L1", "A"), lab(2, "L2", "B")])
    new = spark.createDataFrame([("L3", "U", "C", 7)], "lab_name string, university string, area string, seq long")
    grown = R.insert_rows(labs, new, "lab", order_col="seq")
    assert sorted((r.lab_id, r.active) for r in grown.collect()) == [(1, "S"), (2, "S"), (3, "S")]
    keys = spark.createDataFrame([(2,)], "lab_id long")
    updated = R.update_where(grown, keys, "lab_id", {"active": "N"})
    assert sorted((r.lab_id, r.active) for r in updated.collect()) == [(1, "S"), (2, "N"), (3, "S")]
    assert sorted(r.lab_id for r in R.delete_where(updated, keys, "lab_id").collect()) == [1, 3]


def test_classify_takes_first_failing_rule(spark):
    reqs = spark.createDataFrame([(1, None), (2, 5), (3, 50)], "request_seq long, v int")
    got = R.classify(reqs, [("missing", F.col("v").isNull()), ("big", F.col("v") > 10)])
    assert sorted(tuple(r) for r in got.collect()) == [(1, False, "missing"), (2, True, None),
                                                      (3, False, "big")]


def test_load_rows_validates_a_batch(spark):
    t = tables(spark, researcher=[researcher(1, "Ana", email="a@x.example")],
               project=[project(1, "P")], lab=[lab(1, "L", "A")])
    batch = spark.createDataFrame(
        [(10, "Bia", "b@x.example", "Mestrado", 20),
         (11, "Cid", "a@x.example", "Mestrado", 20),       # e-mail already held
         (12, "Dan", "d@x.example", None, 20),             # required degree missing
         (13, "Eva", "b@x.example", "Mestrado", 20)],      # e-mail taken earlier in the batch
        "seq long, researcher_name string, email string, degree string, workload_hours int")
    accepted, rejected = R.load_rows(t, "researcher", batch, "seq")
    assert [(r.researcher_id, r.active) for r in accepted.collect()] == [(2, "S")]
    assert sorted((r.seq, r.reason) for r in rejected.collect()) == [
        (11, "duplicate_email"), (12, "required"), (13, "duplicate_email")]
