"""Jobs that run again: refreshes replace, stopped runs resume, changed files are checked."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from scholarlake.operators.rows import load_rows
from scholarlake.plans import refresh
from scholarlake.sources.store import publish, read_current
from scholarlake.sources.tables import Portfolio, SchemaMismatch, read_table, read_tables
from tests import builders as B

DAY = dt.date(2026, 7, 1)


def test_second_refresh_on_one_date_shows_changed_tables(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    rows = {"lab": [B.lab(1, "L", "A")], "equipment": [B.equipment(1, "E", 1)]}
    refresh.refresh_dashboards(B.portfolio(spark, **rows), root, DAY, ["equipment_status"])
    assert read_current(spark, root, "equipment_status").count() == 1
    refresh.refresh_dashboards(B.portfolio(spark, lab=rows["lab"]), root, DAY, ["equipment_status"])
    assert read_current(spark, root, "equipment_status").count() == 0


def test_run_ten_follows_run_nine(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    for run in (9, 10):
        publish(spark.range(run), root, "v", f"20260701-{run}")
    assert read_current(spark, root, "v").count() == 10


def test_schema_is_checked_again_after_a_rewrite_and_in_every_file(spark):
    path = tempfile.mkdtemp(prefix="schema-") + "/lab.parquet"
    labs = B.frame(spark, "lab", [B.lab(1, "L", "A")])
    labs.write.parquet(path)
    assert read_table(spark, path, "lab").count() == 1
    labs.drop("area").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column area in "):
        read_table(spark, path, "lab")
    labs.drop("area").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column area"):
        read_table(spark, path, "lab")


def test_refused_row_does_not_claim_its_email(spark):
    rows = [B.researcher(1, "A", email="a@uni.example", degree=None),
            B.researcher(2, "B", email="a@uni.example")]
    batch = B.frame(spark, "researcher", rows).selectExpr("*", "researcher_id AS seq")
    accepted, rejected = load_rows(B.tables(spark), "researcher", batch, "seq")
    assert [r.researcher_id for r in accepted.collect()] == [2]
    assert [(r.researcher_id, r.reason) for r in rejected.collect()] == [(1, "required")]


def test_portfolio_reads_partitioned_tables(spark):
    folder = tempfile.mkdtemp(prefix="layout-")
    for name, df in B.tables(spark, project=[B.project(1, "P"), B.project(2, "Q", status="C")]).items():
        (df.write.partitionBy("status") if name == "project" else df.write).parquet(f"{folder}/{name}")
    assert Portfolio.load(spark, folder).project.count() == 2
