"""Versioned publishing, row diffs, refresh jobs and audience extracts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from scholarlake.plans import dashboards as D
from scholarlake.plans import refresh as R
from scholarlake.sources.clustered import write_clustered_tables
from scholarlake.sources.store import complete_versions, publish, read_current, row_diff
from scholarlake.sources.tables import Portfolio, read_tables
from tests.conftest import data_dir, normalise


def test_readers_see_only_complete_versions(spark):
    root = tempfile.mkdtemp(prefix="store-")
    publish(spark.range(3), root, "v", "0001")
    publish(spark.range(5), root, "v", "0002")
    os.remove(f"{root}/v/version=0002/_SUCCESS")  # a refresh that stopped mid-way
    assert complete_versions(spark, root, "v") == ["0001"]
    assert read_current(spark, root, "v").count() == 3


def test_row_diff_law(spark):
    old = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k long, v string")
    new = spark.createDataFrame([(1, "a"), (2, None), (3, "z"), (4, "d")], "k long, v string")
    diff = row_diff(old, new)
    deletes = diff.where("change = 'delete'").drop("change")
    inserts = diff.where("change = 'insert'").drop("change")
    rebuilt = old.exceptAll(deletes).unionByName(inserts)
    assert sorted(rebuilt.collect()) == sorted(new.collect())
    assert diff.count() == 3


def test_refresh_counts_match_views_and_restart_finishes(spark):
    p = Portfolio.load(spark, data_dir("sf0.01"))
    root = tempfile.mkdtemp(prefix="dash-")
    as_of = dt.date(2026, 7, 1)
    first = dict(R.refresh_operational_dashboards(p, root, as_of).collect())
    assert first["projects_due"] == D.projects_due(p, as_of).count()
    assert first["peer_performance"] == D.peer_performance(p).count()
    os.remove(f"{root}/recent_reports/version=20260701-0/_SUCCESS")  # stopped before this view
    again = dict(R.refresh_operational_dashboards(p, root, as_of).collect())
    assert again == first


def test_extracts_hold_only_granted_data(spark):
    p = Portfolio.load(spark, data_dir("sf0.01"))
    base = tempfile.mkdtemp(prefix="extract-")
    for audience, expected in [
            ("manager", {"funder_investment_vs_output", "area_productivity",
                         "researcher_allocation", "workload_vs_performance",
                         "equipment_status", "masked_researchers"}),
            ("coordinator", {"researcher", "project", "equipment", "report", "evaluation",
                             "researcher_project", "researcher_lab"}),
            ("auditor", {"publication", "project"})]:
        location = f"{base}/{audience}"
        counts = dict(R.publish_extract(p, audience, location).collect())
        assert set(counts) == expected == set(os.listdir(location))
    auditor_project = spark.read.parquet(f"{base}/auditor/project")
    assert auditor_project.columns == ["project_id", "project_name", "start_date", "end_date",
                                       "status"]
    assert "author_ids" not in spark.read.parquet(f"{base}/auditor/publication").columns
    assert "funder_ids" not in spark.read.parquet(f"{base}/coordinator/project").columns
    masked = spark.read.parquet(f"{base}/manager/masked_researchers")
    assert "email" not in masked.columns and "workload_hours" not in masked.columns
    assert spark.read.parquet(f"{base}/coordinator/evaluation").count() == p.evaluation.count()


def test_clustered_tables_keep_every_row(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    out = tempfile.mkdtemp(prefix="clustered-")
    counts = {r.table_name: r.row_count for r in write_clustered_tables(t, out).collect()}
    assert counts["evaluation"] == t["evaluation"].count()
    assert counts["project"] == t["project"].count()
    statuses = {n for n in os.listdir(f"{out}/project") if n.startswith("status=")}
    assert "status=A" in statuses


def test_stored_relations_give_the_same_views(spark):
    from scholarlake.plans.refresh import STRATEGIC, operational
    p = Portfolio(read_tables(spark, data_dir("odd")))
    stored = p.materialized(tempfile.mkdtemp(prefix="relations-"))
    views = {**STRATEGIC, **operational(dt.date(2026, 7, 1)),
             "active_project_headcount": D.active_project_headcount,
             "event_enrolments": D.event_enrolments}
    for name, fn in views.items():
        assert normalise(fn(stored).collect()) == normalise(fn(p).collect()), name


def test_clustered_files_cover_disjoint_date_ranges(spark):
    import pyarrow.parquet as pq
    t = read_tables(spark, data_dir("sf0.01"))
    out = tempfile.mkdtemp(prefix="clustered-")
    write_clustered_tables({"publication": t["publication"]}, out, files=8).collect()
    ranges = []
    for name in sorted(os.listdir(f"{out}/publication")):
        if not name.endswith(".parquet"):
            continue
        dates = pq.read_table(f"{out}/publication/{name}", columns=["published_on"]).column(0)
        values = [d for d in dates.to_pylist() if d is not None]
        if values:
            assert values == sorted(values)  # sorted within the file too
            ranges.append((values[0], values[-1]))
    assert len(ranges) > 1
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
