"""Views for SQL users: equal to the dashboards, and never out of date."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from scholarlake.operators.privacy import masked_researchers
from scholarlake.plans import dashboards as D
from scholarlake.plans.refresh import STRATEGIC, operational
from scholarlake.plans.sql_views import count_view_rows, register_views
from scholarlake.schema import DATA_TABLES
from scholarlake.sources.tables import Portfolio
from tests import builders as B
from tests.conftest import normalise

DAY = dt.date(2026, 7, 1)


def test_views_equal_the_dashboards(spark, folder):
    names = register_views(spark, folder, DAY)
    assert len(set(names)) == 27
    p = Portfolio.load(spark, folder)
    dashboards = {**STRATEGIC, **operational(DAY), "event_enrolments": D.event_enrolments,
                  "active_project_headcount": D.active_project_headcount,
                  "masked_researchers": lambda p: masked_researchers(p.researcher),
                  "authorship": lambda p: p.authorship_pairs, "funder_project": lambda p: p.funder_project_pairs,
                  "researcher_lab": lambda p: p.researcher_lab_pairs}
    assert set(dashboards) | set(DATA_TABLES) == set(names)
    for name, made in dashboards.items():
        view, table = spark.table(name), made(p)
        assert view.columns == table.columns, name
        assert normalise(view.collect()) == normalise(table.collect()), name


@pytest.fixture
def stored(spark):
    folder = tempfile.mkdtemp(prefix="views-")
    for name, df in B.tables(spark, lab=[B.lab(1, "Optics", "Physics")], project=[B.project(1, "P")]).items():
        df.write.parquet(f"{folder}/{name}")
    return folder


def test_next_query_sees_a_change(spark, stored):
    names = register_views(spark, stored, DAY)

    def counts():
        return {row.view_name: row.row_count for row in count_view_rows(spark, names).collect() if row.row_count}

    assert counts() == {"lab": 1, "project": 1, "active_project_headcount": 1}
    B.frame(spark, "researcher", [B.researcher(1, "Ana", [1])]).write.mode("append").parquet(f"{stored}/researcher")
    B.frame(spark, "lab", [B.lab(2, "Acoustics", "Physics")]).write.mode("overwrite").parquet(f"{stored}/lab")
    assert counts() == {"lab": 1, "project": 1, "active_project_headcount": 1, "researcher": 1, "researcher_lab": 1,
                        "masked_researchers": 1}
    assert spark.sql("SELECT lab_name FROM lab").first()[0] == "Acoustics"
