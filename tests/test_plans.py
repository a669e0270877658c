"""Plans stay JVM-side and never pair every row with every row."""

from __future__ import annotations

import pytest
from scholarlake.plans import analyses, dashboards
from scholarlake.sources.tables import Portfolio
from tests.builders import funder, portfolio, project, publication, researcher, tables
from tests.conftest import data_dir

ANALYSES = [n for n in dir(analyses) if not n.startswith("_") and callable(getattr(analyses, n))
            and getattr(analyses, n).__module__ == analyses.__name__]
VIEWS = ["active_project_headcount", "event_enrolments", "funder_investment_vs_output",
         "area_productivity", "researcher_allocation", "workload_vs_performance",
         "equipment_status", "publication_collaboration", "peer_performance"]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_plan(spark, name):
    p = Portfolio.load(spark, data_dir("sf0.001"))
    plan = _plan(getattr(analyses, name)(p))
    assert not [f for f in FORBIDDEN if f in plan]


@pytest.mark.parametrize("name", VIEWS)
def test_view_plan(spark, name):
    p = Portfolio.load(spark, data_dir("sf0.001"))
    plan = _plan(getattr(dashboards, name)(p))
    assert not [f for f in FORBIDDEN if f in plan]


def test_scans_read_only_needed_columns(spark):
    p = Portfolio.load(spark, data_dir("sf0.001"))
    df = dashboards.recent_reports(p, __import__("datetime").date(2026, 7, 1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The report body (up to 30,000 characters) is never read.
    assert "body" not in plan
    assert "PushedFilters: [IsNotNull(submitted_on), GreaterThanOrEqual(submitted_on" in plan


def _joined_rows(plan) -> list[int]:
    """Rows that each join of a plan made when it ran."""
    name, children = plan.nodeName(), plan.children()
    inner = [children.apply(i) for i in range(children.size())]
    if name == "AdaptiveSparkPlan":
        inner.append(plan.executedPlan())
    elif name.endswith("QueryStage"):
        inner.append(plan.plan())
    own = [plan.metrics().apply("numOutputRows").value()] if "Join" in name else []
    return own + [n for child in inner for n in _joined_rows(child)]


def test_prolific_author_with_many_funders_makes_no_row_per_paper_and_funder(spark):
    p = portfolio(
        spark,
        funder=[funder(i, f"F{i:03}") for i in range(100)],
        project=[project(1, "P", funders=range(100))],
        researcher=[researcher(1, "Ana"), researcher(2, "Bia")],
        researcher_project=[{"researcher_id": r, "project_id": 1} for r in (1, 2)],
        publication=[publication(i, f"T{i}", [1, 2] if i % 2 else [1]) for i in range(500)])
    df = dashboards.funder_investment_vs_output(p)
    assert {(r["funder_name"], r["publication_count"]) for r in df.collect()} == {
        (f"F{i:03}", 500) for i in range(100)}
    joined = _joined_rows(df._jdf.queryExecution().executedPlan())
    assert 0 < max(joined) < 5000
