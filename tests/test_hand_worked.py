"""Results worked out by hand for one small portfolio (all names made up).

Ana (1) and Bia (2) work in lab 1, Caio (3) in lab 2. Ana wrote papers 1, 2
and 3, Bia paper 1, Caio paper 3. Project 1 (Ana, Bia) costs 100, project 2
(Ana) costs 50; funder 1 pays both and funder 2 the second. Ana attended 8 and 4 hours, Bia an event
that gives none.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from scholarlake.plans import analyses as A
from scholarlake.plans import dashboards as D
from tests import builders as B


@pytest.fixture(scope="module")
def p(spark):
    day = dt.date
    return B.portfolio(
        spark,
        lab=[B.lab(1, "L1", "Física"), B.lab(2, "L2", "Química"), B.lab(3, "L3", "Química")],
        researcher=[B.researcher(1, "Ana", [1]), B.researcher(2, "Bia", [1], scholarship="CNPq"),
                    B.researcher(3, "Caio", [2], degree="Mestrado")],
        funder=[B.funder(1, "F1"), B.funder(2, "F2")],
        project=[B.project(1, "P1", "100.00", funders=[1]), B.project(2, "P2", "50.00", funders=[1, 2])],
        researcher_project=[{"researcher_id": r, "project_id": q} for r, q in ((1, 1), (2, 1), (1, 2))],
        publication=[B.publication(1, "T1", [1, 2], on=day(2023, 1, 1)), B.publication(2, "T2", [1], on=day(2023, 5, 1)),
                     B.publication(3, "T3", [1, 3], on=day(2024, 1, 1))],
        evaluation=[B.evaluation(1, 1, 1, 5), B.evaluation(2, 1, 2, 4), B.evaluation(2, 1, 2, 4), B.evaluation(3, 2, 1, 2)],
        sci_event=[B.event(1, "V1", 8), B.event(2, "V2", 0), B.event(3, "V3", 4)],
        researcher_event=[{"researcher_id": r, "event_id": e} for r, e in ((1, 1), (1, 3), (1, 3), (2, 2), (9, 1))],
        equipment=[B.equipment(1, "E1", 1, "Manutenção"), B.equipment(2, "E2", 1)])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cumulative_publications(p):
    assert rows(A.cumulative_publications(p)) == [
        ("Ana", 2023, 2, 2), ("Ana", 2024, 1, 3), ("Bia", 2023, 1, 1), ("Caio", 2024, 1, 1)]


def test_top_researcher_per_area(p):
    assert rows(A.top_researcher_per_area(p)) == [("Física", "Ana", 3), ("Química", "Caio", 1)]


def test_lab_staffing_and_maintenance(p):
    # One instrument in maintenance, counted once for each of two members.
    assert rows(A.lab_staffing_and_maintenance(p)) == [("L1", 2, 2), ("L2", 1, 0), ("L3", 0, 0)]


def test_funder_cost_per_publication(p):
    # Project 1 has 4 credits (100 / 4 = 25), project 2 has 3 (50 / 3).
    got = {r[0]: float(r[1]) for r in A.funder_cost_per_publication(p).collect()}
    assert got == pytest.approx({"F1": (25 + 50 / 3) / 2, "F2": 50 / 3}, abs=0.01)


def test_funder_investment_vs_output(p):
    # Budgets count once per authorship of a member: 100 x 4 + 50 x 3.
    assert rows(D.funder_investment_vs_output(p)) == [("F1", Decimal("550.00"), 3), ("F2", Decimal("150.00"), 3)]


def test_busy_researcher_scores(p):
    # Two memberships times two evaluations.
    assert [(r[0], r[1], float(r[2])) for r in A.busy_researcher_scores(p).collect()] == [("Ana", 4, 4.5)]


def test_lab_equipment_summary(p):
    # Two instruments, one of them available, counted once for each of two members.
    assert rows(A.lab_equipment_summary(p)) == [("L1", "Física", 4, 2)]


def test_project_researcher_scores(p):
    assert rows(A.project_researcher_scores(p)) == [("P1", "Ana", 5.0, 1), ("P1", "Bia", 2.0, 1), ("P2", "Ana", 4.0, 1)]


def test_funder_portfolio(p):
    assert rows(A.funder_portfolio(p)) == [("F1", 2, Decimal("150.00")), ("F2", 1, Decimal("50.00"))]


def test_score_vs_project_mean(p):
    day = dt.date(2024, 1, 1)
    assert rows(A.score_vs_project_mean(p)) == [
        ("Ana", "P1", 5, day, 3.5), ("Ana", "P2", 4, day, 4.0), ("Bia", "P1", 2, day, 3.5)]


def test_event_hours_and_enrolments(p):
    assert rows(A.event_hours(p)) == [("Ana", 12)]
    assert rows(D.event_enrolments(p)) == [(1, 1), (1, 3), (2, 2)]


def test_funder_impact_ranking(p):
    # Members' papers: Ana 3 and Bia 1 on project 1, Ana 3 on project 2.
    assert rows(A.funder_impact_ranking(p)) == [("F1", 7, 1), ("F2", 3, 2)]


def test_scholarship_performance(p):
    assert rows(A.scholarship_performance(p)) == [
        ("Doutorado", "Bolsista", 1, 2.0), ("Doutorado", "Não Bolsista", 1, 4.5)]


def test_allocation_and_workload(p):
    assert rows(D.researcher_allocation(p)) == [("Doutorado", "A", 2)]
    assert rows(D.workload_vs_performance(p)) == [("Ana", 2, 4.5), ("Bia", 1, 2.0)]


def test_equipment_status(p):
    assert rows(D.equipment_status(p)) == [("L1", "Disponível", 1), ("L1", "Manutenção", 1)]


def test_publication_collaboration(p):
    assert rows(D.publication_collaboration(p)) == [("T1", 2, "Doutorado"), ("T3", 2, "Doutorado, Mestrado")]
