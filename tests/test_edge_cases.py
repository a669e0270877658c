"""Edge cases of the analyses and views on small hand-built tables.

All names, e-mails and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from scholarlake.operators.privacy import masked_researchers
from scholarlake.plans import analyses as A
from scholarlake.plans import dashboards as D
from tests.builders import (
    equipment,
    evaluation,
    event,
    frame,
    funder,
    lab,
    portfolio,
    project,
    publication,
    report,
    researcher,
)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_namesakes_merge_by_name_but_not_per_id(spark):
    p = portfolio(
        spark,
        researcher=[researcher(1, "Ana"), researcher(2, "Ana"), researcher(3, "Bia")],
        publication=[publication(10, "T", [1, 2]), publication(11, "U", [3])],
        researcher_event=[{"researcher_id": 1, "event_id": 1}, {"researcher_id": 1, "event_id": 2},
                          {"researcher_id": 2, "event_id": 1}, {"researcher_id": 2, "event_id": 2},
                          {"researcher_id": 3, "event_id": 1}],
        sci_event=[event(1, "E1", 8), event(2, "E2", 0)],
        evaluation=[evaluation(1, 1, 1, 4), evaluation(2, 2, 1, 4), evaluation(3, 3, 1, 2)],
        project=[project(1, "P")])
    assert rows(A.publications_by_category(p)) == [("Ana", "Livro", 2), ("Bia", "Livro", 1)]
    # Threshold 5/3: both Ana ids (2 events) qualify as separate rows.
    assert rows(A.frequent_attendee_scores(p)) == [("Ana", 2, 4.0), ("Ana", 2, 4.0)]


def test_sole_author_in_two_labs_of_one_area(spark):
    p = portfolio(
        spark,
        researcher=[researcher(1, "Ana", labs=[1, 2])],
        lab=[lab(1, "L1", "Física"), lab(2, "L2", "Física")],
        publication=[publication(10, "Solo", [1])])
    assert rows(A.top_researcher_per_area(p)) == [("Física", "Ana", 2)]
    assert rows(A.cross_lab_publications(p)) == [("Solo", 2)]
    assert rows(D.publication_collaboration(p)) == []
    assert rows(D.area_productivity(p)) == [("Física", 1, 1, 1)]


def test_lab_with_equipment_and_no_members(spark):
    p = portfolio(
        spark,
        lab=[lab(1, "Vazio", "Química")],
        equipment=[equipment(1, "GPU X", 1, "Manutenção"), equipment(2, "gpu y", 1, "Manutenção")])
    assert rows(A.lab_equipment_summary(p)) == []
    assert rows(A.lab_staffing_and_maintenance(p)) == [("Vazio", 0, 2)]


def test_unstaffed_funded_expensive_project(spark):
    p = portfolio(
        spark,
        funder=[funder(1, "F")],
        project=[project(1, "Caro", budget="1000.00", funders=[1]),
                 project(2, "Barato", budget="10.00", funders=[1], active="N")],
        researcher=[researcher(1, "Ana")],
        researcher_project=[{"researcher_id": 1, "project_id": 2}],
        publication=[publication(10, "T", [1])])
    assert rows(A.costly_low_output_projects(p)) == [("Caro", __import__("decimal").Decimal("1000.00"), 0)]
    assert rows(A.funder_cost_per_publication(p)) == [("F", 10.0)]
    invested = rows(D.funder_investment_vs_output(p))
    assert invested == [("F", __import__("decimal").Decimal("1010.00"), 1)]
    heads = rows(D.active_project_headcount(p))
    assert heads == [(1, "Caro", "A", 0), (2, "Barato", "A", 1)]
    assert rows(A.active_project_degree_mix(p)) == [("Barato", "Doutorado", 1)]


def test_peer_mean_is_unweighted(spark):
    p = portfolio(
        spark,
        researcher=[researcher(1, "Ana", labs=[1]), researcher(2, "Bia", labs=[1])],
        lab=[lab(1, "L", "Bio")],
        evaluation=[evaluation(1, 1, 9, 5), evaluation(2, 1, 9, 5), evaluation(3, 1, 9, 5),
                    evaluation(4, 2, 9, 1), evaluation(4, 2, 9, 1)])
    assert rows(D.peer_performance(p)) == [("Ana", "Doutorado", "Bio", 5.0, 3.0),
                                           ("Bia", "Doutorado", "Bio", 1.0, 3.0)]


def test_zero_hour_events_and_keywords(spark):
    p = portfolio(
        spark,
        researcher=[researcher(1, "Ana", labs=[1])],
        lab=[lab(1, "L", "Bio")],
        sci_event=[event(1, "Zero", 0)],
        researcher_event=[{"researcher_id": 1, "event_id": 1}, {"researcher_id": 1, "event_id": 1}],
        equipment=[equipment(1, "gpu cluster", 1), equipment(2, "Sequenciador Z", 1)],
        publication=[publication(10, "T", [1, 99], publisher=None)])
    assert rows(A.event_participation_by_type(p)) == [("Ana", "Workshop", 1)]
    assert rows(A.event_hours(p)) == []
    assert rows(A.advanced_equipment_output(p)) == [("L", 1, 1)]


def test_date_windows_include_both_ends(spark):
    as_of = dt.date(2026, 8, 31)
    ends = [dt.date(2026, 8, 31), dt.date(2027, 2, 28), dt.date(2026, 8, 30),
            dt.date(2027, 3, 1), None]
    p = portfolio(
        spark,
        funder=[funder(1, "F", active="N")],
        project=[project(i + 1, f"P{i + 1}", funders=[1], end=e) for i, e in enumerate(ends)],
        researcher=[researcher(1, "Ana", scholarship="CNPq")],
        researcher_project=[{"researcher_id": 1, "project_id": i + 1} for i in range(5)])
    due = rows(D.projects_due(p, as_of))
    assert [r[0] for r in due] == ["P1", "P2"]
    assert rows(D.expiring_scholarships(p, as_of, months=6)) == [
        ("Ana", "CNPq", "P1", dt.date(2026, 8, 31), 2), ("Ana", "CNPq", "P2", dt.date(2027, 2, 28), 2)]


def test_recent_reports_cutoff(spark):
    as_of = dt.date(2026, 7, 1)
    p = portfolio(
        spark,
        researcher=[researcher(1, "Ana")], project=[project(1, "P")],
        report=[report(1, 1, 1, as_of - dt.timedelta(days=90)),
                report(2, 1, 1, as_of - dt.timedelta(days=91)),
                report(3, 1, 1, as_of + dt.timedelta(days=1))])
    assert rows(D.recent_reports(p, as_of)) == [("Ana", "P", 2)]


def test_masked_emails(spark):
    people = frame(spark, "researcher", [
        researcher(1, "A", email="alice@x.example"), researcher(2, "B", email="al@x.example"),
        researcher(3, "C", email="nobody"), {**researcher(4, "D"), "email": None},
        researcher(5, "E", email="ab@c@d")])
    got = {r.researcher_id: r.masked_email for r in masked_researchers(people).collect()}
    sep = "...\r\n@"
    assert got == {1: f"ali{sep}x.example", 2: f"al@{sep}x.example", 3: f"nob{sep}",
                   4: sep, 5: f"ab@{sep}c"}
    assert "workload_hours" not in masked_researchers(people).columns


def test_rank_ties_share_and_leave_gaps(spark):
    p = portfolio(
        spark,
        researcher=[researcher(i, n) for i, n in [(1, "A"), (2, "B"), (3, "C"), (4, "D")]],
        publication=[publication(10, "T1", [1, 2, 3]), publication(11, "T2", [1, 2]),
                     publication(12, "T3", [4], on=dt.date(2022, 12, 31))])
    assert rows(A.recent_publication_ranking(p)) == [("A", 2, 1), ("B", 2, 1), ("C", 1, 3)]
