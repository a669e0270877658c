"""Analyses about researchers as people: yearly-review profiles and teams found in joint work."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.operators.components import connected_components
from scholarlake.sources.tables import Portfolio


def _joint_work(p: Portfolio) -> DataFrame:
    """(a, b, n) for every two researchers a < b with n common publications."""
    first, second = (p.authorships.withColumnRenamed("researcher_id", c) for c in "ab")
    return first.join(second, "publication_id").where("a < b").groupBy("a", "b").agg(F.count("*").alias("n"))


def researcher_profiles(p: Portfolio) -> DataFrame:
    """One row per researcher with what they did in every part of the portfolio.

    Each measure is totalled per researcher before it is joined, so none
    multiplies another. Links, reports and evaluations that name a missing
    row are ignored. Idle people have zeros and a null mean score.
    """
    known = p.project.select("project_id")
    each = F.explode(F.array("a", "b")).alias("researcher_id")
    scored = p.evaluations.join(known, "project_id", "left_semi")
    hours = p.enrolments.join(p.sci_event.select("event_id", "event_hours"), "event_id")

    def per_researcher(rows: DataFrame, **measures: Column) -> DataFrame:
        return rows.groupBy("researcher_id").agg(*(m.alias(name) for name, m in measures.items()))

    measures = [
        per_researcher(p.memberships, project_count=F.count("*")),
        per_researcher(p.lab_links, lab_count=F.count("*")),
        per_researcher(p.authorships, publication_count=F.count("*")),
        per_researcher(_joint_work(p).select(each), coauthor_count=F.count("*")),
        per_researcher(hours, event_hours=F.sum("event_hours")),
        per_researcher(p.report.join(known, "project_id", "left_semi"), report_count=F.count("*")),
        per_researcher(scored, evaluation_count=F.count("*"), avg_score=F.avg("score")),
    ]
    people = p.researcher.select("researcher_id", "researcher_name")
    joined = reduce(lambda left, right: left.join(right, "researcher_id", "left"), measures, people)
    return joined.fillna(0, [c for c in joined.columns if c.endswith(("_count", "_hours"))])


def collaboration_groups(p: Portfolio, work_dir: str, joint: int = 2) -> DataFrame:
    """Teams that no table records: researchers tied by at least ``joint`` common publications.

    A group holds everyone whom ties connect, directly or through others, and
    is named by its lowest researcher_id. People without a tie are absent.
    """
    ties = _joint_work(p).where(F.col("n") >= joint).select("a", "b")
    found = connected_components(ties, work_dir)
    sizes = found.groupBy("component").agg(F.count("*").alias("group_size"))
    return found.join(sizes, "component").select(
        F.col("node").alias("researcher_id"), F.col("component").alias("group_id"), "group_size")
