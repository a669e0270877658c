"""Stored dashboard datasets.

Two support the change jobs (``active_project_headcount`` for registration,
``event_enrolments`` for enrolment), four form the strategic dashboard and
six the operational one. Each is a pure DataFrame function; the refresh jobs
in ``scholarlake.plans.refresh`` store them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.functions.measures import (
    authored,
    mean_of,
    papers_per_label,
    rank_desc,
    within_months,
)
from scholarlake.schema import FLAG_YES, STATUS_ACTIVE
from scholarlake.session import checkpoint_dir
from scholarlake.sources.tables import Portfolio

DEFAULT_STATUSES = ("A", "C", "P")


def active_project_headcount(p: Portfolio) -> DataFrame:
    """Member count of every status-A project (any flag), 0 when unstaffed."""
    heads = p.member_pairs.groupBy("project_id").agg(F.count("*").alias("participant_count"))
    return (p.project.where(F.col("status") == STATUS_ACTIVE)
            .select("project_id", "project_name", "status")
            .join(heads, "project_id", "left")
            .select("project_id", "project_name", "status",
                    F.coalesce("participant_count", F.lit(0)).cast("long")
                    .alias("participant_count")))


def event_enrolments(p: Portfolio) -> DataFrame:
    """Distinct enrolments naming an existing researcher and event."""
    return p.enrolments.select("researcher_id", "event_id")


def funder_investment_vs_output(p: Portfolio) -> DataFrame:
    """Per active funder name: budgets as the source's joins multiply them, and output.

    w(p) = sum over members of max(their authorships, 1), or 1 without
    members; total_invested = sum over funding links of budget x w(p), exact.
    publication_count = distinct papers of members of the funded projects.
    """
    auth = authored(p)
    per_author = auth.groupBy("researcher_id").agg(F.count("*").alias("k"))
    # Funding links come from project rows, so joins through them drop
    # memberships of missing projects.
    members = p.member_pairs
    weights = (members.join(per_author, "researcher_id", "left")
               .groupBy("project_id")
               .agg(F.sum(F.greatest(F.coalesce("k", F.lit(0)), F.lit(1))).alias("w")))
    active = p.funder.where(F.col("active") == FLAG_YES).select("funder_id", "funder_name")
    # The budget rides along the explode of the project's funder list.
    links = (p.project.select("project_id", "budget", F.explode("funder_ids").alias("funder_id"))
             .where(F.col("funder_id").isNotNull()).distinct()
             .join(active, "funder_id"))
    invested = (links.join(weights, "project_id", "left")
                .groupBy("funder_name")
                .agg(F.sum(F.col("budget") * F.coalesce("w", F.lit(1)).cast("decimal(20,0)"))
                     .cast("decimal(25,2)").alias("total_invested")))
    # By way of the researchers a funder pays: far fewer rows than the papers
    # of every project.
    paid = links.join(members, "project_id").select("funder_name", "researcher_id")
    papers = papers_per_label(paid, active.select("funder_name"), auth)
    return (invested.join(papers, "funder_name", "left")
            .select("funder_name", "total_invested",
                    F.coalesce("publication_count", F.lit(0)).cast("long")
                    .alias("publication_count")))


def area_productivity(p: Portfolio) -> DataFrame:
    """Per lab area: distinct researchers and their distinct papers, ranked."""
    people = (p.researcher_lab_pairs.join(p.lab.select("lab_id", "area"), "lab_id")
              .select("area", "researcher_id").distinct())
    heads = people.groupBy("area").agg(F.count("*").alias("researcher_count"))
    papers = (people.join(authored(p), "researcher_id")
              .groupBy("area").agg(F.count_distinct("publication_id").alias("publication_count")))
    per_area = (heads.join(papers, "area", "left")
                .select("area",
                        F.coalesce("publication_count", F.lit(0)).cast("long")
                        .alias("publication_count"),
                        F.col("researcher_count").cast("long")))
    return rank_desc(per_area, "publication_count").select(
        "area", "publication_count", "researcher_count", "rank")


def researcher_allocation(p: Portfolio, statuses=DEFAULT_STATUSES) -> DataFrame:
    """Distinct researchers per degree and project status among memberships."""
    projects = p.project.where(F.col("status").isin(*statuses)).select("project_id", "status")
    return (p.member_pairs.join(projects, "project_id")
            .join(p.researcher.select("researcher_id", "degree"), "researcher_id")
            .select("degree", "status", "researcher_id").distinct()
            .groupBy("degree", "status").agg(F.count("*").alias("researcher_count")))


def workload_vs_performance(p: Portfolio) -> DataFrame:
    """Mean score per researcher name and number of memberships.

    Memberships (any project status) are counted per researcher first, then
    joined to that researcher's evaluations, so nothing is multiplied.
    """
    counts = p.memberships.groupBy("researcher_id").agg(F.count("*").alias("project_count"))
    scores = p.evaluations.groupBy("researcher_id").agg(
        F.sum("score").alias("total"), F.count("*").alias("n"))
    return (counts.join(scores, "researcher_id")
            .join(p.researcher.select("researcher_id", "researcher_name"), "researcher_id")
            .groupBy("researcher_name", "project_count")
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
            .select("researcher_name", F.col("project_count").cast("long"),
                    mean_of("total", "n").alias("avg_score")))


def equipment_status(p: Portfolio) -> DataFrame:
    """Equipment count per active lab name and availability value as stored."""
    per_lab = p.equipment.groupBy("lab_id", "availability").agg(F.count("*").alias("n"))
    labs = p.lab.where(F.col("active") == FLAG_YES).select("lab_id", "lab_name")
    return (per_lab.join(labs, "lab_id")
            .groupBy("lab_name", "availability")
            .agg(F.sum("n").cast("long").alias("equipment_count")))


def projects_due(p: Portfolio, as_of: dt.date, months: int = 6) -> DataFrame:
    """Status-A funded projects ending within ``months`` of ``as_of``.

    One row per (project_name, end_date, funder_name), summing each funding
    link's project member count. Funders of any flag; null end dates are out.
    """
    due = (p.project.where((F.col("status") == STATUS_ACTIVE) &
                           within_months("end_date", as_of, months))
           .select("project_id", "project_name", "end_date"))
    heads = (p.member_pairs.join(due.select("project_id"), "project_id", "left_semi")
             .groupBy("project_id").agg(F.count("*").alias("m")))
    links = (p.funder_project_pairs.join(due, "project_id")
             .join(p.funder.select("funder_id", "funder_name"), "funder_id")
             .join(heads, "project_id", "left"))
    return (links.groupBy("project_name", "end_date", "funder_name")
            .agg(F.sum(F.coalesce("m", F.lit(0))).cast("long").alias("participant_count")))


def recent_reports(p: Portfolio, as_of: dt.date, days: int = 90) -> DataFrame:
    """Reports submitted since ``as_of`` - ``days`` (future dates included)."""
    since = F.date_sub(F.lit(as_of), days)
    per_id = (p.report.where(F.col("submitted_on") >= since)
              .groupBy("researcher_id", "project_id").agg(F.count("*").alias("n")))
    return (per_id.join(p.researcher.select("researcher_id", "researcher_name"), "researcher_id")
            .join(p.project.select("project_id", "project_name"), "project_id")
            .groupBy("researcher_name", "project_name")
            .agg(F.sum("n").cast("long").alias("report_count")))


def expiring_scholarships(p: Portfolio, as_of: dt.date, months: int = 3) -> DataFrame:
    """Scholarship holders' memberships in projects ending within ``months``.

    holder_project_count counts only such memberships of the same
    researcher_id, via an aggregate joined back (no unbounded window).
    """
    ending = (p.project.where(within_months("end_date", as_of, months))
              .select("project_id", "project_name", "end_date"))
    holders = (p.researcher.where(F.col("scholarship_type").isNotNull())
               .select("researcher_id", "researcher_name", "scholarship_type"))
    rows = (p.member_pairs.join(ending, "project_id").join(holders, "researcher_id"))
    counts = rows.groupBy("researcher_id").agg(F.count("*").alias("holder_project_count"))
    return rows.join(counts, "researcher_id").select(
        "researcher_name", "scholarship_type", "project_name", "end_date",
        F.col("holder_project_count").cast("long"))


def publication_collaboration(p: Portfolio) -> DataFrame:
    """Publications with two or more authors, their count and distinct degrees.

    Degrees are the authors' distinct non-null values, sorted in code-point
    order and joined by ', ' (null when none is non-null). collect_set is
    bounded by the number of distinct degree values, not by author count.
    """
    # Ids only through the shuffles; titles (up to 500 characters) are joined
    # to the qualifying publications at the end.
    auth = authored(p).join(p.researcher.select("researcher_id", "degree"), "researcher_id")
    grouped = (auth.groupBy("publication_id")
               .agg(F.count("*").alias("author_count"),
                    F.array_sort(F.collect_set("degree")).alias("degrees"))
               .where(F.col("author_count") >= 2))
    return grouped.join(p.publication.select("publication_id", "title"), "publication_id").select(
        "title", "author_count",
        F.when(F.size("degrees") > 0, F.array_join("degrees", ", ")).alias("degrees"))


def peer_performance(p: Portfolio) -> DataFrame:
    """Each researcher's mean score per lab area beside the peer mean of means.

    Peers share degree and area (a null degree is its own group); the peer
    mean is unweighted over (researcher, area) rows, self included, and is
    an aggregate joined back on (degree, area).
    """
    areas = (p.researcher_lab_pairs.join(p.lab.select("lab_id", "area"), "lab_id")
             .select("researcher_id", "area").distinct())
    scores = p.evaluations.groupBy("researcher_id").agg(
        F.sum("score").alias("total"), F.count("*").alias("n"))
    rows = (areas.join(scores, "researcher_id")
            .join(p.researcher.select("researcher_id", "researcher_name", "degree"),
                  "researcher_id")
            .select("researcher_name", "degree", "area",
                    mean_of("total", "n").alias("avg_score")))
    # Read by the peer means and by the final join: computed once.
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    peers = rows.groupBy("degree", "area").agg(
        F.avg("avg_score").alias("peer_avg_score"),
    ).select(F.col("degree").alias("peer_degree"), F.col("area").alias("peer_area"),
             "peer_avg_score")
    same_group = (F.col("degree").eqNullSafe(F.col("peer_degree")) &
                  (F.col("area") == F.col("peer_area")))
    # Few (degree, area) groups: a hash join on them would run in as many
    # tasks as groups, so the checked-small peer table is broadcast instead.
    return rows.join(peers, same_group).select(
        "researcher_name", "degree", "area", "avg_score", "peer_avg_score")
