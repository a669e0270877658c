"""The twenty portfolio analyses.

Each function takes a ``Portfolio`` and returns a lazy DataFrame with the
documented columns. Common semantics:

* links are distinct pairs, and links or references to missing ids are
  ignored (a query only follows the references it needs);
* an evaluation_id counts once;
* text compares exactly as stored, so spelling variants form their own
  groups, and rows keyed by a name merge namesakes.

Several analyses report counts that are defined over joins that multiply
rows (a lab's equipment count times its headcount, a
researcher's memberships times evaluations). Those numbers are kept, but
computed from per-id aggregates multiplied together, never by materialising
the multiplied join: the product of two per-id counts costs one row per id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.functions.measures import (
    authored,
    authorship_counts,
    mean_of,
    project_credits,
    rank_desc,
    top_per_group,
)
from scholarlake.schema import AVAILABLE, FLAG_YES, MAINTENANCE, STATUS_ACTIVE
from scholarlake.sources.tables import Portfolio



PARTS = 16  # keys that a project's evaluations are dealt over where they join


def _names(p: Portfolio, *cols: str) -> DataFrame:
    return p.researcher.select("researcher_id", *cols)


def lab_equipment_summary(p: Portfolio) -> DataFrame:
    """Equipment and available-equipment counts per active lab name and area.

    As the source computes them, both counts are multiplied by the lab's
    member count: per lab, items x members and available x members, summed
    over namesake labs. Labs without equipment or without members drop out.
    Equipment's own active flag is ignored.
    """
    items = p.equipment.groupBy("lab_id").agg(
        F.count("*").alias("items"),
        F.count_if(F.col("availability") == AVAILABLE).alias("avail"))
    members = p.researcher_lab_pairs.groupBy("lab_id").agg(F.count("*").alias("members"))
    labs = p.lab.where(F.col("active") == FLAG_YES).select("lab_id", "lab_name", "area")
    per_lab = labs.join(items, "lab_id").join(members, "lab_id")
    return per_lab.groupBy("lab_name", "area").agg(
        F.sum(F.col("items") * F.col("members")).cast("long").alias("equipment_count"),
        F.sum(F.col("avail") * F.col("members")).cast("long").alias("available_count"))


def publications_by_category(p: Portfolio) -> DataFrame:
    """Authorships per researcher name and publication category."""
    per_id = authored(p, "category").groupBy("researcher_id", "category").agg(
        F.count("*").alias("n"))
    return (per_id.join(_names(p, "researcher_name"), "researcher_id")
            .groupBy("researcher_name", "category")
            .agg(F.sum("n").cast("long").alias("publication_count")))


def event_participation_by_type(p: Portfolio) -> DataFrame:
    """Event enrolments per researcher name and event type."""
    events = p.sci_event.select("event_id", "event_type")
    per_id = (p.researcher_event.select("researcher_id", "event_id").distinct()
              .join(events, "event_id")
              .groupBy("researcher_id", "event_type").agg(F.count("*").alias("n")))
    return (per_id.join(_names(p, "researcher_name"), "researcher_id")
            .groupBy("researcher_name", "event_type")
            .agg(F.sum("n").cast("long").alias("event_count")))


def project_researcher_scores(p: Portfolio) -> DataFrame:
    """Mean score and evaluation count per project name and researcher name.

    Membership in the project is not required; out-of-range scores count.
    """
    per_id = p.evaluations.groupBy("researcher_id", "project_id").agg(
        F.sum("score").alias("total"), F.count("*").alias("n"))
    named = (per_id.join(_names(p, "researcher_name"), "researcher_id")
             .join(p.project.select("project_id", "project_name"), "project_id"))
    return (named.groupBy("project_name", "researcher_name")
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
            .select("project_name", "researcher_name",
                    mean_of("total", "n").alias("avg_score"),
                    F.col("n").cast("long").alias("evaluation_count")))


def funder_portfolio(p: Portfolio) -> DataFrame:
    """Funded-project count and budget sum per active funder name.

    Each co-funder counts a project's whole budget; projects of every status
    count. The budget rides along the explode of the project's funder list.
    """
    links = (p.project.select("project_id", "budget", F.explode("funder_ids").alias("funder_id"))
             .where(F.col("funder_id").isNotNull()).distinct())
    per_funder = links.groupBy("funder_id").agg(
        F.count("*").alias("n"), F.sum("budget").alias("budget"))
    active = p.funder.where(F.col("active") == FLAG_YES).select("funder_id", "funder_name")
    return (per_funder.join(active, "funder_id")
            .groupBy("funder_name")
            .agg(F.sum("n").cast("long").alias("project_count"),
                 F.sum("budget").cast("decimal(25,2)").alias("total_budget")))


def recent_publication_ranking(p: Portfolio, since: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Researcher names ranked by authorships of papers dated on or after ``since``."""
    recent = authored(p, "published_on").where(F.col("published_on") >= F.lit(since))
    per_id = recent.groupBy("researcher_id").agg(F.count("*").alias("n"))
    per_name = (per_id.join(_names(p, "researcher_name"), "researcher_id")
                .groupBy("researcher_name").agg(F.sum("n").cast("long").alias("publication_count")))
    return rank_desc(per_name, "publication_count").select(
        "researcher_name", "publication_count", "rank")


def score_vs_project_mean(p: Portfolio) -> DataFrame:
    """Each evaluation beside the mean score of all evaluations of its project.

    The per-project mean is an aggregate joined back rather than a window,
    and every project is dealt over several keys for that join, so one that
    holds a large share of evaluations never meets in a single task.
    """
    evals = p.evaluations.select("researcher_id", "project_id", "score", "evaluated_on",
                                 F.pmod(F.xxhash64("evaluation_id"), F.lit(PARTS)).alias("part"))
    named = evals.join(_names(p, "researcher_name"), "researcher_id")
    means = (named.groupBy("project_id")
             .agg(F.sum("score").alias("total"), F.count("*").alias("n"))
             .join(p.project.select("project_id", "project_name"), "project_id")
             .select("project_id", "project_name",
                     mean_of("total", "n").alias("project_avg_score"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part")))
    return named.join(means, ["project_id", "part"]).select(
        "researcher_name", "project_name", "score", "evaluated_on", "project_avg_score")


def active_project_degree_mix(p: Portfolio) -> DataFrame:
    """Members per status-A project name and member degree (any active flag)."""
    active = p.project.where(F.col("status") == STATUS_ACTIVE).select("project_id", "project_name")
    pairs = p.researcher_project.select("researcher_id", "project_id").distinct()
    per_project = (pairs.join(active, "project_id")
                   .join(_names(p, "degree"), "researcher_id"))
    return per_project.groupBy("project_name", "degree").agg(
        F.count("*").alias("researcher_count"))


def lab_staffing_and_maintenance(p: Portfolio) -> DataFrame:
    """Distinct members and headcount-weighted maintenance items per lab name.

    Every lab counts, whatever its flag. Per lab, maintenance items are
    multiplied by max(members, 1); a lab with neither still gives a row.
    """
    links = p.researcher_lab_pairs
    members = links.groupBy("lab_id").agg(F.count("*").alias("members"))
    maint = (p.equipment.where(F.col("availability") == MAINTENANCE)
             .groupBy("lab_id").agg(F.count("*").alias("maint")))
    labs = p.lab.select("lab_id", "lab_name")
    weighted = (labs.join(members, "lab_id", "left").join(maint, "lab_id", "left")
                .groupBy("lab_name")
                .agg(F.sum(F.coalesce("maint", F.lit(0)) *
                           F.greatest(F.coalesce("members", F.lit(0)), F.lit(1)))
                     .cast("long").alias("maintenance_count")))
    heads = (links.join(labs, "lab_id").groupBy("lab_name")
             .agg(F.count_distinct("researcher_id").alias("researcher_count")))
    return (weighted.join(heads, "lab_name", "left")
            .select("lab_name",
                    F.coalesce("researcher_count", F.lit(0)).cast("long").alias("researcher_count"),
                    "maintenance_count"))


def event_hours(p: Portfolio) -> DataFrame:
    """Total hours of enrolled events per researcher name, positive totals only."""
    hours = p.sci_event.select("event_id", "event_hours")
    per_id = (p.researcher_event.select("researcher_id", "event_id").distinct()
              .join(hours, "event_id")
              .groupBy("researcher_id").agg(F.sum("event_hours").alias("h")))
    return (per_id.join(_names(p, "researcher_name"), "researcher_id")
            .groupBy("researcher_name").agg(F.sum("h").cast("long").alias("total_hours"))
            .where(F.col("total_hours") > 0))


def top_researcher_per_area(p: Portfolio) -> DataFrame:
    """Per lab area, the researcher name with most authorships through lab links.

    As the source counts them: n(r, a) = r's lab links to labs of area a
    times r's authorships, summed over namesakes. Ties go to the smallest
    name in code-point order.
    """
    links = (p.researcher_lab_pairs.join(p.lab.select("lab_id", "area"), "lab_id")
             .groupBy("researcher_id", "area").agg(F.count("*").alias("labs")))
    per_id = links.join(authorship_counts(p, existing_only=False), "researcher_id")
    per_name = (per_id.join(_names(p, "researcher_name"), "researcher_id")
                .groupBy("area", "researcher_name")
                .agg(F.sum(F.col("labs") * F.col("authorships")).cast("long")
                     .alias("publication_count")))
    return top_per_group(per_name, "area", "publication_count", "researcher_name").select(
        "area", "researcher_name", "publication_count")


def funder_cost_per_publication(p: Portfolio) -> DataFrame:
    """Per funder name, the mean over funded projects of budget / credits.

    Funding links to projects with zero credits are skipped; funders of any
    flag count, and names left without links are absent.
    """
    credits = project_credits(p).where(F.col("credits") > 0)
    cost = (p.project.select("project_id", "budget").join(credits, "project_id")
            .select("project_id",
                    (F.col("budget").cast("double") / F.col("credits").cast("double")).alias("cost")))
    per_link = p.funder_project_pairs.join(cost, "project_id")
    return (per_link.join(p.funder.select("funder_id", "funder_name"), "funder_id")
            .groupBy("funder_name").agg(F.avg("cost").alias("avg_cost")))


def frequent_attendee_scores(p: Portfolio) -> DataFrame:
    """Evaluated researchers enrolled in more events than the mean enrolment count.

    Threshold = enrolments / distinct enrolled researchers. An integer count
    exceeds a ratio exactly when it exceeds the ratio's floor, so one
    integer-division scalar states the test exactly. Namesakes stay
    separate rows.
    """
    events = p.enrolments.groupBy("researcher_id").agg(F.count("*").alias("event_count"))
    floor_mean = events.agg(F.expr("sum(event_count) div count(1)")).scalar()
    scores = p.evaluations.groupBy("researcher_id").agg(
        F.sum("score").alias("total"), F.count("*").alias("n"))
    frequent = events.where(F.col("event_count") > floor_mean)
    return (frequent.join(scores, "researcher_id")
            .join(_names(p, "researcher_name"), "researcher_id")
            .select("researcher_name", F.col("event_count").cast("long"),
                    mean_of("total", "n").alias("avg_score")))


DEFAULT_KEYWORDS = ("GPU", "Sequenciador", "Supercomputador")


def advanced_equipment_output(p: Portfolio, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Labs holding keyword-named equipment, with their members' distinct papers.

    Keywords match as case-sensitive substrings. Per lab (any flag): pubs =
    distinct publications of researchers linked to it; adv = matching items.
    Labs need both; rows are keyed by (lab_name, pubs).
    """
    match = F.lit(False)
    for word in keywords:
        match = match | F.col("equipment_name").contains(word)
    adv = (p.equipment.where(match).groupBy("lab_id")
           .agg(F.count("*").alias("advanced_equipment_count")))
    # Lab pairs come from researcher rows, so their authors exist.
    pubs = (p.researcher_lab_pairs.join(adv.select("lab_id"), "lab_id", "left_semi")
            .join(authored(p), "researcher_id")
            .groupBy("lab_id").agg(F.count_distinct("publication_id").alias("publication_count")))
    return (p.lab.select("lab_id", "lab_name").join(pubs, "lab_id").join(adv, "lab_id")
            .groupBy("lab_name", "publication_count")
            .agg(F.sum("advanced_equipment_count").cast("long").alias("advanced_equipment_count")))


def busy_researcher_scores(p: Portfolio, min_projects: int = 3) -> DataFrame:
    """Names whose status-A memberships x evaluations reach ``min_projects``.

    The count is the source's product of memberships and evaluations; the
    mean is weighted the same way: sum(a*s) / sum(a*e) over namesakes.
    """
    active = p.project.where(F.col("status") == STATUS_ACTIVE).select("project_id")
    a = (p.researcher_project.select("researcher_id", "project_id").distinct()
         .join(active, "project_id", "left_semi")
         .groupBy("researcher_id").agg(F.count("*").alias("a")))
    e = p.evaluations.groupBy("researcher_id").agg(
        F.count("*").alias("e"), F.sum("score").alias("s"))
    per_name = (a.join(e, "researcher_id").join(_names(p, "researcher_name"), "researcher_id")
                .groupBy("researcher_name")
                .agg(F.sum(F.col("a") * F.col("e")).alias("ae"),
                     F.sum(F.col("a") * F.col("s")).alias("as_")))
    return per_name.where(F.col("ae") >= min_projects).select(
        "researcher_name", F.col("ae").cast("long").alias("active_project_count"),
        mean_of("as_", "ae").alias("avg_score"))


def cumulative_publications(p: Portfolio) -> DataFrame:
    """Yearly authorships per researcher name with a running total.

    The running total is a window partitioned by name; a name's rows are
    one per year, so even the busiest name's partition stays small.
    """
    per_id = (authored(p, "published_on")
              .groupBy("researcher_id", F.year("published_on").alias("year"))
              .agg(F.count("*").alias("n")))
    yearly = (per_id.join(_names(p, "researcher_name"), "researcher_id")
              .groupBy("researcher_name", "year")
              .agg(F.sum("n").cast("long").alias("publication_count")))
    running = Window.partitionBy("researcher_name").orderBy("year").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return yearly.select("researcher_name", F.col("year").cast("int"), "publication_count",
                         F.sum("publication_count").over(running).cast("long")
                         .alias("cumulative_count"))


def costly_low_output_projects(p: Portfolio) -> DataFrame:
    """Projects budgeted above the mean with credits below the mean per author.

    B = mean budget over project rows, tested exactly as budget x rows >
    total budget. T = authorships / distinct authors; an integer count is
    below a ratio exactly when it is below the ratio's ceiling, so one
    integer-division scalar states that test exactly. Status and flags do
    not matter.
    """
    total_budget = p.project.agg(F.sum("budget")).scalar()
    projects = p.project.agg(F.count("*")).scalar()
    ceil_mean = authorship_counts(p).agg(
        F.expr("(sum(authorships) + count(1) - 1) div count(1)")).scalar()
    rows = (p.project.select("project_id", "project_name", "budget")
            .where(F.col("budget") * projects > total_budget)
            .join(project_credits(p), "project_id"))
    return (rows.where(F.col("credits") < ceil_mean)
            .select("project_name", "budget", F.col("credits").alias("publication_count")))


def cross_lab_publications(p: Portfolio, min_labs: int = 2) -> DataFrame:
    """Titles whose authors span at least ``min_labs`` distinct labs.

    Counts distinct (publication, lab) pairs over publications sharing a
    title; one author linked to two labs qualifies.
    """
    # Lab links come from researcher rows, so their authors exist. Ids only
    # through the shuffles; titles are joined to per-publication counts.
    pairs = (authored(p).join(p.lab_links, "researcher_id")
             .select("publication_id", "lab_id").distinct())
    per_publication = pairs.groupBy("publication_id").agg(F.count("*").alias("labs"))
    return (per_publication.join(p.publication.select("publication_id", "title"), "publication_id")
            .groupBy("title").agg(F.sum("labs").cast("long").alias("lab_count"))
            .where(F.col("lab_count") >= min_labs))


DEFAULT_PUBLISHERS = ("IEEE", "Nature", "ACM", "Springer", "Elsevier")


def funder_impact_ranking(p: Portfolio, publishers=DEFAULT_PUBLISHERS) -> DataFrame:
    """Active funders ranked by paths from high-impact papers to funded projects.

    impact(f) = number of (authorship of such a paper, membership of that
    author, funding link of that project to f) combinations, computed as a
    sum over funded projects of the members' high-impact authorship counts.
    Active funders without paths get 0. Namesakes stay separate.
    """
    impact_authors = (authored(p, "publisher").where(F.col("publisher").isin(*publishers))
                      .groupBy("researcher_id").agg(F.count("*").alias("k")))
    # Funding links come from project rows: memberships of missing projects
    # drop out in the join with them.
    per_project = (p.member_pairs.join(impact_authors, "researcher_id")
                   .groupBy("project_id").agg(F.sum("k").alias("k")))
    per_funder = (p.funding.join(per_project, "project_id")
                  .groupBy("funder_id").agg(F.sum("k").alias("k")))
    active = p.funder.where(F.col("active") == FLAG_YES).select("funder_id", "funder_name")
    scored = (active.join(per_funder, "funder_id", "left")
              .select("funder_name", F.coalesce("k", F.lit(0)).cast("long").alias("impact_count")))
    return rank_desc(scored, "impact_count").select("funder_name", "impact_count", "rank")


def scholarship_performance(p: Portfolio) -> DataFrame:
    """Evaluated researchers and mean score per degree and scholarship status."""
    scores = p.evaluations.groupBy("researcher_id").agg(
        F.sum("score").alias("total"), F.count("*").alias("n"))
    status = F.when(F.col("scholarship_type").isNotNull(), F.lit("Bolsista")).otherwise(
        F.lit("Não Bolsista"))
    people = p.researcher.select("researcher_id", "degree", status.alias("scholarship_status"))
    return (scores.join(people, "researcher_id")
            .groupBy("degree", "scholarship_status")
            .agg(F.count("*").alias("researcher_count"),
                 F.sum("total").alias("total"), F.sum("n").alias("n"))
            .select("degree", "scholarship_status", "researcher_count",
                    mean_of("total", "n").alias("avg_score")))
