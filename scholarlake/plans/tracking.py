"""Progress and funding-trend analyses for coordinators and funders.

``report_progress_by_project``  where each project stands by its reports
``funder_yearly_commitments``   what each active funder committed per start year
``lab_equipment_utilisation``   how much of each area's equipment is busy or down
``researcher_event_hours_by_year``  attendance hours per researcher and year
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.schema import AVAILABLE, FLAG_YES, MAINTENANCE
from scholarlake.sources.tables import Portfolio


def report_progress_by_project(p: Portfolio) -> DataFrame:
    """Per project: report count, last submission and the progress it states.

    One row per project_id with at least one report: project_name, status,
    report_count, last_submitted_on and latest_progress = the progress of
    the latest report (ties on the date go to the highest report_id). The
    latest report is a max over a (date, id) struct, an ordinary aggregate,
    so a project holding a large share of reports never sorts in one task.
    """
    latest = F.max(F.struct("submitted_on", "report_id", "progress"))
    per_project = p.report.groupBy("project_id").agg(
        F.count("*").alias("report_count"), latest.alias("_latest"))
    return (per_project.join(p.project.select("project_id", "project_name", "status"),
                             "project_id")
            .select("project_id", "project_name", "status", "report_count",
                    F.col("_latest.submitted_on").alias("last_submitted_on"),
                    F.col("_latest.progress").alias("latest_progress")))


def funder_yearly_commitments(p: Portfolio) -> DataFrame:
    """Per active funder name and project start year: projects and budgets.

    Funding links are distinct; each co-funder counts a project's whole
    budget, as in the funder portfolio. Namesake funders merge.
    """
    links = (p.project.select("project_id", "budget", F.year("start_date").alias("start_year"),
                              F.explode("funder_ids").alias("funder_id"))
             .where(F.col("funder_id").isNotNull()).distinct())
    per_funder = links.groupBy("funder_id", "start_year").agg(
        F.count("*").alias("n"), F.sum("budget").alias("budget"))
    active = p.funder.where(F.col("active") == FLAG_YES).select("funder_id", "funder_name")
    return (per_funder.join(active, "funder_id")
            .groupBy("funder_name", "start_year")
            .agg(F.sum("n").cast("long").alias("project_count"),
                 F.sum("budget").cast("decimal(25,2)").alias("total_budget"))
            .select("funder_name", F.col("start_year").cast("int"), "project_count",
                    "total_budget"))


IN_USE = "Em Uso"


def lab_equipment_utilisation(p: Portfolio) -> DataFrame:
    """Per lab area (active labs): equipment by availability and the busy shares.

    Availability values count only when stored exactly as 'Disponível',
    'Em Uso' or 'Manutenção'; variants and nulls count in the total only.
    in_use_share and maintenance_share are fractions of the total.
    """
    per_lab = p.equipment.groupBy("lab_id").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("availability") == AVAILABLE).alias("free"),
        F.count_if(F.col("availability") == IN_USE).alias("busy"),
        F.count_if(F.col("availability") == MAINTENANCE).alias("down"))
    labs = p.lab.where(F.col("active") == FLAG_YES).select("lab_id", "area")
    per_area = (per_lab.join(labs, "lab_id").groupBy("area")
                .agg(F.sum("n").alias("equipment_count"), F.sum("free").alias("available_count"),
                     F.sum("busy").alias("in_use_count"), F.sum("down").alias("maintenance_count")))
    return per_area.select(
        "area", *[F.col(c).cast("long").alias(c) for c in
                  ("equipment_count", "available_count", "in_use_count", "maintenance_count")],
        (F.col("in_use_count").cast("double") / F.col("equipment_count")).alias("in_use_share"),
        (F.col("maintenance_count").cast("double") / F.col("equipment_count"))
        .alias("maintenance_share"))


def researcher_event_hours_by_year(p: Portfolio) -> DataFrame:
    """Per researcher name and event year: enrolled events and attendance hours.

    Enrolments are distinct pairs naming an existing researcher and event;
    zero-hour events count as events. Namesakes merge. Counted per
    researcher id and year first, then summed per name.
    """
    events = p.sci_event.select("event_id", F.year("event_date").alias("year"), "event_hours")
    per_id = (p.researcher_event.select("researcher_id", "event_id").distinct()
              .join(events, "event_id")
              .groupBy("researcher_id", "year")
              .agg(F.count("*").alias("n"), F.sum("event_hours").alias("h")))
    return (per_id.join(p.researcher.select("researcher_id", "researcher_name"), "researcher_id")
            .groupBy("researcher_name", "year")
            .agg(F.sum("n").cast("long").alias("event_count"),
                 F.sum("h").cast("long").alias("total_hours"))
            .select("researcher_name", F.col("year").cast("int"), "event_count", "total_hours"))
