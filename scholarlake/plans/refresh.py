"""Dashboard refreshes, audience extracts and the nightly run.

Each job recomputes datasets from the current tables and publishes each as
a new complete version (see ``scholarlake.sources.store``), returning one
row per dataset with the number of rows stored. Counts are taken from the
stored files, so they describe exactly what readers will see.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.operators import privacy
from scholarlake.plans import dashboards as D
from scholarlake.sources.store import finish_run, open_run, publish_many
from scholarlake.sources.tables import Portfolio, researcher_lab_pairs

STRATEGIC: dict[str, Callable[[Portfolio], DataFrame]] = {
    "funder_investment_vs_output": D.funder_investment_vs_output,
    "area_productivity": D.area_productivity,
    "researcher_allocation": D.researcher_allocation,
    "workload_vs_performance": D.workload_vs_performance,
}


def operational(as_of: dt.date) -> dict[str, Callable[[Portfolio], DataFrame]]:
    """The six operational views, all evaluated with the same run date."""
    return {
        "equipment_status": D.equipment_status,
        "projects_due": lambda p: D.projects_due(p, as_of),
        "recent_reports": lambda p: D.recent_reports(p, as_of),
        "expiring_scholarships": lambda p: D.expiring_scholarships(p, as_of),
        "publication_collaboration": D.publication_collaboration,
        "peer_performance": D.peer_performance,
    }


def _counts(spark: SparkSession, stored: dict[str, str], label: str) -> DataFrame:
    """(label, row_count) per stored dataset, counted from the stored files."""
    frames = [spark.read.parquet(path).select(F.lit(name).alias(label),
                                              F.count("*").alias("row_count"))
              for name, path in stored.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def publish_all(p: Portfolio, views: dict[str, Callable[[Portfolio], DataFrame]],
                root: str, version: str, skip_complete: bool = True) -> dict[str, str]:
    """Publish each view as ``version``; already complete ones are kept."""
    return publish_many({name: fn(p) for name, fn in views.items()}, root, version,
                        skip_complete)


def _refresh(p: Portfolio, views: dict[str, Callable[[Portfolio], DataFrame]], root: str,
             job: str, as_of: dt.date) -> DataFrame:
    """Store ``views`` as a new version, or finish the one a stopped run began."""
    spark = p.researcher.sparkSession
    version = open_run(spark, root, job, f"{as_of:%Y%m%d}")
    stored = publish_all(p, views, root, version)
    finish_run(spark, root, job, version)
    return _counts(spark, stored, "view_name")


def refresh_operational_dashboards(p: Portfolio, root: str, as_of: dt.date) -> DataFrame:
    """Recompute and replace the six operational views with one run date.

    Every call replaces the stored views, also on the same date; only after
    a run that stopped half-way does a call finish that run's version.
    """
    return _refresh(p, operational(as_of), root, "operational", as_of)


def refresh_strategic_dashboards(p: Portfolio, root: str, as_of: dt.date | None = None
                                 ) -> DataFrame:
    """Recompute and replace the four strategic views; ``as_of`` (today) names the version."""
    return _refresh(p, STRATEGIC, root, "strategic", as_of or dt.date.today())


def manager_datasets(p: Portfolio, stored: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Strategic manager: four strategic views, equipment status, masked people.

    Views of ``p`` that the caller has in ``stored`` are taken from there.
    """
    stored = stored or {}
    views = {**STRATEGIC, "equipment_status": D.equipment_status}
    out = {name: stored[name] if name in stored else fn(p) for name, fn in views.items()}
    out["masked_researchers"] = privacy.masked_researchers(p.researcher)
    return out


def coordinator_datasets(p: Portfolio) -> dict[str, DataFrame]:
    """Operational coordinator: seven granted tables, rows as delivered."""
    return {
        "researcher": p.researcher,
        "project": privacy.coordinator_project(p.project),
        "equipment": p.equipment,
        "report": p.report,
        "evaluation": p.evaluation,
        "researcher_project": p.researcher_project,
        "researcher_lab": researcher_lab_pairs(p.researcher),
    }


def auditor_datasets(p: Portfolio) -> dict[str, DataFrame]:
    """External auditor: publications without authors, projects reduced."""
    return {"publication": privacy.auditor_publication(p.publication),
            "project": privacy.auditor_project(p.project)}


AUDIENCES = {"manager": manager_datasets, "coordinator": coordinator_datasets,
             "auditor": auditor_datasets}


def publish_extract(p: Portfolio, audience: str, location: str) -> DataFrame:
    """Write one audience's datasets to ``location/<dataset>`` and nothing else.

    Returns (dataset_name, row_count) counted from the written files.
    """
    spark = p.researcher.sparkSession
    frames = AUDIENCES[audience](p)

    def write(name: str) -> str:
        path = f"{location.rstrip('/')}/{name}"
        frames[name].write.mode("overwrite").parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=4) as pool:
        stored = dict(zip(frames, pool.map(write, frames)))
    return _counts(spark, stored, "dataset_name")


def refresh_dashboards(p: Portfolio, root: str, as_of: dt.date,
                       views: list[str] | None = None) -> DataFrame:
    """Recompute and replace any list of stored views with one run date.

    ``views`` defaults to the six operational ones; any name of the
    strategic, operational or support views may be given.
    """
    available = {**STRATEGIC, **operational(as_of),
                 "active_project_headcount": D.active_project_headcount,
                 "event_enrolments": D.event_enrolments}
    chosen = {name: available[name] for name in (views or list(operational(as_of)))}
    return _refresh(p, chosen, root, "-".join(sorted(chosen)), as_of)
