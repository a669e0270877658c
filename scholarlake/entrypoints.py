"""Entry points: one function per job, taking (spark, folder of tables).

Each reads the Parquet tables under ``folder`` with their declared schemas
and returns the job's result as a DataFrame. Analyses and views are lazy;
jobs that write (loads, change requests, refreshes, extracts, streams)
write under a fresh run folder inside the session's checkpoint directory
and return what they read back.

Dated jobs take the run date as ``as_of``; the default ``RUN_DATE`` gives the
same rows on every call. Refreshes, the nightly run and the streams take the
folder they keep their state in as ``root``, so that a scheduled call replaces
earlier results or resumes a stopped run; without it each call starts afresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from scholarlake.functions import measures as M
from scholarlake.operators import changes as C
from scholarlake.operators import journal as J
from scholarlake.operators import loading as L
from scholarlake.operators import privacy as P
from scholarlake.operators import quality as Q
from scholarlake.operators import requests as R
from scholarlake.operators import spelling
from scholarlake.plans import analyses as A
from scholarlake.plans import dashboards as D
from scholarlake.plans import people
from scholarlake.plans import refresh as S
from scholarlake.plans import runs
from scholarlake.plans import sql_views
from scholarlake.plans import tracking
from scholarlake.schema import DATA_TABLES, LENGTH_LIMITS
from scholarlake.session import new_run_dir
from scholarlake.sources import clustered as K
from scholarlake.sources import tables as T
from scholarlake.sources.manifest import TableStore
from scholarlake.sources.store import materialize
from scholarlake.sources.tables import Portfolio
from scholarlake.streaming import headcount as SH
from scholarlake.streaming import requests as SR

RUN_DATE = dt.date(2026, 7, 1)


def _portfolio(spark: SparkSession, folder: str) -> Portfolio:
    return Portfolio.load(spark, folder)


def _raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return T.read_table(spark, T.table_path(folder, table), table)


# --- analyses -------------------------------------------------------------

def lab_equipment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.lab_equipment_summary(_portfolio(spark, folder))


def publications_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return A.publications_by_category(_portfolio(spark, folder))


def event_participation_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return A.event_participation_by_type(_portfolio(spark, folder))


def project_researcher_scores(spark: SparkSession, folder: str) -> DataFrame:
    return A.project_researcher_scores(_portfolio(spark, folder))


def funder_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    return A.funder_portfolio(_portfolio(spark, folder))


def recent_publication_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return A.recent_publication_ranking(_portfolio(spark, folder))


def score_vs_project_mean(spark: SparkSession, folder: str) -> DataFrame:
    return A.score_vs_project_mean(_portfolio(spark, folder))


def active_project_degree_mix(spark: SparkSession, folder: str) -> DataFrame:
    return A.active_project_degree_mix(_portfolio(spark, folder))


def lab_staffing_and_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    return A.lab_staffing_and_maintenance(_portfolio(spark, folder))


def event_hours(spark: SparkSession, folder: str) -> DataFrame:
    return A.event_hours(_portfolio(spark, folder))


def top_researcher_per_area(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_researcher_per_area(_portfolio(spark, folder))


def funder_cost_per_publication(spark: SparkSession, folder: str) -> DataFrame:
    return A.funder_cost_per_publication(_portfolio(spark, folder))


def frequent_attendee_scores(spark: SparkSession, folder: str) -> DataFrame:
    return A.frequent_attendee_scores(_portfolio(spark, folder))


def advanced_equipment_output(spark: SparkSession, folder: str) -> DataFrame:
    return A.advanced_equipment_output(_portfolio(spark, folder))


def busy_researcher_scores(spark: SparkSession, folder: str) -> DataFrame:
    return A.busy_researcher_scores(_portfolio(spark, folder))


def cumulative_publications(spark: SparkSession, folder: str) -> DataFrame:
    return A.cumulative_publications(_portfolio(spark, folder))


def costly_low_output_projects(spark: SparkSession, folder: str) -> DataFrame:
    return A.costly_low_output_projects(_portfolio(spark, folder))


def cross_lab_publications(spark: SparkSession, folder: str) -> DataFrame:
    return A.cross_lab_publications(_portfolio(spark, folder))


def funder_impact_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return A.funder_impact_ranking(_portfolio(spark, folder))


def scholarship_performance(spark: SparkSession, folder: str) -> DataFrame:
    return A.scholarship_performance(_portfolio(spark, folder))


# --- dashboard views ------------------------------------------------------

def active_project_headcount(spark: SparkSession, folder: str) -> DataFrame:
    return D.active_project_headcount(_portfolio(spark, folder))


def event_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    return D.event_enrolments(_portfolio(spark, folder))


def funder_investment_vs_output(spark: SparkSession, folder: str) -> DataFrame:
    return D.funder_investment_vs_output(_portfolio(spark, folder))


def area_productivity(spark: SparkSession, folder: str) -> DataFrame:
    return D.area_productivity(_portfolio(spark, folder))


def researcher_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return D.researcher_allocation(_portfolio(spark, folder))


def workload_vs_performance(spark: SparkSession, folder: str) -> DataFrame:
    return D.workload_vs_performance(_portfolio(spark, folder))


def equipment_status(spark: SparkSession, folder: str) -> DataFrame:
    return D.equipment_status(_portfolio(spark, folder))


def projects_due(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    return D.projects_due(_portfolio(spark, folder), as_of)


def recent_reports(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    return D.recent_reports(_portfolio(spark, folder), as_of)


def expiring_scholarships(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    return D.expiring_scholarships(_portfolio(spark, folder), as_of)


def publication_collaboration(spark: SparkSession, folder: str) -> DataFrame:
    return D.publication_collaboration(_portfolio(spark, folder))


def peer_performance(spark: SparkSession, folder: str) -> DataFrame:
    return D.peer_performance(_portfolio(spark, folder))


def report_progress_by_project(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.report_progress_by_project(_portfolio(spark, folder))


def funder_yearly_commitments(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.funder_yearly_commitments(_portfolio(spark, folder))


def lab_equipment_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.lab_equipment_utilisation(_portfolio(spark, folder))


def researcher_event_hours_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.researcher_event_hours_by_year(_portfolio(spark, folder))


def researcher_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return people.researcher_profiles(_portfolio(spark, folder))


def collaboration_groups(spark: SparkSession, folder: str) -> DataFrame:
    return people.collaboration_groups(_portfolio(spark, folder), new_run_dir(spark, "collaboration_groups"))


# --- links, measures and checks ----------------------------------------

def authorship_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return T.authorship_pairs(_raw(spark, folder, "publication"))


def funder_project_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return T.funder_project_pairs(_raw(spark, folder, "project"))


def researcher_lab_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return T.researcher_lab_pairs(_raw(spark, folder, "researcher"))


def project_credits(spark: SparkSession, folder: str) -> DataFrame:
    return M.project_credits(_portfolio(spark, folder))


def check_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_required_fields(T.read_tables(spark, folder, DATA_TABLES))


def check_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_duplicate_keys(T.read_tables(spark, folder, DATA_TABLES))


def check_duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_duplicate_emails(_raw(spark, folder, "researcher"))


def check_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_orphans(T.read_tables(spark, folder, DATA_TABLES))


def check_score_range(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_score_range(_raw(spark, folder, "evaluation"))


def check_field_limits(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_field_limits(T.read_tables(spark, folder, list(LENGTH_LIMITS)))


def check_change_requests(spark: SparkSession, folder: str) -> DataFrame:
    return R.check_change_requests(_raw(spark, folder, "change_request"))


def masked_researchers(spark: SparkSession, folder: str) -> DataFrame:
    return P.masked_researchers(_raw(spark, folder, "researcher"))


def portfolio_views(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Name every relation and dashboard for SQL users, and count what each name returns."""
    return sql_views.count_view_rows(spark, sql_views.register_views(spark, folder, as_of))


# --- jobs that write ----------------------------------------------------
# Each writes under a fresh folder in the session's checkpoint directory.

def load_research_tables(spark: SparkSession, folder: str) -> DataFrame:
    tables = T.read_tables(spark, folder, DATA_TABLES)
    return L.load_research_tables(tables, new_run_dir(spark, "load_research_tables"))


def _change_job(spark: SparkSession, folder: str, name: str, job, refreshed) -> DataFrame:
    """Run ``job`` in a new store that begins with the tables under ``folder``, where they are."""
    tables = T.read_tables(spark, folder)
    paths = {table: T.resolve_table_path(spark, folder, table) for table, _ in tables.items()}
    store = TableStore(spark, new_run_dir(spark, name)).add("given tables", paths)
    return runs.run_change_job(store, tables["change_request"], job, "requests", refreshed)


def register_researchers(spark: SparkSession, folder: str) -> DataFrame:
    return _change_job(spark, folder, "register_researchers", C.registrations,
                       runs.REFRESHED["register"])


def enrol_in_events(spark: SparkSession, folder: str) -> DataFrame:
    return _change_job(spark, folder, "enrol_in_events", C.enrolments,
                       runs.REFRESHED["enrol"])


def discontinue_projects(spark: SparkSession, folder: str) -> DataFrame:
    return _change_job(spark, folder, "discontinue_projects", C.discontinuations,
                       runs.REFRESHED["discontinue"])


def apply_change_requests(spark: SparkSession, folder: str) -> DataFrame:
    return _change_job(spark, folder, "apply_change_requests", C.whole_log,
                       runs.REFRESHED["apply"])


def _journal(spark: SparkSession, tables: T.TableSet) -> DataFrame:
    """The journal of the whole request log, stored in a fresh run folder."""
    run = new_run_dir(spark, "change_journal")
    journal = J.change_journal(tables, tables["change_request"],
                               lambda name, df: materialize(df, f"{run}/decisions/{name}"))
    return materialize(journal, f"{run}/journal")


def change_journal(spark: SparkSession, folder: str) -> DataFrame:
    return _journal(spark, T.read_tables(spark, folder)).select(J.KEYS)


def project_team_turnover(spark: SparkSession, folder: str) -> DataFrame:
    tables = T.read_tables(spark, folder)
    return J.project_team_turnover(_journal(spark, tables), tables["change_request"], tables["project"])


def standardise_values(spark: SparkSession, folder: str) -> DataFrame:
    tables = T.read_tables(spark, folder, list(spelling.STANDARD))
    return spelling.standardise_values(tables, new_run_dir(spark, "standardise_values"))


def dashboard_row_diff(spark: SparkSession, folder: str) -> DataFrame:
    return runs.dashboard_row_diff(T.read_tables(spark, folder))


def refresh_operational_dashboards(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE,
                                   root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "refresh_operational_dashboards")
    return S.refresh_operational_dashboards(_portfolio(spark, folder), root, as_of)


def refresh_strategic_dashboards(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE,
                                 root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "refresh_strategic_dashboards")
    return S.refresh_strategic_dashboards(_portfolio(spark, folder), root, as_of)


def write_clustered_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the tables, then lay the clean relations out for their joins and filters."""
    run = new_run_dir(spark, "write_clustered_tables")
    L.load_research_tables(T.read_tables(spark, folder, DATA_TABLES), f"{run}/validated")
    clean = {name: spark.read.parquet(f"{run}/validated/clean/{name}")
             for name in L.CLEAN_RELATIONS}
    return K.write_clustered_tables(clean, f"{run}/clustered")


def nightly_portfolio_run(spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE,
                          root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "nightly_portfolio_run")
    return runs.nightly_portfolio_run(T.read_tables(spark, folder), root, as_of)


def _extract(spark: SparkSession, folder: str, audience: str) -> DataFrame:
    location = new_run_dir(spark, f"publish_{audience}_extract")
    return S.publish_extract(_portfolio(spark, folder), audience, location)


def publish_manager_extract(spark: SparkSession, folder: str) -> DataFrame:
    return _extract(spark, folder, "manager")


def publish_coordinator_extract(spark: SparkSession, folder: str) -> DataFrame:
    return _extract(spark, folder, "coordinator")


def publish_auditor_extract(spark: SparkSession, folder: str) -> DataFrame:
    return _extract(spark, folder, "auditor")


# --- streams --------------------------------------------------------------
# Each drains the table as a stream (available-now trigger) and returns the
# final published result.

def stream_enrolment_requests(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    work = root or new_run_dir(spark, "stream_enrolment_requests")
    query = SR.stream_enrolment_requests(spark, T.read_tables(spark, folder),
                                         T.stream_path(folder, "change_request"), work)
    query.awaitTermination()
    return SR.current_outcomes(spark, work).drop("kind")


def stream_change_requests(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    work = root or new_run_dir(spark, "stream_change_requests")
    query = SR.stream_change_requests(spark, T.read_tables(spark, folder),
                                      T.stream_path(folder, "change_request"), work)
    query.awaitTermination()
    return SR.current_outcomes(spark, work)


def stream_event_headcount(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    work = root or new_run_dir(spark, "stream_event_headcount")
    query = SH.stream_event_headcount(spark, _raw(spark, folder, "researcher"),
                                      _raw(spark, folder, "sci_event"),
                                      T.stream_path(folder, "researcher_event"), work)
    query.awaitTermination()
    return SH.current_headcount(spark, work)
