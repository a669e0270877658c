"""Every relation and dashboard under its name in SQL, always as the tables are now.

Spark keeps the text of these views, not their rows or files, and resolves it
anew for each query. So a query sees what the tables hold when it starts,
files added since the views were named included.

Like the dashboards they equal, they count per id before they join names.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.schema import DATA_TABLES, SCHEMAS
from scholarlake.sources.tables import read_table, resolve_table_path

# Relations that several views start from: each is a named query of theirs.
SHARED = {
    "members": """SELECT DISTINCT researcher_id, project_id
        FROM researcher_project LEFT SEMI JOIN researcher USING (researcher_id)""",
    "papers": "SELECT researcher_id, count(*) AS n_papers FROM authorship GROUP BY researcher_id",
    "headcounts": "SELECT project_id, count(*) AS heads FROM members GROUP BY project_id",
    "marks": """SELECT researcher_id, sum(score) AS total, count(*) AS n_marks
        FROM (SELECT DISTINCT evaluation_id, researcher_id, score FROM evaluation) GROUP BY researcher_id""",
    "area_people": "SELECT DISTINCT area, researcher_id FROM researcher_lab JOIN lab USING (lab_id)",
}

# View name -> the shared relations it starts from, and its text. {as_of} is the run date.
VIEWS: dict[str, tuple[str, str]] = {
    "authorship": ("", """SELECT DISTINCT publication_id, researcher_id
        FROM (SELECT publication_id, explode(author_ids) AS researcher_id FROM publication)
        WHERE researcher_id IS NOT NULL"""),
    "funder_project": ("", """SELECT DISTINCT funder_id, project_id
        FROM (SELECT explode(funder_ids) AS funder_id, project_id FROM project) WHERE funder_id IS NOT NULL"""),
    "researcher_lab": ("", """SELECT DISTINCT researcher_id, lab_id
        FROM (SELECT researcher_id, explode(lab_ids) AS lab_id FROM researcher) WHERE lab_id IS NOT NULL"""),
    "masked_researchers": ("", r"""SELECT researcher_id, researcher_name,
            concat(coalesce(substring(email, 1, 3), ''), '...\r\n@', coalesce(split_part(email, '@', 2), ''))
                AS masked_email, degree, active
        FROM researcher"""),
    "active_project_headcount": ("members headcounts", """
        SELECT project_id, project_name, status, coalesce(heads, 0) AS participant_count
        FROM project LEFT JOIN headcounts USING (project_id) WHERE status = 'A'"""),
    "event_enrolments": ("", """SELECT DISTINCT researcher_id, event_id
        FROM researcher_event LEFT SEMI JOIN researcher USING (researcher_id) LEFT SEMI JOIN sci_event USING (event_id)"""),
    "funder_investment_vs_output": ("members papers", """,
        weights AS (SELECT project_id, sum(greatest(coalesce(n_papers, 0), 1)) AS weight
                    FROM members LEFT JOIN papers USING (researcher_id) GROUP BY project_id),
        paid AS (SELECT funder_name, project_id, budget
                 FROM (SELECT DISTINCT project_id, budget, explode(funder_ids) AS funder_id FROM project)
                 JOIN funder USING (funder_id) WHERE active = 'S'),
        output AS (SELECT funder_name, count(DISTINCT publication_id) AS n
                   FROM (SELECT DISTINCT funder_name, researcher_id FROM paid JOIN members USING (project_id))
                   JOIN authorship USING (researcher_id) GROUP BY funder_name),
        invested AS (SELECT funder_name, sum(budget * cast(coalesce(weight, 1) AS decimal(20, 0))) AS total
                     FROM paid LEFT JOIN weights USING (project_id) GROUP BY funder_name)
        SELECT funder_name, cast(total AS decimal(25, 2)) AS total_invested, coalesce(n, 0) AS publication_count
        FROM invested LEFT JOIN output USING (funder_name)"""),
    "area_productivity": ("area_people", """,
        output AS (SELECT area, count(DISTINCT publication_id) AS n
                   FROM area_people JOIN authorship USING (researcher_id) GROUP BY area),
        staff AS (SELECT area, count(*) AS researcher_count FROM area_people GROUP BY area)
        SELECT area, coalesce(n, 0) AS publication_count, researcher_count,
               cast(rank() OVER (ORDER BY coalesce(n, 0) DESC) AS bigint) AS rank
        FROM staff LEFT JOIN output USING (area)"""),
    "researcher_allocation": ("members", """
        SELECT degree, status, count(DISTINCT researcher_id) AS researcher_count
        FROM members JOIN project USING (project_id) JOIN researcher USING (researcher_id)
        WHERE status IN ('A', 'C', 'P') GROUP BY degree, status"""),
    "workload_vs_performance": ("members marks", """,
        loads AS (SELECT researcher_id, count(*) AS project_count
                  FROM members LEFT SEMI JOIN project USING (project_id) GROUP BY researcher_id)
        SELECT researcher_name, project_count, cast(sum(total) AS double) / sum(n_marks) AS avg_score
        FROM loads JOIN marks USING (researcher_id) JOIN researcher USING (researcher_id)
        GROUP BY researcher_name, project_count"""),
    "equipment_status": ("", """
        SELECT lab_name, availability, sum(n) AS equipment_count
        FROM (SELECT lab_id, availability, count(*) AS n FROM equipment GROUP BY lab_id, availability)
        JOIN lab USING (lab_id) WHERE active = 'S' GROUP BY lab_name, availability"""),
    "projects_due": ("members headcounts", """
        SELECT project_name, end_date, funder_name, sum(coalesce(heads, 0)) AS participant_count
        FROM project JOIN funder_project USING (project_id) JOIN funder USING (funder_id)
        LEFT JOIN headcounts USING (project_id)
        WHERE status = 'A' AND end_date BETWEEN {as_of} AND add_months({as_of}, 6)
        GROUP BY project_name, end_date, funder_name"""),
    "recent_reports": ("", """
        SELECT researcher_name, project_name, sum(n) AS report_count
        FROM (SELECT researcher_id, project_id, count(*) AS n FROM report
              WHERE submitted_on >= date_sub({as_of}, 90) GROUP BY researcher_id, project_id)
        JOIN researcher USING (researcher_id) JOIN project USING (project_id)
        GROUP BY researcher_name, project_name"""),
    "expiring_scholarships": ("members", """,
        ending AS (SELECT researcher_id, project_name, end_date FROM members JOIN project USING (project_id)
                   WHERE end_date BETWEEN {as_of} AND add_months({as_of}, 3)),
        counts AS (SELECT researcher_id, count(*) AS holder_project_count FROM ending GROUP BY researcher_id)
        SELECT researcher_name, scholarship_type, project_name, end_date, holder_project_count
        FROM ending JOIN counts USING (researcher_id) JOIN researcher USING (researcher_id)
        WHERE scholarship_type IS NOT NULL"""),
    "publication_collaboration": ("", """,
        teams AS (SELECT publication_id, count(*) AS author_count, array_sort(collect_set(degree)) AS found
                  FROM authorship JOIN researcher USING (researcher_id) GROUP BY publication_id HAVING count(*) >= 2)
        SELECT title, author_count, nullif(array_join(found, ', '), '') AS degrees
        FROM teams JOIN publication USING (publication_id)"""),
    "peer_performance": ("marks area_people", """,
        means AS (SELECT researcher_name, degree, area, cast(total AS double) / n_marks AS avg_score
                  FROM area_people JOIN marks USING (researcher_id) JOIN researcher USING (researcher_id)),
        peers AS (SELECT degree AS peer_degree, area AS peer_area, avg(avg_score) AS peer_avg_score
                  FROM means GROUP BY degree, area)
        SELECT researcher_name, degree, area, avg_score, peer_avg_score
        FROM means JOIN peers ON degree <=> peer_degree AND area = peer_area"""),
}


def view_text(name: str, as_of: dt.date) -> str:
    """The query behind a view."""
    shared, text = VIEWS[name]
    named = [f"{relation} AS ({SHARED[relation]})" for relation in shared.split()]
    text = text.strip().replace("{as_of}", f"DATE '{as_of}'")
    if text.startswith(","):
        text = text.lstrip(", \n") if not named else text
        return "WITH " + ", ".join(named) + text
    return f"WITH {', '.join(named)} {text}" if named else text


def register_views(spark: SparkSession, folder: str, as_of: dt.date) -> list[str]:
    """Name all tables of ``folder``, links and dashboards for SQL in this session.

    Dated views take ``as_of`` as their run date. Returns the 27 names.
    """
    for table in DATA_TABLES:
        path = resolve_table_path(spark, folder, table)
        read_table(spark, path, table)  # fails on files that lack a column or mistype it
        columns = ", ".join(f"cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in SCHEMAS[table].fields)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {table} AS SELECT {columns} FROM parquet.`{path}`")
    for name in VIEWS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {view_text(name, as_of)}")
    return [*DATA_TABLES, *VIEWS]


def count_view_rows(spark: SparkSession, names: list[str]) -> DataFrame:
    """(view_name, row_count) of what a query on each name returns now."""
    return reduce(DataFrame.union, [spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}")
                                    for name in names]).select("view_name", F.col("row_count"))
