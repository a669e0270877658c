"""Fixed schemas and declared rules of the research-portfolio tables.

Twelve tables arrive as Parquet: nine entities, two link tables and the
change-request log. Three many-to-many links arrive as lists on their owner
row (``project.funder_ids``, ``researcher.lab_ids``,
``publication.author_ids``) and are turned into pair tables on read.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
IDS = T.ArrayType(T.LongType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "funder": _struct(
        ("funder_id", LONG), ("funder_name", STR), ("investment", T.DecimalType(15, 2)),
        ("funder_type", STR), ("active", STR)),
    "sci_event": _struct(
        ("event_id", LONG), ("event_name", STR), ("venue", STR), ("event_date", DATE),
        ("event_type", STR), ("event_hours", INT)),
    "lab": _struct(
        ("lab_id", LONG), ("lab_name", STR), ("university", STR), ("area", STR),
        ("active", STR)),
    "equipment": _struct(
        ("equipment_id", LONG), ("equipment_name", STR), ("availability", STR),
        ("active", STR), ("lab_id", LONG)),
    "project": _struct(
        ("project_id", LONG), ("project_name", STR), ("budget", T.DecimalType(15, 2)),
        ("start_date", DATE), ("end_date", DATE), ("status", STR), ("active", STR),
        ("funder_ids", IDS)),
    "researcher": _struct(
        ("researcher_id", LONG), ("researcher_name", STR), ("email", STR), ("degree", STR),
        ("workload_hours", INT), ("scholarship_type", STR),
        ("scholarship_amount", T.DecimalType(10, 2)), ("active", STR), ("lab_ids", IDS)),
    "evaluation": _struct(
        ("evaluation_id", LONG), ("score", INT), ("feedback", STR), ("evaluated_on", DATE),
        ("researcher_id", LONG), ("project_id", LONG)),
    "report": _struct(
        ("report_id", LONG), ("body", STR), ("progress", STR), ("submitted_on", DATE),
        ("researcher_id", LONG), ("project_id", LONG)),
    "publication": _struct(
        ("publication_id", LONG), ("title", STR), ("publisher", STR), ("category", STR),
        ("published_on", DATE), ("author_ids", IDS)),
    "researcher_project": _struct(("researcher_id", LONG), ("project_id", LONG)),
    "researcher_event": _struct(("researcher_id", LONG), ("event_id", LONG)),
    "change_request": _struct(
        ("request_seq", LONG), ("kind", STR), ("requested_at", T.TimestampNTZType()),
        ("researcher_name", STR), ("email", STR), ("degree", STR), ("workload_hours", INT),
        ("project_id", LONG), ("lab_id", LONG), ("researcher_id", LONG), ("event_id", LONG)),
}

# The eleven tables holding portfolio data (the request log is separate).
DATA_TABLES = [
    "funder", "lab", "equipment", "project", "researcher", "evaluation", "report",
    "sci_event", "publication", "researcher_project", "researcher_event",
]

ENTITY_TABLES = [
    "funder", "lab", "equipment", "project", "researcher", "evaluation", "report",
    "sci_event", "publication",
]

# Identity column of each entity table.
KEYS = {t: SCHEMAS[t].fields[0].name for t in ENTITY_TABLES}

# Columns the data model allows to be null; every other scalar column is
# required. List columns are not checked: a null list means no links.
NULLABLE = {
    ("project", "end_date"), ("evaluation", "feedback"), ("publication", "publisher"),
    ("researcher", "scholarship_type"), ("researcher", "scholarship_amount"),
}
LIST_COLUMNS = {("project", "funder_ids"), ("researcher", "lab_ids"),
                ("publication", "author_ids")}


def required_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields
            if (table, f.name) not in NULLABLE and (table, f.name) not in LIST_COLUMNS]


# Declared maximum lengths of text columns, in characters (code points).
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "funder": {"funder_name": 255, "funder_type": 100, "active": 1},
    "lab": {"lab_name": 255, "university": 255, "area": 255, "active": 1},
    "equipment": {"equipment_name": 255, "availability": 50, "active": 1},
    "project": {"project_name": 255, "status": 1, "active": 1},
    "researcher": {"researcher_name": 255, "email": 255, "degree": 100,
                   "scholarship_type": 100, "active": 1},
    "sci_event": {"event_name": 255, "venue": 255, "event_type": 100},
    "publication": {"title": 500, "publisher": 255, "category": 100},
}

# Scalar references: (table, column) -> referenced entity table.
REFERENCES = [
    ("equipment", "lab_id", "lab"),
    ("evaluation", "researcher_id", "researcher"),
    ("evaluation", "project_id", "project"),
    ("report", "researcher_id", "researcher"),
    ("report", "project_id", "project"),
    ("researcher_project", "researcher_id", "researcher"),
    ("researcher_project", "project_id", "project"),
    ("researcher_event", "researcher_id", "researcher"),
    ("researcher_event", "event_id", "sci_event"),
]

# List references: (owner table, list column) -> (link name, referenced table).
LIST_REFERENCES = [
    ("researcher", "lab_ids", "lab"),
    ("publication", "author_ids", "researcher"),
    ("project", "funder_ids", "funder"),
]

# Link tables derived from the lists: name -> (owner table, list column,
# output column order as (first, second)).
LINKS = {
    "authorship": ("publication", "author_ids", ("publication_id", "researcher_id")),
    "funder_project": ("project", "funder_ids", ("funder_id", "project_id")),
    "researcher_lab": ("researcher", "lab_ids", ("researcher_id", "lab_id")),
}

# Project status and flag values as stored.
STATUS_ACTIVE = "A"
STATUS_CONCLUDED = "C"
FLAG_YES = "S"
FLAG_NO = "N"

# Equipment availability values (Portuguese, as stored).
AVAILABLE = "Disponível"
MAINTENANCE = "Manutenção"

# Request kinds of the change log.
KIND_REGISTER = "register"
KIND_ENROL = "enrol"
KIND_DISCONTINUE = "discontinue"
REQUEST_FIELDS = {
    KIND_REGISTER: ["researcher_name", "email", "degree", "workload_hours", "project_id", "lab_id"],
    KIND_ENROL: ["researcher_id", "event_id"],
    KIND_DISCONTINUE: ["project_id"],
}
