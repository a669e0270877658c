"""Small hand-built tables for edge-case tests (all names and values made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from scholarlake.schema import SCHEMAS
from scholarlake.sources.tables import Portfolio

D = dt.date


def frame(spark, table: str, rows: list[dict]):
    fields = SCHEMAS[table].fields
    return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows],
                                 SCHEMAS[table])


def tables(spark, **rows) -> dict:
    return {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS}


def portfolio(spark, **rows) -> Portfolio:
    return Portfolio(tables(spark, **rows))


def researcher(rid, name, labs=(), degree="Doutorado", email=None, scholarship=None, active="S"):
    return {"researcher_id": rid, "researcher_name": name, "email": email or f"r{rid}@uni.example",
            "degree": degree, "workload_hours": 40, "scholarship_type": scholarship,
            "scholarship_amount": Decimal("100.00") if scholarship else None, "active": active,
            "lab_ids": list(labs)}


def lab(lid, name, area, active="S"):
    return {"lab_id": lid, "lab_name": name, "university": "Uni", "area": area, "active": active}


def project(pid, name, budget="100.00", status="A", active="S", funders=(), end=None):
    return {"project_id": pid, "project_name": name, "budget": Decimal(budget),
            "start_date": D(2020, 1, 1), "end_date": end, "status": status, "active": active,
            "funder_ids": list(funders)}


def funder(fid, name, active="S"):
    return {"funder_id": fid, "funder_name": name, "investment": Decimal("1.00"),
            "funder_type": "Privado", "active": active}


def publication(pid, title, authors, publisher="IEEE", category="Livro", on=D(2024, 1, 1)):
    return {"publication_id": pid, "title": title, "publisher": publisher, "category": category,
            "published_on": on, "author_ids": list(authors)}


def evaluation(eid, rid, pid, score):
    return {"evaluation_id": eid, "score": score, "feedback": None,
            "evaluated_on": D(2024, 1, 1), "researcher_id": rid, "project_id": pid}


def equipment(eid, name, lab_id, availability="Disponível"):
    return {"equipment_id": eid, "equipment_name": name, "availability": availability,
            "active": "S", "lab_id": lab_id}


def event(eid, name, hours, kind="Workshop"):
    return {"event_id": eid, "event_name": name, "venue": "Online", "event_date": D(2024, 1, 1),
            "event_type": kind, "event_hours": hours}


def report(rid, researcher_id, project_id, on):
    return {"report_id": rid, "body": "text", "progress": "Inicial", "submitted_on": on,
            "researcher_id": researcher_id, "project_id": project_id}
