"""One-request-at-a-time model of the change jobs, used as the expected result in tests.

It follows the documented rules literally: requests in request_seq order,
each decided against the tables as left by every earlier accepted request.
Fine for test-sized inputs only; the library decides whole logs with Spark.
"""

from __future__ import annotations


def simulate(tables: dict, requests: list[dict], kinds=("register", "enrol", "discontinue")):
    """Return ({request_seq: (accepted, reason, extra)}, final state dict).

    ``tables`` maps table name -> list of row dicts. ``kinds`` limits the
    request kinds considered (a single-kind job ignores the others).
    """
    researchers = {r["researcher_id"]: r for r in tables["researcher"]}
    emails = {r["email"] for r in tables["researcher"] if r["email"] is not None}
    status = {p["project_id"]: p["status"] for p in tables["project"]}
    labs = {lab["lab_id"] for lab in tables["lab"]}
    events = {e["event_id"] for e in tables["sci_event"]}
    enrolled = {(x["researcher_id"], x["event_id"]) for x in tables["researcher_event"]
                if x["researcher_id"] in researchers and x["event_id"] in events}
    members = {(x["researcher_id"], x["project_id"]) for x in tables["researcher_project"]}
    next_id = max(researchers) if researchers else 0
    out = {}
    for req in sorted(requests, key=lambda r: r["request_seq"]):
        kind, seq = req["kind"], req["request_seq"]
        if kind not in kinds:
            if kind not in ("register", "enrol", "discontinue") and len(kinds) == 3:
                out[seq] = (False, "kind", None)
            continue
        if kind == "register":
            pid = req["project_id"]
            fields = [req["researcher_name"], req["email"], req["degree"], req["workload_hours"]]
            if pid is None or status.get(pid) != "A":
                out[seq] = (False, "project", None)
            elif any(f is None for f in fields) or len(req["researcher_name"]) > 255 \
                    or len(req["email"]) > 255 or len(req["degree"]) > 100:
                out[seq] = (False, "field", None)
            elif req["email"] in emails:
                out[seq] = (False, "email", None)
            elif req["lab_id"] is None or req["lab_id"] not in labs:
                out[seq] = (False, "lab", None)
            else:
                next_id += 1
                researchers[next_id] = {"researcher_id": next_id, "active": "S",
                                        "email": req["email"]}
                emails.add(req["email"])
                members.add((next_id, pid))
                out[seq] = (True, None, next_id)
        elif kind == "enrol":
            rid, eid = req["researcher_id"], req["event_id"]
            person = researchers.get(rid)
            if person is not None and person["active"] is not None and person["active"] != "S":
                out[seq] = (False, "inactive", None)
            elif (rid, eid) in enrolled:
                out[seq] = (False, "enrolled", None)
            elif rid is None or eid is None or person is None or eid not in events:
                out[seq] = (False, "unknown", None)
            else:
                enrolled.add((rid, eid))
                out[seq] = (True, None, None)
        else:
            pid = req["project_id"]
            removed = 0
            if pid is not None and pid in status:
                status[pid] = "C"
                gone = {m for m in members if m[1] == pid}
                removed = len(gone)
                members -= gone
            out[seq] = (True, None, removed)
    state = {"status": status, "members": members, "enrolled": enrolled,
             "researchers": set(researchers)}
    return out, state
