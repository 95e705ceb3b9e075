"""Plain-Python models of the ordered jobs, written straight from their rules.

They are deliberately naive (scan everything for every request) and share no
code with the Spark jobs, which makes them useful as independent checks on
small tables.
"""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq


def read_rows(path: str, name: str) -> list[dict]:
    return pq.read_table(f"{path}/{name}.parquet").to_pylist()


def admission(attempts: list[dict], passes: list[dict], check_ins: list[dict], scope: str,
              order: str = "effective") -> tuple[dict, dict]:
    """Returns ({attempt_id: (member_id, attempted_at, pass_id, status)}, {pass_id: (used_count, active)})."""
    seen_ids, atts = set(), []
    for a in attempts:
        if a["attempt_id"] in seen_ids:
            continue
        seen_ids.add(a["attempt_id"])
        eff = a["attempted_at"] if a["attempted_at"] is not None else a["received_at"]
        atts.append((a, eff))
    if order == "effective":
        atts.sort(key=lambda x: (x[1], x[0]["attempt_id"]))
    else:
        atts.sort(key=lambda x: (x[0]["received_at"], x[0]["attempt_id"]))
    state = {p["pass_id"]: dict(p) for p in passes}
    by_member: dict[int, list[dict]] = {}
    for p in state.values():
        by_member.setdefault(p["member_id"], []).append(p)
    member_days = {(c["member_id"], c["checked_in_at"].date()) for c in check_ins}
    pass_days = {(c["pass_id"], c["checked_in_at"].date()) for c in check_ins if c["pass_id"] is not None}
    out = {}
    for a, eff in atts:
        d = eff.date()
        mid = a["member_id"]
        valid = [p for p in by_member.get(mid, []) if p["active"] and p["start_date"] <= d <= p["end_date"]]
        if not valid:
            out[a["attempt_id"]] = (mid, eff, None, "NO_VALID_PASS")
            continue
        p = min(valid, key=lambda q: (q["end_date"], q["pass_id"]))
        if p["max_uses"] is not None and p["used_count"] >= p["max_uses"]:
            status = "NO_USES_LEFT"
        elif scope == "member" and p["type_id"] == 1 and (mid, d) in member_days:
            status = "ALREADY_USED_TODAY"
        elif scope == "pass" and (p["pass_id"], d) in pass_days:
            status = "ALREADY_USED_TODAY" if p["type_id"] == 1 else "DUPLICATE_DAY"
        else:
            status = "ACCEPTED"
            member_days.add((mid, d))
            pass_days.add((p["pass_id"], d))
            if p["max_uses"] is not None:
                p["used_count"] += 1
                if p["used_count"] >= p["max_uses"]:
                    p["active"] = False
        out[a["attempt_id"]] = (mid, eff, p["pass_id"], status)
    final = {pid: (p["used_count"], p["active"]) for pid, p in state.items()}
    return out, final


def registration(requests: list[dict], members: list[dict], persons: list[dict]) -> dict:
    """Returns {request_id: (status, person_reused)} applying sign-ups one by one."""
    def key(s):
        return None if s is None else s.rstrip(" ").lower()

    person_nid = {p["person_id"]: key(p["national_id"]) for p in persons}
    taken_nids = {person_nid[m["person_id"]] for m in members if m["person_id"] in person_nid}
    taken_emails = {key(m["email"]) for m in members}
    all_person_nids = set(person_nid.values())
    out = {}
    for r in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        if any(r[c] is None for c in ("national_id", "last_name", "first_name", "email")):
            out[r["request_id"]] = ("MISSING_FIELD", None)
        elif key(r["national_id"]) in taken_nids:
            out[r["request_id"]] = ("DUPLICATE_NATIONAL_ID", None)
        elif key(r["email"]) in taken_emails:
            out[r["request_id"]] = ("DUPLICATE_EMAIL", None)
        else:
            reused = key(r["national_id"]) in all_person_nids
            out[r["request_id"]] = ("ACCEPTED", reused)
            taken_nids.add(key(r["national_id"]))
            taken_emails.add(key(r["email"]))
            all_person_nids.add(key(r["national_id"]))
    return out


def activation(requests: list[dict], members: list[dict], pass_types: list[dict], passes: list[dict],
               today: dt.date) -> tuple[dict, list[dict]]:
    """Returns ({request_id: status}, passes after) applying sales one by one; new passes keyed by request."""
    member_active = {m["member_id"]: m["active"] for m in members}
    type_name = {t["type_id"]: t["name"] for t in pass_types}
    state = [dict(p) for p in passes]
    out = {}
    for r in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        mid, tid, s, e = r["member_id"], r["type_id"], r["start_date"], r["end_date"]
        if mid is None or not member_active.get(mid, False):
            out[r["request_id"]] = "MEMBER_NOT_ACTIVE"
        elif tid is None or tid not in type_name:
            out[r["request_id"]] = "UNKNOWN_PASS_TYPE"
        elif s is None or e is None or s > e:
            out[r["request_id"]] = "INVALID_DATES"
        elif s == e:
            out[r["request_id"]] = "EMPTY_PERIOD"
        else:
            out[r["request_id"]] = "ACCEPTED"
            for p in state:
                if p["member_id"] == mid:
                    p["active"] = False
            name = type_name[tid].strip().upper()
            state.append({"pass_id": ("new", r["request_id"]), "member_id": mid, "type_id": tid, "start_date": s,
                          "end_date": e, "max_uses": {"DIARIO": 1, "OCHO": 8}.get(name), "used_count": 0,
                          "active": True})
    for p in state:
        if p["end_date"] < today:
            p["active"] = False
    return out, state


def front_desk(requests: list[dict], attempts: list[dict], members: list[dict], pass_types: list[dict],
               passes: list[dict], check_ins: list[dict], closing: dt.date) -> tuple[dict, list[dict]]:
    """Sales and entries one by one: {(event, id): (status, pass_id, sale_id)} and the passes after."""
    member_active = {m["member_id"]: m["active"] for m in members}
    type_name = {t["type_id"]: t["name"].strip().upper() for t in pass_types}
    held: dict[int, list[dict]] = {}
    for p in passes:
        held.setdefault(p["member_id"], []).append(dict(p, sale_id=None))
    seen = {(c["member_id"], c["checked_in_at"].date()) for c in check_ins}
    events = [(r["requested_at"], 0, r["request_id"], r) for r in requests]
    events += [(a["attempted_at"] or a["received_at"], 1, a["attempt_id"], a) for a in {a["attempt_id"]: a for a in attempts}.values()]
    out = {}
    for at, kind, number, e in sorted(events, key=lambda e: e[:3]):
        mine = held.setdefault(e["member_id"], [])
        if kind == 0:
            start, end = e["start_date"], e["end_date"]
            status = ("MEMBER_NOT_ACTIVE" if not member_active.get(e["member_id"])
                      else "UNKNOWN_PASS_TYPE" if e["type_id"] not in type_name
                      else "INVALID_DATES" if start is None or end is None or start > end
                      else "EMPTY_PERIOD" if start == end else "ACCEPTED")
            out["SALE", number] = (status, None, None)
            if status == "ACCEPTED":
                for p in mine:
                    p["active"] = False
                uses = {"DIARIO": 1, "OCHO": 8}.get(type_name[e["type_id"]])
                mine.append(dict(pass_id=None, sale_id=number, type_id=e["type_id"], start_date=start, end_date=end,
                                 max_uses=uses, used_count=0, active=True))
            continue
        valid = [p for p in mine if p["active"] and p["start_date"] <= at.date() <= p["end_date"]]
        if not valid:
            out["ENTRY", number] = ("NO_VALID_PASS", None, None)
            continue
        p = min(valid, key=lambda p: (p["end_date"], p["pass_id"] or 0))
        if p["max_uses"] is not None and p["used_count"] >= p["max_uses"]:
            status = "NO_USES_LEFT"
        elif p["type_id"] == 1 and (e["member_id"], at.date()) in seen:
            status = "ALREADY_USED_TODAY"
        else:
            status = "ACCEPTED"
            seen.add((e["member_id"], at.date()))
            if p["max_uses"] is not None:
                p["used_count"] += 1
                p["active"] = p["used_count"] < p["max_uses"]
        out["ENTRY", number] = (status, p["pass_id"], p["sale_id"])
    after = [p for mine in held.values() for p in mine]
    for p in after:
        p["active"] = p["active"] and p["end_date"] >= closing
    return out, after
