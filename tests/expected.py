"""Expected results of every registered job, computed row by row in Python.

Each function takes a folder of input tables and returns a list of tuples
in the job's column order. Nothing here uses Spark; the rules follow the
job descriptions directly and are only fit for small tables.
"""

from __future__ import annotations

import collections
import datetime as dt
import re

import pyarrow.parquet as pq

import brute
from brute import EVENT_FIELDS, TICKET_NAMES

AS_OF = dt.date(2025, 10, 30)
KEYS = ("protocolo", "fila")
VALUES = [c for c in TICKET_NAMES if c not in KEYS]
EVENT_NAMES = EVENT_FIELDS + ["pessoa", "data_consulta"]


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def days(start, end):
    out, d = [], start
    while d <= end:
        out.append(d)
        d += dt.timedelta(days=1)
    return out


def w7(a=AS_OF):
    return a - dt.timedelta(days=6), a


def w8(a=AS_OF):
    return a - dt.timedelta(days=7), a


def month(a=AS_OF):
    first = a.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def latest(payloads):
    best = {}
    for r in payloads:
        k = (r["account_id"], r["report_id"], r["day"])
        if k not in best or (r["requested_at"], r["request_id"]) > (best[k]["requested_at"], best[k]["request_id"]):
            best[k] = r
    return best


def accounts(payloads):
    return sorted({r["account_id"] for r in payloads})


def outcome(r):
    return brute.ticket(r["body"], r["error"]) if r["report_id"] == 97 else brute.event(r["body"], r["error"])


def n_rows(r, o, status_key="status"):
    if o[status_key] != "ok":
        return 0
    if r["report_id"] == 97:
        return len(o["records"])
    return sum(len(evs) for _, evs in o["persons"])


def event_rows(o, day):
    return [brute.event_values(rec) + (person, day) for person, evs in o["persons"] for rec in evs]


# -- payload log --------------------------------------------------------------

def payload_latest(f):
    cols = ["request_id", "account_id", "report_id", "day", "requested_at", "http_status", "body", "error"]
    return [tuple(r[c] for c in cols) for r in latest(load(f, "report_payloads")).values()]


def ticket_payload_status(f):
    out = []
    for r in load(f, "report_payloads"):
        if r["report_id"] == 97:
            o = outcome(r)
            out.append((r["request_id"], r["account_id"], r["day"], o["status"], n_rows(r, o)))
    return out


def event_payload_status(f):
    out = []
    for r in load(f, "report_payloads"):
        if r["report_id"] == 1:
            o = outcome(r)
            out.append((r["request_id"], r["account_id"], r["day"], o["status"], o["month_status"], n_rows(r, o)))
    return out


def payload_quarantine(f):
    out = []
    for r in load(f, "report_payloads"):
        o = outcome(r)
        if o["status"] == "error":
            out.append((r["request_id"], r["account_id"], r["report_id"], r["day"], o["fault"], r["body"]))
    return out


def request_plan(f):
    out = []
    for a in accounts(load(f, "report_payloads")):
        for report, (s, e) in ((97, w8()), (1, w7())):
            for d in days(s, e):
                t = d.strftime("%d/%m/%Y")
                out.append((a, report, d, "report_json", t, t))
    return out


def window_bounds(f):
    out = []
    for d in {r["day"] for r in load(f, "report_payloads")}:
        out.append((d, w7(d)[0], w8(d)[0], month(d)[0], month(d)[1]))
    return out


def ticket_missing_columns(f):
    out = []
    for r in load(f, "report_payloads"):
        if r["report_id"] == 97:
            o = outcome(r)
            if o["missing"]:
                out.append((r["request_id"], r["account_id"], r["day"], o["missing"]))
    return out


def ticket_cast_errors(f):
    out = []
    for r in load(f, "report_payloads"):
        if r["report_id"] != 97:
            continue
        o = outcome(r)
        if o["missing"] == []:
            for pos, rec in enumerate(o["records"]):
                for c, kind in brute.TICKET_TYPES.items():
                    if c in rec and brute.unreadable(rec[c], kind):
                        out.append((r["request_id"], pos, c, brute.text(rec[c])))
    return out


def event_parse_errors(f):
    out = []
    for r in load(f, "report_payloads"):
        if r["report_id"] != 1:
            continue
        o = outcome(r)
        if o["persons"] is None:
            continue
        for person, evs in o["persons"]:
            for pos, rec in enumerate(evs):
                if "data_hora" in rec and brute.unreadable(rec["data_hora"], "ts"):
                    out.append((r["request_id"], person, pos, brute.text(rec["data_hora"])))
    return out


def event_field_order(f):
    out = []
    for (a, rep, d), r in latest(load(f, "report_payloads")).items():
        if rep != 1:
            continue
        o = outcome(r)
        if o["status"] != "ok":
            continue
        fields = []
        for _, evs in o["raw"]:
            for ev in evs:
                for name in [brute.name(k) for k in ev] + ["pessoa", "data_consulta"]:
                    if name not in fields:
                        fields.append(name)
        out.append((a, d, fields))
    return out


def _fresh(f, start=None, end=None, status_key="status"):
    out = []
    for (a, rep, d), r in latest(load(f, "report_payloads")).items():
        if rep != 1 or (start and not start <= d <= end):
            continue
        o = outcome(r)
        if o[status_key] == "ok":
            out += [(a,) + row for row in event_rows(o, d)]
    return out


def event_backfill(f):
    return _fresh(f)


def event_extract_load(f):
    return _fresh(f, *w7())


def person_event_records(f):
    out = []
    for r in load(f, "report_payloads"):
        if r["report_id"] != 1:
            continue
        o = outcome(r)
        if o["status"] == "ok":
            for person, evs in o["persons"]:
                for pos, rec in enumerate(evs):
                    out.append((r["request_id"], person, pos) + brute.event_values(rec))
    return out


def _ticket_recs(r, o):
    return [(pos,) + brute.ticket_row(rec) for pos, rec in enumerate(o["records"])]


def ticket_records(f):
    out = []
    for r in load(f, "report_payloads"):
        if r["report_id"] == 97:
            o = outcome(r)
            if o["status"] == "ok":
                out += [(r["request_id"],) + row for row in _ticket_recs(r, o)]
    return out


def _latest_tickets(f, start=None, end=None):
    out = []
    for (a, rep, d), r in latest(load(f, "report_payloads")).items():
        if rep != 97 or (start and not start <= d <= end):
            continue
        o = outcome(r)
        if o["status"] == "ok":
            out += [(a, d) + row for row in _ticket_recs(r, o)]
    return out


def ticket_latest_records(f):
    return _latest_tickets(f)


def ticket_staging_load(f):
    return _latest_tickets(f, *w8())


def _audit(f, window, report, status_key="status"):
    payloads = load(f, "report_payloads")
    lat = latest(payloads)
    out = []
    for a in accounts(payloads):
        for d in days(*window):
            r = lat.get((a, report, d))
            if r is None:
                out.append((a, d, "error", 0))
            else:
                o = outcome(r)
                out.append((a, d, o[status_key], n_rows(r, o, status_key)))
    return out


def rolling_reload_audit(f):
    return _audit(f, w7(), 1)


def month_reload_audit(f):
    return _audit(f, month(), 1, "month_status")


def ticket_upsert_audit(f):
    return _audit(f, w8(), 97)


def _failed(audit):
    per = collections.defaultdict(list)
    for a, d, s, _ in audit:
        if s == "error":
            per[a].append(d)
    return [(a, len(ds), ", ".join(x.strftime("%d/%m/%Y") for x in sorted(ds))) for a, ds in per.items()]


def failed_days_report(f):
    return _failed(rolling_reload_audit(f))


def month_failed_days_report(f):
    return _failed(month_reload_audit(f))


def load_health(f):
    groups = collections.defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for (a, rep, d), r in latest(load(f, "report_payloads")).items():
        o = outcome(r)
        g = groups[(rep, d)]
        g[0] += 1
        g[1 + ["ok", "no_data", "skipped", "error"].index(o["status"])] += 1
        g[5] += n_rows(r, o)
    return [k + tuple(v) for k, v in groups.items()]


def refetch_plan(f):
    payloads = load(f, "report_payloads")
    lat = latest(payloads)
    out = []
    for a in accounts(payloads):
        for report, window in ((97, w8()), (1, w7())):
            for d in days(*window):
                r = lat.get((a, report, d))
                if r is None or outcome(r)["status"] == "error":
                    out.append((a, report, d))
    return out


# -- event reloads ------------------------------------------------------------

def _reload(f, window, status_key):
    start, end = window
    old = [tuple(r[c] for c in EVENT_NAMES) for r in load(f, "person_events")]

    def inside(row):
        return row[0] is not None and start <= row[0].date() <= end

    kept = [r for r in old if not inside(r)]
    fresh = [row[1:] for row in _fresh(f, start, end, status_key)]
    audit = _audit(f, window, 1, status_key)
    counts = (len(old), len(old) - len(kept), len(fresh), len(kept) + len(fresh), sum(1 for x in audit if x[2] == "error"))
    return kept + fresh, counts


def rolling_reload(f):
    return _reload(f, w7(), "status")[0]


def rolling_reload_restart(f):
    return rolling_reload(f)


def rolling_reload_counts(f):
    return [_reload(f, w7(), "status")[1]]


def month_reload(f):
    return _reload(f, month(), "month_status")[0]


def month_reload_restart(f):
    return month_reload(f)


def month_reload_counts(f):
    return [_reload(f, month(), "month_status")[1]]


def _summary(rows):
    per = collections.defaultdict(list)
    for r in rows:
        per[r[0].date() if r[0] else None].append(r[6])
    return [(d, len(p), len(set(p))) for d, p in per.items()]


def rolling_reload_summary(f):
    return _summary(rolling_reload(f))


def month_reload_summary(f):
    return _summary(month_reload(f))


def event_window_delete(f):
    start, end = w7()
    rows = load(f, "person_events")
    n = sum(1 for r in rows if r["data_hora"] and start <= r["data_hora"].date() <= end)
    return [(n, len(rows) - n)]


def _events(f):
    return [tuple(r[c] for c in EVENT_NAMES) for r in load(f, "person_events")]


def event_day_summary(f):
    return _summary(_events(f))


def event_date_mismatch(f):
    per = collections.defaultdict(lambda: [0, 0])
    for r in _events(f):
        if r[0] is None:
            per[r[7]][0] += 1
        elif r[0].date() != r[7]:
            per[r[7]][1] += 1
    return [(d, a, b) for d, (a, b) in per.items()]


def event_dedup(f):
    return [k + (n,) for k, n in collections.Counter(_events(f)).items()]


# -- tickets ------------------------------------------------------------------

def _tickets(f, name="tickets"):
    return [tuple(r[c] for c in TICKET_NAMES) for r in load(f, name)]


def _key(row):
    return row[2], row[3]


def ticket_key_duplicates(f):
    per = collections.defaultdict(list)
    for r in _tickets(f):
        if r[2] is not None and r[3] is not None:
            per[_key(r)].append(r)
    return [k + (len(v), len(set(v))) for k, v in per.items() if len(v) > 1]


def ticket_null_key_rows(f):
    rows = _tickets(f)
    nk = [r for r in rows if r[2] is None or r[3] is None]
    return [(len(nk), len(set(nk)), len(rows))]


def ticket_queue_moves(f):
    per = collections.defaultdict(set)
    for r in _tickets(f):
        if r[2] is not None and r[3] is not None:
            per[r[2]].add(r[3])
    return [(p, len(q), sorted(q)) for p, q in per.items() if len(q) > 1]


def ci(v):
    return v.lower().rstrip(" ") if isinstance(v, str) else v


def merge(target, source, compare=lambda v: v):
    """Final rows with action, or None when a target row has two or more
    differing matches."""
    def key(row):
        k = (compare(row[2]), compare(row[3]))
        return None if None in k else k

    def vals(row):
        return tuple(compare(row[i]) for i, c in enumerate(TICKET_NAMES) if c not in KEYS)

    by_key = collections.defaultdict(list)
    for s in source:
        if key(s) is not None:
            by_key[key(s)].append(s)
    out = []
    for t in target:
        matches = by_key.get(key(t), []) if key(t) else []
        diff = [s for s in matches if vals(s) != vals(t)]
        if not matches:
            out.append(t + ("retain",))
        elif not diff:
            out.append(t + ("unchanged",))
        elif len(diff) == 1:
            out.append(diff[0] + ("update",))
        else:
            return None
    tkeys = {key(t) for t in target if key(t)}
    out += [s + ("insert",) for s in source if key(s) is None or key(s) not in tkeys]
    return out


def ticket_merge(f):
    return merge(_tickets(f), _tickets(f, "ticket_staging")) or []


def ticket_merge_ci(f):
    return merge(_tickets(f), _tickets(f, "ticket_staging"), ci) or []


def _counts(merged):
    c = collections.Counter(r[-1] for r in merged)
    return (c["insert"], c["update"], c["unchanged"], c["retain"], c["insert"] + c["update"], len(merged))


def ticket_merge_counts(f):
    merged = merge(_tickets(f), _tickets(f, "ticket_staging"))
    return [] if merged is None else [_counts(merged)]


def ticket_change_set(f):
    target, source = _tickets(f), _tickets(f, "ticket_staging")
    out = []
    for t in target:
        if t[2] is None or t[3] is None:
            continue
        for s in source:
            if _key(s) == _key(t):
                changed = [c for i, c in enumerate(TICKET_NAMES) if c not in KEYS and t[i] != s[i]]
                if changed:
                    out.append(_key(t) + (changed,))
    return out


def ticket_inserts(f):
    target, source = _tickets(f), _tickets(f, "ticket_staging")
    keys = {_key(t) for t in target if None not in _key(t)}
    return [s for s in source if None in _key(s) or _key(s) not in keys]


def ticket_merge_conflicts(f):
    target, source = _tickets(f), _tickets(f, "ticket_staging")
    bad = set()
    for t in target:
        if None in _key(t):
            continue
        diff = [s for s in source if _key(s) == _key(t) and s[:2] + s[4:] != t[:2] + t[4:]]
        if len(diff) >= 2:
            bad.add(_key(t))
    return [k + (sum(1 for t in target if _key(t) == k), sum(1 for s in source if _key(s) == k)) for k in bad]


def ticket_staging_append(f):
    return _tickets(f) + _tickets(f, "ticket_staging")


def _upsert(f):
    staged = [row[3:] for row in ticket_staging_load(f)]
    merged = merge(_tickets(f), staged)
    return staged, merged


def ticket_upsert(f):
    staged, merged = _upsert(f)
    return _tickets(f) if merged is None else [r[:-1] for r in merged]


def ticket_upsert_restart(f):
    return ticket_upsert(f)


def ticket_upsert_counts(f):
    staged, merged = _upsert(f)
    return [] if merged is None else [(len(staged),) + _counts(merged)]


def event_replay(f):
    """Run the rolling reload on every request date in order."""
    payloads = load(f, "report_payloads")
    table = [tuple(r[c] for c in EVENT_NAMES) for r in load(f, "person_events")]
    runs = sorted({r["requested_at"].date() for r in payloads})
    by_day = collections.defaultdict(list)
    for r in payloads:
        if r["report_id"] == 1:
            by_day[(r["account_id"], r["day"])].append(r)
    for d in runs:
        start = d - dt.timedelta(days=6)
        table = [r for r in table if r[0] is None or not start <= r[0].date() <= d]
        for (a, x), reqs in by_day.items():
            if not start <= x <= d:
                continue
            seen = [q for q in reqs if q["requested_at"].date() <= d]
            if not seen:
                continue
            q = max(seen, key=lambda q: (q["requested_at"], q["request_id"]))
            o = outcome(q)
            if o["status"] == "ok":
                table += event_rows(o, x)
    return table


def run_of(at):
    """The latest 06:00 or 12:00 not after a time."""
    hour = 12 if at.hour >= 12 else 6 if at.hour >= 6 else -12
    return at.replace(hour=0, minute=0, second=0, microsecond=0) + dt.timedelta(hours=hour)


def ticket_replay(f):
    """Run the ticket job at every time at which requests were made, in order."""
    payloads = [r for r in load(f, "report_payloads") if r["report_id"] == 97]
    table = _tickets(f)
    by_day = collections.defaultdict(list)
    for r in payloads:
        by_day[(r["account_id"], r["day"])].append(r)
    for run in sorted({run_of(r["requested_at"]) for r in payloads}):
        staged = []
        for (a, x), reqs in by_day.items():
            seen = [q for q in reqs if run_of(q["requested_at"]) <= run]
            if not run.date() - dt.timedelta(days=7) <= x <= run.date() or not seen:
                continue
            q = max(seen, key=lambda q: (q["requested_at"], q["request_id"]))
            o = outcome(q)
            if o["status"] == "ok":
                staged += [row[1:] for row in _ticket_recs(q, o)]
        merged = merge(table, staged)
        if merged is not None:
            table = [r[:-1] for r in merged]
    return table


def ticket_run_ledger(f):
    runs = collections.defaultdict(dict)
    for r in sorted(load(f, "report_payloads"), key=lambda r: (r["requested_at"], r["request_id"])):
        if r["report_id"] == 97:
            runs[run_of(r["requested_at"])][r["account_id"], r["day"]] = r
    table, out = [], []
    for run in sorted(runs):
        outcomes = [(r, outcome(r)) for r in runs[run].values()]
        staged = [row[1:] for r, o in outcomes if o["status"] == "ok" for row in _ticket_recs(r, o)]
        merged = merge(table, staged)
        actions = collections.Counter(r[-1] for r in merged or [])
        table = table if merged is None else [r[:-1] for r in merged]
        out.append((run, len(outcomes), sum(o["status"] == "error" for _, o in outcomes), len(staged),
                    actions["insert"], actions["update"], actions["unchanged"], merged is None, len(table)))
    return out


def ticket_stream_upsert(f):
    """Each ticket as the latest good response that has it shows it; rows without a whole key are added."""
    latest_of, keyless = {}, []
    times = {r["request_id"]: r["requested_at"] for r in load(f, "report_payloads")}
    for request, pos, *row in sorted(ticket_records(f), key=lambda r: (times[r[0]], r[0], r[1])):
        if None in row[2:4]:
            keyless.append(tuple(row))
        else:
            latest_of[tuple(row[2:4])] = tuple(row)
    return [row for row in _tickets(f) if row[2:4] not in latest_of] + keyless + list(latest_of.values())


def event_stream_reload(f):
    return event_backfill(f)


def ticket_stream_stage(f):
    return ticket_latest_records(f)


def event_field_order_drift(f):
    per = collections.defaultdict(list)
    for a, d, fields in event_field_order(f):
        per[a].append((d, fields))
    out = []
    for a, days_ in per.items():
        days_.sort()
        for (pd_, pf), (d, fields) in zip(days_, days_[1:]):
            if fields != pf:
                added = [x for x in dict.fromkeys(fields) if x not in pf]
                removed = [x for x in dict.fromkeys(pf) if x not in fields]
                out.append((a, d, pd_, added, removed, fields))
    return out


def _versions(f):
    """(requested day, version row) of every ticket version, tickets in any order."""
    requests = {r["request_id"]: r for r in load(f, "report_payloads")}
    states = collections.defaultdict(dict)
    key = [TICKET_NAMES.index(k) for k in KEYS]
    for row in sorted(ticket_records(f), key=lambda r: r[:2]):
        request, ticket = requests[row[0]], tuple(row[2:][k] for k in key)
        if None not in ticket:
            states[ticket][request["requested_at"]] = (request["day"], tuple(row[2:]))
    for held in states.values():
        found = []
        for at in sorted(held):
            if not found or found[-1][2] != held[at][1]:
                found.append((at, *held[at]))
        for i, (at, day, row) in enumerate(found):
            yield day, i == 0, (*row, at, found[i + 1][0] if i + 1 < len(found) else None)


def ticket_history(f):
    return [row for _, _, row in _versions(f)]


def ticket_late_changes(f):
    count = collections.defaultdict(lambda: [0, 0])
    for day, first, row in _versions(f):
        count[(row[-2].date() - day).days][0 if first else 1] += 1
    return [(lag, *n) for lag, n in count.items()]


def _account_days(f):
    """Events sent and held by account and day, and the status of each day's latest response."""
    status = {r[0]: r[3] for r in event_payload_status(f)}
    found = {(r["account_id"], r["day"]): status[r["request_id"]] for r in latest(load(f, "report_payloads")).values() if r["report_id"] == 1}
    sent, held = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for row in event_backfill(f):
        sent[row[0], row[-1]][tuple(row)] += 1
    for r in load(f, "account_events"):
        held[r["account_id"], r["data_consulta"]][(r["account_id"], *(r[c] for c in EVENT_NAMES))] += 1
    return found, sent, held


def event_day_reconcile(f):
    found, sent, held = _account_days(f)
    return [
        (*k, found.get(k, "error"), sent[k].total(), held[k].total(), (sent[k] - held[k]).total(), (held[k] - sent[k]).total())
        for k in found.keys() | held.keys()
    ]


def event_day_repair(f):
    _, sent, held = _account_days(f)
    days_ = sent.keys() | held.keys()
    return [row for k in days_ for row in (sent[k] if sent[k] - held[k] else held[k]).elements()]


def _refetched_days(f, report):
    """Status of each refetched account-day's requests, and the latest good one with its outcome."""
    statuses, good = collections.defaultdict(set), {}
    for r in sorted(load(f, "refetched_payloads"), key=lambda r: (r["requested_at"], r["request_id"])):
        if r["report_id"] == report:
            o = outcome(r)
            statuses[r["account_id"], r["day"]].add(o["status"])
            if o["status"] == "ok":
                good[r["account_id"], r["day"]] = (r, o)
    return statuses, good


def ticket_refetch_load(f):
    staged = [row[1:] for r, o in _refetched_days(f, 97)[1].values() for row in _ticket_recs(r, o)]
    return merge(_tickets(f), staged) or []


def event_refetch_load(f):
    _, good = _refetched_days(f, 1)
    held = [(r["account_id"], *(r[c] for c in EVENT_NAMES)) for r in load(f, "account_events")]
    return [row for row in held if (row[0], row[-1]) not in good] + [(a, *row) for (a, d), (_, o) in good.items() for row in event_rows(o, d)]


def ticket_table_repair(f):
    current = [row[:-2] for row in ticket_history(f) if row[-1] is None]
    known = {row[2:4] for row in current}
    keyless = [row for row in _tickets(f) + [r[3:] for r in ticket_latest_records(f)] if None in row[2:4]]
    return current + list(set(keyless) | {row for row in _tickets(f) if None not in row[2:4] and row[2:4] not in known})


def contact_erasure(f):
    ids = {(r["id_contato"] or "").strip(" ").lower() for r in load(f, "erasure_requests")}
    ids = {i for i in ids if re.fullmatch("ct-[0-9a-f]{12}", i)}
    out = []
    for r in load(f, "report_payloads"):
        parts = re.split("(ct-[0-9a-f]{12})", r["body"] or "")
        n = sum(part in ids for part in parts)
        out.append((*(v for k, v in r.items() if k not in ("body", "error")), r["body"] and "".join("removed" if p in ids else p for p in parts), r["error"], n))
    return out


def queue_service_load(f):
    services = collections.defaultdict(list)
    for row in set(_tickets(f)):
        t = dict(zip(TICKET_NAMES, row))
        a, b = t["inicio_do_atendimento_humano"], t["fim_do_atendimento_humano"]
        if a and (b is None or b > a):
            services[t["fila"]].append((a, b))
    out = []
    for fila, own in services.items():
        starts = collections.defaultdict(list)
        for a, b in own:
            starts[a.replace(minute=0, second=0, microsecond=0)].append((a, b))
        for hour, begun in starts.items():
            running = max(sum(a <= at < b for a, b in own if b) for at in [hour, *(a for a, _ in begun)])
            out.append((fila, hour, len(begun), sum(b is None for _, b in begun), running))
    return out
