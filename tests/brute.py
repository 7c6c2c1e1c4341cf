"""Row-at-a-time model of the payload rules, used to check the Spark code.

It decodes each body with Python's json module and applies the rules in
plain loops. It is slow and meant only for small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata

TICKET_TYPES = {
    "total_de_filas": "int", "total_agentes": "int", "total_de_mensagens_do_cliente": "int",
    "total_de_mensagens_do_agente": "int", "total_de_mensagens_do_bot": "int",
    "total_de_mensagens": "int", "nota": "int",
    "primeira_mensagem_do_cliente": "ts", "fim_atendimento": "ts",
    "inicio_do_atendimento_humano": "ts", "fim_do_atendimento_humano": "ts",
}
TICKET_NAMES = [
    "tipo_de_atendimento", "canal", "protocolo", "fila", "nome_fila", "filas", "total_de_filas",
    "primeira_mensagem_do_cliente", "fim_atendimento", "tempo_atendimento", "id_contato", "origem",
    "entrada", "primeiro_agente", "nome_primeiro_agente", "agentes", "total_agentes",
    "inicio_do_atendimento_humano", "fim_do_atendimento_humano", "total_de_mensagens_do_cliente",
    "total_de_mensagens_do_agente", "total_de_mensagens_do_bot", "total_de_mensagens",
    "tempo_no_bot", "tempo_fila", "tempo_de_resposta_primeiro_agente", "tempo_atendimento_humano",
    "tabulacao", "substatus", "nota",
]
EVENT_FIELDS = ["data_hora", "evento", "protocolo", "canal", "duracao", "motivo"]


def name(label: str) -> str:
    text = unicodedata.normalize("NFD", label.lower())
    text = "".join(c for c in text if not unicodedata.combining(c))
    return re.sub("[^a-z0-9]+", "_", text).strip("_")


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def read_ts(s):
    if not isinstance(s, str) or not re.fullmatch(r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%d/%m/%Y %H:%M:%S")
    except ValueError:
        return None


def read_int(s):
    if not isinstance(s, str) or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    n = int(s)
    return n if -(2**31) <= n < 2**31 else None


def read(v, kind):
    t = text(v)
    if t is None or t == "":
        return None
    if kind == "ts":
        return read_ts(t)
    if kind == "int":
        return read_int(t)
    return t


def unreadable(v, kind):
    t = text(v)
    return t not in (None, "") and kind in ("ts", "int") and read(v, kind) is None


def named(obj: dict) -> dict:
    out = {}
    for k, v in obj.items():
        out[name(k)] = v
    return out


def _reject(token):
    raise ValueError(f"not JSON: {token}")


def _doc(body, error):
    """(status, fault, data): status and fault set when decided before data."""
    if error is not None or body is None:
        return "error", "fetch", None
    try:
        doc = json.loads(body, parse_constant=_reject)
    except ValueError:
        return "error", "parse", None
    if isinstance(doc, list):
        return "no_data", None, None
    if not isinstance(doc, dict):
        return "error", "shape", None
    data = doc.get("data")
    if not data:
        return "no_data", None, None
    return None, None, data


def ticket(body, error):
    """Outcome of a ticket response: status, fault, records (list of
    {name: raw value}) when formed, missing names when records exist."""
    out = {"status": None, "fault": None, "records": None, "missing": None}
    status, fault, data = _doc(body, error)
    if status:
        out.update(status=status, fault=fault)
        return out
    if not isinstance(data, list):
        out.update(status="error", fault="shape")
        return out
    e = data[0]
    if e is None or e == [] or e == {}:
        out.update(status="skipped")
        return out
    if isinstance(e, list):
        if not all(isinstance(r, dict) for r in e):
            out.update(status="error", fault="shape")
            return out
        recs = [named(r) for r in e]
    elif isinstance(e, dict):
        vals = list(e.values())
        if not all(isinstance(v, list) for v in vals) or len({len(v) for v in vals}) > 1:
            out.update(status="error", fault="shape")
            return out
        n = len(vals[0])
        recs = [named({k: v[i] for k, v in e.items()}) for i in range(n)]
    else:
        out.update(status="error", fault="shape")
        return out
    out["records"] = recs
    if not recs:
        out.update(status="skipped")
        return out
    present = set().union(*[set(r) for r in recs])
    out["missing"] = [c for c in TICKET_NAMES if c not in present]
    if out["missing"]:
        out.update(status="skipped")
        return out
    for r in recs:
        for c, kind in TICKET_TYPES.items():
            if c in r and unreadable(r[c], kind):
                out.update(status="error", fault="value")
                return out
    out.update(status="ok")
    return out


def event(body, error):
    """Outcome of a person-event response: status, month_status, fault,
    persons ([(person, [{name: raw value}])] in document order) when well
    formed."""
    out = {"status": None, "month_status": None, "fault": None, "persons": None, "raw": None}
    status, fault, data = _doc(body, error)
    if status:
        out.update(status=status, month_status=status, fault=fault)
        return out
    if isinstance(data, dict):
        d = data
    elif isinstance(data, list) and data:
        d = data[0]
    else:
        d = {}
    if not isinstance(d, dict):
        out.update(status="skipped", month_status="error")
        return out
    persons = []
    for person, evs in d.items():
        if not isinstance(evs, list) or not all(isinstance(e, dict) for e in evs):
            out.update(status="error", month_status="error", fault="shape")
            return out
        persons.append((person, evs))
    out["raw"] = persons
    out["persons"] = [(p, [named(e) for e in evs]) for p, evs in persons]
    n = 0
    for person, evs in out["persons"]:
        for rec in evs:
            n += 1
            if "data_hora" in rec and unreadable(rec["data_hora"], "ts"):
                out.update(status="error", month_status="error", fault="value")
                return out
    st = "ok" if n else "skipped"
    out.update(status=st, month_status=st)
    return out


def ticket_row(rec: dict) -> tuple:
    return tuple(read(rec.get(c), TICKET_TYPES.get(c, "str")) for c in TICKET_NAMES)


def event_values(rec: dict) -> tuple:
    return tuple(read(rec.get(c), "ts" if c == "data_hora" else "str") for c in EVENT_FIELDS)
