"""Classification agrees with the row-by-row model on generated bodies.

The bodies are made up by the strategies below: documents of every JSON
shape, with record and event fields drawn from the report labels plus
strays, and values of every JSON type.
"""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

import brute
from dayload.operators.classify import classify_events, classify_tickets
from test_payloads import LABELS, rec

EVENT_LABELS = ["Data/Hora", "Evento", "Protocolo", "Canal", "Duração", "Motivo", "Pessoa", "Extra"]
scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-5, 2**40), st.sampled_from(["", "x", "7", "+3", "24/01/2024 09:15:00", "31/02/2024 10:00:00", "7.0"]),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
)
values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=2), st.dictionaries(st.sampled_from(["a", "b"]), inner, max_size=2)), max_leaves=4)
record = st.one_of(
    st.builds(lambda over, drop: {k: v for k, v in rec(**over).items() if k not in drop},
              st.dictionaries(st.sampled_from(LABELS + ["Extra"]), values, max_size=3), st.sets(st.sampled_from(LABELS), max_size=2)),
    st.dictionaries(st.sampled_from(LABELS), values, max_size=3),
)
event = st.dictionaries(st.sampled_from(EVENT_LABELS), values, max_size=4)
persons = st.dictionaries(st.sampled_from(["Ana", "Bo", "bot.triagem"]), st.one_of(st.lists(st.one_of(event, st.none()), max_size=3), values), max_size=3)
data = st.one_of(
    values,
    st.lists(st.lists(st.one_of(record, st.none(), scalars), max_size=3), max_size=2),
    st.lists(persons, max_size=2),
    persons,
    st.builds(lambda n, keys: [{k: ["a"] * n for k in keys}], st.integers(0, 2), st.sets(st.sampled_from(LABELS), max_size=31)),
)
bodies = st.one_of(st.builds(lambda d: json.dumps({"data": d}, ensure_ascii=False), data), st.builds(json.dumps, values))


@settings(max_examples=25, deadline=None)
@given(st.lists(bodies, min_size=1, max_size=6))
def test_classification_matches_model(spark, texts):
    rows = [(i, 7, report, dt.date(2024, 1, 24), dt.datetime(2024, 1, 24, 6), 200, b, None)
            for i, b in enumerate(texts) for report in (97, 1)]
    df = spark.createDataFrame([(2 * r[0] + (r[2] == 1),) + r[1:] for r in rows], "request_id bigint, account_id bigint, report_id int, day date, requested_at timestamp_ntz, http_status int, body string, error string")
    tickets = {r.request_id // 2: r for r in classify_tickets(df.filter("report_id = 97")).collect()}
    events = {r.request_id // 2: r for r in classify_events(df.filter("report_id = 1")).collect()}
    for i, b in enumerate(texts):
        t = brute.ticket(b, None)
        n_t = len(t["records"]) if t["status"] == "ok" else 0
        assert (tickets[i].status, tickets[i].n_rows, tickets[i].fault) == (t["status"], n_t, t["fault"]), b
        e = brute.event(b, None)
        n_e = sum(len(evs) for _, evs in e["persons"]) if e["status"] == "ok" else 0
        assert (events[i].status, events[i].month_status, events[i].n_rows) == (e["status"], e["month_status"], n_e), b
