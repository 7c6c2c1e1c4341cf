"""Classification of hand-made responses, covering every shape the reports
can send. The bodies, names and values are made up for these tests."""

import datetime as dt
import json

import pytest

import brute
from dayload.operators.classify import classify_events, classify_tickets
from dayload.operators.flatten import event_rows, ticket_rows
from dayload.schemas import PAYLOAD_SCHEMA, TICKET_NAMES

LABELS = [
    "Tipo de Atendimento", "Canal", "Protocolo", "Fila", "Nome Fila", "Filas", "Total de Filas",
    "Primeira mensagem do cliente", "Fim Atendimento", "Tempo Atendimento", "ID Contato", "Origem",
    "Entrada", "Primeiro agente", "Nome primeiro agente", "Agentes", "Total Agentes",
    "Início do atendimento humano", "Fim do atendimento humano", "Total de mensagens do cliente",
    "Total de mensagens do agente", "Total de mensagens do bot", "Total de mensagens", "Tempo no bot",
    "Tempo Fila", "Tempo de resposta (primeiro agente)", "Tempo atendimento humano", "Tabulação",
    "Substatus", "Nota",
]


def rec(**over):
    r = {label: f"v{i}" for i, label in enumerate(LABELS)}
    for label in ("Total de Filas", "Total Agentes", "Total de mensagens do cliente", "Total de mensagens do agente",
                  "Total de mensagens do bot", "Total de mensagens", "Nota"):
        r[label] = 3
    for label in ("Primeira mensagem do cliente", "Fim Atendimento", "Início do atendimento humano", "Fim do atendimento humano"):
        r[label] = "24/01/2024 09:15:00"
    r.update(over)
    return r


REC = rec()
REC29 = {k: v for k, v in REC.items() if k != "Nota"}
EV = {"Data/Hora": "24/01/2024 09:15:00", "Evento": "Login", "Protocolo": None}


def body(obj):
    return json.dumps(obj, ensure_ascii=False)


# (body, ticket outcome, rolling outcome, month outcome); a number is ok with that many rows.
MATRIX = [
    ("{}", "no_data", "no_data", "no_data"),
    ("[]", "no_data", "no_data", "no_data"),
    ('{"data": null}', "no_data", "no_data", "no_data"),
    ('{"data": []}', "no_data", "no_data", "no_data"),
    ('{"data": {}}', "no_data", "no_data", "no_data"),
    ('{"data": ""}', "no_data", "no_data", "no_data"),
    ('{"data": 0}', "no_data", "no_data", "no_data"),
    ('{"data": 0.0}', "no_data", "no_data", "no_data"),
    ('{"data": false}', "no_data", "no_data", "no_data"),
    ('{"data": [[]]}', "skipped", "skipped", "error"),
    ('{"data": [null]}', "skipped", "skipped", "error"),
    ('{"data": [{}]}', "skipped", "skipped", "skipped"),
    (body({"data": [[REC, REC]]}), 2, "skipped", "error"),
    (body({"data": [[rec(Extra=1), REC]]}), 2, "skipped", "error"),
    (body({"data": [[REC], [REC]]}), 1, "skipped", "error"),
    (body({"data": [[REC29]]}), "skipped", "skipped", "error"),
    (body({"data": [[REC, REC29]]}), 2, "skipped", "error"),
    (body({"data": [{k: [v, v] for k, v in REC.items()}]}), 2, "error", "error"),
    (body({"data": [REC]}), "error", "error", "error"),
    (body({"data": {"Ana": [EV, EV], "Bo": [EV]}}), "error", 3, 3),
    (body({"data": [{"Ana": [EV]}, {"Bo": [EV]}]}), "skipped", 1, 1),
    (body({"data": {"Ana": []}}), "error", "skipped", "skipped"),
    (body({"data": {"Ana": [EV], "Bo": None}}), "error", "error", "error"),
    (body({"data": {"Ana": [EV, None]}}), "error", "error", "error"),
    (body({"data": {"Ana": [EV, 5]}}), "error", "error", "error"),
    (body({"data": {"Ana": "x"}}), "error", "error", "error"),
    ('{"data": "x"}', "error", "skipped", "skipped"),
    ('{"data": "[1]"}', "error", "skipped", "skipped"),
    ("<html>502</html>", "error", "error", "error"),
    ("null", "error", "error", "error"),
    ('"text"', "error", "error", "error"),
    ('{"data": [[{"Canal": "a"', "error", "error", "error"),
    (body({"data": [[rec(Nota="7")]]}), 1, "skipped", "error"),
    (body({"data": [[rec(Nota="")]]}), 1, "skipped", "error"),
    (body({"data": [[rec(Nota="+7")]]}), 1, "skipped", "error"),
    (body({"data": [[rec(Nota="7.0")]]}), "error", "skipped", "error"),
    (body({"data": [[rec(Nota=7.5)]]}), "error", "skipped", "error"),
    (body({"data": [[rec(Nota="99999999999")]]}), "error", "skipped", "error"),
    (body({"data": [[rec(Nota=True)]]}), "error", "skipped", "error"),
    (body({"data": [[rec(**{"Fim Atendimento": "31/02/2025 25:61:00"})]]}), "error", "skipped", "error"),
    (body({"data": [[rec(**{"Fim Atendimento": "1/2/2025 10:00:00"})]]}), "error", "skipped", "error"),
    (body({"data": [[rec(**{"Fim Atendimento": "29/02/2024 23:59:59"})]]}), 1, "skipped", "error"),
    (body({"data": [[rec(**{"Fim Atendimento": None})]]}), 1, "skipped", "error"),
    (body({"data": {"Ana": [{"Data/Hora": "32/01/2024 00:00:00"}]}}), "error", "error", "error"),
    (body({"data": {"Ana": [{"Data/Hora": ""}, {"Evento": "x"}]}}), "error", 2, 2),
    ('{"data": [[' + body(REC)[:-1] + ', "Nota": 4, "Nota": "x"}]]}', "error", "skipped", "error"),
    (body({"data": [[rec(Nota=5.0)]]}), "error", "skipped", "error"),
    (body({"data": [[rec(Nota="5\n")]]}), "error", "skipped", "error"),
    (body({"data": [[rec(**{"Fim Atendimento": "29/02/2024 23:59:59\n"})]]}), "error", "skipped", "error"),
    (body({"data": {"Ana": [{"Data/Hora": "24/01/2024 09:15:00\n"}]}}), "error", "error", "error"),
    ('{"data":[]}],1] garbage', "error", "error", "error"),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [
        (i, 7, 97 if i % 2 == 0 else 1, dt.date(2024, 1, 24), dt.datetime(2024, 1, 24, 6), 200, b, None)
        for i, (b, *_) in enumerate(MATRIX)
        for _ in [0]
    ]
    both = [(2 * i, *r[1:2], 97, *r[3:]) for i, r in enumerate(rows)] + [(2 * i + 1, *r[1:2], 1, *r[3:]) for i, r in enumerate(rows)]
    df = spark.createDataFrame(both, PAYLOAD_SCHEMA)
    t = {r.request_id // 2: r for r in classify_tickets(df.filter("report_id = 97")).collect()}
    e = {r.request_id // 2: r for r in classify_events(df.filter("report_id = 1")).collect()}
    return t, e


def _outcome(status, n):
    return n if status == "ok" else status


@pytest.mark.parametrize("i", range(len(MATRIX)))
def test_matrix(classified, i):
    b, want_t, want_p2, want_p3 = MATRIX[i]
    t, e = classified[0][i], classified[1][i]
    assert _outcome(t.status, t.n_rows) == want_t, b
    assert _outcome(e.status, e.n_rows) == want_p2, b
    assert _outcome(e.month_status, e.n_rows) == want_p3, b
    # The row-by-row model agrees.
    bt = brute.ticket(b, None)
    assert bt["status"] == t.status
    be = brute.event(b, None)
    assert (be["status"], be["month_status"]) == (e.status, e.month_status)


def test_fetch_failure_is_error(spark):
    df = spark.createDataFrame(
        [(1, 7, 97, dt.date(2024, 1, 24), dt.datetime(2024, 1, 24, 6), 504, None, "ReadTimeout")], PAYLOAD_SCHEMA
    )
    r = classify_tickets(df).first()
    assert (r.status, r.fault, r.n_rows) == ("error", "fetch", 0)


def test_ticket_values_are_typed(spark):
    b = body({"data": [[rec(Nota="7", Canal="", Fila=" 100 ", **{"Fim Atendimento": ""}), rec(Nota=None)]]})
    df = spark.createDataFrame([(1, 7, 97, dt.date(2024, 1, 24), dt.datetime(2024, 1, 24, 6), 200, b, None)], PAYLOAD_SCHEMA)
    rows = {r.pos: r for r in ticket_rows(classify_tickets(df), "request_id").collect()}
    assert rows[0].nota == 7 and rows[1].nota is None
    assert rows[0].canal is None and rows[0].fila == " 100 "
    assert rows[0].fim_atendimento is None
    assert rows[0].primeira_mensagem_do_cliente == dt.datetime(2024, 1, 24, 9, 15)
    assert list(rows[0].asDict())[2:] == TICKET_NAMES


def test_text_columns_keep_long_numbers_and_the_last_label(spark):
    digits = "1234567890" * 5
    b = '{"data": [[' + body(REC)[:-1] + f', "Protocolo": {digits}, "nota": 1, "Nota": 2, "Tabulação": "a", "Tabulacao": ""' + "}]]}"
    df = spark.createDataFrame([(1, 7, 97, dt.date(2024, 1, 24), dt.datetime(2024, 1, 24, 6), 200, b, None)], PAYLOAD_SCHEMA)
    (r,) = ticket_rows(classify_tickets(df)).collect()
    assert (r.protocolo, r.nota, r.tabulacao) == (digits, 2, None)


def test_person_key_overrides_event_field(spark):
    b = body({"data": {"Ana": [{"Data/Hora": "24/01/2024 09:15:00", "Pessoa": "Someone", "Data_Consulta": "x", "Motivo": ""}]}})
    df = spark.createDataFrame([(1, 7, 1, dt.date(2024, 1, 24), dt.datetime(2024, 1, 24, 6), 200, b, None)], PAYLOAD_SCHEMA)
    (r,) = event_rows(classify_events(df)).collect()
    assert r.pessoa == "Ana" and r.data_consulta == dt.date(2024, 1, 24) and r.motivo is None


def test_repeated_keys_keep_last_value(spark):
    from dayload.operators.flatten import event_field_order

    b = '{"data": {"Ana": [{"Data/Hora": "24/01/2024 09:15:00", "Evento": "a"}], "Bo": [], "Ana": [{"Evento": "b", "Evento": "c", "Motivo": "m"}]}}'
    df = spark.createDataFrame([(1, 7, 1, dt.date(2024, 1, 24), dt.datetime(2024, 1, 24, 6), 200, b, None)], PAYLOAD_SCHEMA)
    classified = classify_events(df)
    (r,) = event_rows(classified).collect()
    assert (r.pessoa, r.evento, r.motivo, r.data_hora) == ("Ana", "c", "m", None)
    (f,) = event_field_order(classified, "request_id").collect()
    assert f.fields == ["evento", "motivo", "pessoa", "data_consulta"]


def test_field_order_reads_only_the_first_list_element(spark):
    from dayload.operators.flatten import event_field_order

    b = '{"data": [{"Ana": [{"Evento": "a", "Data/Hora": ""}]}, "not an object", 5], "data": [{"Bo": [{"Motivo": "m"}]}, 1]}'
    df = spark.createDataFrame([(1, 7, 1, dt.date(2024, 1, 24), dt.datetime(2024, 1, 24, 6), 200, b, None)], PAYLOAD_SCHEMA)
    classified = classify_events(df)
    (r,) = event_rows(classified).collect()
    assert (r.pessoa, r.motivo) == ("Bo", "m")
    (f,) = event_field_order(classified, "request_id").collect()
    assert f.fields == ["motivo", "pessoa", "data_consulta"]
