"""Declared schemas of the payload log and of the two report tables."""

from __future__ import annotations

from pyspark.sql import types as T

TICKET_REPORT = 97
EVENT_REPORT = 1

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("report_id", T.IntegerType()),
        T.StructField("day", T.DateType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

_S, _I, _TS = T.StringType(), T.IntegerType(), T.TimestampNTZType()

# The ticket table: 30 columns in table order. The first API labels map to
# these names by the label rule in ``functions.labels``.
TICKET_COLUMNS: list[tuple[str, T.DataType]] = [
    ("tipo_de_atendimento", _S),
    ("canal", _S),
    ("protocolo", _S),
    ("fila", _S),
    ("nome_fila", _S),
    ("filas", _S),
    ("total_de_filas", _I),
    ("primeira_mensagem_do_cliente", _TS),
    ("fim_atendimento", _TS),
    ("tempo_atendimento", _S),
    ("id_contato", _S),
    ("origem", _S),
    ("entrada", _S),
    ("primeiro_agente", _S),
    ("nome_primeiro_agente", _S),
    ("agentes", _S),
    ("total_agentes", _I),
    ("inicio_do_atendimento_humano", _TS),
    ("fim_do_atendimento_humano", _TS),
    ("total_de_mensagens_do_cliente", _I),
    ("total_de_mensagens_do_agente", _I),
    ("total_de_mensagens_do_bot", _I),
    ("total_de_mensagens", _I),
    ("tempo_no_bot", _S),
    ("tempo_fila", _S),
    ("tempo_de_resposta_primeiro_agente", _S),
    ("tempo_atendimento_humano", _S),
    ("tabulacao", _S),
    ("substatus", _S),
    ("nota", _I),
]
TICKET_NAMES = [name for name, _ in TICKET_COLUMNS]
TICKET_KEYS = ["protocolo", "fila"]
TICKET_VALUES = [n for n in TICKET_NAMES if n not in TICKET_KEYS]
TICKET_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TICKET_COLUMNS])

# Fields read from each person event; pessoa and data_consulta come from the
# payload (the person key and the requested day), never from the event.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("data_hora", _TS),
    ("evento", _S),
    ("protocolo", _S),
    ("canal", _S),
    ("duracao", _S),
    ("motivo", _S),
]
EVENT_COLUMNS: list[tuple[str, T.DataType]] = EVENT_FIELDS + [
    ("pessoa", _S),
    ("data_consulta", T.DateType()),
]
EVENT_NAMES = [name for name, _ in EVENT_COLUMNS]
EVENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_COLUMNS])

# The event table that all accounts share.
ACCOUNT_EVENT_SCHEMA = T.StructType([T.StructField("account_id", T.LongType()), *EVENT_SCHEMA.fields])


def schema_ddl(columns: list[tuple[str, T.DataType]]) -> str:
    return ", ".join(f"`{n}` {t.simpleString()}" for n, t in columns)
