"""Windows, label rule and window delete on hand-made values."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dayload.functions import jsonkind as J
from dayload.functions.labels import label_to_name, label_to_name_py
from dayload.functions.windows import calendar_month, day_spine, python_window, request_date, trailing_7, trailing_8
from dayload.operators.window import delete_window, window_counts

WINDOWS = [
    ("2024-01-30", "2024-01-24", "2024-01-23", "2024-01-01", "2024-01-31"),
    ("2024-01-03", "2023-12-28", "2023-12-27", "2024-01-01", "2024-01-31"),
    ("2024-02-10", "2024-02-04", "2024-02-03", "2024-02-01", "2024-02-29"),
    ("2023-02-28", "2023-02-22", "2023-02-21", "2023-02-01", "2023-02-28"),
    ("2024-03-01", "2024-02-24", "2024-02-23", "2024-03-01", "2024-03-31"),
]


@pytest.mark.parametrize("as_of,d1,d2,m1,m2", WINDOWS)
def test_windows(spark, as_of, d1, d2, m1, m2):
    d = F.lit(dt.date.fromisoformat(as_of))
    r = spark.range(1).select(
        trailing_7(d)[0].alias("d1"), trailing_7(d)[1].alias("e1"), trailing_8(d)[0].alias("d2"),
        calendar_month(d)[0].alias("m1"), calendar_month(d)[1].alias("m2"),
    ).first()
    iso = lambda x: x.isoformat()
    assert (iso(r.d1), iso(r.e1), iso(r.d2), iso(r.m1), iso(r.m2)) == (d1, as_of, d2, m1, m2)
    a = dt.date.fromisoformat(as_of)
    assert python_window("trailing_7", a)[0].isoformat() == d1
    assert python_window("calendar_month", a)[1].isoformat() == m2


def test_day_spine_and_request_date(spark):
    r = spark.range(1).select(
        day_spine(F.lit(dt.date(2024, 1, 30)), F.lit(dt.date(2024, 2, 1))).alias("a"),
        day_spine(F.lit(dt.date(2024, 2, 1)), F.lit(dt.date(2024, 1, 30))).alias("b"),
        request_date(F.lit(dt.date(2024, 3, 5))).alias("c"),
    ).first()
    assert r.a == [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1)]
    assert r.b == []
    assert r.c == "05/03/2024"


LABEL_CASES = {
    "Tempo de resposta (primeiro agente)": "tempo_de_resposta_primeiro_agente",
    "Início do atendimento humano": "inicio_do_atendimento_humano",
    "Tabulação": "tabulacao",
    "Data/Hora": "data_hora",
    "Duração": "duracao",
    "  __ID  Contato__ ": "id_contato",
    "ÇÃO-Ü": "cao_u",
}


def test_label_rule(spark):
    rows = spark.createDataFrame([(k,) for k in LABEL_CASES], "label string").select(
        "label", label_to_name(F.col("label")).alias("name")
    ).collect()
    assert {r.label: r.name for r in rows} == LABEL_CASES
    assert {k: label_to_name_py(k) for k in LABEL_CASES} == LABEL_CASES


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="aAéÉçÇãõü -_/()1234567890Zź", max_size=12), min_size=1, max_size=20))
def test_label_rule_matches_python(spark, labels):
    rows = spark.createDataFrame([(k,) for k in labels], "label string").select(label_to_name(F.col("label"))).collect()
    assert [r[0] for r in rows] == [label_to_name_py(k) for k in labels]


def test_window_delete_bounds(spark):
    rows = [
        (dt.datetime(2024, 1, 24, 0, 0, 0),), (dt.datetime(2024, 1, 30, 23, 59, 59, 999999),),
        (dt.datetime(2024, 1, 23, 23, 59, 59, 999999),), (dt.datetime(2024, 1, 31, 0, 0, 0),), (None,),
    ]
    df = spark.createDataFrame(rows, "data_hora timestamp_ntz")
    kept = delete_window(df, dt.date(2024, 1, 24), dt.date(2024, 1, 30)).collect()
    assert sorted(str(r[0]) for r in kept) == sorted(["2024-01-23 23:59:59.999999", "2024-01-31 00:00:00", "None"])
    c = window_counts(df, dt.date(2024, 1, 24), dt.date(2024, 1, 30)).first()
    assert (c.n_deleted, c.n_kept) == (2, 3)


def test_document_takes_one_whole_json_text(spark):
    # Bodies made up for this test.
    whole = ['{"a": [[2],1]}', '{"a": 1}', " [1, 2] ", "[]", '"x"', "0", '{"data": null}']
    broken = ['{"a": 1}<html>', '{"a": 1} {"a": 2}', "1, 2", "1] , [2", "", " ", "[1", "nothing", '{"data":[]}],1] garbage', '{"data":[]}],1]', '{} ] , 1 ]']
    bodies = spark.createDataFrame([(b,) for b in whole + broken], "body string")
    found = bodies.select("body", J.parse_wrapped(F.col("body")).alias("w")).select("body", J.document(F.col("w"), F.col("body")).isNotNull().alias("ok"))
    assert {r["body"] for r in found.collect() if r["ok"]} == set(whole)
