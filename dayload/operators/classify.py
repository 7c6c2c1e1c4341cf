"""Classify report responses and expose their records.

Each payload row gets a ``status``:

* ``error``    the request failed, the body is not JSON, the structure is
               not one the report sends, or a field value cannot be read;
* ``no_data``  the document is an array, lacks ``data``, or ``data`` is
               falsy (null, false, 0, "", [] or {});
* ``skipped``  the day holds nothing loadable (see each report);
* ``ok``       the day loads ``n_rows`` rows.

Bodies are parsed into VARIANT to tell what they hold. Records and events are
read from the text itself, as VARIANT sorts an object's keys and rounds long
numbers. They are kept as structs of two parallel arrays, ``k`` (field names
after the label rule) and ``v`` (values as they stand in the document), both in
reverse order, so several labels naming one column never collide and the last
of them wins with a single ``array_position`` lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayload.functions import jsonkind as J
from dayload.functions.labels import label_to_name
from dayload.functions.values import is_unreadable, read_value
from dayload.operators.partitioning import settle
from dayload.schemas import EVENT_FIELDS, TICKET_COLUMNS

OK, NO_DATA, SKIPPED, ERROR = "ok", "no_data", "skipped", "error"
FETCH, PARSE, VALUE, SHAPE = "fetch", "parse", "value", "shape"


def field(rec: Column, name: str) -> Column:
    """Value text of field ``name`` in a record struct; the last one wins."""
    idx = F.array_position(rec["k"], F.lit(name)).cast("int")
    return F.when(idx > 0, F.try_element_at(rec["v"], idx))


def has_field(rec: Column, name: str) -> Column:
    return F.array_contains(rec["k"], F.lit(name))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Lambda bodies are evaluated once per element; a column referenced inside
    one could be replaced by its defining expression and recomputed for every
    element. Binding the value to a lambda variable of a one-element
    ``transform`` evaluates it once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def last_values(m: Column) -> Column:
    """A map as a JSON decoder reads it: a key given twice keeps its last value."""
    keys = F.array_distinct(F.map_keys(m))
    last = lambda key: F.element_at(F.filter(F.map_entries(m), lambda e: e["key"] == key), -1)["value"]
    return F.when(F.size(keys) == F.size(m), m).otherwise(F.map_from_arrays(keys, F.transform(keys, last)))


def _label_map(labels: Column) -> Column:
    """Map from each distinct label of a response to its column name.

    The label rule's regular expressions then run once per distinct label
    of a response instead of once per field of every record.
    """
    return F.map_from_arrays(labels, F.transform(labels, label_to_name))


def _record(m: Column, names: Column) -> Column:
    """A string map (one JSON object) as a record struct of names and values."""
    return _named(F.map_keys(m), F.map_values(m), names)


def _named(keys: Column, values: Column, names: Column) -> Column:
    return F.struct(
        F.reverse(F.transform(keys, lambda k: F.try_element_at(names, k))).alias("k"),
        F.reverse(values).alias("v"),
    )


def _parsed_stages() -> list[dict[str, Column]]:
    """Common first steps: fetch outcome, parsed body and the ``data`` value."""
    fetch_failed = F.col("error").isNotNull() | F.col("body").isNull()
    return [
        {"_fetch_failed": fetch_failed, "_wrapped": F.when(~fetch_failed, J.parse_wrapped(F.col("body")))},
        {"_v": J.document(F.col("_wrapped"), F.col("body"))},
        {"_doc_kind": J.kind(F.col("_v"))},
        {"_data": F.when(F.col("_doc_kind") == "object", J.get(F.col("_v"), "$.data"))},
        {"_data_kind": J.kind(F.col("_data"))},
        {"_data_falsy": J.is_falsy(F.col("_data"), F.col("_data_kind"))},
    ]


def _apply(df: DataFrame, stages: list[dict[str, Column]]) -> DataFrame:
    for stage in stages:
        df = df.withColumns(stage)
    return df


def _per_context(build):
    """Build a function's Column expressions once per Spark context.

    The expressions do not depend on the input DataFrame, and building them
    takes thousands of calls into the JVM, so they are kept and reused.
    """
    cache: dict = {}

    def get():
        from dayload.session import context_key

        key = context_key()
        if key not in cache:
            cache.clear()
            cache[key] = build()
        return cache[key]

    return get


def _head() -> Column:
    """Status decisions shared by both reports, up to the value of ``data``."""
    return (
        F.when(F.col("_fetch_failed"), F.lit(ERROR))
        .when(F.col("_v").isNull(), F.lit(ERROR))
        .when(~F.col("_doc_kind").isin("object", "array"), F.lit(ERROR))
        .when(F.col("_doc_kind") == "array", F.lit(NO_DATA))
        .when(F.col("_data_falsy"), F.lit(NO_DATA))
    )


def _fault(status: Column, value_fault: Column) -> Column:
    return (
        F.when(status != ERROR, F.lit(None).cast("string"))
        .when(F.col("_fetch_failed"), F.lit(FETCH))
        .when(F.col("_v").isNull(), F.lit(PARSE))
        .when(value_fault, F.lit(VALUE))
        .otherwise(F.lit(SHAPE))
    )


def _drop_work(df: DataFrame) -> DataFrame:
    return settle(df.drop(*[c for c in df.columns if c.startswith("_")]))


TYPED_TICKET_COLUMNS = [(n, t) for n, t in TICKET_COLUMNS if not isinstance(t, T.StringType)]


def classify_tickets(df: DataFrame) -> DataFrame:
    """Classify ticket-report (flat record) responses.

    Adds ``status``, ``fault``, ``n_rows``, ``records`` (the formed records,
    null unless records could be formed) and ``missing`` (ticket columns no
    record names; null unless records exist). ``ticket_values`` reads a
    record's 30 typed columns. ``data``'s first element E
    holds the records: an array of objects, or an object of equal-length
    arrays (one record per position). Later elements are ignored.
    """
    return _drop_work(_apply(df, _ticket_stages()))


@_per_context
def _ticket_stages() -> list[dict[str, Column]]:
    e = J.get(F.col("_data"), "$[0]")
    text = F.get(F.from_json("body", "struct<data:array<string>>")["data"], 0)
    flat = F.from_json("_e_text", "array<map<string,string>>")
    cols = F.from_json("_e_text", "map<string,array<string>>")
    lens = F.transform(F.map_values(F.col("_cols")), F.size)
    e_empty = (
        F.when(F.col("_e_kind") == "null", F.lit(True))
        .when(F.col("_e_kind") == "array", ~J.has_first(F.col("_e")))
        .when(F.col("_e_kind") == "object", J.object_size(F.col("_e")) == 0)
        .otherwise(F.lit(False))
    )
    n_col = F.coalesce(F.try_element_at(lens, F.lit(1)), F.lit(0))
    def col_records(names):
        return F.transform(
            F.when(n_col > 0, F.sequence(F.lit(1), n_col)).otherwise(F.array().cast("array<int>")),
            lambda i: _named(
                F.map_keys(F.col("_cols")),
                F.transform(F.map_values(F.col("_cols")), lambda a: F.try_element_at(a, i)),
                names,
            ),
        )

    labels = F.coalesce(
        F.array_distinct(F.flatten(F.transform(F.col("_flat"), F.map_keys))),
        F.map_keys(F.col("_cols")),
        F.array().cast("array<string>"),
    )
    records = (
        F.when(
            (F.col("_e_kind") == "array") & F.forall(F.col("_flat"), lambda r: r.isNotNull()),
            let(_label_map(F.col("_labels")), lambda names: F.transform(F.col("_flat"), lambda m: _record(m, names))),
        ).when(
            (F.col("_e_kind") == "object")
            & F.forall(F.map_values(F.col("_cols")), lambda a: a.isNotNull())
            & (F.size(F.array_distinct(lens)) <= 1),
            let(_label_map(F.col("_labels")), col_records),
        )
    )
    # A name is present when some record has a label giving it: the
    # response's distinct labels already tell.
    present = F.transform(F.col("_labels"), label_to_name)
    required = F.array(*[F.lit(n) for n, _ in TICKET_COLUMNS])
    missing = F.filter(required, lambda c: ~F.array_contains(present, c))
    # Each record's typed values are looked up once, then checked.
    bad_values = F.exists(
        F.col("records"),
        lambda r: let(
            F.struct(*[field(r, n).alias(n) for n, _ in TYPED_TICKET_COLUMNS]),
            lambda v: _any(is_unreadable(v[n], t) for n, t in TYPED_TICKET_COLUMNS),
        ),
    )
    status = (
        _head()
        .when(F.col("_data_kind") != "array", F.lit(ERROR))
        .when(F.col("_e_empty"), F.lit(SKIPPED))
        .when(~F.col("_e_kind").isin("array", "object"), F.lit(ERROR))
        .when(F.col("records").isNull(), F.lit(ERROR))
        .when(F.size(F.col("records")) == 0, F.lit(SKIPPED))
        .when(F.size(F.col("missing")) > 0, F.lit(SKIPPED))
        .when(F.col("_bad_values"), F.lit(ERROR))
        .otherwise(F.lit(OK))
    )
    value_fault = (
        F.col("records").isNotNull()
        & (F.size(F.col("records")) > 0)
        & (F.size(F.col("missing")) == 0)
        & F.col("_bad_values")
    )
    return _parsed_stages() + [
        {"_e": F.when(F.col("_data_kind") == "array", e)},
        {"_e_kind": J.kind(F.col("_e"))},
        {"_e_text": F.when(F.col("_e_kind").isin("array", "object"), text)},
        {
            "_e_empty": e_empty,
            "_flat": F.when(F.col("_e_kind") == "array", flat),
            "_cols": F.when(F.col("_e_kind") == "object", cols),
        },
        {"_labels": labels},
        {"records": records},
        {"missing": F.when(F.size(F.col("records")) > 0, missing), "_bad_values": bad_values},
        {"status": status},
        {
            "fault": _fault(F.col("status"), value_fault),
            "n_rows": F.when(F.col("status") == OK, F.size(F.col("records"))).otherwise(0).cast("bigint"),
        },
    ]


def _any(conds) -> Column:
    conds = list(conds)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


EVENT_MAP = "map<string,array<map<string,string>>>"


def classify_events(df: DataFrame) -> DataFrame:
    """Classify person-event report responses under both reload rules.

    ``d`` is ``data`` when it is an object, its first element when it is a
    non-empty array, and ``{}`` otherwise. A non-object ``d`` is ``skipped``
    for the rolling reload (``status``) and ``error`` for the month reload
    (``month_status``). Every value of ``d`` must be a list of objects and
    every present ``data_hora`` a valid time. Adds ``status``,
    ``month_status``, ``fault``, ``n_rows`` and ``persons`` (person key to
    list of event record structs, null unless well formed).
    """
    return _drop_work(_apply(df, _event_stages()))


@_per_context
def _event_stages() -> list[dict[str, Column]]:
    d = (
        F.when(F.col("_data_kind") == "object", F.col("_data"))
        .when(F.col("_data_kind") == "array", J.get(F.col("_data"), "$[0]"))
    )
    whole = F.from_json("body", "struct<data:string>")["data"]
    first = F.get(F.from_json("body", "struct<data:array<string>>")["data"], 0)
    text = F.when(F.col("_data_kind") == "object", whole).when(F.col("_data_kind") == "array", first)
    m = F.when(F.col("_d").isNull(), F.create_map().cast(EVENT_MAP)).when(
        F.col("_d_object"), let(F.from_json("_d_text", EVENT_MAP), last_values)
    )
    well_formed = F.forall(
        F.map_values(F.col("_m")),
        lambda a: a.isNotNull() & F.forall(a, lambda e: e.isNotNull()),
    )
    labels = F.array_distinct(
        F.flatten(F.transform(F.flatten(F.map_values(F.col("_m"))), F.map_keys))
    )
    persons = let(
        _label_map(labels),
        lambda names: F.transform_values(
            F.col("_m"), lambda _p, evs: F.transform(evs, lambda m: _record(m, names))
        ),
    )
    events = F.flatten(F.map_values(F.col("persons")))
    tail = (
        F.when(F.col("persons").isNull(), F.lit(ERROR))
        .when(F.col("_bad_ts"), F.lit(ERROR))
        .when(F.col("_n_events") == 0, F.lit(SKIPPED))
        .otherwise(F.lit(OK))
    )
    status = _head().when(~F.col("_d_object"), F.lit(SKIPPED)).otherwise(tail)
    month_status = _head().when(~F.col("_d_object"), F.lit(ERROR)).otherwise(tail)
    value_fault = F.col("persons").isNotNull() & F.col("_bad_ts")
    return _parsed_stages() + [
        {"_d": d},
        {"_d_object": F.when(F.col("_d").isNull(), F.lit(True)).otherwise(J.is_object(F.col("_d")))},
        {"_d_text": F.when(F.col("_d_object"), text)},
        {"_m": m},
        {"persons": F.when(well_formed, persons)},
        {
            "_bad_ts": F.exists(
                events, lambda ev: let(field(ev, "data_hora"), lambda v: is_unreadable(v, EVENT_FIELDS[0][1]))
            ),
            "_n_events": F.size(events),
        },
        {"status": status, "month_status": month_status},
        {
            "fault": _fault(F.col("status"), value_fault),
            "n_rows": F.when(F.col("status") == OK, F.col("_n_events")).otherwise(0).cast("bigint"),
        },
    ]


def ticket_values(rec: Column) -> list[Column]:
    """The 30 ticket columns of one record struct, typed and in table order."""
    return [read_value(field(rec, n), t).alias(n) for n, t in TICKET_COLUMNS]
