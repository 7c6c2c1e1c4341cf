"""Flatten classified payloads into table rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayload.functions.labels import label_to_name
from dayload.functions.values import blank_to_null, read_timestamp
from dayload.operators.classify import OK, field, ticket_values
from dayload.schemas import EVENT_FIELDS


def ticket_rows(classified: DataFrame, *carry: str) -> DataFrame:
    """One row per record of every ``ok`` ticket response.

    Output: the ``carry`` columns, ``pos`` (0-based record position) and the
    30 ticket columns, typed. Absent, null and empty values are null.
    """
    ok = classified.filter(F.col("status") == OK)
    exploded = ok.select(*carry, F.posexplode("records").alias("pos", "_rec"))
    return exploded.select(*carry, F.col("pos").cast("int"), *ticket_values(F.col("_rec")))


def event_values(ev: Column) -> list[Column]:
    """The six event columns read from one event record struct."""
    out = []
    for name, _ in EVENT_FIELDS:
        text = blank_to_null(field(ev, name))
        out.append((read_timestamp(text) if name == "data_hora" else text).alias(name))
    return out


def event_rows(classified: DataFrame, *carry: str, status_col: str = "status") -> DataFrame:
    """One row per event of every ``ok`` person-event response.

    Output: the ``carry`` columns, ``pos`` (0-based position in the person's
    list), the six event fields, ``pessoa`` (the person key, which overrides
    an event's own field) and ``data_consulta`` (the requested day).
    """
    ok = classified.filter(F.col(status_col) == OK)
    persons = ok.select(*carry, "day", F.explode("persons").alias("pessoa", "_events"))
    events = persons.select(
        *carry, "day", "pessoa", F.posexplode("_events").alias("pos", "_ev")
    )
    return events.select(
        *carry,
        F.col("pos").cast("int"),
        *event_values(F.col("_ev")),
        F.col("pessoa"),
        F.col("day").alias("data_consulta"),
    )


EVENT_DOC = "map<string,array<map<string,string>>>"


def event_field_order(classified: DataFrame, *carry: str) -> DataFrame:
    """Column list each ``ok`` person-event response gives its loaded rows.

    Every event contributes its own field names in document order, then
    ``pessoa`` and ``data_consulta``; ``fields`` is their union in first-seen
    order, persons read in document order and events in list order. The
    body is read again as ordered maps, since VARIANT keeps keys sorted.
    """
    ok = classified.filter(F.col("status") == OK)
    top = F.from_json(F.col("body"), "map<string,string>")
    # The last "data" entry wins if the document repeats the key.
    data = F.element_at(F.filter(F.map_entries(top), lambda e: e["key"] == "data"), -1)["value"]
    as_object = F.from_json(data, EVENT_DOC)
    # Only the first element of a list counts; later ones may have any shape.
    as_list = F.from_json(F.get_json_object(data, "$[0]"), EVENT_DOC)
    doc = F.coalesce(as_object, as_list)
    # A person key given twice keeps its first place and its last list, as
    # a JSON decoder reads it.
    persons = F.array_distinct(F.map_keys(doc))
    lists = F.transform(
        persons,
        lambda p: F.element_at(F.filter(F.map_entries(doc), lambda e: e["key"] == p), -1)["value"],
    )
    tail = F.array(F.lit("pessoa"), F.lit("data_consulta"))
    names = F.flatten(
        F.transform(
            lists,
            lambda evs: F.flatten(
                F.transform(evs, lambda ev: F.concat(F.transform(F.map_keys(ev), label_to_name), tail))
            ),
        )
    )
    return ok.select(*carry, F.array_distinct(names).alias("fields"))
