"""Compare the events of responses with the rows that the event table holds for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayload.operators.classify import ERROR, OK
from dayload.operators.flatten import event_values
from dayload.schemas import EVENT_NAMES


def _response_rows(classified: DataFrame) -> DataFrame:
    """Every event of the ok responses, and one row without event for each other response."""
    persons = F.when(F.col("status") == OK, F.col("persons"))
    people = classified.select("account_id", "day", "status", F.explode_outer(persons).alias("pessoa", "_events"))
    events = people.select("account_id", "day", "status", "pessoa", F.posexplode_outer("_events").alias("_pos", "_event"))
    return events.select(
        "account_id", *event_values(F.col("_event")), "pessoa", F.col("day").alias("data_consulta"),
        "status", F.col("_pos").isNotNull().cast("int").alias("sent"), F.lit(0).alias("held"),
    )


def reconcile_days(classified: DataFrame, events: DataFrame) -> DataFrame:
    """Per account and day, how the events of its response and its table rows differ.

    ``classified`` holds one response per account and day. Equal rows pair one
    to one; ``n_missing`` events and ``n_surplus`` table rows are left over.
    Equal rows are counted before they are compared, so nothing is joined.
    """
    held = events.select("account_id", *EVENT_NAMES, F.lit(None).cast("string").alias("status"), F.lit(0).alias("sent"), F.lit(1).alias("held"))
    rows = _response_rows(classified).unionByName(held)
    counted = rows.groupBy("account_id", *EVENT_NAMES).agg(
        F.sum("sent").alias("sent"), F.sum("held").alias("held"), F.max("status").alias("status")
    )
    return counted.groupBy("account_id", F.col("data_consulta").alias("day")).agg(
        F.coalesce(F.max("status"), F.lit(ERROR)).alias("status"),
        F.sum("sent").alias("n_response"),
        F.sum("held").alias("n_table"),
        F.sum(F.greatest(F.col("sent") - F.col("held"), F.lit(0))).alias("n_missing"),
        F.sum(F.greatest(F.col("held") - F.col("sent"), F.lit(0))).alias("n_surplus"),
    )
