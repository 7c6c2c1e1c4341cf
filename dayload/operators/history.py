"""The history of tickets, from every response that held them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayload.operators.flatten import ticket_rows
from dayload.schemas import TICKET_KEYS, TICKET_NAMES, TICKET_VALUES


def ticket_versions(classified: DataFrame) -> DataFrame:
    """One row per version of a ticket, with the time in which it held.

    At each request time a ticket has the state of its last record in the
    latest request; a version starts wherever that state differs from the one
    before. Returns the 30 ticket columns, ``valid_from``, ``valid_to`` (null
    for the current version), ``first`` and ``requested_day``, the day that the
    version's first response was requested for. Records without a whole key are
    left out. All windows share one shuffle and one sort.
    """
    rows = ticket_rows(classified, "request_id", "requested_at", "day").dropna(subset=TICKET_KEYS)
    ticket = Window.partitionBy(*TICKET_KEYS)
    in_order = ticket.orderBy("requested_at", "request_id", "pos")
    states = rows.withColumn("_next", F.lead("requested_at").over(in_order))
    states = states.where(F.col("_next").isNull() | (F.col("_next") != F.col("requested_at")))
    by_time = ticket.orderBy("requested_at")
    state = F.struct(*TICKET_VALUES)
    states = states.withColumn("_before", F.lag(state).over(by_time))
    versions = states.where(~F.col("_before").eqNullSafe(state))
    return versions.select(
        *TICKET_NAMES,
        F.col("requested_at").alias("valid_from"),
        F.lead("requested_at").over(by_time).alias("valid_to"),
        F.col("_before").isNull().alias("first"),
        F.col("day").alias("requested_day"),
    )


def late_changes(versions: DataFrame) -> DataFrame:
    """New and changed versions by the days from the requested day to the request that showed them."""
    lag = F.date_diff(F.col("valid_from").cast("date"), "requested_day").alias("lag")
    return versions.groupBy(lag).agg(F.count_if("first").alias("n_new"), F.count_if(~F.col("first")).alias("n_changed"))
