"""Load single account-days that were requested again after they left a job's window.

Of each account-day the latest good response counts; a later failed request
does not undo it. Tables are replaced by whole new ones, each written in one
operation, so a stopped run leaves the old table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayload.operators.classify import ERROR, OK, classify_events, classify_tickets
from dayload.operators.flatten import event_rows, ticket_rows
from dayload.operators.latest import request_order
from dayload.operators.merge import CONFLICT, merge_actions
from dayload.operators.partitioning import spread
from dayload.plans.reload import LoadFailed
from dayload.plans.upsert import MergeConflict
from dayload.schemas import ACCOUNT_EVENT_SCHEMA, EVENT_REPORT, TICKET_KEYS, TICKET_NAMES, TICKET_REPORT, TICKET_VALUES


def latest_good(classified: DataFrame) -> DataFrame:
    """The latest ``ok`` response of every account and day. Only narrow columns are compared."""
    good = classified.where(F.col("status") == OK)
    winners = good.groupBy("account_id", "day").agg(F.max_by("request_id", request_order()).alias("request_id"))
    return good.join(winners.select("request_id"), "request_id", "left_semi")


def merge_refetched_tickets(payloads: DataFrame, tickets: DataFrame, path: str) -> None:
    """Merge the refetched ticket days into ``tickets`` and write the new table, with each row's ``action``, to ``path``.

    Days without a good response load nothing. ``MergeConflict`` is raised if a
    ticket has two or more differing matches; nothing then stands at ``path``.
    """
    classified = classify_tickets(spread(payloads.where(F.col("report_id") == TICKET_REPORT)))
    staged = ticket_rows(latest_good(classified)).select(*TICKET_NAMES)
    merged = merge_actions(tickets, staged, TICKET_KEYS, TICKET_VALUES)
    # A conflicting row ends its task, and Spark removes what the write has begun.
    message = "merge cardinality violation: a ticket is matched by two or more differing source rows"
    checked = F.when(F.col("action") == CONFLICT, F.raise_error(F.lit(message))).otherwise(F.col("action"))
    try:
        merged.withColumn("action", checked).select(*TICKET_NAMES, "action").write.parquet(path)
    except Exception as error:
        if "merge cardinality violation" in str(error):
            raise MergeConflict(message) from error
        raise


def replace_refetched_days(payloads: DataFrame, events: DataFrame, path: str) -> None:
    """Replace every refetched account-day of ``events`` whole and write the new table to ``path``.

    All rows of such a day go, whatever their time. ``LoadFailed`` is raised
    after writing if an account-day got only errors; it names these days in order.
    """
    classified = classify_events(spread(payloads.where(F.col("report_id") == EVENT_REPORT)))
    good = latest_good(classified)
    loaded = good.select("account_id", F.col("day").alias("data_consulta"))
    kept = events.join(loaded, ["account_id", "data_consulta"], "left_anti")
    names = ACCOUNT_EVENT_SCHEMA.names
    kept.select(*names).unionByName(event_rows(good, "account_id").select(*names)).write.parquet(path)
    failed = classified.groupBy("account_id", "day").agg(F.every(F.col("status") == ERROR).alias("failed")).where("failed")
    days = failed.orderBy("day", "account_id").select("day", "account_id").collect()
    if days:
        raise LoadFailed("failed days: " + ", ".join(f"{row.day:%Y-%m-%d} ({row.account_id})" for row in days), path)
