"""Repairs of the event table after partial or missed loads, and of the ticket table after repeated inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayload.operators.classify import OK
from dayload.operators.flatten import event_rows
from dayload.operators.latest import latest_requests
from dayload.operators.reconcile import reconcile_days
from dayload.operators.reports import event_status
from dayload.schemas import EVENT_REPORT, TICKET_KEYS, TICKET_NAMES
from dayload.sinks.catalog_table import CatalogTable


def repair_days(payloads: DataFrame, table: CatalogTable, report_path: str) -> None:
    """Replace every account-day that lacks events of its latest response, in one commit.

    The comparison is written to ``report_path`` first; only the responses of
    short days are read again. Rows of all other account-days stay as they are,
    and parts of the table that hold none of the short days are kept as files.
    A table without short days is left alone.
    """
    spark = payloads.sparkSession
    latest = latest_requests(payloads.where(F.col("report_id") == EVENT_REPORT))
    base = table.latest()
    reconcile_days(event_status(latest), table.read(base)).write.parquet(report_path)
    short = spark.read.parquet(report_path).where((F.col("status") == OK) & (F.col("n_missing") > 0)).select("account_id", "day")
    # One row per date of the calendar, however many accounts there are.
    dates = {row.day for row in short.select("day").distinct().collect()}
    if not dates:
        return
    kept = [part for part in base.parts if part.dated and part.day not in dates]
    old = table.read_parts([part for part in base.parts if part not in kept])
    left = old.join(short.withColumnRenamed("day", "data_consulta"), ["account_id", "data_consulta"], "left_anti")
    fresh = event_rows(event_status(latest.join(short, ["account_id", "day"], "left_semi")), "account_id").drop("pos")
    added = table.write(left.unionByName(fresh), partition=F.col("data_consulta"))
    table.commit(kept + added, base=base.id)


def repaired_tickets(versions: DataFrame, staged: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every ticket once, as its latest good response shows it.

    ``versions`` is the history of tickets and ``staged`` holds the rows of each
    account-day's latest good response. Tickets without history keep their
    differing rows, as nothing tells which is right; equal rows, also of those
    without a whole key, come out once.
    """
    current = versions.where(F.col("valid_to").isNull()).select(*TICKET_NAMES)
    keyless = F.col("protocolo").isNull() | F.col("fila").isNull()
    others = tickets.where(~keyless).join(current.select(*TICKET_KEYS), TICKET_KEYS, "left_anti").select(*TICKET_NAMES)
    rest = others.unionByName(tickets.where(keyless)).unionByName(staged.where(keyless).select(*TICKET_NAMES))
    return current.unionByName(rest.distinct())
