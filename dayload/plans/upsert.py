"""The ticket job: stage eight days of ticket reports, then upsert them.

A run:

1. keeps, per account and requested day of the eight days ending on the run
   date, the latest ticket request and classifies it; days that are
   ``no_data``, ``skipped`` or ``error`` load nothing and do not stop the run;
2. replaces the staging table with exactly this run's typed records;
3. merges staging into the ticket table by (protocolo, fila) and commits the
   merged table in one step; if a ticket-table row has two or more differing
   staging matches the merge fails and the ticket table stays as it was.

A run stopped at any point before its merge commits leaves the ticket table
unchanged and is simply started again: staging is replaced, never appended.
Running the job twice inserts the staged rows with a null key again, since a
null key never matches.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayload.functions.windows import python_window
from dayload.operators.audit import accounts, day_audit
from dayload.operators.classify import classify_tickets
from dayload.operators.flatten import ticket_rows
from dayload.operators.merge import CONFLICT, INSERT, RETAIN, UNCHANGED, UPDATE, exact, merge_actions
from dayload.operators.partitioning import spread
from dayload.plans.reload import window_requests
from dayload.schemas import TICKET_COLUMNS, TICKET_KEYS, TICKET_NAMES, TICKET_REPORT, TICKET_VALUES
from dayload.sinks.catalog_table import CatalogTable

STAGING_SCHEMA = T.StructType(
    [T.StructField("account_id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("pos", T.IntegerType())]
    + [T.StructField(n, t) for n, t in TICKET_COLUMNS]
)
ACTION_SCHEMA = T.StructType([T.StructField("action", T.StringType())])


class MergeConflict(RuntimeError):
    """A target row has two or more differing source matches."""


@dataclasses.dataclass
class UpsertResult:
    version_id: str
    n_staged: int
    n_insert: int
    n_update: int
    n_unchanged: int
    n_retain: int
    n_affected: int
    n_final: int


def classified_window(payloads: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    latest = spread(window_requests(payloads, TICKET_REPORT, start, end))
    return classify_tickets(latest).select("request_id", "account_id", "day", "status", "n_rows", "records")


def staging_rows(payloads: DataFrame, as_of: dt.date, classified: DataFrame | None = None) -> DataFrame:
    """Typed records of the ok days of the window: account_id, day, pos and
    the 30 ticket columns."""
    start, end = python_window("trailing_8", as_of)
    classified = classified if classified is not None else classified_window(payloads, start, end)
    return ticket_rows(classified, "account_id", "day")


def upsert_audit(payloads: DataFrame, as_of: dt.date, classified: DataFrame | None = None) -> DataFrame:
    start, end = python_window("trailing_8", as_of)
    classified = classified if classified is not None else classified_window(payloads, start, end)
    return day_audit(accounts(payloads), classified, F.lit(start), F.lit(end))


def replace_staging(staging: CatalogTable, rows: DataFrame) -> int:
    """Replace the staging table with ``rows``; returns the rows staged."""
    obs = Observation("staged")
    parts = staging.write(rows.observe(obs, F.count(F.lit(1)).alias("n")))
    staging.commit(parts)
    return obs.get["n"]


def merge_into(
    tickets: CatalogTable, source: DataFrame, compare=exact, run: str | None = None
) -> tuple[str, dict]:
    """Merge ``source`` into ``tickets`` and commit; returns (version id, counts).

    The merged rows are written once, with each row's action stored beside
    the table's columns; the counts are observed during that write. A
    conflict leaves the written folder uncommitted and raises.
    """
    base = tickets.latest()
    target = tickets.read(base)
    merged = merge_actions(target, source.select(*TICKET_NAMES), TICKET_KEYS, TICKET_VALUES, compare)
    obs = Observation("merge")
    counted = merged.observe(
        obs,
        *[F.count_if(F.col("action") == a).alias(a) for a in (INSERT, UPDATE, UNCHANGED, RETAIN, CONFLICT)],
        F.count(F.lit(1)).alias("final"),
    )
    parts = tickets.write(counted, extra=["action"])
    figures = obs.get
    if figures[CONFLICT]:
        raise MergeConflict(
            f"merge cardinality violation: {figures[CONFLICT]} target row(s) matched by two or more differing source rows"
        )
    version = tickets.commit(parts, run=run, base=base.id)
    counts = {
        "n_insert": figures[INSERT], "n_update": figures[UPDATE], "n_unchanged": figures[UNCHANGED],
        "n_retain": figures[RETAIN], "n_affected": figures[INSERT] + figures[UPDATE], "n_final": figures["final"],
    }
    return version.id, counts


def run_upsert(
    spark: SparkSession,
    payloads: DataFrame,
    tickets: CatalogTable,
    staging: CatalogTable,
    as_of: dt.date,
    audit_path: str | None = None,
) -> UpsertResult:
    """Run the ticket job once (see module doc)."""
    start, end = python_window("trailing_8", as_of)
    classified = classified_window(payloads, start, end).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_staged = replace_staging(staging, staging_rows(payloads, as_of, classified))
        if audit_path:
            upsert_audit(payloads, as_of, classified).write.parquet(audit_path)
    finally:
        classified.unpersist()
    run = f"ticket_upsert:{start.isoformat()}:{end.isoformat()}"
    version_id, counts = merge_into(tickets, staging.read(), run=run)
    return UpsertResult(version_id, n_staged, **counts)
