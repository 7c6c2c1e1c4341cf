"""Event reloads: replace a date window of the event table with refetched rows.

The rolling reload covers the seven days ending on the run date; the month
reload covers the run date's calendar month, future days included, and
treats a non-object ``d`` as an error instead of skipping the day.

A run:

1. keeps, per account and requested day of the window, the latest
   person-event request and classifies it;
2. drops from the event table every row whose ``data_hora`` date lies in the
   window (null dates never) and appends the events of every ``ok`` day,
   whatever their own dates, aligned to the table's columns by name;
3. commits the new table in one step, writes the per-day audit, and only
   then fails if any day is ``error``, naming the failed days.

The event table is split by event date, so a run rewrites only the window
and the dates its fresh rows fall on; every other folder is reused as is.

Retries are idempotent: a run records the window it replaced and the
version it started from. A later run of the same window starts from that
same version again, so a retry after a stop or a failed day yields the
table one clean run would, and rows dated outside the window are never
appended twice.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayload.functions.windows import event_date, python_window
from dayload.operators.audit import accounts, day_audit, failed_days, failure_message
from dayload.operators.classify import classify_events
from dayload.operators.flatten import event_rows
from dayload.operators.latest import latest_requests
from dayload.operators.partitioning import spread
from dayload.operators.window import delete_window
from dayload.schemas import EVENT_NAMES, EVENT_REPORT
from dayload.sinks.catalog_table import CatalogTable


@dataclasses.dataclass(frozen=True)
class ReloadRules:
    name: str
    window: str
    status_col: str


ROLLING = ReloadRules("rolling_reload", "trailing_7", "status")
MONTH = ReloadRules("month_reload", "calendar_month", "month_status")


class LoadFailed(RuntimeError):
    """Raised after a load committed its good days because some days failed."""

    def __init__(self, message: str, result):
        super().__init__(message)
        self.result = result


@dataclasses.dataclass
class ReloadResult:
    version_id: str
    audit_path: str | None
    n_old: int
    n_deleted: int
    n_loaded: int
    n_final: int
    n_failed: int


def window_requests(payloads: DataFrame, report_id: int, start: dt.date, end: dt.date) -> DataFrame:
    """Latest request per account and day of [start, end] for one report.

    The report and day filters reach the Parquet scan, so only the window's
    rows are read.
    """
    wanted = payloads.filter(
        (F.col("report_id") == report_id) & F.col("day").between(F.lit(start), F.lit(end))
    )
    return latest_requests(wanted)


def classified_window(payloads: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Classified latest person-event requests of the window, without bodies."""
    latest = spread(window_requests(payloads, EVENT_REPORT, start, end))
    return classify_events(latest).select(
        "request_id", "account_id", "day", "status", "month_status", "n_rows", "persons"
    )


def reload_audit(payloads: DataFrame, as_of: dt.date, rules: ReloadRules, classified: DataFrame | None = None) -> DataFrame:
    start, end = python_window(rules.window, as_of)
    classified = classified if classified is not None else classified_window(payloads, start, end)
    return day_audit(accounts(payloads), classified, F.lit(start), F.lit(end), rules.status_col)


def fresh_rows(classified: DataFrame, rules: ReloadRules, *carry: str) -> DataFrame:
    rows = event_rows(classified, *carry, status_col=rules.status_col)
    return rows.select(*carry, *EVENT_NAMES)


def run_reload(
    spark: SparkSession,
    payloads: DataFrame,
    table: CatalogTable,
    as_of: dt.date,
    rules: ReloadRules = ROLLING,
    audit_path: str | None = None,
) -> ReloadResult:
    """Run one reload of ``table`` (see module doc) and return its figures.

    Raises ``LoadFailed`` after committing when any day of the window failed.
    """
    start, end = python_window(rules.window, as_of)
    run = f"{rules.name}:{start.isoformat()}:{end.isoformat()}"

    current = table.latest()
    base = table.version(current.base) if current.run == run and current.base else current

    classified = classified_window(payloads, start, end).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        audit = reload_audit(payloads, as_of, rules, classified)

        dropped = [p for p in base.parts if p.dated and p.day is not None and start <= p.day <= end]
        kept = [p for p in base.parts if p.dated and (p.day is None or not start <= p.day <= end)]
        mixed = [p for p in base.parts if not p.dated]

        # All counts are taken from written Parquet parts, whose footers hold
        # them; a window, a log or a table without rows needs no special case.
        def size(parts) -> int:
            return table.read_parts(parts).count()

        n_old, n_deleted = size(base.parts), size(dropped)
        if mixed:
            # Parts not split by date are filtered and rewritten split by date.
            rest = table.write(delete_window(table.read_parts(mixed), start, end), partition=event_date(F.col("data_hora")))
            n_deleted += size(mixed) - size(rest)
            kept = kept + rest
        fresh = table.write(fresh_rows(classified, rules), partition=event_date(F.col("data_hora")))
        n_loaded = size(fresh)
        version = table.commit(kept + fresh, run=run, base=base.id)

        if audit_path:
            audit.write.parquet(audit_path)
            audit = spark.read.schema(audit.schema).parquet(audit_path)
        # One row for each account that failed, with its days.
        failures = failed_days(audit).orderBy("account_id").collect()
        n_failed = sum(row["n_failed"] for row in failures)
        result = ReloadResult(
            version.id, audit_path, n_old, n_deleted, n_loaded, n_old - n_deleted + n_loaded, n_failed
        )
        if failures:
            raise LoadFailed(failure_message(failures), result)
        return result
    finally:
        classified.unpersist()


def run_with_retries(job, attempts: int = 3):
    """Run ``job()`` again from the start after a failure, up to ``attempts``
    times; re-raises the last failure."""
    last = None
    for _ in range(attempts):
        try:
            return job()
        except LoadFailed as err:
            last = err
    raise last
