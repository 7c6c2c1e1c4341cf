"""Every job and report of the library as a function of (spark, tables_dir).

``tables_dir`` is a folder holding the input tables as Parquet:
``report_payloads``, ``tickets``, ``ticket_staging`` and ``person_events``
(``<name>.parquet``). Jobs that write keep their tables under a new folder
below the session's ``spark.checkpoint.dir`` and return what they committed,
read back. Inputs are only read.

Jobs that take a run date use ``as_of`` (default ``DEFAULT_AS_OF``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayload.functions.windows import python_window
from dayload.operators import merge as M
from dayload.operators import reports as R
from dayload.operators.audit import accounts, failed_days, status_counts
from dayload.operators.erasure import erase_from_bodies, erase_from_tickets, ids_to_erase
from dayload.operators.flatten import event_field_order as _field_order
from dayload.operators.flatten import event_rows, ticket_rows
from dayload.operators.history import late_changes, ticket_versions
from dayload.operators.latest import latest_requests
from dayload.operators.reconcile import reconcile_days
from dayload.operators.service import agent_days, queue_load, queue_service
from dayload.operators.window import delete_window, window_counts
from dayload.plans import reload as RL
from dayload.plans import refetch, repair
from dayload.plans import upsert as UP
from dayload.schemas import (
    ACCOUNT_EVENT_SCHEMA, EVENT_NAMES, EVENT_REPORT, EVENT_SCHEMA, TICKET_KEYS, TICKET_NAMES, TICKET_SCHEMA, TICKET_VALUES,
)
from dayload.session import configure, new_workspace
from dayload.sinks.positional import append_by_position
from dayload.sinks.catalog_table import CatalogTable
from dayload.sources.payloads import read_events, read_payloads, read_tickets, read_with_schema

DEFAULT_AS_OF = dt.date(2025, 10, 30)
# Payload files and folders of payload files that a stream picks up in the tables folder.
PAYLOAD_FILES = "report_payloads*.parquet"


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_payloads(spark, _path(tables_dir, "report_payloads"))


def _event_table(spark: SparkSession, tables_dir: str, workspace: str) -> CatalogTable:
    return CatalogTable(spark, f"{workspace}/person_events", EVENT_SCHEMA, seed=_path(tables_dir, "person_events"))


def _ticket_table(spark: SparkSession, tables_dir: str, workspace: str) -> CatalogTable:
    return CatalogTable(spark, f"{workspace}/tickets", TICKET_SCHEMA, seed=_path(tables_dir, "tickets"))


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


# -- payload log -------------------------------------------------------------

def payload_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest request per account, report and requested day."""
    return latest_requests(_payloads(spark, tables_dir))


def ticket_payload_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and record count of every ticket-report response."""
    return R.ticket_status(_payloads(spark, tables_dir)).select("request_id", "account_id", "day", "status", "n_rows")


def event_payload_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status under both reload rules and event count of every person-event response."""
    return R.event_status(_payloads(spark, tables_dir)).select(
        "request_id", "account_id", "day", "status", "month_status", "n_rows"
    )


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every failed response, with its fault and body, to a quarantine folder."""
    path = new_workspace(spark, "payload_quarantine") + "/quarantine"
    R.quarantine(_payloads(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def load_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report and requested day: latest-request outcomes over all accounts."""
    latest = latest_requests(_payloads(spark, tables_dir))
    return status_counts(R.statuses(latest), "report_id", "day")


def request_plan(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The report requests a run makes, with their date parameters."""
    return R.request_plan(accounts(_payloads(spark, tables_dir)), as_of)


def report_fetch(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The latest stored response of each request that a run makes; nulls where the log has none.

    ``sources.report_api.fetch_to_log`` sends the requests of a plan to the service itself.
    """
    keys = ["account_id", "report_id", "day"]
    payloads = _payloads(spark, tables_dir)
    plan = R.request_plan(accounts(payloads), as_of).select(*keys)
    start = min(python_window(name, as_of)[0] for name in ("trailing_8", "trailing_7"))
    recent = latest_requests(payloads.where(F.col("day").between(F.lit(start), F.lit(as_of))))
    return plan.join(recent, keys, "left").select(*payloads.columns)


def refetch_plan(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Report days of the current windows whose latest request failed or never happened."""
    payloads = _payloads(spark, tables_dir)
    plan = R.request_plan(accounts(payloads), as_of).select("account_id", "report_id", "day")
    start = min(python_window("trailing_8", as_of)[0], python_window("trailing_7", as_of)[0])
    recent = payloads.filter(F.col("day").between(F.lit(start), F.lit(as_of)))
    st = R.statuses(latest_requests(recent)).select("account_id", "report_id", "day", "status")
    joined = plan.join(st, ["account_id", "report_id", "day"], "left")
    return joined.filter(F.col("status").isNull() | (F.col("status") == "error")).select(
        "account_id", "report_id", "day"
    )


def window_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three load windows for every requested day taken as a run date."""
    days = _payloads(spark, tables_dir).select(F.col("day").alias("as_of")).distinct()
    return R.window_bounds(days)


def ticket_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticket response, the ticket columns none of its records names."""
    return R.missing_columns(R.ticket_status(_payloads(spark, tables_dir)))


def ticket_cast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticket field value that cannot be read as its column's type."""
    return R.cast_errors(R.ticket_status(_payloads(spark, tables_dir)))


def event_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person event whose data_hora is not a valid time."""
    return R.parse_errors(R.event_status(_payloads(spark, tables_dir)))


def event_field_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column list of each loaded event day, in first-seen order."""
    latest = latest_requests(_payloads(spark, tables_dir).filter(F.col("report_id") == 1))
    classified = R.event_status(latest)
    return _field_order(classified, "account_id", "day")


def person_event_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event of every ok person-event response, every request."""
    rows = event_rows(R.event_status(_payloads(spark, tables_dir)), "request_id")
    return rows.select("request_id", "pessoa", "pos", *[n for n in EVENT_NAMES if n not in ("pessoa", "data_consulta")])


def ticket_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ticket rows of every ok ticket response, every request."""
    return ticket_rows(R.ticket_status(_payloads(spark, tables_dir)), "request_id")


def ticket_latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ticket rows of each account-day's latest response, when ok."""
    latest = latest_requests(_payloads(spark, tables_dir).filter(F.col("report_id") == 97))
    return ticket_rows(R.ticket_status(latest), "account_id", "day")


def event_extract_load(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows the rolling reload appends: the events of each ok day of the window."""
    start, end = python_window("trailing_7", as_of)
    classified = RL.classified_window(_payloads(spark, tables_dir), start, end)
    return RL.fresh_rows(classified, RL.ROLLING, "account_id")


def event_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the whole event table (with account_id) from the payload log."""
    latest = latest_requests(_payloads(spark, tables_dir).filter(F.col("report_id") == 1))
    rows = RL.fresh_rows(R.event_status(latest), RL.ROLLING, "account_id")
    path = new_workspace(spark, "event_backfill") + "/events"
    rows.hint("rebalance", "data_consulta").write.partitionBy("data_consulta").parquet(path)
    return spark.read.parquet(path).select("account_id", *EVENT_NAMES)


# -- event reloads -------------------------------------------------------------

def _reload(spark, tables_dir, rules, as_of, attempts=1):
    workspace = new_workspace(spark, rules.name)
    table = _event_table(spark, tables_dir, workspace)
    payloads = _payloads(spark, tables_dir)

    def once():
        return RL.run_reload(spark, payloads, table, as_of, rules, audit_path=f"{workspace}/audit/{dt.datetime.now():%Y%m%d%H%M%S%f}")

    try:
        result = RL.run_with_retries(once, attempts)
    except RL.LoadFailed as failed:
        result = failed.result
    return table, result


def _counts_frame(spark, result) -> DataFrame:
    return spark.createDataFrame(
        [(result.n_old, result.n_deleted, result.n_loaded, result.n_final, result.n_failed)],
        "n_old bigint, n_deleted bigint, n_loaded bigint, n_final bigint, n_failed bigint",
    )


def rolling_reload(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Replace the seven days ending on ``as_of`` in the event table; return the table."""
    table, _ = _reload(spark, tables_dir, RL.ROLLING, as_of)
    return table.read()


def rolling_reload_restart(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The rolling reload run again from the start after each failure (three attempts)."""
    table, _ = _reload(spark, tables_dir, RL.ROLLING, as_of, attempts=3)
    return table.read()


def rolling_reload_audit(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Status and rows loaded per account and day of the rolling window."""
    return RL.reload_audit(_payloads(spark, tables_dir), as_of, RL.ROLLING)


def rolling_reload_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Old, deleted, loaded and final rows and failed days of a rolling reload."""
    _, result = _reload(spark, tables_dir, RL.ROLLING, as_of)
    return _counts_frame(spark, result)


def rolling_reload_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Events and distinct people per event date after a rolling reload."""
    return R.day_summary(rolling_reload(spark, tables_dir, as_of))


def failed_days_report(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per account, the failed days of the rolling reload."""
    return failed_days(rolling_reload_audit(spark, tables_dir, as_of))


def month_reload(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Replace the calendar month of ``as_of`` in the event table; return the table."""
    table, _ = _reload(spark, tables_dir, RL.MONTH, as_of)
    return table.read()


def month_reload_restart(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The month reload run again from the start after each failure (three attempts)."""
    table, _ = _reload(spark, tables_dir, RL.MONTH, as_of, attempts=3)
    return table.read()


def month_reload_audit(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Status and rows loaded per account and day of the month."""
    return RL.reload_audit(_payloads(spark, tables_dir), as_of, RL.MONTH)


def month_reload_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    _, result = _reload(spark, tables_dir, RL.MONTH, as_of)
    return _counts_frame(spark, result)


def month_reload_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return R.day_summary(month_reload(spark, tables_dir, as_of))


def month_failed_days_report(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return failed_days(month_reload_audit(spark, tables_dir, as_of))


def event_window_delete(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Delete the rolling window from the event table by data_hora date;
    commit the kept rows and return rows deleted and kept."""
    start, end = python_window("trailing_7", as_of)
    workspace = new_workspace(spark, "event_window_delete")
    table = _event_table(spark, tables_dir, workspace)
    events = table.read()
    table.commit(table.write(delete_window(events, start, end)))
    return window_counts(events, start, end)


# -- event table reports -------------------------------------------------------

def _events(spark, tables_dir):
    return read_events(spark, _path(tables_dir, "person_events"))


def event_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.day_summary(_events(spark, tables_dir))


def approx_people_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_day_summary(_events(spark, tables_dir))


def event_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.date_mismatch(_events(spark, tables_dir))


def event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dedup_rows(_events(spark, tables_dir))


def _account_events(spark, tables_dir):
    return read_with_schema(spark, _path(tables_dir, "account_events"), ACCOUNT_EVENT_SCHEMA)


def agent_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working day of each agent: first login, last logout, pauses and finished services."""
    return agent_days(_account_events(spark, tables_dir))


def event_day_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and day, how the latest response and the shared event table differ."""
    latest = latest_requests(_payloads(spark, tables_dir).filter(F.col("report_id") == EVENT_REPORT))
    return reconcile_days(R.event_status(latest), _account_events(spark, tables_dir))


def event_day_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the account-days that lack events of their latest response; return the shared event table."""
    workspace = new_workspace(spark, "event_day_repair")
    seed = _path(tables_dir, "account_events")
    table = CatalogTable(spark, f"{workspace}/account_events", ACCOUNT_EVENT_SCHEMA, seed=seed)
    repair.repair_days(_payloads(spark, tables_dir), table, f"{workspace}/report")
    return table.read()


# -- ticket table reports and merge ----------------------------------------------

def _tickets(spark, tables_dir):
    return read_tickets(spark, _path(tables_dir, "tickets"))


def _staging(spark, tables_dir):
    return read_tickets(spark, _path(tables_dir, "ticket_staging"))


def ticket_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.key_duplicates(_tickets(spark, tables_dir))


def ticket_null_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.null_key_rows(_tickets(spark, tables_dir))


def ticket_queue_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.queue_moves(_tickets(spark, tables_dir))


def queue_service_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, waiting and response times and ratings per queue and day."""
    return queue_service(_tickets(spark, tables_dir))


def _ticket_versions(spark, tables_dir):
    path = new_workspace(spark, "ticket_history") + "/versions"
    ticket_versions(R.ticket_status(_payloads(spark, tables_dir))).write.parquet(path)
    return spark.read.parquet(path)


def ticket_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every version of every ticket with the time in which it held; return the history."""
    return _ticket_versions(spark, tables_dir).select(*TICKET_NAMES, "valid_from", "valid_to")


def ticket_late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after the requested day tickets still appear or change."""
    return late_changes(_ticket_versions(spark, tables_dir))


def ticket_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.inserts(_tickets(spark, tables_dir), _staging(spark, tables_dir), TICKET_KEYS)


def ticket_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.change_set(_tickets(spark, tables_dir), _staging(spark, tables_dir), TICKET_KEYS, TICKET_VALUES)


def ticket_merge_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.conflicting_keys(_tickets(spark, tables_dir), _staging(spark, tables_dir), TICKET_KEYS, TICKET_VALUES)


def _merge_job(spark, tables_dir, name, compare=M.exact):
    configure(spark)
    workspace = new_workspace(spark, name)
    table = _ticket_table(spark, tables_dir, workspace)
    try:
        _, counts = UP.merge_into(table, _staging(spark, tables_dir), compare=compare)
    except UP.MergeConflict:
        return table, None
    return table, counts


def _merged(spark, tables_dir, name, compare):
    table, counts = _merge_job(spark, tables_dir, name, compare)
    if counts is None:
        return spark.createDataFrame([], T.StructType(TICKET_SCHEMA.fields + UP.ACTION_SCHEMA.fields))
    return table.read(extra=UP.ACTION_SCHEMA)


def ticket_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge staging into the ticket table and commit; the final rows with their action."""
    return _merged(spark, tables_dir, "ticket_merge", M.exact)


def ticket_merge_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``ticket_merge``, comparing text without case or trailing spaces."""
    return _merged(spark, tables_dir, "ticket_merge_ci", M.case_and_trailing_space_insensitive)


COUNTS_DDL = "n_insert bigint, n_update bigint, n_unchanged bigint, n_retain bigint, n_affected bigint, n_final bigint"


def ticket_merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, counts = _merge_job(spark, tables_dir, "ticket_merge_counts")
    if counts is None:
        return _empty(spark, COUNTS_DDL)
    return spark.createDataFrame([tuple(counts[c.split()[0]] for c in COUNTS_DDL.split(", "))], COUNTS_DDL)


def ticket_staging_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append staging to the ticket table by column position, in one commit."""
    workspace = new_workspace(spark, "ticket_staging_append")
    table = _ticket_table(spark, tables_dir, workspace)
    base = table.latest()
    added = table.write(append_by_position(table.read(base), _staging(spark, tables_dir), new_only=True))
    table.commit(list(base.parts) + added, base=base.id)
    return table.read()


# -- ticket job ------------------------------------------------------------------

def _upsert(spark, tables_dir, as_of, attempts=1):
    workspace = new_workspace(spark, "ticket_upsert")
    tickets = _ticket_table(spark, tables_dir, workspace)
    staging = CatalogTable(spark, f"{workspace}/ticket_staging", UP.STAGING_SCHEMA)
    payloads = _payloads(spark, tables_dir)
    result, last = None, None
    for _ in range(attempts):
        try:
            result = UP.run_upsert(spark, payloads, tickets, staging, as_of, audit_path=f"{workspace}/audit/{dt.datetime.now():%Y%m%d%H%M%S%f}")
            break
        except UP.MergeConflict as err:
            last = err
    if result is None:
        raise last
    return tickets, result


def ticket_staging_load(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Replace the staging table with the window's typed records; return it."""
    workspace = new_workspace(spark, "ticket_staging_load")
    staging = CatalogTable(spark, f"{workspace}/ticket_staging", UP.STAGING_SCHEMA)
    UP.replace_staging(staging, UP.staging_rows(_payloads(spark, tables_dir), as_of))
    return staging.read()


def ticket_upsert(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stage the eight-day window and upsert it into the ticket table; return the table."""
    tickets, _ = _upsert(spark, tables_dir, as_of)
    return tickets.read()


def ticket_upsert_restart(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The ticket job started again from the beginning after a failed attempt."""
    tickets, _ = _upsert(spark, tables_dir, as_of, attempts=2)
    return tickets.read()


def ticket_upsert_audit(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return UP.upsert_audit(_payloads(spark, tables_dir), as_of)


def ticket_upsert_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    _, result = _upsert(spark, tables_dir, as_of)
    ddl = "n_staged bigint, " + COUNTS_DDL
    if result is None:
        return _empty(spark, ddl)
    return spark.createDataFrame(
        [(result.n_staged, result.n_insert, result.n_update, result.n_unchanged, result.n_retain, result.n_affected, result.n_final)],
        ddl,
    )


# -- repairs, refetched days and erasure --------------------------------------------

def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _refetched(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_payloads(spark, _path(tables_dir, "refetched_payloads"))


def ticket_refetch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge refetched days into the ticket table; the final rows with their action, none if the merge fails."""
    path = new_workspace(spark, "ticket_refetch_load") + "/tickets"
    schema = T.StructType([*TICKET_SCHEMA.fields, *UP.ACTION_SCHEMA.fields])
    try:
        refetch.merge_refetched_tickets(_refetched(spark, tables_dir), _tickets(spark, tables_dir), path)
    except UP.MergeConflict:
        return spark.createDataFrame([], schema)
    return read_with_schema(spark, path, schema)


def event_refetch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace refetched account-days of the shared event table; return the table, also if some days failed."""
    path = new_workspace(spark, "event_refetch_load") + "/account_events"
    events = read_with_schema(spark, _path(tables_dir, "account_events"), ACCOUNT_EVENT_SCHEMA)
    try:
        refetch.replace_refetched_days(_refetched(spark, tables_dir), events, path)
    except RL.LoadFailed:
        pass  # the good days are written
    return read_with_schema(spark, path, ACCOUNT_EVENT_SCHEMA)


def ticket_table_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ticket table anew with every ticket once, as its latest good response shows it."""
    path = new_workspace(spark, "ticket_table_repair") + "/tickets"
    staged = ticket_latest_records(spark, tables_dir)
    return _written(repair.repaired_tickets(_ticket_versions(spark, tables_dir), staged, _tickets(spark, tables_dir)), path)


def contact_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the response log and the ticket table without the ids of contacts who asked for it; return the log."""
    workspace = new_workspace(spark, "contact_erasure")
    ids = ids_to_erase(spark.read.parquet(_path(tables_dir, "erasure_requests")))
    erase_from_tickets(_tickets(spark, tables_dir), ids).write.parquet(f"{workspace}/tickets")
    return _written(erase_from_bodies(_payloads(spark, tables_dir), ids), f"{workspace}/report_payloads")


def queue_service_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human services started and running at the same time per queue and hour."""
    return queue_load(_tickets(spark, tables_dir))


# -- streaming ---------------------------------------------------------------------

def payload_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the response stream into a raw payload table, once per request_id."""
    from dayload.streaming.ingest import ingest_payloads

    workspace = new_workspace(spark, "payload_stream_ingest")
    ingest_payloads(spark, tables_dir, f"{workspace}/raw", f"{workspace}/checkpoint", PAYLOAD_FILES)
    return spark.read.parquet(f"{workspace}/raw")


def event_stream_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the event table current from the response stream; return the current table."""
    from dayload.streaming.ingest import current_events, stream_event_versions

    configure(spark)
    workspace = new_workspace(spark, "event_stream_reload")
    stream_event_versions(spark, tables_dir, f"{workspace}/versions", f"{workspace}/checkpoint", PAYLOAD_FILES)
    return current_events(spark.read.parquet(f"{workspace}/versions"))


def ticket_stream_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep typed ticket rows current from the response stream; return the current rows."""
    from dayload.streaming.ingest import current_tickets, stream_ticket_versions

    configure(spark)
    workspace = new_workspace(spark, "ticket_stream_stage")
    stream_ticket_versions(spark, tables_dir, f"{workspace}/versions", f"{workspace}/checkpoint", PAYLOAD_FILES)
    return current_tickets(spark.read.parquet(f"{workspace}/versions"))


def ticket_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge ticket responses into the ticket table as they arrive; return the table."""
    from dayload.streaming.upsert import stream_ticket_upsert

    configure(spark)
    workspace = new_workspace(spark, "ticket_stream_upsert")
    tickets = _ticket_table(spark, tables_dir, workspace)
    stream_ticket_upsert(spark, tables_dir, tickets, f"{workspace}/checkpoint", PAYLOAD_FILES)
    return tickets.read()


# -- replays ---------------------------------------------------------------------

def event_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table after replaying the daily seven-day reload on every past run date."""
    from dayload.plans.replay import replay_reloads

    workspace = new_workspace(spark, "event_replay")
    table = _event_table(spark, tables_dir, workspace)
    rebuilt = replay_reloads(_payloads(spark, tables_dir), table.read())
    table.commit(table.write(rebuilt, partition=F.to_date("data_hora")), run="event_replay")
    return table.read()


def ticket_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticket table after replaying the ticket job at 06:00 and 12:00 of every past run date."""
    from dayload.plans.replay import replay_upserts

    workspace = new_workspace(spark, "ticket_replay")
    table = _ticket_table(spark, tables_dir, workspace)
    rebuilt = replay_upserts(_payloads(spark, tables_dir), table.read())
    table.commit(table.write(rebuilt), run="ticket_replay")
    return table.read()


def ticket_run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each past run of the ticket job staged and merged, starting from an empty ticket table."""
    from dayload.plans.replay import run_ledger

    return run_ledger(_payloads(spark, tables_dir), new_workspace(spark, "ticket_run_ledger") + "/tickets")


def event_field_order_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded event days whose column list changed from the account's previous loaded day."""
    return R.field_order_drift(event_field_order(spark, tables_dir))
