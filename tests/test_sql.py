"""Jobs whose result plain SQL can state, against DuckDB over the same tables."""

import collections
import os

import duckdb
import pytest

from dayload import jobs
from dayload.operators import latest, merge, reports, service, window

SQL = {
    "event_day_summary": reports.DAY_SUMMARY_SQL,
    "event_date_mismatch": reports.DATE_MISMATCH_SQL,
    "event_dedup": reports.DEDUP_ROWS_SQL,
    "ticket_key_duplicates": reports.KEY_DUPLICATES_SQL,
    "ticket_null_key_rows": reports.NULL_KEY_ROWS_SQL,
    "ticket_queue_moves": reports.QUEUE_MOVES_SQL,
    "request_plan": reports.REQUEST_PLAN_SQL,
    "window_bounds": reports.WINDOW_BOUNDS_SQL,
    "payload_latest": latest.LATEST_REQUESTS_SQL,
    "event_window_delete": window.WINDOW_COUNTS_SQL,
    "ticket_merge": merge.MERGE_SQL,
    "ticket_inserts": merge.INSERTS_SQL,
    "ticket_change_set": merge.CHANGE_SET_SQL,
    "ticket_merge_counts": merge.MERGE_COUNTS_SQL,
    "ticket_merge_conflicts": merge.MERGE_CONFLICTS_SQL,
    "queue_service_report": service.QUEUE_SERVICE_SQL,
    "agent_day_report": service.AGENT_DAYS_SQL,
    "queue_service_load": service.QUEUE_LOAD_SQL,
}
TABLES = ["report_payloads", "tickets", "ticket_staging", "person_events", "account_events"]


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        if not os.path.exists(f"{folder}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def freeze(v):
    if isinstance(v, (list, tuple)):
        return tuple(freeze(x) for x in v)
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_dir, name, folder):
    tables = f"{data_dir}/{folder}"
    got = collections.Counter(freeze(tuple(r)) for r in getattr(jobs, name)(spark, tables).collect())
    want = collections.Counter(freeze(tuple(r)) for r in duck(tables, SQL[name]))
    assert got == want, f"extra {list(got - want)[:2]} missing {list(want - got)[:2]}"


def test_conflicts_and_failed_merge_on_made_up_tables(spark, tmp_path):
    """Two differing staging rows for one ticket: the merge fails and the
    key is reported, in Spark and in SQL alike. Rows are made up."""
    from dayload.schemas import TICKET_NAMES, TICKET_SCHEMA

    def row(p, f, nota):
        values = {n: None for n in TICKET_NAMES}
        values.update(protocolo=p, fila=f, nota=nota)
        return tuple(values[n] for n in TICKET_NAMES)

    tables = {
        "tickets": [row("A", "1", 1), row("B", "1", 2), row("B", "1", 2)],
        "ticket_staging": [row("A", "1", 3), row("A", "1", 4), row("B", "1", 5), row(None, "1", 1)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TICKET_SCHEMA).write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = str(tmp_path)
    for name in ("ticket_merge_conflicts", "ticket_merge_counts", "ticket_merge"):
        got = collections.Counter(freeze(tuple(r)) for r in getattr(jobs, name)(spark, folder).collect())
        want = collections.Counter(freeze(tuple(r)) for r in duck(folder, SQL[name]))
        assert got == want, name
    assert [tuple(r) for r in jobs.ticket_merge_conflicts(spark, folder).collect()] == [("A", "1", 1, 2)]
    assert jobs.ticket_merge_counts(spark, folder).count() == 0
