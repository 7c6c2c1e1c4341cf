"""Every job against its row-by-row model, on small tables and odd rows."""

import collections

import pytest

import expected
from dayload import jobs

EXACT = [
    "payload_latest", "ticket_payload_status", "event_payload_status", "payload_quarantine",
    "request_plan", "window_bounds", "ticket_missing_columns", "ticket_cast_errors",
    "event_parse_errors", "event_field_order", "event_backfill", "event_extract_load",
    "person_event_records", "ticket_records", "ticket_latest_records", "ticket_staging_load",
    "rolling_reload_audit", "month_reload_audit", "ticket_upsert_audit", "failed_days_report",
    "month_failed_days_report", "load_health", "refetch_plan", "rolling_reload",
    "rolling_reload_restart", "rolling_reload_counts", "month_reload", "month_reload_restart",
    "month_reload_counts", "rolling_reload_summary", "month_reload_summary", "event_window_delete",
    "event_day_summary", "event_date_mismatch", "event_dedup", "ticket_key_duplicates",
    "ticket_null_key_rows", "ticket_queue_moves", "ticket_merge", "ticket_merge_ci",
    "ticket_merge_counts", "ticket_change_set", "ticket_inserts", "ticket_merge_conflicts",
    "ticket_staging_append", "ticket_upsert", "ticket_upsert_restart", "ticket_upsert_counts",
    "event_replay", "ticket_replay", "event_stream_reload", "ticket_stream_stage",
    "event_field_order_drift", "ticket_history", "ticket_late_changes", "event_day_reconcile", "event_day_repair",
    "ticket_refetch_load", "event_refetch_load", "ticket_table_repair", "contact_erasure", "queue_service_load",
    "ticket_run_ledger", "ticket_stream_upsert",
]
FOLDERS = ["sf0.001", "odd"]


def freeze(value):
    if isinstance(value, (list, tuple)):
        return tuple(freeze(v) for v in value)
    return value


def bag(rows):
    return collections.Counter(freeze(tuple(r)) for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", EXACT)
def test_job_matches_model(spark, data_dir, name, folder):
    tables = f"{data_dir}/{folder}"
    got = getattr(jobs, name)(spark, tables).collect()
    want = getattr(expected, name)(tables)
    g, w = bag(got), bag(want)
    assert g == w, f"{name}: {sum((g - w).values())} extra, {sum((w - g).values())} missing; e.g. extra {list((g - w))[:2]} missing {list((w - g))[:2]}"


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_people_within_five_percent(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = {r["day"]: r for r in jobs.approx_people_per_day(spark, tables).collect()}
    want = {d: (n, p) for d, n, p in expected.event_day_summary(tables)}
    assert set(got) == set(want)
    for day, (n, people) in want.items():
        assert got[day]["n_rows"] == n
        assert abs(got[day]["n_people"] - people) <= 0.05 * people
