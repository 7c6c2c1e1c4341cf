"""Jobs stopped part-way and started again leave the tables one clean run
would. A stop is simulated by failing the commit of a version."""

import collections
import datetime as dt

import pytest

from pyspark.sql import functions as F

import expected
from dayload.functions.windows import event_date
from dayload.plans import reload as RL
from dayload.plans import upsert as UP
from dayload.schemas import EVENT_SCHEMA, TICKET_SCHEMA
from dayload.session import new_workspace
from dayload.sinks.catalog_table import CatalogTable
from dayload.sources.payloads import read_payloads

AS_OF = dt.date(2025, 10, 30)


class Stop(Exception):
    pass


def bag(rows):
    return collections.Counter(tuple(r) for r in rows)


@pytest.fixture
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_reload_stopped_then_retried(spark, tables, monkeypatch):
    workspace = new_workspace(spark, "restart-test")
    table = CatalogTable(spark, f"{workspace}/events", EVENT_SCHEMA, seed=f"{tables}/person_events.parquet")
    payloads = read_payloads(spark, f"{tables}/report_payloads.parquet")

    real_commit = CatalogTable.commit

    def stopping_commit(self, *args, **kwargs):
        raise Stop()

    monkeypatch.setattr(CatalogTable, "commit", stopping_commit)
    with pytest.raises(Stop):
        RL.run_reload(spark, payloads, table, AS_OF, RL.ROLLING)
    assert table.latest().id == "seed"
    monkeypatch.setattr(CatalogTable, "commit", real_commit)

    for _ in range(3):
        try:
            RL.run_reload(spark, payloads, table, AS_OF, RL.ROLLING)
        except RL.LoadFailed:
            pass
    assert bag(table.read().collect()) == bag(expected.rolling_reload(tables))


def test_later_window_builds_on_earlier_run(spark, tables):
    workspace = new_workspace(spark, "restart-test")
    table = CatalogTable(spark, f"{workspace}/events", EVENT_SCHEMA, seed=f"{tables}/person_events.parquet")
    payloads = read_payloads(spark, f"{tables}/report_payloads.parquet")
    for as_of in (AS_OF, AS_OF + dt.timedelta(days=1)):
        try:
            RL.run_reload(spark, payloads, table, as_of, RL.ROLLING)
        except RL.LoadFailed:
            pass
    snap = table.latest()
    first = table.version(snap.base)
    assert first.run.startswith("rolling_reload:2025-10-24")
    assert snap.run.startswith("rolling_reload:2025-10-25")


def test_upsert_stopped_before_merge_commit(spark, tables, monkeypatch):
    workspace = new_workspace(spark, "restart-test")
    tickets = CatalogTable(spark, f"{workspace}/tickets", TICKET_SCHEMA, seed=f"{tables}/tickets.parquet")
    staging = CatalogTable(spark, f"{workspace}/staging", UP.STAGING_SCHEMA)
    payloads = read_payloads(spark, f"{tables}/report_payloads.parquet")

    real_merge = UP.merge_into

    def stop_in_merge(*args, **kwargs):
        raise Stop()

    monkeypatch.setattr(UP, "merge_into", stop_in_merge)
    with pytest.raises(Stop):
        UP.run_upsert(spark, payloads, tickets, staging, AS_OF)
    assert tickets.latest().id == "seed"
    monkeypatch.setattr(UP, "merge_into", real_merge)

    result = UP.run_upsert(spark, payloads, tickets, staging, AS_OF)
    assert bag(tickets.read().collect()) == bag(expected.ticket_upsert(tables))
    assert result.n_staged == staging.read().count()


def test_compaction_keeps_rows(spark, tables):
    from pyspark.sql import functions as F

    workspace = new_workspace(spark, "compact-test")
    table = CatalogTable(spark, f"{workspace}/events", EVENT_SCHEMA, seed=f"{tables}/person_events.parquet")
    payloads = read_payloads(spark, f"{tables}/report_payloads.parquet")
    for as_of in (AS_OF - dt.timedelta(days=3), AS_OF):
        try:
            RL.run_reload(spark, payloads, table, as_of, RL.ROLLING)
        except RL.LoadFailed:
            pass
    before = bag(table.read().collect())
    n_parts = len(table.latest().parts)
    table.compact(F.to_date("data_hora"))
    after = table.latest()
    assert bag(table.read().collect()) == before
    assert len(after.parts) <= n_parts
    days = [p.day for p in after.parts if p.dated]
    assert len(days) == len(set(days))


def test_month_reload_stopped_then_retried(spark, tables, monkeypatch):
    workspace = new_workspace(spark, "restart-test")
    table = CatalogTable(spark, f"{workspace}/events", EVENT_SCHEMA, seed=f"{tables}/person_events.parquet")
    payloads = read_payloads(spark, f"{tables}/report_payloads.parquet")

    real_write = CatalogTable.write
    calls = []

    def stop_after_first_write(self, *args, **kwargs):
        if calls:
            raise Stop()
        calls.append(1)
        return real_write(self, *args, **kwargs)

    monkeypatch.setattr(CatalogTable, "write", stop_after_first_write)
    with pytest.raises(Stop):
        RL.run_reload(spark, payloads, table, AS_OF, RL.MONTH)
    assert table.latest().id == "seed"
    monkeypatch.setattr(CatalogTable, "write", real_write)
    for _ in range(2):
        try:
            RL.run_reload(spark, payloads, table, AS_OF, RL.MONTH)
        except RL.LoadFailed:
            pass
    assert bag(table.read().collect()) == bag(expected.month_reload(tables))


@pytest.mark.parametrize("rules", [RL.ROLLING, RL.MONTH])
@pytest.mark.parametrize("seeded", [True, False])
@pytest.mark.parametrize("case", ["all failed", "no request"])
def test_reload_without_good_days(spark, tables, rules, seeded, case):
    workspace = new_workspace(spark, "restart-test")
    seed = f"{tables}/person_events.parquet" if seeded else None
    table = CatalogTable(spark, f"{workspace}/events", EVENT_SCHEMA, seed=seed)
    before = table.read().count()
    payloads = read_payloads(spark, f"{tables}/report_payloads.parquet")
    if case == "all failed":
        # Failures made up for this test, for thirty accounts.
        payloads = payloads.withColumns({"error": F.lit("timeout"), "body": F.lit(None).cast("string")})
        payloads = payloads.withColumn("account_id", F.explode(F.sequence(F.lit(1), F.lit(30)).cast("array<bigint>")))
    else:
        payloads = payloads.where("day < date'2025-09-15'")
    with pytest.raises(RL.LoadFailed) as failed:
        RL.run_reload(spark, payloads, table, AS_OF, rules, audit_path=f"{workspace}/audit")
    result = failed.value.result
    assert table.latest().id == result.version_id
    assert (result.n_old, result.n_loaded, result.n_final) == (before, 0, table.read().count())
    assert spark.read.parquet(result.audit_path).where("status = 'error'").count() == result.n_failed > 0
    if case == "all failed":
        assert all(f"account {k}:" in str(failed.value) for k in range(1, 31))


def test_retry_after_compaction(spark, tables):
    workspace = new_workspace(spark, "restart-test")
    table = CatalogTable(spark, f"{workspace}/events", EVENT_SCHEMA, seed=f"{tables}/person_events.parquet")
    payloads = read_payloads(spark, f"{tables}/report_payloads.parquet")
    for _ in range(2):
        with pytest.raises(RL.LoadFailed):
            RL.run_reload(spark, payloads, table, AS_OF, RL.ROLLING)
        table.compact(event_date(F.col("data_hora")))
    assert bag(table.read().collect()) == bag(expected.rolling_reload(tables))


def test_view_shows_the_current_version(spark, tables):
    table = CatalogTable(spark, f"{new_workspace(spark, 'view-test')}/events", EVENT_SCHEMA, seed=f"{tables}/person_events.parquet")
    events = table.read()
    added = table.write(events.limit(3))
    first = table.commit([*table.latest().parts, *added], run="it's a run")
    assert bag(spark.table(table.name).collect()) == bag(table.read().collect())
    assert table.latest() == first
    dated = table.write(table.read(), partition=event_date(F.col("data_hora")))
    table.commit(dated, base=first.id)
    assert bag(spark.table(table.name).collect()) == bag(table.read(first).collect())
    assert events.where("data_hora is null").count() == 0 or any(p.day is None for p in table.latest().parts)
    table.commit([])
    assert spark.table(table.name).count() == table.read().count() == 0
