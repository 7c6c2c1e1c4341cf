"""Accounting laws the jobs promise, checked on the test tables."""

import pytest
from pyspark.sql import functions as F

from dayload import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("kind", ["rolling", "month"])
def test_reload_accounting(spark, data_dir, folder, kind):
    tables = f"{data_dir}/{folder}"
    counts = getattr(jobs, f"{kind}_reload_counts")(spark, tables).first()
    audit = getattr(jobs, f"{kind}_reload_audit")(spark, tables)
    assert counts.n_final == counts.n_old - counts.n_deleted + counts.n_loaded
    assert audit.agg(F.sum("n_rows")).first()[0] == counts.n_loaded
    assert audit.filter("status = 'error'").count() == counts.n_failed


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upsert_accounting(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    c = jobs.ticket_upsert_counts(spark, tables).first()
    audit = jobs.ticket_upsert_audit(spark, tables)
    assert audit.agg(F.sum("n_rows")).first()[0] == c.n_staged
    assert c.n_final == c.n_insert + c.n_update + c.n_unchanged + c.n_retain
    assert c.n_affected == c.n_insert + c.n_update
    assert c.n_final == jobs.ticket_upsert(spark, tables).count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_log_laws(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    latest = jobs.payload_latest(spark, tables)
    assert latest.count() == latest.select("account_id", "report_id", "day").distinct().count()
    health = jobs.load_health(spark, tables).collect()
    for r in health:
        assert r.n_ok + r.n_no_data + r.n_skipped + r.n_error == r.n_accounts
    assert sum(r.n_accounts for r in health) == latest.count()
    dedup = jobs.event_dedup(spark, tables).agg(F.sum("n_copies")).first()[0]
    assert dedup == spark.read.parquet(f"{tables}/person_events.parquet").count()
    append = jobs.ticket_staging_append(spark, tables).count()
    assert append == sum(spark.read.parquet(f"{tables}/{t}.parquet").count() for t in ("tickets", "ticket_staging"))
