"""Streaming loads over payload files that arrive over time."""

import collections
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import expected
from dayload import jobs
from dayload.schemas import TICKET_SCHEMA
from dayload.session import new_workspace
from dayload.sinks.catalog_table import CatalogTable
from dayload.sources.payloads import read_payloads
from dayload.streaming.ingest import current_events, ingest_payloads, stream_event_versions
from dayload.streaming.upsert import apply_batch


def split_log(data_dir, folder, parts, hold_last=False):
    """Write the payload log as ``parts`` files, the last one repeating a few
    rows of the first and many of its own (redeliveries of old and of current responses). With ``hold_last`` the last file is
    returned unwritten, to arrive later."""
    table = pq.read_table(f"{data_dir}/sf0.001/report_payloads.parquet")
    n = table.num_rows
    os.makedirs(folder)
    step = (n + parts - 1) // parts
    chunks = [table.slice(i * step, step) for i in range(parts)]
    chunks[-1] = pa.concat_tables([chunks[-1], chunks[0].slice(0, 5), chunks[-1].slice(step // 2)])
    for i, chunk in enumerate(chunks[:-1] if hold_last else chunks):
        pq.write_table(chunk, f"{folder}/payloads-{i}.parquet")
    return table, chunks[-1]


def test_ingest_keeps_each_request_once_across_restarts(spark, data_dir):
    ws = new_workspace(spark, "stream-test")
    src = f"{ws}/incoming"
    table, last = split_log(data_dir, src, 3, hold_last=True)
    ingest_payloads(spark, src, f"{ws}/raw", f"{ws}/checkpoint")
    first = spark.read.parquet(f"{ws}/raw").count()
    pq.write_table(last, f"{src}/payloads-2.parquet")
    ingest_payloads(spark, src, f"{ws}/raw", f"{ws}/checkpoint")
    rows = spark.read.parquet(f"{ws}/raw").collect()
    assert first < len(rows)
    assert sorted(r.request_id for r in rows) == sorted(table.column("request_id").to_pylist())


def test_event_stream_equals_backfill(spark, data_dir):
    ws = new_workspace(spark, "stream-test")
    src = f"{ws}/incoming"
    split_log(data_dir, src, 4)
    stream_event_versions(spark, src, f"{ws}/versions", f"{ws}/checkpoint")
    got = collections.Counter(tuple(r) for r in current_events(spark.read.parquet(f"{ws}/versions")).collect())
    assert got == collections.Counter(expected.event_backfill(f"{data_dir}/sf0.001"))


def test_stream_upsert_does_not_depend_on_batches(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    want = collections.Counter(expected.ticket_stream_upsert(tables))
    log = read_payloads(spark, f"{tables}/report_payloads.parquet")
    # In order, out of order, and with the first part delivered again.
    for order in ([0, 1, 2], [2, 0, 1, 0]):
        tickets = CatalogTable(spark, f"{new_workspace(spark, 'stream-test')}/tickets", TICKET_SCHEMA, seed=f"{tables}/tickets.parquet")
        for batch_id, part in enumerate(order):
            for _ in range(2):  # a batch is tried again after a stop
                apply_batch(tickets, log.where(log["request_id"] % 3 == part), batch_id)
        assert collections.Counter(tuple(r) for r in tickets.read().collect()) == want


@pytest.fixture(scope="module")
def tables_in_folders(spark, data_dir):
    """The small tables, with the payload log as a folder of part files."""
    tables = new_workspace(spark, "stream-test")
    log = pq.read_table(f"{data_dir}/sf0.001/report_payloads.parquet")
    os.makedirs(f"{tables}/report_payloads.parquet")
    half = log.num_rows // 2
    for i, part in enumerate([log.slice(0, half), log.slice(half)]):
        pq.write_table(part, f"{tables}/report_payloads.parquet/part-{i}.parquet")
    os.symlink(f"{data_dir}/sf0.001/tickets.parquet", f"{tables}/tickets.parquet")
    return tables


def same_as_model(job, spark, tables, data_dir):
    want = getattr(expected, job.__name__)(f"{data_dir}/sf0.001")
    return collections.Counter(tuple(r) for r in job(spark, tables).collect()) == collections.Counter(want)


def test_event_stream_reads_a_log_in_part_files(spark, tables_in_folders, data_dir):
    assert same_as_model(jobs.event_stream_reload, spark, tables_in_folders, data_dir)


def test_payload_stream_reads_a_log_in_part_files(spark, tables_in_folders, data_dir):
    log = read_payloads(spark, f"{data_dir}/sf0.001/report_payloads.parquet").collect()
    assert collections.Counter(jobs.payload_stream_ingest(spark, tables_in_folders).collect()) == collections.Counter(log)


@pytest.mark.parametrize("job", [jobs.ticket_stream_stage, jobs.ticket_stream_upsert])
def test_ticket_streams_read_a_log_in_part_files(spark, tables_in_folders, data_dir, job):
    assert same_as_model(job, spark, tables_in_folders, data_dir)
