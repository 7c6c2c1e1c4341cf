"""Continuous loads from the stream of report responses.

All three jobs read the payload log as a stream of Parquet files with its
declared schema, keep their progress in a checkpoint folder and write with
Spark's file sink, which commits each micro-batch exactly once: a restart
with the same checkpoint resumes after the last committed batch, and a batch
that was running when the job stopped is written again as a whole.

``ingest_payloads`` keeps the raw responses, dropping a request_id seen
before. ``stream_event_versions`` and ``stream_ticket_versions`` append,
for every response, its rows tagged with the response's order key
(requested_at, request_id), plus one marker row per response. The current
table is then the rows of each account-day's latest response
(``current_versions``): a late-arriving older response is stored but never
wins, and a newer one replaces the account-day's rows in the single commit
that adds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayload.operators.classify import OK, classify_events, classify_tickets, ticket_values
from dayload.operators.flatten import event_values
from dayload.operators.latest import request_order
from dayload.schemas import EVENT_NAMES, EVENT_REPORT, PAYLOAD_SCHEMA, TICKET_NAMES, TICKET_REPORT

VERSION_KEY = ["account_id", "day"]


def read_payload_stream(
    spark: SparkSession, folder: str, file_pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The payload files arriving in ``folder``, oldest first, as a stream.

    With ``file_pattern``, only entries of the folder with a matching name: a
    file, or a table folder with all its part files.
    """
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{file_pattern}" if file_pattern else folder)


def _run(df: DataFrame, output: str, checkpoint: str, mode: str = "append") -> None:
    query = (
        df.writeStream.format("parquet")
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output)
    )
    query.awaitTermination()


def ingest_payloads(spark: SparkSession, source: str, output: str, checkpoint: str, file_pattern: str | None = None) -> None:
    """Append every response to ``output`` once per request_id.

    The request ids seen so far are kept in the streaming state store; use
    the RocksDB state store provider for long-lived streams.
    """
    stream = read_payload_stream(spark, source, file_pattern).dropDuplicates(["request_id"])
    _run(stream, output, checkpoint)


def _tagged(classified: DataFrame) -> DataFrame:
    return classified.withColumn("ok", F.col("status") == OK)


def event_versions(payloads: DataFrame) -> DataFrame:
    """Per person-event response: a marker row (``pos`` null) and, when ok,
    one row per event with the eight event-table columns."""
    classified = _tagged(classify_events(payloads.filter(F.col("report_id") == EVENT_REPORT)))
    base = ["account_id", "day", "requested_at", "request_id", "ok"]
    persons = classified.select(
        *base, F.explode_outer(F.when(F.col("ok"), F.col("persons"))).alias("pessoa", "evs")
    )
    rows = persons.select(*base, "pessoa", F.posexplode_outer("evs").alias("pos", "ev"))
    return rows.select(
        *base,
        F.col("pos").cast("int"),
        *event_values(F.col("ev")),
        F.col("pessoa"),
        F.col("day").alias("data_consulta"),
    )


def ticket_versions(payloads: DataFrame) -> DataFrame:
    """Per ticket response: a marker row (``pos`` null) and, when ok, one row
    per record with the 30 typed ticket columns."""
    classified = _tagged(classify_tickets(payloads.filter(F.col("report_id") == TICKET_REPORT)))
    base = ["account_id", "day", "requested_at", "request_id", "ok"]
    rows = classified.select(*base, F.posexplode_outer(F.when(F.col("ok"), F.col("records"))).alias("pos", "r"))
    return rows.select(*base, F.col("pos").cast("int"), *ticket_values(F.col("r")))


def _new_responses(spark: SparkSession, source: str, report: int, file_pattern: str | None) -> DataFrame:
    """The responses of a report, each once, however often it is delivered."""
    stream = read_payload_stream(spark, source, file_pattern).filter(F.col("report_id") == report)
    return stream.dropDuplicates(["request_id"])


def stream_event_versions(spark: SparkSession, source: str, output: str, checkpoint: str, file_pattern: str | None = None) -> None:
    _run(event_versions(_new_responses(spark, source, EVENT_REPORT, file_pattern)), output, checkpoint)


def stream_ticket_versions(spark: SparkSession, source: str, output: str, checkpoint: str, file_pattern: str | None = None) -> None:
    _run(ticket_versions(_new_responses(spark, source, TICKET_REPORT, file_pattern)), output, checkpoint)


def current_versions(versions: DataFrame) -> DataFrame:
    """Rows of each account-day's latest response, when that response is ok.

    The latest response is found on the narrow order columns and its rows
    are kept with a semi-join on request_id.
    """
    winners = versions.groupBy(*VERSION_KEY).agg(F.max_by("request_id", request_order()).alias("request_id"))
    rows = versions.filter(F.col("pos").isNotNull())
    return rows.join(winners.select("request_id"), "request_id", "left_semi")


def current_events(versions: DataFrame) -> DataFrame:
    return current_versions(versions).select("account_id", *EVENT_NAMES)


def current_tickets(versions: DataFrame) -> DataFrame:
    return current_versions(versions).select("account_id", "day", "pos", *TICKET_NAMES)
