"""Upsert tickets continuously from the response stream.

The table keeps, beside each row, the request and place that it came from. A
ticket shows its record in the latest good response that has it, so neither the
order in which responses arrive nor their split into micro-batches changes the
table, and two differing records of a ticket never stop the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayload.operators.classify import classify_tickets
from dayload.operators.flatten import ticket_rows
from dayload.operators.partitioning import spread
from dayload.schemas import TICKET_KEYS, TICKET_NAMES, TICKET_REPORT
from dayload.sinks.catalog_table import CatalogTable
from dayload.streaming.ingest import read_payload_stream

#: Where a row came from; null for rows that the table held before the stream.
ORIGIN = T.StructType(
    [T.StructField("requested_at", T.TimestampNTZType()), T.StructField("request_id", T.LongType()), T.StructField("pos", T.IntegerType())]
)


def upsert_newer(held: DataFrame, arriving: DataFrame) -> DataFrame:
    """The table ``held`` with the ``arriving`` rows, both with the columns of ``ORIGIN``.

    A row replaces all rows of its ticket that are older. Rows without a whole
    key match nothing and are added, but only once when a response comes again.
    """
    origin = F.struct(*ORIGIN.names)
    columns = [*TICKET_NAMES, *ORIGIN.names]
    keyed = F.col("protocolo").isNotNull() & F.col("fila").isNotNull()
    newest = arriving.where(keyed).groupBy(*TICKET_KEYS).agg(F.max_by(F.struct(*columns), origin).alias("new"))
    old = held.where(keyed)
    came = F.struct(*(F.col(f"new.{c}").alias(c) for c in ORIGIN.names))
    kept = old.join(newest.select(*TICKET_KEYS, came.alias("came")), TICKET_KEYS, "left")
    kept = kept.where(F.col("came").isNull() | (origin >= F.col("came"))).select(*columns)
    had = old.groupBy(*TICKET_KEYS).agg(F.max(origin).alias("had"))
    fresh = newest.join(had, TICKET_KEYS, "left").where(F.col("had").isNull() | (came > F.col("had"))).select("new.*")
    keyless = held.where(~keyed)
    added = arriving.where(~keyed).dropDuplicates(["request_id", "pos"]).join(keyless.select("request_id", "pos"), ["request_id", "pos"], "left_anti")
    return kept.unionByName(fresh).unionByName(keyless.select(*columns)).unionByName(added.select(*columns))


def apply_batch(tickets: CatalogTable, batch: DataFrame, batch_id: int) -> None:
    """Merge the good ticket responses of a batch in one commit; a batch that is already in the table changes nothing."""
    run = f"stream_batch:{batch_id}"
    current = tickets.latest()
    if current.run == run:
        return
    classified = classify_tickets(spread(batch.where(F.col("report_id") == TICKET_REPORT)))
    arriving = ticket_rows(classified, "requested_at", "request_id")
    merged = upsert_newer(tickets.read(current, extra=ORIGIN), arriving)
    tickets.commit(tickets.write(merged, extra=ORIGIN.names), run=run, base=current.id)


def stream_ticket_upsert(
    spark: SparkSession, source: str, tickets: CatalogTable, checkpoint: str, file_pattern: str | None = None
) -> None:
    """Run the stream until the available responses are merged."""
    query = (
        read_payload_stream(spark, source, file_pattern)
        .writeStream.foreachBatch(lambda df, batch_id: apply_batch(tickets, df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
