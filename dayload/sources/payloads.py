"""Read the payload log and the report tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dayload.schemas import EVENT_SCHEMA, PAYLOAD_SCHEMA, TICKET_SCHEMA


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The payload log: one row per report request (see ``PAYLOAD_SCHEMA``)."""
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(path)


def read_tickets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TICKET_SCHEMA).parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
