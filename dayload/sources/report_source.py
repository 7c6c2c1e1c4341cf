"""The report API as a Spark data source: ``spark.read.format(source.name())``.

One input partition per (account, report, day) of the requested range, each
fetched by one task on the executors. Suits runs whose accounts can be
listed in an option, such as one day's scheduled load; for plans derived
from tables, ``report_api.fetch_reports`` spreads a plan DataFrame instead.

Options:

* ``accounts``: comma-separated account (user) ids;
* ``reports``: comma-separated report ids, default ``97,1``;
* ``start``, ``end``: first and last requested day, ISO dates, inclusive;
* ``url`` and ``credentials`` (base64 ``user:password``) of the service, with
  ``timeout`` in seconds (default 300).

Reading again fetches again, so write the rows to the payload log before
using them (``load_to_log``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from dayload.schemas import PAYLOAD_SCHEMA


class ReportApiDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "report_api"

    def schema(self):
        return PAYLOAD_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ReportApiReader(dict(self.options))


class ReportApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        o = self.options
        accounts = [int(a) for a in o["accounts"].split(",") if a.strip()]
        reports = [int(r) for r in o.get("reports", "97,1").split(",") if r.strip()]
        start, end = dt.date.fromisoformat(o["start"]), dt.date.fromisoformat(o["end"])
        days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
        return [InputPartition((a, r, d.isoformat())) for a in accounts for r in reports for d in days]

    def transport(self):
        """What sends a request: a function from its parameters to status and body."""
        from dayload.sources.report_api import HttpTransport

        o = self.options
        return HttpTransport(o["url"], o["credentials"], float(o.get("timeout", 300)))

    def read(self, partition):
        from dayload.sources.report_api import _fetch_one

        account_id, report_id, day = partition.value
        yield _fetch_one(self.transport(), account_id, report_id, dt.date.fromisoformat(day))


def register(spark: SparkSession, source: type[DataSource] = ReportApiDataSource) -> None:
    """Register the ``report_api`` format, or a variant of it, with the session."""
    from dayload.session import ship_package

    ship_package(spark)
    spark.dataSource.register(source)


def load_to_log(spark: SparkSession, log_path: str, source: type[DataSource] = ReportApiDataSource, **options: str) -> DataFrame:
    """Fetch with the ``report_api`` format and append the rows to the payload
    log at ``log_path`` as a new folder; returns the rows written."""
    register(spark, source)
    folder = f"{log_path.rstrip('/')}/fetched_at={dt.datetime.now():%Y%m%dT%H%M%S%f}"
    spark.read.format(source.name()).options(**options).load().write.parquet(folder)
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(folder)
