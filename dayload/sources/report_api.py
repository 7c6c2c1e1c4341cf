"""Fetch report days from the report API in parallel into the payload log.

The request plan is a DataFrame (one row per account, report and day, see
``operators.reports.request_plan``), so Spark spreads the requests over
tasks; each task sends its requests through a small thread pool. Every
response becomes one payload row: status, body and error text as received,
with a time-ordered 64-bit request id and the local request time. Failures
are recorded, not raised, so one bad day never stops the others.

Fetching has effects outside Spark, so ``fetch_to_log`` writes the rows to
the payload log at once and returns them read back: later steps never
trigger a second set of requests.
"""

from __future__ import annotations

import base64
import dataclasses
import datetime as dt
import random
import time
import urllib.error
import urllib.parse
import urllib.request
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from dayload.schemas import PAYLOAD_SCHEMA

# Query parameters of a report request; startDate and endDate are both the day.
ACTION = "report_json"


def request_params(user_id, report_id: int, day: dt.date) -> dict:
    text = day.strftime("%d/%m/%Y")
    return {"action": ACTION, "userId": str(user_id), "reportId": str(report_id), "startDate": text, "endDate": text}


class FetchError(Exception):
    def __init__(self, message: str, status: int | None = None, body: str | None = None):
        super().__init__(message)
        self.status = status
        self.body = body


@dataclasses.dataclass(frozen=True)
class HttpTransport:
    """GET ``base_url`` with the request parameters and Basic authentication.

    ``credentials`` is the base64 text of ``user:password`` the API expects.
    Returns (status, body); raises ``FetchError`` for HTTP errors (with the
    status and page) and for network failures and timeouts.
    """

    base_url: str
    credentials: str
    timeout: float = 300.0

    def __call__(self, params: dict) -> tuple[int, str]:
        url = f"{self.base_url}?{urllib.parse.urlencode(params)}"
        req = urllib.request.Request(url, headers={"Authorization": f"Basic {self.credentials}", "Accept": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            page = err.read().decode("utf-8", errors="replace") or None
            raise FetchError(f"HTTPError: {err.code} {err.reason}", err.code, page) from None
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            raise FetchError(f"{type(err).__name__}: {err}") from None


def basic_credentials(user: str, password: str) -> str:
    return base64.b64encode(f"{user}:{password}".encode()).decode()


def _request_id(now: float) -> int:
    # Milliseconds since the epoch in the high bits, random low bits.
    return (int(now * 1000) << 22) | random.getrandbits(22)


def _fetch_one(transport, account_id, report_id, day):
    now = time.time()
    requested_at = dt.datetime.fromtimestamp(now)
    try:
        status, body = transport(request_params(account_id, report_id, day))
        error = None
    except FetchError as err:
        status, body, error = err.status, err.body, str(err)
    except Exception as err:
        status, body, error = None, None, f"{type(err).__name__}: {err}"
    return (_request_id(now), account_id, report_id, day, requested_at, status, body, error)


def fetch_reports(plan: DataFrame, transport, threads_per_task: int = 4, tasks: int | None = None) -> DataFrame:
    """Payload rows for every request of ``plan`` (account_id, report_id, day).

    At most ``tasks * threads_per_task`` requests are in flight at once;
    ``tasks`` defaults to the session's default parallelism.
    """
    import pandas as pd

    from dayload.session import ship_package

    ship_package(plan.sparkSession)
    names = [f.name for f in PAYLOAD_SCHEMA.fields]

    def run(batches):
        with ThreadPoolExecutor(max_workers=threads_per_task) as pool:
            for pdf in batches:
                jobs = [
                    pool.submit(_fetch_one, transport, int(a), int(r), d)
                    for a, r, d in zip(pdf["account_id"], pdf["report_id"], pdf["day"])
                ]
                rows = [j.result() for j in jobs]
                yield pd.DataFrame(rows, columns=names)

    n = tasks or plan.sparkSession.sparkContext.defaultParallelism
    spread_plan = plan.select("account_id", "report_id", "day").repartition(n)
    return spread_plan.mapInPandas(run, PAYLOAD_SCHEMA)


def fetch_to_log(spark: SparkSession, plan: DataFrame, transport, log_path: str, **kwargs) -> DataFrame:
    """Fetch ``plan`` and append the responses to the payload log at
    ``log_path`` as a new folder; returns the rows written."""
    folder = f"{log_path.rstrip('/')}/fetched_at={dt.datetime.now():%Y%m%dT%H%M%S%f}"
    fetch_reports(plan, transport, **kwargs).write.parquet(folder)
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(folder)
