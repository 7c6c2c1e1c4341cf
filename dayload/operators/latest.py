"""Pick the request every job reads: the latest per account, report and day."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUEST_KEY = ["account_id", "report_id", "day"]


def latest_requests(payloads: DataFrame) -> DataFrame:
    """Keep, per (account_id, report_id, day), the row with the greatest
    ``requested_at``, ties going to the greater ``request_id``.

    The winner is found on the narrow key columns (a partial aggregate, so a
    hot key is combined map-side) and the full rows, bodies included, are
    kept with a semi-join on ``request_id``. Adaptive execution broadcasts
    the winners when their measured size allows and otherwise shuffles once.
    """
    winners = payloads.groupBy(*REQUEST_KEY).agg(
        F.max_by("request_id", request_order()).alias("request_id")
    )
    return payloads.join(winners.select("request_id"), "request_id", "left_semi")


def request_order() -> Column:
    """One DECIMAL(38,0) ordering requests by requested_at, then request_id.

    Microseconds since 1970 (zone-less, so no time zone shifts the order)
    times 2^64, plus the request id moved into the unsigned range. A single
    decimal keeps the aggregate a hash aggregate; a struct ordering would
    force a sort-based one.
    """
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', requested_at)")
    shift = F.lit(Decimal(2**64)).cast("decimal(38,0)")
    offset = F.lit(Decimal(2**63)).cast("decimal(38,0)")
    return micros.cast("decimal(38,0)") * shift + (F.col("request_id").cast("decimal(38,0)") + offset)


# Equivalent SQL (DuckDB dialect): the same rows as ``latest_requests``.
LATEST_REQUESTS_SQL = """
SELECT request_id, account_id, report_id, day, requested_at, http_status, body, error
FROM report_payloads
QUALIFY row_number() OVER (PARTITION BY account_id, report_id, day
                           ORDER BY requested_at DESC, request_id DESC) = 1
"""
