"""Delete a date window from the event table by the date of ``data_hora``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayload.functions.windows import event_date, in_window


def in_date_window(ts: Column, start: dt.date, end: dt.date) -> Column:
    """True when the timestamp's date lies in [start, end]; never for null."""
    return in_window(event_date(ts), F.lit(start), F.lit(end))


def delete_window(events: DataFrame, start: dt.date, end: dt.date, ts_col: str = "data_hora") -> DataFrame:
    """The rows a window delete keeps: null timestamps and dates outside it."""
    return events.filter(~in_date_window(F.col(ts_col), start, end))


def window_counts(events: DataFrame, start: dt.date, end: dt.date, ts_col: str = "data_hora") -> DataFrame:
    inside = in_date_window(F.col(ts_col), start, end)
    return events.agg(
        F.count_if(inside).cast("bigint").alias("n_deleted"),
        F.count_if(~inside).cast("bigint").alias("n_kept"),
    )


# Equivalent SQL (DuckDB dialect): ``window_counts`` over the seven days
# ending on 2025-10-30.
WINDOW_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE CAST(data_hora AS DATE) BETWEEN DATE '2025-10-24' AND DATE '2025-10-30') AS n_deleted,
       count(*) FILTER (WHERE data_hora IS NULL
                        OR CAST(data_hora AS DATE) NOT BETWEEN DATE '2025-10-24' AND DATE '2025-10-30') AS n_kept
FROM person_events
"""
