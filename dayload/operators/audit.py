"""Load accounting: per-day audit, failure reports and load health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayload.functions.windows import day_spine, request_date
from dayload.operators.classify import ERROR, NO_DATA, OK, SKIPPED


def accounts(payloads: DataFrame) -> DataFrame:
    """The accounts a run covers: every account_id in the payload log."""
    return payloads.select("account_id").distinct()


def day_audit(
    account_ids: DataFrame, statuses: DataFrame, start: Column, end: Column, status_col: str = "status"
) -> DataFrame:
    """One row per account and day of [start, end]: status and rows loaded.

    ``statuses`` holds one classified latest request per (account_id, day).
    A day without a request counts as ``error``; rows count only when ok.
    """
    spine = account_ids.select("account_id", F.explode(day_spine(start, end)).alias("day"))
    st = statuses.select(
        "account_id", "day", F.col(status_col).alias("_status"),
        F.when(F.col(status_col) == OK, F.col("n_rows")).alias("_n"),
    )
    joined = spine.join(st, ["account_id", "day"], "left")
    return joined.select(
        "account_id",
        "day",
        F.coalesce(F.col("_status"), F.lit(ERROR)).alias("status"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def failed_days(audit: DataFrame) -> DataFrame:
    """Per account with failed days: how many and which, as ``dd/MM/yyyy``
    in date order joined by ", "."""
    failed = audit.filter(F.col("status") == ERROR)
    days = F.sort_array(F.collect_list("day"))
    return failed.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_failed"),
        F.array_join(F.transform(days, request_date), ", ").alias("failed_days"),
    )


def status_counts(statuses: DataFrame, *by: str) -> DataFrame:
    """Per group: account-days, how many of each status, and rows loaded."""
    def n(status: str) -> Column:
        return F.count_if(F.col("status") == status).cast("bigint")

    return statuses.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_accounts"),
        n(OK).alias("n_ok"),
        n(NO_DATA).alias("n_no_data"),
        n(SKIPPED).alias("n_skipped"),
        n(ERROR).alias("n_error"),
        F.sum(F.when(F.col("status") == OK, F.col("n_rows")).otherwise(0)).cast("bigint").alias("n_rows"),
    )


def failure_message(rows) -> str:
    """Closing message of a run with failed days, one line per account."""
    lines = [f"account {r['account_id']}: {r['n_failed']} failed day(s): {r['failed_days']}" for r in rows]
    return "days failed to load:\n" + "\n".join(lines)
