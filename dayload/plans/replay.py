"""Replays: rebuild a table as the daily jobs would have left it, from the log.

Replaying runs one job per past run date, in order, each seeing the
responses requested up to the end of its run date. Run dates are the dates
on which requests were made.

``replay_reloads`` computes the result of the daily seven-day event reloads
in one pass instead of one job per date. A request's events are appended by
every run that takes it as the latest response for its account-day and
whose window holds that day; a row appended by run d survives unless a later
run's window covers its event date (rows without a date always survive, as
they do in the daily job). The same rule applies to the rows the table held
before the first run. Whether a later run covers a date is read from a
calendar of run dates (one row per date of the log's span), so each event
row is checked against at most seven runs.

``replay_upserts`` replays the ticket job, which runs at 06:00 and 12:00: each
run stages the latest ok ticket responses of its eight-day window and merges
them. ``run_ledger`` accounts for the runs as they were made. Both rest on
``replay_merges``: a key's rows evolve independently of other keys, except
that a run whose merge meets a conflict anywhere changes nothing. The differing
rows of a key are numbered first, so that its history is a list of small numbers.
Each task folds the histories of all its keys one after the other and reports
every run in which it meets a conflict. The fold is repeated without these runs
until no run changes sides, which takes two or three rounds however many runs fail.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayload.functions.windows import event_date
from dayload.operators.classify import ERROR, OK, classify_events, classify_tickets, ticket_values
from dayload.operators.flatten import event_rows, ticket_rows
from dayload.operators.latest import request_order
from dayload.operators.partitioning import spread
from dayload.schemas import EVENT_NAMES, EVENT_REPORT, TICKET_KEYS, TICKET_NAMES, TICKET_REPORT, TICKET_VALUES
from dayload.session import new_workspace, ship_package

EVENT_WINDOW = 7


def run_dates(payloads: DataFrame) -> DataFrame:
    """One row per date on which requests were made (``run``)."""
    return payloads.select(F.to_date("requested_at").alias("run")).distinct()


def run_calendar(runs: DataFrame) -> DataFrame:
    """Per date of the runs' span (plus a week on both sides): the first run
    on or after it (``next_run``, null when none)."""
    span = runs.agg(F.min("run").alias("lo"), F.max("run").alias("hi"))
    days = span.select(F.explode(F.sequence(F.date_sub("lo", 8), F.date_add("hi", 8))).alias("date"))
    marked = days.join(runs, days["date"] == runs["run"], "left")
    w = Window.orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The calendar spans the log's dates, a few thousand rows at most, so one
    # ordered window over it is cheap.
    return marked.select("date", F.min("run").over(w).alias("next_run"))


def request_activity(payloads: DataFrame, runs: DataFrame) -> DataFrame:
    """Per event request: the run dates that use it (``run``).

    A run on date d uses, for each account-day x with d - 6 <= x <= d,
    the latest request made on or before d.
    """
    n = EVENT_WINDOW
    reqs = payloads.filter(F.col("report_id") == EVENT_REPORT).select(
        "request_id", "account_id", "day", "requested_at"
    )
    order = Window.partitionBy("account_id", "day").orderBy("requested_at", "request_id")
    nxt = reqs.withColumn("next_at", F.lead("requested_at").over(order))
    first = F.greatest(F.to_date("requested_at"), F.col("day"))
    last = F.least(
        F.coalesce(F.date_sub(F.to_date("next_at"), 1), F.date_add("day", n - 1)), F.date_add("day", n - 1)
    )
    active = nxt.select(
        "request_id", F.explode(F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))).alias("run")
    )
    return active.join(runs, "run", "left_semi")


def replay_reloads(payloads: DataFrame, events: DataFrame) -> DataFrame:
    """The event table after the daily seven-day reload of every run date."""
    runs = run_dates(payloads)
    calendar = run_calendar(runs)
    activity = request_activity(payloads, runs)

    ok = classify_events(spread(payloads.filter(F.col("report_id") == EVENT_REPORT)))
    rows = event_rows(ok, "request_id").select("request_id", *EVENT_NAMES)
    appended = rows.join(activity, "request_id").withColumn("_e", event_date(F.col("data_hora")))

    # A row appended by run d, dated e, is deleted when some run d' with
    # d < d' and e <= d' <= e + 6 exists: the first run on or after
    # max(d + 1, e) tells.
    probe = F.greatest(F.date_add("run", 1), F.col("_e"))
    cal = calendar.select(F.col("date").alias("_probe"), F.col("next_run").alias("_next"))
    checked = appended.join(cal, probe == F.col("_probe"), "left")
    fresh = checked.filter(
        F.col("_e").isNull() | F.col("_next").isNull() | (F.col("_next") > F.date_add("_e", 6))
    ).select(*EVENT_NAMES)

    # Old rows go when any run's window covers their date.
    old = events.withColumn("_e", event_date(F.col("data_hora")))
    old_checked = old.join(cal, F.col("_e") == F.col("_probe"), "left")
    kept = old_checked.filter(
        F.col("_e").isNull() | F.col("_next").isNull() | (F.col("_next") > F.date_add("_e", 6))
    ).select(*EVENT_NAMES)
    return kept.unionByName(fresh)


# Runs are numbered by half-days: twice the days since 1970, and one more for the run at 12:00.

def run_number(at: Column) -> Column:
    """The number of the latest ticket run not after a time."""
    since_first = at - F.expr("INTERVAL 6 HOURS")
    return (2 * F.unix_date(F.to_date(since_first)) + (F.hour(since_first) >= 6).cast("int")).cast("bigint")


def run_time(number: Column) -> Column:
    day = F.date_from_unix_date(F.floor(number / 2).cast("int"))
    hour = F.when(number % 2 == 0, 6).otherwise(12)
    return F.call_function("make_timestamp_ntz", F.year(day), F.month(day), F.dayofmonth(day), hour, F.lit(0), F.lit(0))


def ticket_activity(payloads: DataFrame) -> DataFrame:
    """Per ticket request that any run uses, the numbers of these runs (``runs``).

    A run uses, for each account-day of the eight days ending on its date, the
    latest request made before the next run.
    """
    requests = payloads.where(F.col("report_id") == TICKET_REPORT).select(
        "request_id", "account_id", "day", "requested_at", run_number(F.col("requested_at")).alias("made")
    )
    runs = requests.select(F.col("made").alias("run")).distinct()
    order = Window.partitionBy("account_id", "day").orderBy("requested_at", "request_id")
    opens = 2 * F.unix_date("day")
    first = F.greatest("made", opens.cast("bigint"))
    last = F.least(F.coalesce(F.lead("made").over(order) - 1, opens + 15), opens + 15).cast("bigint")
    spans = requests.select("request_id", first.alias("first"), last.alias("last")).where("first <= last")
    used = spans.select("request_id", F.explode(F.sequence("first", "last")).alias("run")).join(runs, "run", "left_semi")
    return used.groupBy("request_id").agg(F.collect_list("run").alias("runs"))


COUNTS = ["n_insert", "n_update", "n_unchanged"]
#: What a fold returns: ``row`` (a row of the final table and its copies ``n``), ``run`` (rows that a run changed) or ``conflict``.
FOLD_SCHEMA = f"kind string, protocolo string, fila string, variant int, n bigint, run bigint, {', '.join(f'{c} bigint' for c in COUNTS)}"
#: Rows that a fold returns at once.
FOLD_ROWS = 10_000


def _merged(state: dict, staged: dict) -> tuple[dict, list[int]] | None:
    """A key's rows and their copies after one merge, with its counts; None for a conflict."""
    total, new, updated = sum(staged.values()), {}, 0
    if not state:
        return dict(staged), [total, 0, 0]
    for row, copies in state.items():
        differing = total - staged.get(row, 0)
        if differing > 1:
            return None
        if differing:
            (row,) = [other for other in staged if other != row]
            updated += copies
        new[row] = new.get(row, 0) + copies
    return new, [0, updated, sum(new.values()) - updated]


def _fold(failed: frozenset):
    """Fold the merges of each key over numbered rows, which come sorted by key; runs in ``failed`` change nothing."""
    fields = [("kind", pa.string()), ("protocolo", pa.string()), ("fila", pa.string()), ("variant", pa.int32())]
    schema = pa.schema(fields + [(c, pa.int64()) for c in ("n", "run", *COUNTS)])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
        out, totals, conflicts = [], {}, set()
        for key, own in itertools.groupby(rows, lambda row: row[:2]):
            state: dict = {}
            staged: dict = {}
            for _, _, variant, runs in own:
                for copies in [state] if runs is None else [staged.setdefault(run, {}) for run in runs]:
                    copies[variant] = copies.get(variant, 0) + 1
            for run in sorted(staged):
                merged = _merged(state, staged[run])
                if merged is None:
                    conflicts.add(run)
                elif run not in failed:
                    state, counts = merged
                    totals[run] = [a + b for a, b in zip(totals.get(run, (0, 0, 0)), counts)]
            out += [("row", *key, variant, copies, None, 0, 0, 0) for variant, copies in state.items()]
            if len(out) >= FOLD_ROWS:
                yield batch(out)
                out = []
        out += [("run", None, None, None, None, run, *counts) for run, counts in totals.items()]
        out += [("conflict", None, None, None, None, run, 0, 0, 0) for run in conflicts]
        if out:
            yield batch(out)

    return fold


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replay_merges(staged: DataFrame, tickets: DataFrame) -> tuple[DataFrame, DataFrame, frozenset]:
    """Merge staged rows into ``tickets``, run by run in order of their numbers.

    A staged row takes part in its ``run``, or in each of its ``runs`` if there
    is such a column. Returns the final table, the rows that each run inserted,
    updated and left unchanged, and the numbers of the runs whose merge failed.
    """
    spark = staged.sparkSession
    ship_package(spark)
    workspace = new_workspace(spark, "ticket_merges")
    if "runs" not in staged.columns:
        staged = staged.withColumn("runs", F.array("run"))
    null_key = F.col("protocolo").isNull() | F.col("fila").isNull()
    held = tickets.select(*TICKET_NAMES, F.lit(None).cast("array<bigint>").alias("runs"))
    # Equal rows of a key have the same number, and the first of them stands for all.
    by_values = Window.partitionBy(*TICKET_KEYS).orderBy(*TICKET_VALUES)
    numbered = held.unionByName(staged.select(*TICKET_NAMES, "runs")).where(~null_key).select(
        "*", F.rank().over(by_values).alias("variant"), (F.row_number().over(by_values) == F.rank().over(by_values)).alias("is_first")
    )
    numbered = _stored(numbered, f"{workspace}/numbered")
    histories = numbered.select(*TICKET_KEYS, "variant", "runs").repartition(*TICKET_KEYS).sortWithinPartitions(*TICKET_KEYS)
    failed: frozenset = frozenset()
    for attempt in itertools.count():
        folded = _stored(histories.mapInArrow(_fold(failed), FOLD_SCHEMA), f"{workspace}/folded-{attempt}")
        found = frozenset(row.run for row in folded.where("kind = 'conflict'").select("run").distinct().collect())
        if found == failed:
            break
        failed = found
    final = folded.where("kind = 'row'").select(*TICKET_KEYS, "variant", F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int"))))
    keyed = numbered.where("is_first").join(final, [*TICKET_KEYS, "variant"]).select(*TICKET_NAMES)
    merged_runs = ~F.col("run").isin(sorted(failed)) if failed else F.lit(True)
    keyless = staged.where(null_key).select(*TICKET_NAMES, F.explode("runs").alias("run")).where(merged_runs)
    table = keyed.unionByName(tickets.where(null_key).select(*TICKET_NAMES)).unionByName(keyless.select(*TICKET_NAMES))
    counts = folded.where("kind = 'run'").select("run", *COUNTS).unionByName(
        keyless.select("run", F.lit(1).cast("bigint").alias("n_insert"), *(F.lit(0).cast("bigint").alias(c) for c in COUNTS[1:]))
    )
    return table, counts.groupBy("run").agg(*(F.sum(c).alias(c) for c in COUNTS)), failed


def replay_upserts(payloads: DataFrame, tickets: DataFrame) -> DataFrame:
    """The ticket table after the runs of every past date."""
    classified = classify_tickets(spread(payloads.where(F.col("report_id") == TICKET_REPORT)))
    staged = ticket_rows(classified, "request_id").join(ticket_activity(payloads), "request_id").select("runs", *TICKET_NAMES)
    path = new_workspace(payloads.sparkSession, "ticket_replay") + "/staged"
    return replay_merges(_stored(staged, path), tickets)[0]


def run_ledger(payloads: DataFrame, table_path: str) -> DataFrame:
    """What every past ticket run staged and merged, from an empty table on.

    A request belongs to the run that made it. Each run stages the account-days
    that it requested, by its latest request for each. The table that the last
    run leaves is written to ``table_path``.
    """
    requests = payloads.where(F.col("report_id") == TICKET_REPORT).withColumn("run", run_number(F.col("requested_at")))
    latest = requests.groupBy("run", "account_id", "day").agg(F.max_by("request_id", request_order()).alias("request_id"))
    used = requests.drop("run").join(latest.select("request_id", "run"), "request_id")
    classified = classify_tickets(spread(used))
    # A response without records keeps one row, so that the responses are read once for their records and for their number.
    records = F.posexplode_outer(F.when(F.col("status") == OK, F.col("records"))).alias("pos", "r")
    rows = classified.select("run", "status", records).select("run", "status", "pos", *ticket_values(F.col("r")))
    rows = _stored(rows, f"{table_path}-staged")
    staged = rows.where("pos is not null").select("run", *TICKET_NAMES)
    table, counts, failed = replay_merges(staged, staged.drop("run").limit(0))
    table.write.parquet(table_path)
    runs = rows.groupBy("run").agg(
        F.count_if(F.expr("pos is null or pos = 0")).alias("n_days"), F.count_if(F.col("status") == ERROR).alias("n_error"), F.count("pos").alias("n_staged")
    )
    so_far = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # There are two runs a day, so one ordered window over them is cheap.
    ledger = runs.join(counts, "run", "left").fillna(0, COUNTS).withColumn("n_final", F.sum("n_insert").over(so_far))
    return ledger.select(
        run_time(F.col("run")).alias("run_at"), "n_days", "n_error", "n_staged", *COUNTS,
        F.col("run").isin(sorted(failed)).alias("merge_failed") if failed else F.lit(False).alias("merge_failed"), "n_final",
    )
