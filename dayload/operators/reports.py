"""Reports over the payload log and the two tables as they stand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayload.functions.windows import calendar_month, day_spine, event_date, request_date, trailing_7, trailing_8
from dayload.functions.values import is_unreadable
from dayload.operators.classify import ERROR, classify_events, classify_tickets, field
from dayload.operators.partitioning import spread
from dayload.schemas import EVENT_FIELDS, EVENT_NAMES, EVENT_REPORT, TICKET_COLUMNS, TICKET_KEYS, TICKET_NAMES, TICKET_REPORT

STATUS_COLUMNS = ["request_id", "account_id", "report_id", "day", "status", "n_rows"]


def ticket_status(payloads: DataFrame) -> DataFrame:
    return classify_tickets(spread(payloads.filter(F.col("report_id") == TICKET_REPORT)))


def event_status(payloads: DataFrame) -> DataFrame:
    return classify_events(spread(payloads.filter(F.col("report_id") == EVENT_REPORT)))


def statuses(payloads: DataFrame) -> DataFrame:
    """Status and rows of every request of both reports (seven-day rules)."""
    return ticket_status(payloads).select(*STATUS_COLUMNS).unionByName(
        event_status(payloads).select(*STATUS_COLUMNS)
    )


def quarantine(payloads: DataFrame) -> DataFrame:
    """Failed responses with the kind of fault and the body as stored."""
    cols = ["request_id", "account_id", "report_id", "day", F.col("fault").alias("reason"), "body"]
    t = ticket_status(payloads).filter(F.col("status") == ERROR).select(*cols)
    e = event_status(payloads).filter(F.col("status") == ERROR).select(*cols)
    return t.unionByName(e)


def request_plan(account_ids: DataFrame, as_of: dt.date) -> DataFrame:
    """The requests a run makes: report 97 over the eight days and report 1
    over the seven days ending on ``as_of``, for every account."""
    def plan(report_id: int, window) -> DataFrame:
        start, end = window(as_of)
        return account_ids.select(
            "account_id", F.lit(report_id).alias("report_id"), F.explode(day_spine(start, end)).alias("day")
        )

    both = plan(TICKET_REPORT, trailing_8).unionByName(plan(EVENT_REPORT, trailing_7))
    return both.select(
        "account_id", "report_id", "day", F.lit("report_json").alias("action"),
        request_date(F.col("day")).alias("start_date"), request_date(F.col("day")).alias("end_date"),
    )


def window_bounds(days: DataFrame) -> DataFrame:
    """The three load windows for every date, taken as a run date."""
    d = F.col("as_of")
    month_start, month_end = calendar_month(d)
    return days.select(
        d,
        trailing_7(d)[0].alias("trailing_7_start"),
        trailing_8(d)[0].alias("trailing_8_start"),
        month_start.alias("month_start"),
        month_end.alias("month_end"),
    )


def missing_columns(classified_tickets: DataFrame) -> DataFrame:
    formed = classified_tickets.filter(F.col("missing").isNotNull() & (F.size("missing") > 0))
    return formed.select("request_id", "account_id", "day", "missing")


def cast_errors(classified_tickets: DataFrame) -> DataFrame:
    """Every present, non-empty typed value that does not read as its type,
    in responses whose records name every ticket column."""
    checked = classified_tickets.filter(F.col("missing").isNotNull() & (F.size("missing") == 0))
    recs = checked.select("request_id", F.posexplode("records").alias("pos", "r"))
    typed = [(n, t) for n, t in TICKET_COLUMNS if t.simpleString() != "string"]
    cells = F.array(
        *[
            F.struct(
                F.lit(n).alias("column"),
                field(F.col("r"), n).alias("value"),
                is_unreadable(field(F.col("r"), n), t).alias("bad"),
            )
            for n, t in typed
        ]
    )
    exploded = recs.select("request_id", F.col("pos").cast("int"), F.explode(cells).alias("c"))
    bad = exploded.filter(F.col("c.bad"))
    return bad.select("request_id", "pos", F.col("c.column").alias("column"), F.col("c.value").alias("value"))


def parse_errors(classified_events: DataFrame) -> DataFrame:
    """Events whose present, non-empty ``data_hora`` is not a valid time."""
    formed = classified_events.filter(F.col("persons").isNotNull())
    persons = formed.select("request_id", F.explode("persons").alias("pessoa", "evs"))
    events = persons.select("request_id", "pessoa", F.posexplode("evs").alias("pos", "ev"))
    text = field(F.col("ev"), "data_hora")
    bad = events.filter(is_unreadable(text, EVENT_FIELDS[0][1]))
    return bad.select("request_id", "pessoa", F.col("pos").cast("int"), text.alias("value"))


def day_summary(events: DataFrame) -> DataFrame:
    """Events and distinct people per event date (null dates form one row)."""
    return events.groupBy(event_date(F.col("data_hora")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("pessoa").cast("bigint").alias("n_people"),
    )


def approx_day_summary(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``day_summary`` with a HyperLogLog++ estimate of distinct people:
    bounded memory per day however many rows it has."""
    return events.groupBy(event_date(F.col("data_hora")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("pessoa", rsd).cast("double").alias("n_people"),
    )


def date_mismatch(events: DataFrame) -> DataFrame:
    """Per requested day: rows with no time, and rows dated another day."""
    no_time = F.col("data_hora").isNull()
    other = ~no_time & (event_date(F.col("data_hora")) != F.col("data_consulta"))
    out = events.groupBy("data_consulta").agg(
        F.count_if(no_time).cast("bigint").alias("n_null"),
        F.count_if(other).cast("bigint").alias("n_other_date"),
    )
    return out.filter((F.col("n_null") > 0) | (F.col("n_other_date") > 0))


def dedup_rows(events: DataFrame) -> DataFrame:
    """Distinct event rows with their number of copies."""
    return events.groupBy(*EVENT_NAMES).agg(F.count(F.lit(1)).cast("bigint").alias("n_copies"))


def _non_null_keys(df: DataFrame) -> DataFrame:
    return df.filter(F.col("protocolo").isNotNull() & F.col("fila").isNotNull())


def key_duplicates(tickets: DataFrame) -> DataFrame:
    """Keys held by two or more rows, with how many distinct rows they hold.

    Rows are first reduced to distinct rows with copy counts (null equal to
    null), so each key's figures come from two bounded aggregates.
    """
    distinct = _non_null_keys(tickets).groupBy(*TICKET_NAMES).agg(F.count(F.lit(1)).alias("n"))
    per_key = distinct.groupBy(*TICKET_KEYS).agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct")
    )
    return per_key.filter(F.col("n_rows") > 1)


def null_key_rows(tickets: DataFrame) -> DataFrame:
    """Rows with a null protocolo or fila, their distinct rows and all rows.

    Null-key rows are grouped by their whole row; every other row falls into
    one group, which the map-side partial aggregate combines locally.
    """
    null_key = F.col("protocolo").isNull() | F.col("fila").isNull()
    row = F.when(null_key, F.struct(*[F.col(n) for n in TICKET_NAMES]))
    grouped = tickets.groupBy(row.alias("g")).agg(F.count(F.lit(1)).alias("n"))
    return grouped.agg(
        F.coalesce(F.sum(F.when(F.col("g").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count("g").cast("bigint").alias("n_distinct"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_total"),
    )


def queue_moves(tickets: DataFrame) -> DataFrame:
    """Tickets under two or more queues, with the queues in code-point order."""
    pairs = _non_null_keys(tickets).select("protocolo", "fila").distinct()
    per = pairs.groupBy("protocolo").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_queues"), F.sort_array(F.collect_list("fila")).alias("queues")
    )
    return per.filter(F.col("n_queues") >= 2)


# Equivalent SQL (DuckDB dialect) over tables registered under their names.
# Each states the result of the function above it with the same name.

DAY_SUMMARY_SQL = """
SELECT CAST(data_hora AS DATE) AS day, count(*) AS n_rows, count(DISTINCT pessoa) AS n_people
FROM person_events GROUP BY 1
"""

DATE_MISMATCH_SQL = """
SELECT data_consulta,
       count(*) FILTER (WHERE data_hora IS NULL) AS n_null,
       count(*) FILTER (WHERE data_hora IS NOT NULL AND CAST(data_hora AS DATE) <> data_consulta) AS n_other_date
FROM person_events GROUP BY data_consulta
HAVING n_null > 0 OR n_other_date > 0
"""

DEDUP_ROWS_SQL = """
SELECT data_hora, evento, protocolo, canal, duracao, motivo, pessoa, data_consulta, count(*) AS n_copies
FROM person_events GROUP BY ALL
"""

KEY_DUPLICATES_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM tickets WHERE protocolo IS NOT NULL AND fila IS NOT NULL GROUP BY ALL)
SELECT protocolo, fila, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM d GROUP BY protocolo, fila HAVING sum(n) > 1
"""

NULL_KEY_ROWS_SQL = """
SELECT (SELECT count(*) FROM tickets WHERE protocolo IS NULL OR fila IS NULL) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tickets WHERE protocolo IS NULL OR fila IS NULL)) AS n_distinct,
       (SELECT count(*) FROM tickets) AS n_total
"""

QUEUE_MOVES_SQL = """
SELECT protocolo, count(DISTINCT fila) AS n_queues, list_sort(list(DISTINCT fila)) AS queues
FROM tickets WHERE protocolo IS NOT NULL AND fila IS NOT NULL
GROUP BY protocolo HAVING count(DISTINCT fila) >= 2
"""

REQUEST_PLAN_SQL = """
WITH a AS (SELECT DISTINCT account_id FROM report_payloads),
     p AS (SELECT 97 AS report_id, d FROM range(DATE '2025-10-23', DATE '2025-10-31', INTERVAL 1 DAY) t(d)
           UNION ALL SELECT 1, d FROM range(DATE '2025-10-24', DATE '2025-10-31', INTERVAL 1 DAY) t(d))
SELECT account_id, CAST(report_id AS INTEGER) AS report_id, CAST(d AS DATE) AS day, 'report_json' AS action,
       strftime(d, '%d/%m/%Y') AS start_date, strftime(d, '%d/%m/%Y') AS end_date
FROM a, p
"""

WINDOW_BOUNDS_SQL = """
SELECT day AS as_of, CAST(day - INTERVAL 6 DAY AS DATE) AS trailing_7_start,
       CAST(day - INTERVAL 7 DAY AS DATE) AS trailing_8_start,
       CAST(date_trunc('month', day) AS DATE) AS month_start, CAST(last_day(day) AS DATE) AS month_end
FROM (SELECT DISTINCT day FROM report_payloads)
"""


def field_order_drift(field_orders: DataFrame) -> DataFrame:
    """Days whose loaded column list differs from the account's previous
    loaded day: names added, names removed, or the same names reordered.

    A load that binds columns by position misaligns on exactly these days.
    The window holds one row per account and loaded day, so even the
    largest account's partition stays small.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("account_id").orderBy("day")
    prev = field_orders.select(
        "account_id", "day", "fields",
        F.lag("day").over(w).alias("previous_day"),
        F.lag("fields").over(w).alias("previous_fields"),
    )
    changed = prev.filter(F.col("previous_fields").isNotNull() & (F.col("fields") != F.col("previous_fields")))
    return changed.select(
        "account_id", "day", "previous_day",
        F.array_except("fields", "previous_fields").alias("added"),
        F.array_except("previous_fields", "fields").alias("removed"),
        "fields",
    )
