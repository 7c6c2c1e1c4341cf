"""Service reports: queues from the ticket table, agents from the event table.

Loads repeat rows, so exact copies count once. Durations that are not
``HH:MM:SS`` are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayload.functions.values import read_duration


def queue_service(tickets: DataFrame) -> DataFrame:
    """Volume, open tickets, human service, waiting, response and ratings per queue and day of first message."""
    day = F.to_date("primeira_mensagem_do_cliente").alias("day")
    return tickets.distinct().groupBy("fila", day).agg(
        F.count("*").alias("n_tickets"),
        F.count_if(F.col("fim_atendimento").isNull()).alias("n_open"),
        F.count("inicio_do_atendimento_humano").alias("n_human"),
        F.count("nota").alias("n_rated"),
        F.avg(read_duration(F.col("tempo_fila"))).alias("avg_wait_s"),
        F.avg(read_duration(F.col("tempo_de_resposta_primeiro_agente"))).alias("avg_response_s"),
        F.avg("nota").alias("avg_nota"),
    )


def agent_days(events: DataFrame) -> DataFrame:
    """First login, last logout, pauses and finished services per account, person and requested day.

    Names are compared in lower case without spaces around them.
    """

    def at(event: str, value: Column) -> Column:
        return F.when(F.col("evento") == event, value)

    def seconds(event: str) -> Column:
        return F.coalesce(F.sum(at(event, read_duration(F.col("duracao")))), F.lit(0))

    person = F.trim(F.lower("pessoa")).alias("pessoa")
    return events.distinct().groupBy("account_id", person, F.col("data_consulta").alias("day")).agg(
        F.min(at("Login", F.col("data_hora"))).alias("first_login"),
        F.max(at("Logout", F.col("data_hora"))).alias("last_logout"),
        F.count_if(F.col("evento") == "Pausa").alias("n_pauses"),
        seconds("Pausa").alias("pause_s"),
        F.count_if(F.col("evento") == "Atendimento finalizado").alias("n_services"),
        seconds("Atendimento finalizado").alias("service_s"),
    )


def _hour(at: str) -> Column:
    parts = [F.year(at), F.month(at), F.dayofmonth(at), F.hour(at), F.lit(0), F.lit(0)]
    return F.call_function("make_timestamp_ntz", *parts)


def queue_load(tickets: DataFrame) -> DataFrame:
    """Human services that start in each hour of a queue, and the most that run at one moment of it.

    A service runs up to, but not including, its end. Those without an end
    count as started and open, but not for ``peak``. Starts and ends are summed
    within each hour first, so a busy queue is one row per hour when the
    hours are put in order.
    """
    start, end = F.col("inicio_do_atendimento_humano"), F.col("fim_do_atendimento_humano")
    services = tickets.distinct().where(start.isNotNull() & (end.isNull() | (end > start))).select("fila", start.alias("start"), end.alias("end"))
    started = services.groupBy("fila", _hour("start").alias("hour")).agg(
        F.count("*").alias("n_started"), F.count_if(F.col("end").isNull()).alias("n_open")
    )
    moves = services.where("end is not null").select(
        "fila", F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"))))
    )
    moves = moves.groupBy("fila", "at").agg(F.sum("step").alias("step")).withColumn("hour", _hour("at"))
    running = F.sum("step").over(Window.partitionBy("fila", "hour").orderBy("at"))
    # Until the first move, those from before the hour run on.
    before = F.when(F.min("at") > F.col("hour"), F.lit(0))
    hours = moves.withColumn("running", running).groupBy("fila", "hour").agg(
        F.sum("step").alias("change"), F.greatest(F.max("running"), before).alias("most")
    )
    none = F.lit(None).cast("bigint")
    both = started.select("fila", "hour", "n_started", "n_open", none.alias("change"), none.alias("most")).unionByName(
        hours.select("fila", "hour", none.alias("n_started"), none.alias("n_open"), "change", "most")
    )
    each = both.groupBy("fila", "hour").agg(*(F.max(c).alias(c) for c in ("n_started", "n_open", "change", "most")))
    earlier = F.sum("change").over(Window.partitionBy("fila").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    peak = F.coalesce(earlier, F.lit(0)) + F.coalesce("most", F.lit(0))
    return each.withColumn("peak", peak).where("n_started is not null").select("fila", "hour", "n_started", "n_open", "peak")


# Equivalent SQL (DuckDB dialect).
_SECONDS = """CASE WHEN regexp_full_match({0}, '[0-9]{{2}}:[0-5][0-9]:[0-5][0-9]') THEN
    3600 * CAST({0}[1:2] AS BIGINT) + 60 * CAST({0}[4:5] AS BIGINT) + CAST({0}[7:8] AS BIGINT) END"""

QUEUE_SERVICE_SQL = f"""
SELECT fila, CAST(primeira_mensagem_do_cliente AS DATE) AS day, count(*) AS n_tickets,
       count(*) FILTER (fim_atendimento IS NULL) AS n_open, count(inicio_do_atendimento_humano) AS n_human,
       count(nota) AS n_rated, avg({_SECONDS.format("tempo_fila")}) AS avg_wait_s,
       avg({_SECONDS.format("tempo_de_resposta_primeiro_agente")}) AS avg_response_s, avg(nota) AS avg_nota
FROM (SELECT DISTINCT * FROM tickets) GROUP BY ALL
"""

AGENT_DAYS_SQL = f"""
SELECT account_id, trim(lower(pessoa), ' ') AS pessoa, data_consulta AS day,
       min(data_hora) FILTER (evento = 'Login') AS first_login, max(data_hora) FILTER (evento = 'Logout') AS last_logout,
       count(*) FILTER (evento = 'Pausa') AS n_pauses,
       CAST(coalesce(sum({_SECONDS.format("duracao")}) FILTER (evento = 'Pausa'), 0) AS BIGINT) AS pause_s,
       count(*) FILTER (evento = 'Atendimento finalizado') AS n_services,
       CAST(coalesce(sum({_SECONDS.format("duracao")}) FILTER (evento = 'Atendimento finalizado'), 0) AS BIGINT) AS service_s
FROM (SELECT DISTINCT * FROM account_events) GROUP BY ALL
"""

QUEUE_LOAD_SQL = """
WITH services AS (
  SELECT DISTINCT * FROM tickets
  WHERE inicio_do_atendimento_humano IS NOT NULL
    AND (fim_do_atendimento_humano IS NULL OR fim_do_atendimento_humano > inicio_do_atendimento_humano)
),
s AS (SELECT fila, inicio_do_atendimento_humano AS a, fim_do_atendimento_humano AS b,
             date_trunc('hour', inicio_do_atendimento_humano) AS hour FROM services),
hours AS (SELECT fila, hour, count(*) AS n_started, count(*) FILTER (b IS NULL) AS n_open FROM s GROUP BY ALL),
moments AS (SELECT fila, hour, hour AS at FROM hours UNION SELECT fila, hour, a FROM s),
loads AS (
  SELECT m.fila, m.hour, m.at, count(s.a) AS n FROM moments m
  LEFT JOIN s ON s.fila IS NOT DISTINCT FROM m.fila AND s.a <= m.at AND s.b > m.at GROUP BY ALL
)
SELECT h.fila, h.hour, h.n_started, h.n_open, max(l.n) AS peak
FROM hours h JOIN loads l ON l.fila IS NOT DISTINCT FROM h.fila AND l.hour = h.hour GROUP BY ALL
"""
