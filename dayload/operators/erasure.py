"""Erase the ids of contacts who asked for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTACT_ID = "ct-[0-9a-f]{12}"
REMOVED = "removed"


def ids_to_erase(requests: DataFrame) -> DataFrame:
    """The well-formed contact ids of erasure requests, each once, without spaces around them and in lower case."""
    ids = requests.select(F.lower(F.trim("id_contato")).alias("id_contato"))
    return ids.where(F.col("id_contato").rlike(rf"^{CONTACT_ID}\z")).distinct()


def _replaced(body: Column, ids: Column) -> Column:
    """The body without ``ids``, and how many places were replaced; cut before every contact id, in one pass."""
    parts = F.split(body, f"(?={CONTACT_ID})")
    hit = lambda part: F.array_contains(ids, F.substring(part, 1, 15))
    shown = F.transform(parts, lambda part: F.when(hit(part), F.concat(F.lit(REMOVED), F.substr(part, F.lit(16)))).otherwise(part))
    return F.struct(F.array_join(shown, "").alias("body"), F.size(F.filter(parts, hit)).cast("bigint").alias("n_erased"))


def erase_from_bodies(payloads: DataFrame, ids: DataFrame) -> DataFrame:
    """Every response with the ids in its body replaced, and ``n_erased``, the places replaced.

    Bodies are searched as text, so broken and ignored parts are covered too.
    Only the ids that a body holds meet it again.
    """
    found = payloads.select("request_id", F.explode(F.array_distinct(F.regexp_extract_all("body", F.lit(f"({CONTACT_ID})")))).alias("id_contato"))
    held = found.join(ids, "id_contato").groupBy("request_id").agg(F.collect_list("id_contato").alias("_ids"))
    joined = payloads.join(held, "request_id", "left")
    done = joined.withColumn("_done", F.when(F.col("_ids").isNotNull(), _replaced(F.col("body"), F.col("_ids"))))
    return done.select(
        *(F.coalesce("_done.body", "body").alias(c) if c == "body" else c for c in payloads.columns),
        F.coalesce("_done.n_erased", F.lit(0)).cast("bigint").alias("n_erased"),
    )


def erase_from_tickets(tickets: DataFrame, ids: DataFrame) -> DataFrame:
    """Every ticket, anonymous if its contact is among ``ids``."""
    marked = tickets.join(ids.withColumn("_erase", F.lit(True)), "id_contato", "left")
    contact = F.when(F.col("_erase"), F.lit(REMOVED)).otherwise(F.col("id_contato"))
    return marked.withColumn("id_contato", contact).select(*tickets.columns)
