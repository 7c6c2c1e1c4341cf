"""Keyed merge of a source (staging) into a target table, without MERGE INTO.

A source row matches a target row when every key column is equal and
non-null. For each target row, the matching source rows that differ from it
in any value column (null equal to null) decide its ``action``:

* ``retain``     no matching source row;
* ``unchanged``  matches, none differing;
* ``update``     exactly one differing row, whose values replace the
                 target's, nulls included;
* ``conflict``   two or more differing rows; a merge containing one fails.

Source rows matching no target row are added with action ``insert``,
repeats and null keys included.

The source is reduced per key to bounded figures: its row count, the
number of distinct value sets and the lowest and highest value set with
their counts. Those figures settle every case: with three or more distinct
sets any target row has two differing matches, and with at most two the
lowest and highest are all of them. Target rows then meet one row per key
in a single join, so a key held by many rows never produces all pairs. Rows
without a whole key can't match; they stay out of the joins, where they would
all meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RETAIN, UNCHANGED, UPDATE, CONFLICT, INSERT = "retain", "unchanged", "update", "conflict", "insert"

Compare = Callable[[Column, T.DataType], Column]


def exact(c: Column, _t: T.DataType) -> Column:
    """Compare values exactly."""
    return c


def case_and_trailing_space_insensitive(c: Column, t: T.DataType) -> Column:
    """Compare text ignoring letter case and trailing spaces, as a warehouse
    collation that is case-insensitive and pads with spaces does."""
    if isinstance(t, T.StringType):
        return F.rtrim(F.lower(c))
    return c


def _k(name: str) -> str:
    return f"__k_{name}"


def _c(name: str) -> str:
    return f"__c_{name}"


_EXPRESSIONS: dict = {}


def _expressions(keys, values, types, compare) -> dict:
    """The merge's Column expressions, built once per Spark context and
    column layout: they do not depend on the DataFrames merged."""
    from dayload.session import context_key

    cache_key = (
        context_key(), tuple(keys), tuple(values), compare,
        tuple((n, types[n].simpleString()) for n in list(keys) + list(values)),
    )
    if cache_key in _EXPRESSIONS:
        return _EXPRESSIONS[cache_key]
    names = list(keys) + list(values)
    entry = F.struct(
        F.struct(*[F.col(_c(v)).alias(v) for v in values]).alias("c"),
        F.col("row"),
        F.col("n"),
    )
    mine = F.struct(*[F.col(_c(v)).alias(v) for v in values])
    is_lo = mine.eqNullSafe(F.col("lo.c"))
    is_hi = mine.eqNullSafe(F.col("hi.c"))
    same = F.when(is_lo, F.col("lo.n")).when(is_hi, F.col("hi.n")).otherwise(F.lit(0))
    n_diff = F.col("n_src") - same
    out = {
        "compare": {**{_k(k): compare(F.col(k), types[k]) for k in keys},
                    **{_c(v): compare(F.col(v), types[v]) for v in values}},
        "matchable": F.expr(" AND ".join(f"`{_k(k)}` IS NOT NULL" for k in keys)),
        "per_set": [
            F.count(F.lit(1)).alias("n"),
            # Rows equal under the comparison may differ in stored text; any
            # one of them stands for the set.
            F.min(F.struct(*[F.col(n) for n in names])).alias("row"),
        ],
        "per_key": [
            F.sum("n").alias("n_src"),
            F.count(F.lit(1)).alias("n_sets"),
            F.min(entry).alias("lo"),
            F.max(entry).alias("hi"),
        ],
        "decide": {
            "action": (
                F.when(F.col("n_src").isNull(), F.lit(RETAIN))
                .when(F.col("n_sets") >= 3, F.lit(CONFLICT))
                .when(n_diff == 0, F.lit(UNCHANGED))
                .when(n_diff == 1, F.lit(UPDATE))
                .otherwise(F.lit(CONFLICT))
            ),
            "_other": F.when(is_lo, F.col("hi.row")).otherwise(F.col("lo.row")),
        },
        "target_side": [
            F.when(F.col("action") == UPDATE, F.col("_other")[n]).otherwise(F.col(n)).alias(n) for n in names
        ] + [F.col("action")],
        "inserts": [F.col(n) for n in names] + [F.lit(INSERT).alias("action")],
    }
    if len(_EXPRESSIONS) > 16:
        _EXPRESSIONS.clear()
    _EXPRESSIONS[cache_key] = out
    return out


def source_summary(source: DataFrame, keys, values, types, compare: Compare = exact) -> DataFrame:
    """Per matchable source key: ``n_src``, ``n_sets``, ``lo`` and ``hi``.

    ``lo``/``hi`` are structs of the compare values (``c``), the row as
    stored (``row``) and the number of source rows holding that value set
    (``n``).
    """
    e = _expressions(keys, values, types, compare)
    src = source.withColumns(e["compare"]).filter(e["matchable"])
    per_set = src.groupBy(*[_k(k) for k in keys], *[_c(v) for v in values]).agg(*e["per_set"])
    return per_set.groupBy(*[_k(k) for k in keys]).agg(*e["per_key"])


def merge_actions(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    compare: Compare = exact,
) -> DataFrame:
    """The merged table: target columns plus ``action`` (see module doc)."""
    names = list(keys) + list(values)
    types = {f.name: f.dataType for f in target.schema.fields}
    e = _expressions(keys, values, types, compare)
    summary = source_summary(source, keys, values, types, compare)
    tgt = target.select(*names).withColumns(e["compare"])
    keyless = tgt.where(~e["matchable"]).select(*names, F.lit(RETAIN).alias("action"))
    decided = tgt.where(e["matchable"]).join(summary, [_k(k) for k in keys], "left").withColumns(e["decide"])
    target_side = decided.select(*e["target_side"])
    matched_keys = decided.filter(F.col("n_src").isNotNull()).select(*[_k(k) for k in keys]).distinct()
    src = source.select(*names).withColumns(e["compare"])
    inserts = src.where(e["matchable"]).join(matched_keys, [_k(k) for k in keys], "left_anti").select(*e["inserts"])
    return target_side.unionByName(keyless).unionByName(inserts).unionByName(src.where(~e["matchable"]).select(*e["inserts"]))


def merge_counts(merged: DataFrame) -> DataFrame:
    """One row: rows by action, rows affected (inserts + updates) and final rows."""
    def n(action: str) -> Column:
        return F.count_if(F.col("action") == action).cast("bigint")

    return merged.agg(
        n(INSERT).alias("n_insert"),
        n(UPDATE).alias("n_update"),
        n(UNCHANGED).alias("n_unchanged"),
        n(RETAIN).alias("n_retain"),
        (n(INSERT) + n(UPDATE)).alias("n_affected"),
        F.count(F.lit(1)).cast("bigint").alias("n_final"),
        n(CONFLICT).alias("n_conflict"),
    )


def conflicting_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str], values: Sequence[str],
    compare: Compare = exact,
) -> DataFrame:
    """Keys where a target row has two or more differing matches, with the
    number of target and source rows holding each key."""
    merged = merge_actions(target, source, keys, values, compare)
    bad = merged.filter(F.col("action") == CONFLICT).select(*keys).distinct()
    n_target = target.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_target"))
    n_source = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_source"))
    return bad.join(n_target, list(keys)).join(n_source, list(keys)).select(
        *keys, F.col("n_target").cast("bigint"), F.col("n_source").cast("bigint")
    )


def inserts(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows matching no target row; null keys never match."""
    return source.join(target.select(*keys).distinct(), list(keys), "left_anti").select(*source.columns)


def change_set(target: DataFrame, source: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per matching (target row, source row) pair that differs: the key and
    the names of the differing value columns, in column order.

    Each side is first reduced to distinct rows with their copy counts, so
    the comparison runs once per distinct pair; a pair of rows held nt and
    ns times is then returned nt * ns times, as the pairs are.
    """
    names = list(keys) + list(values)

    def distinct_rows(df: DataFrame, tag: str) -> DataFrame:
        kept = df.filter(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
        counted = kept.groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
        return counted.select(*keys, F.struct(*[F.col(v) for v in values]).alias(tag), F.col("n").alias(f"n_{tag}"))

    pairs = distinct_rows(target, "t").join(distinct_rows(source, "s"), list(keys))
    changed = F.array_compact(
        F.array(*[F.when(~F.col("t")[v].eqNullSafe(F.col("s")[v]), F.lit(v)) for v in values])
    )
    diff = pairs.select(*keys, changed.alias("changed"), (F.col("n_t") * F.col("n_s")).alias("n"))
    diff = diff.filter(F.size("changed") > 0)
    return diff.select(*keys, "changed", F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int")))).drop("col")


# Equivalent SQL (DuckDB dialect) over ``tickets`` (target) and
# ``ticket_staging`` (source), built from the ticket column list.

def _ticket_sql():
    from dayload.schemas import TICKET_NAMES, TICKET_VALUES

    cols = ", ".join(TICKET_NAMES)
    t_vals = ", ".join(f"t.{v}" for v in TICKET_VALUES)
    s_vals = ", ".join(f"s.{v}" for v in TICKET_VALUES)
    match = "s.protocolo = t.protocolo AND s.fila = t.fila"
    differs = f"row({s_vals}) IS DISTINCT FROM row({t_vals})"
    merge = f"""
WITH t AS (SELECT *, row_number() OVER () AS tid FROM tickets),
d AS (
  SELECT t.tid, count(s.protocolo) AS n_match,
         count(s.protocolo) FILTER (WHERE {differs}) AS n_diff,
         any_value(row({", ".join(f"s.{c}" for c in TICKET_NAMES)})) FILTER (WHERE {differs}) AS upd
  FROM t LEFT JOIN ticket_staging s ON {match}
  GROUP BY t.tid
),
merged AS (
  SELECT {", ".join(f"CASE WHEN d.n_diff = 1 THEN struct_extract(d.upd, {i + 1}) ELSE t.{c} END AS {c}" for i, c in enumerate(TICKET_NAMES))},
         CASE WHEN d.n_match = 0 THEN 'retain' WHEN d.n_diff = 0 THEN 'unchanged'
              WHEN d.n_diff = 1 THEN 'update' ELSE 'conflict' END AS action
  FROM t JOIN d USING (tid)
  UNION ALL
  SELECT {cols}, 'insert' AS action FROM ticket_staging s
  WHERE NOT EXISTS (SELECT 1 FROM tickets t WHERE {match})
)
SELECT * FROM merged WHERE NOT EXISTS (SELECT 1 FROM merged WHERE action = 'conflict')
"""
    inserts = f"""
SELECT {cols} FROM ticket_staging s
WHERE NOT EXISTS (SELECT 1 FROM tickets t WHERE {match})
"""
    changed = "list_filter([" + ", ".join(
        f"CASE WHEN s.{v} IS DISTINCT FROM t.{v} THEN '{v}' END" for v in TICKET_VALUES
    ) + "], lambda x: x IS NOT NULL)"
    change_set = f"""
SELECT t.protocolo, t.fila, {changed} AS changed
FROM tickets t JOIN ticket_staging s ON {match}
WHERE {differs}
"""
    counts = f"""
WITH m AS ({merge})
SELECT count(*) FILTER (WHERE action = 'insert') AS n_insert,
       count(*) FILTER (WHERE action = 'update') AS n_update,
       count(*) FILTER (WHERE action = 'unchanged') AS n_unchanged,
       count(*) FILTER (WHERE action = 'retain') AS n_retain,
       count(*) FILTER (WHERE action IN ('insert', 'update')) AS n_affected,
       count(*) AS n_final
FROM m HAVING count(*) > 0
"""
    conflicts = f"""
WITH t AS (SELECT *, row_number() OVER () AS tid FROM tickets),
d AS (
  SELECT t.tid, t.protocolo, t.fila, count(*) FILTER (WHERE {differs}) AS n_diff
  FROM t JOIN ticket_staging s ON {match}
  GROUP BY t.tid, t.protocolo, t.fila
),
k AS (SELECT DISTINCT protocolo, fila FROM d WHERE n_diff >= 2)
SELECT k.protocolo, k.fila,
       (SELECT count(*) FROM tickets x WHERE x.protocolo = k.protocolo AND x.fila = k.fila) AS n_target,
       (SELECT count(*) FROM ticket_staging x WHERE x.protocolo = k.protocolo AND x.fila = k.fila) AS n_source
FROM k
"""
    return merge, inserts, change_set, counts, conflicts


MERGE_SQL, INSERTS_SQL, CHANGE_SET_SQL, MERGE_COUNTS_SQL, MERGE_CONFLICTS_SQL = _ticket_sql()
