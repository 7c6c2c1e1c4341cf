"""Partitioning helpers for CPU-heavy steps over few, large rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks before heavy parsing.

    A payload file holds few rows with large bodies, so a small input may scan
    as one task. When the scan already has enough partitions, as with a large
    table of many files, the plan is left as it is and no shuffle is added.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def settle(df: DataFrame) -> DataFrame:
    """Return ``df`` with its columns re-emitted by a one-row generator.

    Filters written above are then evaluated on the computed columns instead
    of being pushed below them. Pushing a filter down rewrites it in terms of
    the expressions that produced its columns, copying each one wherever it
    is referenced; over a chain of derived columns (parse, kinds, records,
    status) the copies multiply at every step and the plan grows beyond
    memory. A filter cannot move below a generator's own output, so the
    derived columns are computed once.
    """
    from pyspark.sql import functions as F

    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
