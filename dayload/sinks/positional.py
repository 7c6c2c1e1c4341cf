"""Append rows to a table by column position, and nothing else."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_by_position(target: DataFrame, rows: DataFrame, new_only: bool = False) -> DataFrame:
    """``rows`` appended to ``target``: the i-th column of ``rows`` goes to
    the i-th column of ``target`` and is cast to its type, whatever the names.

    No row is compared with another, so repeats stay. With ``new_only`` only
    the aligned ``rows`` are returned, for writing beside the existing data.
    """
    if len(rows.columns) != len(target.columns):
        raise ValueError(f"{len(rows.columns)} columns cannot be appended to {len(target.columns)}")
    aligned = rows.select(
        *[F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(rows.columns, target.schema.fields)]
    )
    return aligned if new_only else target.unionAll(aligned)
