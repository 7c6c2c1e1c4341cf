"""Intermediate tables of a job, kept in the shared folder of the cluster."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayload.session import new_workspace, ship_package

#: Texts go to Python workers in batches of so many bytes. Documents differ in length a thousandfold, so a number of rows is no bound.
BATCH_BYTES = 8 << 20
#: Bits of the map that picks wanted rows before they are shuffled; it takes 4 MB at most.
MAP_BITS = 1 << 25


def prepare(spark: SparkSession) -> None:
    """Ship the package to the Python workers, and keep the batches they get small."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


_scopes: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``written`` makes inside, once the block ends, except for those it is told to keep."""
    _scopes.append([])
    try:
        yield
    finally:
        for name in _scopes.pop():
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def written(table: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write a table into a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps start from the files, so nothing is computed again for each of
    them or when an executor is lost. With ``keep`` the table outlives the
    block of ``temporary_tables`` around it.
    """
    path = new_workspace(table.sparkSession, name)
    if _scopes and not keep:
        _scopes[-1].append(path)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def likely(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose hash ``key`` is in ``wanted``, and a few others whose hash falls on the same bit. Nothing but a map of bits is moved."""
    bit = F.pmod(key, F.lit(MAP_BITS))
    bits = wanted.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (place % 8).cast("int")) == 1
    return rows.join(F.broadcast(bits), (F.bitmap_bucket_number(bit) == F.col("part")) & is_set, "left_semi")
