"""Tables whose versions Spark's catalog keeps, for replacing dates or whole tables in one step.

Each version is an external Parquet table. Its partitions are folders: one for
every date of every write that was split by date, and one for any other write.
A run writes new folders and registers them, with those it keeps, as a new
version. Then it replaces the view that bears the table's name; this one catalog
operation makes the version current. A run that stops before it leaves the
table as it was, and only folders of changed dates are written.

Folders are never changed or deleted. Old versions stay readable as
``<name>_<version>`` until someone drops them. One writer per table at a time is
assumed. For tables to outlive the session it needs a lasting catalog, such as
a Hive metastore.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Partition columns: the date that all rows of a folder have, and the write that made it.
DAY_COLUMN, WRITE_COLUMN = "part_day", "part_write"
UNDATED, MIXED = "undated", "mixed"
SEED = "seed"
#: Partitions named by one statement when a version is registered.
PARTITIONS_AT_ONCE = 500


@dataclasses.dataclass(frozen=True)
class Part:
    """One folder (or file) of table data.

    ``dated`` parts hold rows of one partition date (``day``; None for rows
    without a date); other parts may hold any rows.
    """

    path: str
    write: str = SEED
    dated: bool = False
    day: dt.date | None = None


@dataclasses.dataclass(frozen=True)
class Version:
    id: str
    parts: tuple[Part, ...]
    run: str | None = None
    base: str | None = None


def _new_id() -> str:
    return f"{int(time.time() * 1000):015d}_{uuid.uuid4().hex[:8]}"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable:
    """A table of ``schema`` rows with its data under ``root`` and its versions in the catalog.

    ``name`` is the view that shows the current version, by default made of
    the last two folder names of ``root``. ``seed`` names existing Parquet data
    that is the table's content before its first commit; it is read, never
    written.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, seed: str | None = None, name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.seed = seed
        self.name = name or "_".join(re.findall(r"[a-z0-9]+", "/".join(self.root.split("/")[-2:]).lower()))

    # -- versions ----------------------------------------------------------
    def _version_table(self, version_id: str) -> str:
        return f"{self.name}_{version_id}"

    def _part(self, day: str, write: str) -> Part:
        folder = f"{self.root}/data/{write}"
        if write == SEED:
            return Part(self.seed)
        if day == MIXED:
            return Part(folder, write)
        return Part(f"{folder}/{DAY_COLUMN}={day}", write, True, None if day == UNDATED else dt.date.fromisoformat(day))

    def _properties(self, table: str) -> dict[str, str]:
        return {row.key: row.value for row in self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}

    def version(self, version_id: str) -> Version:
        if version_id == SEED:
            return Version(SEED, (self._part(MIXED, SEED),) if self.seed else ())
        table = self._version_table(version_id)
        properties = self._properties(table)
        # One row per folder: the table's dates, not its data.
        found = [dict(pair.split("=", 1) for pair in row.partition.split("/")) for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()]
        parts = [self._part(values[DAY_COLUMN], values[WRITE_COLUMN]) for values in found]
        if "with_seed" in properties:
            parts.insert(0, self._part(MIXED, SEED))
        return Version(version_id, tuple(parts), properties.get("run"), properties.get("base"))

    def latest(self) -> Version:
        if not self.spark.catalog.tableExists(self.name):
            return self.version(SEED)
        return self.version(self._properties(self.name)["version"])

    def read_parts(self, parts, extra: T.StructType | None = None) -> DataFrame:
        schema = T.StructType(self.schema.fields + (extra.fields if extra else []))
        paths = [p.path for p in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, version: Version | None = None, extra: T.StructType | None = None) -> DataFrame:
        """Rows of ``version`` (default: the latest). ``extra`` names
        columns stored beside the table's own, such as a merge's action."""
        return self.read_parts((version or self.latest()).parts, extra)

    # -- writing -----------------------------------------------------------
    def write(self, df: DataFrame, partition: "F.Column | None" = None, extra=()) -> list[Part]:
        """Write ``df`` to a new folder and return its parts, which no version holds yet.

        With ``partition`` (a DATE expression) rows are split by its value and
        each date becomes a dated part. ``extra`` columns are stored after the
        table's own.
        """
        write = _new_id()
        folder = f"{self.root}/data/{write}"
        cols = [F.col(f.name) for f in self.schema.fields] + [F.col(c) for c in extra]
        if partition is None:
            df.select(*cols).write.parquet(folder)
            return [self._part(MIXED, write)]
        day = F.coalesce(F.date_format(partition, "yyyy-MM-dd"), F.lit(UNDATED))
        # Rows of one date meet in few tasks, so each date gets few files;
        # adaptive execution splits a large date and merges small ones.
        rows = df.select(*cols, day.alias(DAY_COLUMN)).hint("rebalance", DAY_COLUMN)
        rows.write.partitionBy(DAY_COLUMN).parquet(folder)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{DAY_COLUMN}=*")
        leaves = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return [self._part(leaf.getPath().getName().split("=", 1)[1], write) for leaf in leaves or []]

    def commit(self, parts, run: str | None = None, base: str | None = None) -> Version:
        """Make ``parts`` the table's content: register them as a version, then point the view at it."""
        version = Version(_new_id(), tuple(parts), run, base)
        table = self._version_table(version.id)
        with_seed = any(p.write == SEED for p in version.parts)
        properties = {"run": run, "base": base, "with_seed": "true" if with_seed else None}
        listed = ", ".join(f"{_text(k)} = {_text(v)}" for k, v in properties.items() if v is not None)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        self.spark.sql(
            f"CREATE TABLE {table} ({columns}, {DAY_COLUMN} STRING, {WRITE_COLUMN} STRING) USING parquet "
            f"PARTITIONED BY ({DAY_COLUMN}, {WRITE_COLUMN}) LOCATION {_text(self.root + '/data')}"
            + (f" TBLPROPERTIES ({listed})" if listed else "")
        )
        folders = []
        for p in version.parts:
            if p.write != SEED:
                day = MIXED if not p.dated else p.day.isoformat() if p.day else UNDATED
                folders.append(f"PARTITION ({DAY_COLUMN} = {_text(day)}, {WRITE_COLUMN} = {_text(p.write)}) LOCATION {_text(p.path)}")
        for k in range(0, len(folders), PARTITIONS_AT_ONCE):
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(folders[k : k + PARTITIONS_AT_ONCE])}")
        names = ", ".join(f"`{f.name}`" for f in self.schema.fields)
        rows = f"SELECT {names} FROM {table}"
        if with_seed:
            rows += f" UNION ALL SELECT {names} FROM parquet.`{self.seed}`"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ('version' = {_text(version.id)}) AS {rows}")
        return version

    def compact(self, partition: "F.Column", min_parts: int = 2) -> Version:
        """Rewrite every date held by ``min_parts`` or more parts as one part.

        Each reload adds parts for the dates its fresh rows fall on outside
        its window (rows without a date, events after midnight); compaction
        keeps the number of folders a reader lists proportional to the
        number of dates. Other parts are reused as they are. The new version
        keeps the run that made the table's content and that run's base, so a
        retry of the run still starts from where it first did.
        """
        current = self.latest()
        per_day: dict = {}
        for p in current.parts:
            if p.dated:
                per_day.setdefault(p.day, []).append(p)
        crowded = [p for ps in per_day.values() if len(ps) >= min_parts for p in ps]
        if not crowded:
            return current
        rest = [p for p in current.parts if p not in crowded]
        rewritten = self.write(self.read_parts(crowded), partition=partition)
        return self.commit(rest + rewritten, run=current.run, base=current.base)
