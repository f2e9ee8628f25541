"""Tables that several runs keep current in one lasting place.

A store is a folder.  Each change writes its rows to new files and then adds
one line file to the store's log that names, for every table, the folders that
now make it up.  Readers follow the newest entry of the log:

- all tables of a change appear together, and a change replaces a table as a
  whole or adds rows to it;
- a run that fails before its entry leaves every table as it was;
- an entry may carry the number of the batch that it applied, so a batch that
  is delivered again is recognised.

Files of earlier versions stay, for readers that still use them.  A folder
under `data` that the newest entry does not name can be deleted once nobody
reads it.  One writer may change a store at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vizframe.sources.io import read_view, write_view

LOG_SCHEMA = "version long, batch long, name string, folders array<string>, by array<string>, columns string"


class NoSuchTable(LookupError):
    """The store has no table of this name."""


@dataclass(frozen=True)
class StoredTable:
    """Where a table's rows are: folders below the store's own, each with a directory per value of the `by` columns."""

    folders: list[str]
    by: list[str]
    columns: str


@dataclass(frozen=True)
class Version:
    """What a store held after one change."""

    number: int = 0
    batch: int | None = None
    tables: dict[str, StoredTable] = field(default_factory=dict)


class TableStore:
    """Tables in one folder, which all executors can reach."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    @property
    def _log(self) -> str:
        return os.path.join(self.location, "log")

    def version(self) -> Version:
        """The newest version; number 0 without tables if nothing was published yet."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(self._log)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return Version()
        # A row per table.
        rows = log.where(F.col("version") == log.select(F.max("version")).scalar()).collect()
        if not rows:
            return Version()
        return Version(rows[0].version, rows[0].batch, {
            r.name: StoredTable(r.folders, r.by, r.columns) for r in rows})

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """A table as of a version, the newest by default; NoSuchTable if it has none of this name."""
        table = (version or self.version()).tables.get(name)
        if table is None:
            raise NoSuchTable(name)
        schema = StructType.fromDDL(table.columns)
        parts = [read_view(self.spark, os.path.join(self.location, f), schema, by=table.by) for f in table.folders]
        return reduce(DataFrame.unionByName, parts)

    def publish(self, tables: Mapping[str, DataFrame], by: Mapping[str, Sequence[str]] | None = None,
                append: bool = False, batch: int | None = None) -> Version:
        """Write the tables and make them current together; other tables stay as they are.

        Each replaces the table of its name, or with `append` adds its rows to
        it.  `by` names the columns that give a table's rows a directory per
        value.  `batch` is kept with the version; without it the number of the
        batch before stays.
        """
        before, run = self.version(), uuid.uuid4().hex[:12]
        current = dict(before.tables)
        for name, df in tables.items():
            keys, folder = list((by or {}).get(name, ())), os.path.join("data", f"{name}-{run}")
            write_view(df, os.path.join(self.location, folder), by=keys, mode="error")
            earlier = current[name].folders if append and name in current else []
            current[name] = StoredTable([*earlier, folder], keys, df.schema.toDDL())
        after = Version(before.number + 1, before.batch if batch is None else batch, current)
        self._enter(after)
        return after

    def _enter(self, version: Version) -> None:
        """Add the entry as one file, which Spark moves into the log when it is complete."""
        rows = [(version.number, version.batch, name, t.folders, t.by, t.columns) for name, t in version.tables.items()]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log)
