"""Lasting tables with numbered versions in a folder.

A version is a list of data folders.  Appending adds a folder to the last version's
list, replacing starts a new list; data that a version names never changes.  A
write becomes visible only when its version is committed, so readers see all of it
or nothing, and what a stopped run leaves behind is ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opinio.plans.store import committed_folders, folder_names
from opinio.sources.tables import micros_timestamps


class StoredTable:
    """The table kept at ``path``, which later sessions find there.

    One job at a time may write to a table.  Of two that do, one fails.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        # Files hold no constraints, so any column may be NULL when read.
        self.schema = StructType([type(f)(f.name, f.dataType) for f in schema])

    def versions(self) -> list[int]:
        """Numbers of all committed versions, ascending."""
        return [int(p.rsplit("/", 1)[1]) for p in committed_folders(self.spark, f"{self.path}/versions")]

    def _folders(self, version: int) -> list[str]:
        listed = self.spark.read.text(f"{self.path}/versions/{version:012d}").collect()
        return sorted(f"{self.path}/data/{r.value}" for r in listed)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the latest; a table never written to is empty."""
        found = self.versions()
        if version is None and not found:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*self._folders(found[-1] if version is None else version))

    def _commit(self, rows: DataFrame, keep: bool) -> DataFrame:
        micros_timestamps(self.spark)
        found = self.versions()
        folders = [p.rsplit("/", 1)[1] for p in self._folders(found[-1])] if keep and found else []
        # A stopped run's number isn't used again.
        number = max([0, *map(int, folder_names(self.spark, f"{self.path}/versions"))]) + 1
        new = f"{number:012d}-{uuid.uuid4().hex}"
        rows.select(*(rows[f.name].cast(f.dataType) for f in self.schema)).write.parquet(f"{self.path}/data/{new}")
        listed = self.spark.createDataFrame([(f,) for f in [*folders, new]], "value string")
        listed.coalesce(1).write.text(f"{self.path}/versions/{number:012d}")
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/data/{new}")

    def append(self, rows: DataFrame) -> DataFrame:
        """Add ``rows`` as a new version; returns them as stored."""
        return self._commit(rows, keep=True)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Let ``rows``, which may come from this table, be the new version; returns them as stored."""
        return self._commit(rows, keep=False)
