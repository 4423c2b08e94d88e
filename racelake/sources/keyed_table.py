"""Upserts on plain Parquet, for jobs that update a few keys of a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, rank
from pyspark.sql.types import StructType

from racelake.sources.commits import CommitLog
from racelake.sources.tables import create_empty_df

_SNAPSHOT_SUFFIX = "-snapshot"


class KeyedTable:
    """A merge-on-read table where each write replaces all rows for its keys and leaves other keys unchanged.

    A commit stores only its own rows, so write cost is proportional to the change. Writes are idempotent.
    Once there are more than ``max_commits`` active commits, they are compacted into a snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_commits: int = 32,
    ) -> None:
        self.spark = spark
        self.key = list(key)
        self.commits = CommitLog(spark, path)
        self._ddl = schema
        self._schema = StructType.fromDDL(schema)
        self._max_commits = max_commits

    def read(self) -> DataFrame:
        """Merge the active commits and return the current rows."""
        active_dirs = self._live_folders()
        if not active_dirs:
            return create_empty_df(self.spark, self._schema)
        df = self._scan(active_dirs[:1])
        if len(active_dirs) > 1:
            updates = self._scan(active_dirs[1:])
            # The oldest commit holds the bulk of the table, so it is anti-joined but never ranked.
            unchanged = df.join(updates.select(*self.key), self.key, "left_anti")
            if len(active_dirs) > 2:
                commit_rank = rank().over(
                    Window.partitionBy(*self.key).orderBy(desc("commit"))
                )
                updates = (
                    updates.withColumn("age", commit_rank).filter("age = 1").drop("age")
                )
            df = unchanged.unionByName(updates)
        return df.filter(~col("withdrawn")).select(*self._schema.names)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys``, which has some or all of the key columns.

        Each column's min/max range is pushed down to the scan, which then skips files from other seasons.
        """
        ranges = keys.agg(
            *(array(F.min(name), F.max(name)) for name in keys.columns)
        ).first()
        df = self.read()
        for name, (min_value, max_value) in zip(keys.columns, ranges):
            df = df.filter(col(name).between(min_value, max_value))
        return df.join(keys, keys.columns, "left_semi")

    def upsert(self, df: DataFrame, withdrawn: DataFrame | None = None) -> None:
        """Insert or replace the rows for each key in ``df``. Keys found only in ``withdrawn`` are deleted."""
        typed_columns = [col(field.name).cast(field.dataType) for field in self._schema]
        changes = df.select(*typed_columns, lit(False).alias("withdrawn"))
        if withdrawn is not None:
            tombstones = withdrawn.select(*self.key, lit(True).alias("withdrawn"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.commits.add(changes.write.parquet)
        if len(self._live_folders()) > self._max_commits:
            self.compact()

    def withdraw(self, keys: DataFrame) -> None:
        """Delete the rows for ``keys`` by writing tombstones."""
        self.upsert(create_empty_df(self.spark, self._schema), withdrawn=keys)

    def compact(self) -> None:
        """Compact the active commits into one snapshot, clustered by season."""
        sort_columns = sorted(self.key, key=lambda name: name != "season")
        snapshot = (
            self.read()
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
        )
        self.commits.add(
            snapshot.withColumn("withdrawn", lit(False)).write.parquet, _SNAPSHOT_SUFFIX
        )

    def superseded_folders(self) -> list[str]:
        """Return the commit directories that new readers no longer open, for a retention policy to expire."""
        return sorted(set(self.commits.folders()) - set(self._live_folders()))

    def _live_folders(self) -> list[str]:
        """Return the directories of the latest snapshot and all later commits, oldest first."""
        active_dirs = []
        for commit_dir in self.commits.newest_first():
            active_dirs.append(commit_dir)
            if commit_dir.endswith(_SNAPSHOT_SUFFIX):
                break
        return active_dirs[::-1]

    def _scan(self, commit_dirs: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self._ddl}, withdrawn BOOLEAN, commit STRING"
        )
        return reader.option("basePath", self.commits.path).parquet(*commit_dirs)
