"""Intermediate tables on shared storage, which truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from racelake.runtime import resolve_output_dir
from racelake.sources import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Readers load up to a full row group at a time, so multi-megabyte rows need small row groups.
WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Otherwise Spark keeps a finished write's shuffle files until a GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def write_table(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to ``path``, which must not exist yet, and read the result back."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        rows.write.options(compression="zstd", **(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchDirectory:
    """A temporary directory for one job's intermediate tables, deleted when the application exits."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark = spark
        self._folder = resolve_output_dir(spark, None, job)
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}
        file_system, hadoop_path = files.resolve_hadoop_path(spark, self._folder)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)

    def path(self) -> str:
        """Return an unused path inside the directory."""
        return f"{self._folder}/{next(self._numbers)}"

    def table(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize ``rows``. Unlike a checkpoint, the result supports column pruning and has a known size."""
        path = self.path()
        written_df = write_table(rows, path, options)
        self._paths[written_df] = path
        return written_df

    def drop(self, *tables: DataFrame) -> None:
        """Delete the files of DataFrames returned by ``table``. They must not be read afterwards."""
        for table in tables:
            file_system, hadoop_path = files.resolve_hadoop_path(
                self._spark, self._paths.pop(table)
            )
            file_system.delete(hadoop_path, True)
