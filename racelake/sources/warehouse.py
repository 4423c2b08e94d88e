"""Typed tables stored as plain Parquet directories and overwritten in full or by partition.

New files are written to a staging directory and renamed into place once complete. Replaced files are archived under
``<root>/_replaced/``, so a table's directory only ever contains its current rows. A job that fails between two
renames can safely be rerun.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from racelake.sources import files


def load_table(
    spark: SparkSession, root: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the table ``<root>/<name>``. An empty partitioned table has no files, so it requires a ``schema``."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        f"{root}/{name}"
    )


def save_table(
    rows: DataFrame,
    root: str,
    name: str,
    partition_by: str | None = None,
    covering: DataFrame | Collection[object] | None = None,
) -> DataFrame:
    """Overwrite the table ``<root>/<name>`` with ``rows`` and return the stored table.

    For a partial run, pass ``covering``: the ``partition_by`` values to overwrite, or an input DataFrame containing
    them. Those partitions are replaced even if ``rows`` has no data for them, and the others are left untouched.
    Partitions whose rows are unchanged keep their existing files.
    """
    spark = rows.sparkSession
    run_id = f"{name}-{uuid.uuid4().hex[:12]}"
    table_path = f"{root}/{name}"
    staging_path = f"{root}/_incoming/{run_id}"
    (rows.hint("rebalance", partition_by) if partition_by else rows).write.parquet(
        staging_path, partitionBy=partition_by
    )
    if not files.exists(spark, table_path):
        files.move(spark, staging_path, table_path)
    else:
        staged_df, existing_df = (
            spark.read.schema(rows.schema).parquet(path)
            for path in (staging_path, table_path)
        )
        if isinstance(covering, DataFrame):
            covering = [
                row[0] for row in covering.select(partition_by).distinct().collect()
            ]
        if covering is not None:
            existing_df = existing_df.filter(col(partition_by).isin(list(covering)))
        for subpath in _find_changed_partitions(staged_df, existing_df, partition_by):
            for source, target in (
                (table_path, f"{root}/_replaced/{run_id}"),
                (staging_path, table_path),
            ):
                if files.exists(spark, source + subpath):
                    files.move(spark, source + subpath, target + subpath)
        file_system, hadoop_staging_path = files.resolve_hadoop_path(
            spark, staging_path
        )
        file_system.delete(hadoop_staging_path, True)
    return load_table(spark, root, name, rows.schema).select(*rows.columns)


def _find_changed_partitions(
    staged_df: DataFrame, existing_df: DataFrame, partition_by: str | None
) -> list[str]:
    """Return the subpaths of partitions whose checksums differ (a few seasons at most); '' means the whole table."""
    # xxhash64 skips nulls, so also hash each column's null flag.
    checksum = xxhash64(*staged_df.columns, *map(isnull, staged_df.columns)).cast(
        "decimal(28,0)"
    )
    subpath = (
        concat(lit(f"/{partition_by}="), partition_by) if partition_by else lit("")
    )
    checksums_df = (
        staged_df.select(subpath, checksum)
        .union(existing_df.select(subpath, -checksum))
        .toDF("part", "checksum")
    )
    return [
        subpath
        for subpath, checksum_diff in checksums_df.groupBy("part")
        .sum("checksum")
        .collect()
        if checksum_diff
    ]
