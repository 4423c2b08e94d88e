"""Spark session configuration and the shared scratch space that lets jobs recover from executor loss."""

from __future__ import annotations

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
Row = dict[str, Any]

# Rows from external systems contain whole documents, so limit how many are held as Python objects at once.
_ROWS_PER_BATCH = 256

# Approximate size of each Arrow batch sent to Python workers.
BATCH_BYTES = 8 << 20

# Exports and response logs expand to about 20x their on-disk size in memory, and 5x in a shuffle.
TASK_INPUT_BYTES = 16 << 20
_SHUFFLE_EXPANSION_FACTOR = 5
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# These only affect performance and housekeeping: every job returns the same rows with Spark's defaults.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# JSON bodies compress about 10x, so in local mode even a small file or shuffle block justifies its own task.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName("racelake").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark):
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        for name, value in {**LOCAL_SETTINGS, **shuffle_conf}.items():
            spark.conf.set(name, spark.conf.get(name, value))
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. On a cluster, a folder on one machine would be
    invisible to the others and would vanish with it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not _is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="racelake-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, folder: str | None, job: str) -> str:
    """Return ``folder`` if given, otherwise a unique path in the shared scratch space."""
    return folder or f"{get_scratch_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so that multiple actions can reuse the result."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def run_together(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def register_pickle_by_value() -> None:
    """Pickle this package's Python helpers by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def set_default_conf(spark: SparkSession, name: str, value: int) -> None:
    """Set a session config value unless it is already set."""
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(value))


def input_size_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of ``rows``, according to Spark's file listing."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    relation_nodes = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(node.relation().sizeInBytes() for node in relation_nodes)


def tune_partitioning_for(df: DataFrame) -> DataFrame:
    """Tune the session so that task count, rather than task size, scales with the highly compressed ``df``.

    Spark sizes tasks by compressed bytes, so its defaults give each sort or aggregate gigabytes of such rows.
    User-configured sizes are preserved. The partition count only increases; AQE coalesces small partitions.
    """
    spark = df.sparkSession
    set_default_conf(spark, "spark.sql.files.maxPartitionBytes", TASK_INPUT_BYTES)
    set_default_conf(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_INPUT_BYTES
    )
    num_partitions = math.ceil(
        input_size_bytes(df) * _SHUFFLE_EXPANSION_FACTOR / TASK_INPUT_BYTES
    )
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, str(num_partitions))
    return df


def configure_python_tasks(spark: SparkSession) -> None:
    """Enable pickling by value and cap the Arrow batch size unless it is already configured."""
    register_pickle_by_value()
    set_default_conf(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def flat_map_rows(
    rows: DataFrame, task: Callable[[Iterator[Row]], Iterator[Row]], schema: str
) -> DataFrame:
    """Stream each partition through ``task``. Intended for external I/O, not for transformations."""
    configure_python_tasks(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        input_rows = (
            row for chunk in chunks for row in chunk.to_pylist(maps_as_pydicts="strict")
        )
        for output_rows in batched(task(input_rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    return rows.mapInArrow(process_batches, schema)
