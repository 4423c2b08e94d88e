"""Shared streaming job infrastructure: inbox file sources, checkpointed state and replay of stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from racelake.runtime import TASK_INPUT_BYTES, run_together, input_size_bytes
from racelake.sources import files
from racelake.sources.keyed_table import KeyedTable
from racelake.sources.scratch import ScratchDirectory
from racelake.sources.tables import SCHEMAS, Tables

# State never expires, so keep it in RocksDB rather than on the heap and upload only the changelog
# for each batch. Existing session settings take precedence.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# By default Spark ignores files that are more than a week older than the newest one.
_MAX_FILE_AGE = "36500d"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_query_start_lock = Lock()
# Prevents one replay from restoring the file writer setting while another is still writing.
_repartition_lock = Lock()


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def _override_state_store_conf(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily apply state store settings. A query copies them on start, so they can be restored right after."""
    with _query_start_lock:
        settings = {
            name: value
            for name, value in STATE_STORE_CONF.items()
            if spark.conf.get(name, None) is None
        }
        if partitions:
            settings[_SHUFFLE_PARTITIONS_CONF] = str(partitions)
        with _override_conf(spark, settings):
            yield


class StreamJob(ABC):
    """Base class for jobs that read ``<inbox>/<table>/`` and store their state and results under ``folder``.

    Rows may arrive days late and out of order, so jobs set no watermark and never drop rows. A job
    can be stopped at any time and resumes from its checkpoint when restarted with the same ``folder``.
    """

    # The tables that the job reads as streams.
    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, streams: Tables) -> DataStreamWriter:
        """Build the streaming plan from the input streams to the sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self,
        inbox: str,
        trigger_interval: str | None = None,
        max_files: int = 10_000,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Process the available files and stop, or keep polling at a ``trigger_interval`` such as '1 minute'.

        Each micro-batch reads at most ``max_files`` files per table. The first start permanently fixes the
        number of state partitions to ``partitions``, which defaults to the session's shuffle partition count.
        """
        streams = {}
        for name in self.inputs:
            files.ensure_directory(self.spark, f"{inbox}/{name}")
            reader = self.spark.readStream.schema(SCHEMAS[name])
            reader = reader.options(
                recursiveFileLookup=True,
                maxFilesPerTrigger=max_files,
                maxFileAge=_MAX_FILE_AGE,
            )
            streams[name] = reader.parquet(f"{inbox}/{name}")
        writer = self.writer(Tables(self.spark, **streams)).option(
            "checkpointLocation", f"{self.folder}/state"
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with _override_state_store_conf(self.spark, partitions):
            return writer.start()

    def replay(self, source: Tables, num_deliveries: int = 3) -> DataFrame:
        """Replay entire stored tables through a new job, as a backfill or a recovery test.

        Rows are randomly split into ``num_deliveries`` deliveries, so they arrive out of order. The
        job stops after each delivery and restarts from its checkpoint.
        """
        scratch_path = ScratchDirectory(self.spark, "replay").path()

        def stage_deliveries(name: str) -> None:
            deliveries_df = source[name].withColumn(
                "delivery", floor(rand(seed=0) * num_deliveries)
            )
            deliveries_df.write.partitionBy("delivery").parquet(
                f"{scratch_path}/pending/{name}"
            )
            files.ensure_directory(self.spark, f"{scratch_path}/inbox/{name}")

        # Allow an open file writer per delivery so that tasks do not have to buffer and sort their rows.
        with _repartition_lock, _override_conf(
            self.spark, {_MAX_FILE_WRITERS_CONF: str(num_deliveries + 1)}
        ):
            run_together(
                self.spark, *(partial(stage_deliveries, name) for name in self.inputs)
            )
        # AQE does not coalesce the partitions of a stateful query, and each one needs its own state store.
        file_backed_dfs = [
            df for name in self.inputs if (df := source[name]).inputFiles()
        ]
        max_parallelism = max(
            sum(len(df.inputFiles()) for df in file_backed_dfs),
            self.spark.sparkContext.defaultParallelism,
        )
        # AQE does not split them either, so large tables need more partitions even if they have few files.
        min_partitions = (
            sum(input_size_bytes(df) for df in file_backed_dfs) // TASK_INPUT_BYTES
        )
        partitions = max(
            min_partitions,
            min(max_parallelism, int(self.spark.conf.get(_SHUFFLE_PARTITIONS_CONF))),
        )
        for delivery in range(num_deliveries):
            for subpath in (f"{name}/delivery={delivery}" for name in self.inputs):
                if files.exists(self.spark, f"{scratch_path}/pending/{subpath}"):
                    files.move(
                        self.spark,
                        f"{scratch_path}/pending/{subpath}",
                        f"{scratch_path}/inbox/{subpath}",
                    )
            self.start(
                f"{scratch_path}/inbox", partitions=partitions
            ).awaitTermination()
        return self.result()


def upsert_updates(aggregates_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert the groups updated by each micro-batch. They are running totals, so retrying a batch is idempotent."""
    return aggregates_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
