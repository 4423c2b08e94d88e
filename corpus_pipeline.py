"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the ``labels`` and ``benchmark``
tables, and processes all rows of ``docs``. All input columns are preserved, regardless of name. Null text is treated
as empty, a null id or source is treated as a distinct value, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from racelake.llm import decontamination, mixing, quality, sharding, simhash
from racelake.llm.queries import SOURCE_WEIGHTS, table, load_training_labels
from racelake.sources.commits import CommitLog
from racelake.sources.scratch import ScratchDirectory, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a quality classifier trained on the labelled rows. Keep all rows if there are no labels."""
    return quality.filter_by_quality(
        docs, quality.train_quality_model(docs, load_training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, from each group of exact duplicates, near-duplicates and repeated rows."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain benchmark text. Each row is evaluated independently."""
    return decontamination.decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each distinct document zero to three times to match the target source weights."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a shard and co-locate each shard's rows. All copies of a document go to the same shard."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written as Parquet and read by the next.

    With ``out_dir``, each stage is checkpointed under ``<out_dir>/<stage>``, and restarting a failed run resumes after
    the last completed stage. Different inputs therefore need a different ``out_dir``. Without it, only the final
    output is retained, in the shared scratch directory, until the application exits.
    """
    docs = table(spark, sf_dir, "documents")
    if out_dir:
        for name, stage in STAGES:
            commit_log = CommitLog(spark, f"{out_dir}/{name}")
            if not commit_log.count():
                commit_log.add(partial(write_table, stage(spark, docs, sf_dir)))
            docs = spark.read.parquet(commit_log.latest())
        return docs

    scratch = ScratchDirectory(spark, "corpus-pipeline")
    previous_outputs = []
    for _, stage in STAGES:
        docs = scratch.table(stage(spark, docs, sf_dir))
        scratch.drop(*previous_outputs)
        previous_outputs = [docs]
    return docs
