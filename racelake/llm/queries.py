"""Queries that run each operator on the tables in a data directory and reduce its output to comparable metrics.

The directory contains ``documents``, ``embeddings``, ``benchmark`` and ``labels`` as ``<name>.parquet``. The SQL
next to a query is its DuckDB equivalent, which the tests use as a reference implementation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from racelake.llm import (
    decontamination,
    katz,
    licenses,
    mixing,
    quality,
    sharding,
    simhash,
    threshold_search,
)
from racelake.llm.repeated_spans import remove_repeated_spans
from racelake.llm.token_files import write_tokens
from racelake.llm.tokenizing import TextEncoder
from racelake.runtime import resolve_output_dir

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
END_OF_DOCUMENT = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training labels for the quality model. One third of the labels is held out for evaluation."""
    return table(spark, data_dir, "labels").filter(~_in_fold(1, 3))


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, with vectors quantized to steps of 1/256."""
    vector_col = threshold_search.quantize(col("embedding"), 256).alias("vector")
    vectors_df = table(spark, data_dir, "embeddings").select("vec_id", vector_col)
    return threshold_search.top_k(vectors_df.filter("vec_id % 50 = 0"), vectors_df, 5)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest, the licence it matches in full, and all licences it contains."""
    scanned_df = licenses.scan_licenses(table(spark, data_dir, "documents"))
    return scanned_df.withColumns(
        {"licenses": array_join("licenses", ","), "n_licenses": size("licenses")}
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark passages, and which benchmark items they match."""
    docs_df = table(spark, data_dir, "documents")
    benchmark_df = table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        col("longest").alias("longest_match"),
        col("longest_at").alias("longest_match_at"),
    )


def tokenized_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    encoder = TextEncoder(spark, vocab_path, uncased_words=True)
    tokens_dir = resolve_output_dir(spark, out_dir, "tokens")
    token_files = write_tokens(
        table(spark, data_dir, "documents"), tokens_dir, encoder, END_OF_DOCUMENT
    )
    return token_files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage that occurs more than once and summarise what remains of each document."""
    return remove_repeated_spans(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a Katz model on six sevenths of the documents, save it, and return every text's log10 probability."""
    model_dir = resolve_output_dir(spark, out_dir, "katz-model")
    scored_df = katz.fit_and_score(
        table(spark, data_dir, "documents"), ~_in_fold(2, 7), model_dir
    )
    held_out = (~col("training")).alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on two thirds of the labels and return each document's probability of being good."""
    scored_df = quality.score_quality(
        table(spark, data_dir, "documents"), load_training_labels(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "score", predicted
    )


def document_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as size-bounded shards and read each document's shard assignment back from the files."""
    sharded_df = sharding.write_shards(
        table(spark, data_dir, "documents"),
        resolve_output_dir(spark, out_dir, "shards"),
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    return sharded_df.select("doc_id", n_bytes, "shard", "shard_depth", "shard_bytes")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    plan_df = mixing.plan_mix(table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    words_taken = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", words_taken, "source", "copies"
    )
