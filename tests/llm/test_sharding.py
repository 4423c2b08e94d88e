from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import lit, octet_length, xxhash64, zeroifnull

from racelake.llm import queries
from racelake.llm.frames import document_key
from racelake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    collect_row_counts,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
)


def split(rows, max_bytes, shard=1):
    """Assign ``(hash, doc_id, size)`` rows to shards with a recursive reference implementation of extendible hashing."""
    depth = shard.bit_length() - 1
    size = sum(row[2] for row in rows)
    if size <= max_bytes or len({row[0] for row in rows}) == 1:
        return [(doc_id, shard, depth, size) for _, doc_id, _ in rows]
    halves = [
        [row for row in rows if row[0] >> 63 - depth & 1 == bit] for bit in (0, 1)
    ]
    return split(halves[0], max_bytes, 2 * shard) + split(
        halves[1], max_bytes, 2 * shard + 1
    )


def test_only_oversized_buckets_split(spark):
    rng = random.Random(10)
    docs = [
        (i, "copy " * 30 if i % 3 == 0 else generate_text(rng, rng.randint(0, 150)))
        for i in range(900)
    ] + make_edge_case_docs()
    docs_df = make_docs_df(spark, docs + [(7, "same row " * 20)] * 5).withColumn(
        "shard", lit("old")
    )
    hashed = docs_df.select(
        xxhash64(document_key()), "doc_id", zeroifnull(octet_length("text"))
    ).collect()
    sharded_df = assign_shards(docs_df, 1000)
    assert sharded_df.columns == [*docs_df.columns, "shard_depth", "shard_bytes"]
    expected = split(hashed, 1000)
    assert collect_row_counts(
        sharded_df, "doc_id", "shard", "shard_depth", "shard_bytes"
    ) == Counter(expected)
    assert max(depth for _, _, depth, _ in expected) > 14


def test_heavily_duplicated_row_is_split_across_shards(spark):
    docs = (
        [(i, "x" * 90) for i in range(400)]
        + [(None, "y" * 90)] * 200
        + [(1, "z" * 1500)] * 3
    )
    sharded_rows = assign_shards(make_docs_df(spark, docs), 1000).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(docs)
    shards = {row.shard for row in sharded_rows}
    for shard in shards:
        rows = [row for row in sharded_rows if row.shard == shard]
        size = sum(len(row.text) for row in rows)
        assert {(row.shard_bytes, row.shard_depth) for row in rows} == {
            (size, shard.bit_length() - 1)
        }
        assert size <= 1000 or len(rows) == 1
        assert shards.isdisjoint(shard >> shift for shift in range(1, 63))


def test_corpus_growth_only_moves_documents_to_descendant_shards(spark):
    docs = make_docs_df(spark, [(i, "x" * 100) for i in range(300)])
    before, after = (
        dict(assign_shards(df, 2000).select("doc_id", "shard").collect())
        for df in (docs.filter("doc_id < 200"), docs)
    )
    assert all(f"{after[i]:b}".startswith(f"{shard:b}") for i, shard in before.items())


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    docs = [(i, "x" * 100) for i in range(60)] + [(None, None)]
    written_df = write_shards(make_docs_df(spark, docs), str(tmp_path / "some"), 1000)
    assert collect_row_counts(written_df, "doc_id", "text") == Counter(docs)
    assert (
        len(list(tmp_path.glob("some/shard=*/*.parquet")))
        == len(collect_row_counts(written_df, "shard"))
        >= 6
    )
    assert write_shards(make_docs_df(spark, []), str(tmp_path / "none")).collect() == []


def test_document_shards_query_returns_every_document(spark, sample_dir):
    docs = queries.table(spark, sample_dir, "documents").withColumn(
        "n_bytes", octet_length("text")
    )
    assert collect_row_counts(
        queries.document_shards(spark, sample_dir), "doc_id", "n_bytes"
    ) == collect_row_counts(docs, "doc_id", "n_bytes")
