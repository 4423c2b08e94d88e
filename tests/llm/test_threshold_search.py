from __future__ import annotations

import random
from collections import Counter
from operator import mul

import duckdb
import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from racelake.llm import queries
from racelake.llm.threshold_search import SortedListIndex, quantize, top_k
from tests.compare import assert_tables_equal
from tests.llm.corpus import collect_row_counts

SCHEMA = "vec_id LONG, vector ARRAY<LONG>"


def brute_force_top_k(query_vectors, vectors, k):
    expected = []
    for query_id, query in query_vectors:
        scored = sorted(
            (-sum(map(mul, query, vector)), i) for i, vector in vectors if i != query_id
        )
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return expected


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=5, max_size=40),
    st.integers(1, 4),
)
def test_single_query_returns_top_k_with_ties_and_negative_values(vectors, k):
    index = SortedListIndex(np.arange(len(vectors)), np.array(vectors))
    ids, scores, _ = index.search(np.array([0]), np.array(vectors[:1]), k)
    expected = brute_force_top_k([(0, vectors[0])], list(enumerate(vectors)), k)
    assert list(zip(ids[0], scores[0])) == [row[2:] for row in expected]


def test_threshold_prunes_most_rows_in_low_dimensions():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 2))
    *_, n_scored = SortedListIndex(np.arange(len(vectors)), vectors).search(
        np.array([-1]), np.array([[3, -2]]), 5
    )
    assert n_scored < len(vectors) / 8


def test_top_k_is_exact_across_shards_and_blocks_with_edge_cases(spark):
    rng = random.Random(1)
    vectors = [
        (i, [2, 2, 2] if i % 3 == 0 else [rng.randint(-4, 4) for _ in range(3)])
        for i in range(150)
    ]
    vectors += [
        (200, []),
        (201, [0, 0, 0]),
        (202, [5]),
        (203, [1, 1, 1, 9]),
        (204, [2**30 + 1]),
        (205, [2**30 + 3]),
    ]
    invalid_rows = [
        (None, [9, 9, 9]),
        (300, None),
        (301, [9, None, 9]),
        (302, [2**62]),
        (0, [2, 2, 2]),
        (0, [9, 9, 9]),
    ]
    df = spark.createDataFrame(vectors + invalid_rows, SCHEMA).withColumns(
        {"score": lit(1), "shard": lit(1)}
    )
    result_df = top_k(df, df, 4, shard_rows=20, block_rows=60)
    assert collect_row_counts(result_df, "*") == Counter(
        brute_force_top_k(vectors, vectors, 4)
    )


def test_top_k_handles_fewer_than_k_candidates_and_empty_input(spark):
    df = spark.createDataFrame([(1, [1]), (2, [-1])], SCHEMA)
    assert collect_row_counts(top_k(df, df, 5), "*") == Counter(
        [(1, 1, 2, -1), (2, 1, 1, -1)]
    )
    assert (
        top_k(df, df.limit(0), 5).collect() == top_k(df.limit(0), df, 5).collect() == []
    )


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    vector = lit([0.5, -0.001, float("nan"), float("-inf"), 1e38])
    assert spark.range(1).select(quantize(vector, 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]


def test_nearest_embeddings_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert_tables_equal(queries.nearest_embeddings(spark, sample_dir), expected)
