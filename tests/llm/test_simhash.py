from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from racelake.llm import queries
from racelake.llm.simhash import (
    bucket_fingerprints,
    drop_near_duplicates,
    build_key_masks,
    build_similarity_edges,
    near_duplicate_groups,
)
from racelake.operators.graphs import connected_components
from tests.llm.corpus import (
    collect_row_counts,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def group_fingerprints(fingerprints, max_distance):
    """Map each fingerprint to its connected component by comparing the Hamming distance of all pairs."""
    groups = {value: {value} for value in fingerprints}
    for left in groups:
        for right in groups:
            if (left ^ right).bit_count() <= max_distance and groups[
                left
            ] is not groups[right]:
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    return groups


def brute_force_simhash_groups(docs):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    groups = group_fingerprints({value for _, value in fingerprints}, 4)
    for doc_id, value in fingerprints:
        yield doc_id, value, min(
            (
                i
                for i, other in fingerprints
                if other in groups[value] and i is not None
            ),
            default=None,
        )


@given(
    st.sampled_from([0, 10**7, 10**10, 10**13]), st.sets(st.integers(0, 63), max_size=6)
)
def test_fingerprints_within_distance_share_a_bucket_key(size, flipped_bits):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(
        mask & difference == 0 for mask in build_key_masks(size, len(flipped_bits))
    )


@pytest.mark.parametrize("tile_rows", [12, 40, 1024])
def test_skewed_buckets_preserve_connected_components(spark, tile_rows):
    rng = random.Random(5)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(30), rng.randint(0, 7)))
        for _ in range(500)
    }
    edges = build_similarity_edges(
        spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint LONG"),
        3,
        tile_rows,
    )
    expected = {
        value: min(group)
        for value, group in group_fingerprints(fingerprints, 3).items()
        if value != min(group)
    }
    assert dict(connected_components(edges).collect()) == expected


def collect_buckets(spark, fingerprints, max_distance, tile_rows):
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(fp,) for fp in signed], "fingerprint LONG")
    buckets = defaultdict(list)
    for row in bucket_fingerprints(df, max_distance, tile_rows).collect():
        buckets[row.bucket].append(row.fingerprint % 2**64)
    return list(buckets.values())


def find_close_pairs(fingerprints, max_distance):
    return {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    }


def test_splits_oversized_buckets_without_losing_close_pairs(spark):
    rng = random.Random(7)
    fingerprints = {rng.getrandbits(38) << 26 for _ in range(900)}
    fingerprints |= {
        value ^ sum(1 << bit for bit in rng.sample(range(26, 64), 4))
        for value in sorted(fingerprints)[::3]
    }
    buckets = collect_buckets(spark, fingerprints, 4, tile_rows=32)
    assert max(map(len, buckets)) <= 32
    assert set().union(
        *(find_close_pairs(members, 4) for members in buckets)
    ) == find_close_pairs(fingerprints, 4)


def test_unsplittable_bucket_is_left_intact_for_tiling(spark):
    fingerprints = {1 << bit for bit in range(13, 64)}
    buckets = collect_buckets(spark, fingerprints, 4, tile_rows=4)
    assert fingerprints in map(set, buckets)
    assert sum(map(len, buckets)) == 5 * len(fingerprints)


def test_dense_near_duplicate_group_produces_few_edges(spark):
    edges = build_similarity_edges(spark.range(256).toDF("fingerprint"), 4)
    assert edges.count() < 5 * 256


def test_grouping_and_deduplication_handle_edge_cases(spark):
    rng = random.Random(6)
    texts = [generate_text(rng, 600) for _ in range(8)]
    docs = [
        (i, f"{rng.choice(texts)} {generate_text(rng, rng.randint(0, 25))}")
        for i in range(70)
    ]
    docs += [(None, texts[0]), (71, texts[0]), *make_edge_case_docs()]
    docs_df = make_docs_df(spark, docs)
    expected = list(brute_force_simhash_groups(docs))
    actual = near_duplicate_groups(docs_df).collect()
    assert Counter(
        (i, value % 2**64, component) for i, value, component in actual
    ) == Counter(expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    groups = group_fingerprints({value for _, value, _ in expected}, 4)
    retained = Counter(
        (row.doc_id, min(groups[reference_fingerprint(row.text)]))
        for row in deduplicated_df.collect()
    )
    assert retained == Counter(
        {(component, min(groups[value])) for _, value, component in expected}
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_docs_df(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, sample_dir):
    docs = (
        queries.table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = Counter(
        (i, f"{value:016x}", component)
        for i, value, component in brute_force_simhash_groups(docs)
    )
    assert (
        collect_row_counts(queries.near_duplicates(spark, sample_dir), "*") == expected
    )
