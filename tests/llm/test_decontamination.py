from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from racelake.llm import queries
from racelake.llm.decontamination import (
    split_benchmark,
    decontaminate,
    find_contamination,
    find_longest_matches,
    build_suffix_array,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    collect_row_counts,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    find_true_runs,
)


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(docs, items, ngram_size):
    """Yield each document's id, its per-word contamination mask and the ids of the matching benchmark items."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_words = words(text)
        for start in range(
            max(len(item_words) - ngram_size + 1, 1) if item_words else 0
        ):
            ngram_index[item_words[start : start + ngram_size]].add(item_id)
    sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        doc_words = words(text)
        mask = [False] * len(doc_words)
        matched_ids = set()
        for size in sizes:
            for start in range(len(doc_words) - size + 1):
                if doc_words[start : start + size] in ngram_index:
                    mask[start : start + size] = [True] * size
                    matched_ids |= ngram_index[doc_words[start : start + size]]
        yield doc_id, mask, tuple(sorted(map(str, matched_ids - {None})))


@given(st.lists(st.integers(0, 2), max_size=200), st.sampled_from([3, 2**40]))
def test_suffix_array_is_sorted(symbols, sentinel):
    symbols = [*symbols, sentinel]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 900, "block_bytes": 300}])
def test_contamination_matches_brute_force_ngram_search(spark, sizes):
    rng = random.Random(3)
    items = [(i, generate_text(rng, rng.randint(3, 25), 1)) for i in range(12)]
    items += [
        (20, None),
        (21, "..."),
        (None, "one"),
        (22, "AB, ab; ab ab ab ab"),
        items[0],
        (23, items[1][1]),
    ]
    docs = [
        (
            i,
            f"{generate_text(rng, 40, 1)} {rng.choice(items[:12])[1][:50]}-{generate_text(rng, 9, 1)}",
        )
        for i in range(60)
    ]
    docs += [
        (100, items[2][1].upper()),
        (101, "ab ab"),
        (102, "ab ab"),
        *make_edge_case_docs(),
    ]
    docs_df = make_docs_df(spark, docs)
    benchmark_df = make_docs_df(spark, items, "item_id")

    expected = list(brute_force_contamination(docs, items, 4))
    actual = find_contamination(docs_df, benchmark_df, 4, **sizes).collect()
    assert Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(map(tuple, r.spans)), tuple(r.item_ids))
        for r in actual
    ) == (
        Counter(
            (doc_id, len(mask), sum(mask), find_true_runs(mask), ids)
            for doc_id, mask, ids in expected
        )
    )
    clean_df = decontaminate(docs_df, benchmark_df, 4, **sizes)
    assert clean_df.columns == docs_df.columns
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(
        doc for doc, (_, mask, _) in zip(docs, expected) if not any(mask)
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 1, "block_bytes": 8}])
def test_finds_longest_matches_across_shards(spark, sizes):
    docs_df = make_docs_df(
        spark,
        [(5, "x a b c"), (7, "a b x a b c d x c d"), (3, "c d"), (8, "e"), (9, None)],
    )
    benchmark_df = make_docs_df(spark, [(1, "a b c d e q"), (2, "x c")], "item_id")
    assert sorted(
        map(tuple, find_longest_matches(docs_df, benchmark_df, **sizes).collect())
    ) == [
        ("1", 0, 4, 7, 3),
        ("1", 1, 3, 7, 4),
        ("1", 2, 2, 3, 0),
        ("1", 3, 1, 3, 1),
        ("1", 4, 1, 8, 0),
        ("2", 0, 2, 7, 7),
        ("2", 1, 1, 3, 0),
    ]
    longest_per_doc = collect_row_counts(
        find_contamination(docs_df, benchmark_df, 2, **sizes),
        "doc_id",
        "longest",
        "longest_at",
    )
    assert longest_per_doc == Counter(
        [(5, 3, 1), (7, 4, 3), (3, 2, 0), (8, 0, None), (9, 0, None)]
    )


def test_empty_tables(spark):
    docs_df = make_docs_df(spark, [(1, "a b")])
    benchmark_df = make_docs_df(spark, [(1, "a b")], "item_id")
    assert collect_row_counts(
        find_contamination(docs_df, benchmark_df.limit(0)), "n_words", "n_hit"
    ) == Counter([(2, 0)])
    assert decontaminate(docs_df.limit(0), benchmark_df).collect() == []
    assert find_longest_matches(docs_df, benchmark_df.limit(0)).collect() == []


def test_benchmark_overlap_query_is_exact_and_does_not_shuffle_text(spark, sample_dir):
    docs = (
        queries.table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = Counter(
        (
            doc_id,
            len(mask),
            sum(mask),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            any(mask),
        )
        for doc_id, mask, ids in brute_force_contamination(
            docs, queries.table(spark, sample_dir, "benchmark").collect(), 10
        )
    )
    overlap_df = queries.benchmark_overlap(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(overlap_df)
    assert collect_row_counts(overlap_df, *overlap_df.columns[:6]) == expected


def test_broadcast_block_size_is_bounded_with_skewed_item_sizes(spark):
    items = [(i, "x" * (900 if i % 5 == 0 else i)) for i in range(30)] + [
        (None, "y" * 5000),
        (None, None),
    ]
    blocks = [
        block.collect()
        for block in split_benchmark(make_docs_df(spark, items * 2, "item_id"), 1000)
    ]
    for block in blocks:
        sizes = [len(text) + len(item_id or "") for item_id, text in block]
        assert sum(sizes) - max(sizes) < 1000
    assert sorted(len(text) for block in blocks for _, text in block) == sorted(
        len(text or "") for _, text in items
    )
