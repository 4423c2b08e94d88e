from __future__ import annotations

import hashlib
import random
from collections import Counter
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from racelake.llm import queries, repeated_spans
from racelake.llm.hashed_suffixes import HASH_BASE, sort_suffixes
from racelake.llm.repeated_spans import remove_repeated_spans
from racelake.sources.scratch import ScratchDirectory
from tests.llm.corpus import (
    collect_row_counts,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    find_true_runs,
)


def brute_force_repeated_spans(docs, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    window_counts = Counter(
        text[i : i + min_length]
        for _, text in texts
        for i in range(len(text) - min_length + 1)
    )
    for doc_id, text in texts:
        removed = [False] * len(text)
        for i in range(len(text) - min_length + 1):
            if window_counts[text[i : i + min_length]] > 1:
                removed[i : i + min_length] = [True] * min_length
        yield doc_id, len(text), find_true_runs(removed), bytes(
            byte for byte, is_removed in zip(text, removed) if not is_removed
        )


def assert_matches_brute_force(spark, docs, min_length, **options):
    rows = remove_repeated_spans(
        make_docs_df(spark, docs), min_length, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )
    assert actual == Counter(brute_force_repeated_spans(docs, min_length))


# With base 1 all anagrams collide; with base 0 all hashes collide.
@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=2, max_size=70).map(bytes),
    st.sampled_from([HASH_BASE, 1, 0]),
)
def test_suffix_sort_is_exact_despite_hash_collisions(text, base):
    starts = np.arange(len(text))
    middle = len(text) // 2
    group_offsets = np.array([0, middle, len(text)])
    order, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, len(text) - starts, group_offsets, base
    )
    assert order.tolist() == sorted(
        starts, key=lambda start: (start >= middle, text[start:])
    )
    assert lcp.tolist() == [
        (
            -1
            if rank in group_offsets
            else len(commonprefix([text[order[rank - 1] :], text[start:]]))
        )
        for rank, start in enumerate(order)
    ]


def test_spans_near_minimum_length_and_edge_cases(spark):
    rng = random.Random(7)
    source = "".join(rng.choices("abcdefgh ", k=4000))
    docs = [
        (0, source),
        (1, source[:199]),
        (2, source[300:500]),
        (3, "x" * 200),
        (4, "y" * 201),
    ]
    docs += [
        (5, source[600:700]),
        (6, source[700:800]),
        (7, 2 * generate_text(rng, 70)),
    ]
    for doc_id in range(10, 70):
        start = rng.randrange(1000, 3600)
        docs.append(
            (
                doc_id,
                generate_text(rng, 20)
                + source[start : start + rng.randint(180, 260)]
                + generate_text(rng, 20),
            )
        )
    assert_matches_brute_force(
        spark,
        docs
        + make_edge_case_docs()
        + [(80, make_edge_case_docs()[5][1][20_000:90_000])],
        200,
    )


@pytest.mark.parametrize("length", [1, 13])
def test_dense_overlapping_repeats(spark, length):
    rng = random.Random(length)
    docs = [
        (i, "".join(rng.choices("ab", k=rng.randint(0, 90))) + chr(200 + i))
        for i in range(30)
    ]
    assert_matches_brute_force(spark, docs, length)


def test_detects_frequent_passage_split_across_tasks(spark):
    rng = random.Random(8)
    passage = generate_text(rng, 12)
    docs = [
        (
            i,
            generate_text(rng, 5)
            + passage[rng.randint(0, 25) :]
            + generate_text(rng, 5),
        )
        for i in range(150)
    ]
    assert_matches_brute_force(spark, docs, 48, crowded_pieces=3)


def test_detects_repeats_when_skewed_anchor_is_spread_across_shards(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "_ANCHORS_PER_SHARD", 20)
    rng = random.Random(9)
    passage = generate_text(rng, 12)
    docs = [
        (
            i,
            generate_text(rng, 5)
            + passage[rng.randint(0, 25) :]
            + generate_text(rng, 5),
        )
        for i in range(150)
    ]
    assert_matches_brute_force(
        spark, docs + 3 * [(200, generate_text(rng, 5) + "ab" * 90)], 48
    )


def test_chunks_of_duplicate_texts_are_stored_once(spark, monkeypatch):
    row_counts = []
    original_table = ScratchDirectory.table

    def record_row_count(scratch, df):
        table = original_table(scratch, df)
        row_counts.append(table.count())
        return table

    monkeypatch.setattr(ScratchDirectory, "table", record_row_count)
    text = "".join(random.Random(10).choices("abcdefgh ", k=10_000))
    docs = [(i, text) for i in range(40)] + [(40, f"<{text[500:1000]}>")]
    assert_matches_brute_force(spark, docs, 200)
    assert max(row_counts) <= len(docs)


def test_empty_input_and_texts_below_minimum_length(spark):
    assert_matches_brute_force(spark, [], 200)
    assert_matches_brute_force(spark, [(1, "short"), (2, "short"), (3, None)], 200)


def test_repeated_passages_query_matches_brute_force(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.001"))
    docs = (
        queries.table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = Counter(
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_repeated_spans(docs, 200)
    )
    assert (
        collect_row_counts(queries.repeated_passages(spark, data_dir), "*") == expected
    )
