from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from racelake.llm import queries
from racelake.llm.katz import KatzModel, fit_and_score, good_turing_discounts
from racelake.llm.packed_rows import (
    PAYLOAD_SCHEMA,
    ShardRouter,
    pack_columns,
    sum_by_key,
    unpack_columns,
)
from tests.llm.corpus import make_docs_df, make_edge_case_docs, generate_text

END, START, UNKNOWN = b"", "start", "unknown"


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceKatzModel:
    """In-memory reference implementation of the textbook Katz backoff recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter, {(): Counter()})
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.after[context[start:]][word] += 1
        self.spectrum = Counter(
            (len(h), count)
            for h, word_counts in self.after.items()
            for count in word_counts.values()
        )
        self.weights = cache(self.weights)

    def events(self, text):
        padded = [START] * (self.order - 1) + tokens(text)
        return [
            (tuple(padded[i - self.order + 1 : i]), padded[i])
            for i in range(self.order - 1, len(padded))
        ]

    def discount(self, context, count):
        n_1, n_r, n_next, n_6 = (
            self.spectrum[len(context), r] for r in (1, count, count + 1, 6)
        )
        if count > 5 or n_1 in (0, 6 * n_6):
            return 1
        value = ((count + 1) * n_next / (count * n_r) - 6 * n_6 / n_1) / (
            1 - 6 * n_6 / n_1
        )
        return value if 0 < value <= 1 else 1

    def weights(self, context):
        word_counts = self.after[context]
        discounted_total = sum(
            self.discount(context, count) * count for count in word_counts.values()
        )
        total = word_counts.total() + (discounted_total == word_counts.total())
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in word_counts)
            if context
            else 0
        )
        return total, (1 - discounted_total / total) / (1 - lower_order_mass)

    def probability(self, context, word):
        if context not in self.after:
            return self.probability(context[1:], word)
        total, alpha = self.weights(context)
        if count := self.after[context][word]:
            return self.discount(context, count) * count / total
        return alpha * (self.probability(context[1:], word) if context else 1)

    def figures(self, text):
        unigram_counts = self.after[()]
        train_tokens = unigram_counts.total()
        token_counts = [unigram_counts[word] for word in tokens(text)]
        base_score = sum(
            math.log10((count + 1) / (train_tokens + len(unigram_counts) + 1))
            for count in token_counts
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in self.events(text))
        return (
            len(token_counts),
            np.count_nonzero(token_counts),
            train_tokens,
            base_score,
            score,
        )


def assert_scores(scored_df, docs, reference_model):
    def to_sorted_array(rows):
        return np.array(
            [row[1:] for row in sorted(rows, key=lambda row: (str(row[0]), *row[1:]))],
            float,
        )

    actual = scored_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in docs
    )
    expected = [(doc_id, *reference_model.figures(text)) for doc_id, text in docs]
    np.testing.assert_allclose(
        to_sorted_array(actual), to_sorted_array(expected), rtol=1e-8, atol=1e-6
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 2**40), st.integers(0, 2**40), st.integers(0, 9)),
        min_size=1,
    )
)
def test_packed_rows_round_trip_and_sum_by_key(rows):
    totals = Counter()
    for first_key, second_key, count in rows * 2:
        totals[first_key, second_key] += count
    columns = unpack_columns(pack_columns(np.array(rows * 2).T))
    assert sum_by_key(columns, 2).T.tolist() == [
        [*key, count] for key, count in sorted(totals.items())
    ]


def test_routes_rows_to_shards_over_multiple_shuffle_rounds(spark):
    router = ShardRouter(20, lambda columns: columns[0] % 20, fan_out=3)
    payloads = router.parcels(np.array([np.arange(300) % 100, np.ones(300, np.int64)]))
    assert len(payloads["shard"]) <= 3
    payloads_df = spark.createDataFrame(
        list(zip(payloads["shard"].tolist(), payloads["payload"])), PAYLOAD_SCHEMA
    )
    sums_df = router.sum_up(
        payloads_df,
        1,
        lambda shard, sums: {"s": [shard] * 5, "k": sums[0], "n": sums[1]},
        "s LONG, k LONG, n LONG",
    )
    assert sorted(map(tuple, sums_df.collect())) == sorted(
        (key % 20, key, 3) for key in range(100)
    )


def test_discounted_mass_equals_singleton_count():
    count_of_counts = np.array([1000, 300, 140, 80, 50, 35])
    discounted_mass = (
        (1 - good_turing_discounts(count_of_counts)[1:])
        * np.arange(1, 7)
        @ count_of_counts
    )
    assert discounted_mass == pytest.approx(1000)


@pytest.mark.parametrize("order", [2, 3])
def test_sharded_scores_match_reference_and_probabilities_sum_to_one(
    spark, tmp_path, order
):
    rng = random.Random(order)
    docs = [
        (i, generate_text(rng, rng.randint(0, 120), 3).replace(" ka ", " ka to "))
        for i in range(120)
    ] + make_edge_case_docs()
    reference_model = ReferenceKatzModel(
        [text for i, text in docs if i is not None and i % 5], order
    )
    vocabulary = [*reference_model.after[()], UNKNOWN]
    for context in [
        (START,) * (order - 1),
        (b"ab", b"ab")[1 - order :],
        *rng.sample(list(reference_model.after), 10),
    ]:
        assert math.fsum(
            reference_model.probability(context, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)

    scored_df = fit_and_score(
        make_docs_df(spark, docs),
        col("doc_id") % 5 != 0,
        str(tmp_path),
        order,
        shard_tokens=300,
    )
    assert_scores(scored_df, docs, reference_model)
    unseen_docs = [(1, "never seen ka to ka"), (2, generate_text(rng, 200)), (3, None)]
    assert_scores(
        KatzModel(spark, str(tmp_path)).score(make_docs_df(spark, unseen_docs)),
        unseen_docs,
        reference_model,
    )


@pytest.mark.parametrize("docs", [[], [(1, "a b"), (2, None)]])
def test_empty_training_set(spark, tmp_path, docs):
    assert_scores(
        fit_and_score(make_docs_df(spark, docs), lit(False), str(tmp_path)),
        docs,
        ReferenceKatzModel([], 2),
    )


def test_language_model_query_fits_only_on_training_fold(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.001"))
    docs = (
        queries.table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    held_out_ids = {i for i, _ in docs if zlib.crc32(str(i).encode()) % 7 == 2}
    scored_df = queries.language_model_scores(spark, data_dir)
    assert {
        row.doc_id for row in scored_df.filter("held_out").collect()
    } == held_out_ids
    assert_scores(
        scored_df,
        docs,
        ReferenceKatzModel([text for i, text in docs if i not in held_out_ids], 2),
    )
