from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from racelake.llm import queries
from racelake.llm.quality import (
    Gaussian,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    collect_row_counts,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
)

LABELS_SCHEMA = "doc_id LONG, quality INT"


def test_cholesky_log_density_matches_gaussian_formula():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6, 4))
    mean = rng.normal(size=4)
    covariance = np.cov(rng.normal(size=(4, 30)))
    distances = np.einsum(
        "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
    )
    expected = -0.5 * (distances + np.linalg.slogdet(covariance)[1])
    np.testing.assert_allclose(
        Gaussian(mean, np.linalg.cholesky(covariance)).log_density(points), expected
    )


def test_filters_unlabelled_junk_and_scores_edge_cases(spark):
    rng = random.Random(9)
    good = [(i, generate_text(rng, rng.randint(40, 200))) for i in range(100)]
    # Synthetic, deliberately corrupted text.
    junk = [
        (i, generate_text(rng, 80).replace(" ", rng.choice(["$$$ ", " | ", " 12345 "])))
        for i in range(100, 160)
    ]
    labels = [(i, int(i < 100)) for i in range(0, 160, 2)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (3, 7),
        (555, 0),
    ]
    docs = make_docs_df(spark, good + junk + make_edge_case_docs())
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)

    scored = score_quality(docs, labels).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        i for i, _ in good + junk + make_edge_case_docs()
    )
    assert all(0 <= row.score <= 1 for row in scored)
    filtered_df = filter_by_quality(docs, train_quality_model(docs, labels))
    assert filtered_df.columns == docs.columns
    assert collect_row_counts(filtered_df, "doc_id") == Counter(
        (row.doc_id,) for row in scored if row.score >= 0.5
    )
    assert collect_row_counts(
        filtered_df.filter("doc_id BETWEEN 0 AND 160"), "doc_id", "text"
    ) == Counter(good)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (1, 1)], 0.5)]
)
def test_uninformative_labels_fall_back_to_prior(spark, labels, score):
    scored = score_quality(
        make_docs_df(spark, [(1, "a b"), (2, "$$$"), (3, None)]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert [row.score for row in scored.collect()] == pytest.approx([score] * 3)


def test_empty_input_returns_no_scores(spark):
    assert (
        score_quality(
            make_docs_df(spark, []), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )


def test_held_out_accuracy_beats_majority_class_baseline(spark, sample_dir):
    labels = queries.table(spark, sample_dir, "labels")
    held_out = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    training_ids = {
        row.doc_id for row in queries.load_training_labels(spark, sample_dir).collect()
    }
    assert training_ids.isdisjoint(row.doc_id for row in held_out)
    assert (
        np.mean([row.predicted == row.quality for row in held_out])
        >= 0.94
        > np.mean([r.quality for r in held_out])
    )
