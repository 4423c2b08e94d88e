"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from operator import eq
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from racelake.llm.frames import doc_id
from racelake.llm.texts import ColumnBatch, ByteStringArray, map_batches, apply_text_udf
from racelake.operators.rows import prefilter_by_keys
from racelake.sources.scratch import ScratchDirectory

POOLING = 0.05
SHRINKAGE = 0.1

# Each feature is a ratio. Its prior is its approximate value in typical prose.
FEATURE_PRIORS = {
    "capitals among letters": 0.03,
    "digits among characters": 0.005,
    "symbols among characters": 0.005,
    "words that end a clause": 0.15,
    "words among characters": 0.2,
    "words of up to three bytes": 0.35,
    "words that begin a line": 0.03,
    "words that repeat the commonest": 0.05,
    "words that repeat the one before": 0.005,
    "word pairs seen before": 0.02,
    "lines seen before": 0.01,
}
# Pseudo-count, in words, for smoothing towards the priors, since ratios are noisy for short texts.
_PRIOR_WORDS = 10

_CLAUSE_PUNCTUATION = ".,;:?"
_SYMBOLS = "".join(
    char for char in punctuation if char not in _CLAUSE_PUNCTUATION + "'\"-()"
)
_CHAR_CLASSES = (
    ascii_uppercase,
    ascii_lowercase,
    digits,
    _SYMBOLS,
    _CLAUSE_PUNCTUATION,
)
_BYTE_CLASS_TABLE = np.array(
    [[chr(code) in char_class for code in range(256)] for char_class in _CHAR_CLASSES],
    np.int64,
)


def _compute_feature_counts(text: bytes) -> list[tuple[int, int]]:
    """Return the numerator and denominator of each feature in ``FEATURE_PRIORS``.

    Duplicate lines have their own feature; all other features are computed on deduplicated lines.
    """
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    unique_lines = dict.fromkeys(lines)
    text = b"\n".join(unique_lines)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    num_upper, num_lower, num_digits, num_symbols, num_clause_ends = (
        _BYTE_CLASS_TABLE @ byte_counts
    ).tolist()
    words = text.lower().split()
    length_counts = Counter(map(len, words))
    num_chars = sum(length * count for length, count in length_counts.items())
    num_bigrams = max(len(words) - 1, 0)
    return [
        (num_upper, num_upper + num_lower),
        (num_digits, num_chars),
        (num_symbols, num_chars),
        (min(num_clause_ends, len(words)), len(words)),
        (len(words), num_chars),
        (length_counts[1] + length_counts[2] + length_counts[3], len(words)),
        (max(len(unique_lines) - 1, 0), len(words)),
        (max(Counter(words).values(), default=1) - 1, len(words)),
        (sum(map(eq, words, words[1:])), num_bigrams),
        (num_bigrams - len(set(pairwise(words))), num_bigrams),
        (len(lines) - len(unique_lines), len(lines)),
    ]


def extract_text_features(texts: ByteStringArray) -> np.ndarray:
    """Return one row of smoothed ratios per text, arcsine-square-root transformed to stabilise their variance."""
    numerators, denominators = (
        np.array([_compute_feature_counts(text) for text in texts], float)
        .reshape(-1, len(FEATURE_PRIORS), 2)
        .T
    )
    word_counts = np.diff(texts.words()[1])
    priors = np.array([*FEATURE_PRIORS.values()])[:, None]
    ratios = (
        word_counts * numerators / np.maximum(denominators, 1) + _PRIOR_WORDS * priors
    ) / (word_counts + _PRIOR_WORDS)
    return np.arcsin(np.sqrt(ratios)).T


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian: its mean and the Cholesky factor of its covariance, computed once at fit time."""

    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to an additive constant.

        The Mahalanobis distance is computed by forward substitution, which avoids a matrix inverse.
        """
        whitened = (features - self.mean).T.copy()
        for i, factor_row in enumerate(self.factor):
            whitened[i] = (whitened[i] - factor_row[:i] @ whitened[:i]) / factor_row[i]
        return -0.5 * (whitened**2).sum(axis=0) - np.log(np.diag(self.factor)).sum()


@dataclass(frozen=True)
class QualityModel:
    """One Gaussian per class over the output of ``extract_text_features``, and the prior log odds of the good class."""

    poor: Gaussian
    good: Gaussian
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each feature row."""
        log_odds = (
            self.prior
            + self.good.log_density(features)
            - self.poor.log_density(features)
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def extract_document_features(docs_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``features``. Features depend only on the text and are materialised once."""

    def compute_features(texts: ByteStringArray) -> pa.Array:
        return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))

    features_col = apply_text_udf(
        docs_df.sparkSession, compute_features, "ARRAY<DOUBLE>", 1 << 20
    )
    return ScratchDirectory(docs_df.sparkSession, "quality").table(
        docs_df.select(doc_id(), features_col.alias("features"))
    )


def fit_quality_model(
    features_df: DataFrame,
    labels_df: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit the model on all documents with a ``quality`` label of 0 or 1. Any other value is treated as unlabelled.

    Labels are deduplicated, and a document with both labels counts towards both classes. Each class covariance is
    blended by ``pooling`` with the covariance of all labelled documents, then shrunk by ``shrinkage`` towards that
    matrix's diagonal. If either class is empty, the model scores every text as the smoothed fraction of good labels.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must be in [0, 1] and shrinkage in (0, 1]")
    dim = len(FEATURE_PRIORS) + 1

    def accumulate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        moments = np.zeros((2, dim, dim))
        for batch in batches:
            design_matrix, quality = (
                np.insert(_to_feature_matrix(batch["features"]), 0, 1, axis=1),
                batch["quality"].to_numpy(),
            )
            moments += [
                design_matrix[quality == label].T @ design_matrix[quality == label]
                for label in (0, 1)
            ]
        yield {"cell": np.arange(moments.size), "moment": moments.ravel()}

    valid_labels_df = (
        labels_df.filter(col("quality").isin(0, 1))
        .select(doc_id(), col("quality").cast("int"))
        .distinct()
    )
    partial_moments_df = map_batches(
        features_df.join(valid_labels_df, "doc_id"),
        accumulate_moments,
        "cell BIGINT, moment DOUBLE",
    )
    moments = np.zeros((2, dim, dim))
    for flat_index, moment in (
        partial_moments_df.groupBy("cell").sum("moment").collect()
    ):
        moments.flat[flat_index] = moment

    num_poor, num_good = moments[:, 0, 0]
    prior_log_odds = float(np.log((num_good + 1) / (num_poor + 1)))
    if not (num_poor and num_good):
        standard_normal = Gaussian(np.zeros(dim - 1), np.eye(dim - 1))
        return QualityModel(standard_normal, standard_normal, prior_log_odds)
    _, overall_cov = _mean_and_covariance(moments.sum(axis=0))
    shrinkage_target = np.diag(np.maximum(np.diag(overall_cov), 1e-4))
    gaussians = []
    for mean, class_cov in map(_mean_and_covariance, moments):
        covariance = (1 - shrinkage) * (
            (1 - pooling) * class_cov + pooling * overall_cov
        ) + shrinkage * shrinkage_target
        gaussians.append(Gaussian(mean, np.linalg.cholesky(covariance)))
    return QualityModel(*gaussians, prior_log_odds)


def train_quality_model(docs_df: DataFrame, labels_df: DataFrame) -> QualityModel:
    """Run ``fit_quality_model`` on raw documents, prefiltering most unlabelled ones before feature extraction."""
    labelled_df = prefilter_by_keys(
        docs_df.select(doc_id(), "text"), labels_df.select(doc_id()), ["doc_id"]
    )
    return fit_quality_model(extract_document_features(labelled_df), labels_df)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURE_PRIORS))


def score_quality(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Fit on the labelled rows and return every row's ``doc_id`` and ``score``, the probability that it is good.

    A text that is null or has no words falls back to the feature priors, so it scores like typical prose. Rows with
    a null id are scored but treated as unlabelled. Duplicate rows are each counted, empty input gives empty output,
    and other columns are not read.
    """
    features_df = extract_document_features(docs_df)
    model = fit_quality_model(features_df, labels_df)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "score": model.probability(_to_feature_matrix(batch["features"])),
            }

    return map_batches(features_df, score_batches, "doc_id BIGINT, score DOUBLE")


def filter_by_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, with all their columns. Scoring needs no shuffle."""
    score = apply_text_udf(
        docs_df.sparkSession,
        lambda texts: pa.array(model.probability(extract_text_features(texts))),
        "DOUBLE",
        1 << 20,
    )
    return docs_df.filter(score >= threshold)
