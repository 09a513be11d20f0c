"""Document quality scoring with regularized quadratic discriminant analysis (QDA).

High-quality text forms one tight cluster in feature space, while low-quality text deviates from it
in every direction. A linear boundary cannot separate them, so each class is modeled as a Gaussian
with its own covariance. Shrinkage follows Friedman, "Regularized Discriminant Analysis" (1989).
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from quaymark.llm.columns import null_to_empty
from quaymark.operators.skew import skew_join
from quaymark.sources.scratch import materialize

SIZE_FEATURES = ("words", "bytes_per_word", "words_per_line")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "commonest_word",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
)
FEATURE_NAMES = SIZE_FEATURES + RATIO_FEATURES
CHARACTER_CLASSES = (
    list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    list(b"0123456789"),
    list(b".,;:'\"()-"),
    list(b"!?#$%&*+/<=>@[\\]^_`{|}~"),
)
SHORT_WORD_BYTES = 3
MIN_VARIANCE = 1e-6


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Train on documents labeled 0 or 1, and return `key_col` and `score` for every row.

    Texts are read once, and all labeled rows are used for training. Null text is treated as empty.
    Duplicate rows are each trained on and scored, and rows with a null key are only scored. Other
    label values (including null) and extra columns are ignored. Empty input returns no rows.
    """
    features_df = materialize(
        documents.select(
            col(key_col).alias("id"), document_features(text_col).alias("statistics")
        )
    )
    unique_labels = labels.select(
        col(key_col).alias("id"), col(label_col).alias("label")
    ).distinct()
    model = QualityModel.fit(skew_join(features_df, unique_labels, ["id"], "inner"))
    return features_df.select(
        col("id").alias(key_col), model.score("statistics").alias("score")
    )


def document_features(text: str | Column) -> Column:
    """Compute the features in FEATURE_NAMES over the full text. All are 0 for null or empty text.

    To approximate normality, sizes are log-transformed and ratios use the arcsine square root
    transform, which stabilizes their variance and is defined at both 0 and 1.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_features(data.as_py()) for data in texts], pa.list_(pa.float64())
        )

    return extract_features(null_to_empty(text).cast("binary"))


def _compute_features(data: bytes) -> np.ndarray:
    words = data.lower().split()
    lines = [line for line in data.splitlines() if line.strip()]
    word_counts = Counter(words)
    trigrams = set(map(hash, zip(words, words[1:], words[2:])))
    byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_words, n_lines, n_bytes = (
        max(n, 1) for n in (len(words), len(lines), lengths.sum())
    )

    sizes = [len(words), lengths.sum() / n_words, len(words) / n_lines]
    ratios = [
        *[byte_counts[char_class].sum() / n_bytes for char_class in CHARACTER_CLASSES],
        np.count_nonzero(lengths <= SHORT_WORD_BYTES) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        (len(words) - len(word_counts)) / n_words,
        (max(len(words) - 2, 0) - len(trigrams)) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
    ]
    return np.concatenate([np.log1p(sizes), np.arcsin(np.sqrt(ratios))])


@dataclass(frozen=True)
class Gaussian:
    """Prior-weighted Gaussian density for one class. The covariance is factorized only once."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log weight minus half the squared Mahalanobis distance for each point."""
        whitened = np.einsum("ij,nj->ni", self.inverse_factor, points - self.mean)
        return self.log_weight - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Class densities for low-quality (label 0) and high-quality (label 1) documents."""

    poor: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls, df: DataFrame, pooling: float = 0.05, shrinkage: float = 0.1
    ) -> QualityModel:
        """Fit on the `statistics` and `label` columns, collecting only per-class moments.

        Each covariance is shrunk toward the pooled covariance by `pooling`, then toward the
        diagonal of the overall variances by `shrinkage`. A class with no rows falls back to the
        other's density, so all scores equal the smoothed prior (0.5 if there are no labels).
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
        moments = _class_moments(df)
        counts = moments[:, 0, 0]
        priors = (counts + 1) / (counts.sum() + 2)
        overall_stats = _mean_and_covariance(moments.sum(axis=0))
        class_stats = [
            _mean_and_covariance(m) if m[0, 0] else overall_stats for m in moments
        ]
        pooled = np.average(
            [covariance for _, covariance in class_stats], axis=0, weights=priors
        )
        diagonal = np.diag(overall_stats[1].diagonal() + MIN_VARIANCE)

        def build_density(
            mean: np.ndarray, covariance: np.ndarray, prior: float
        ) -> Gaussian:
            blended = (1 - pooling) * covariance + pooling * pooled
            return Gaussian.of(
                mean, (1 - shrinkage) * blended + shrinkage * diagonal, prior
            )

        return cls(
            *[
                build_density(*stats, prior)
                for stats, prior in zip(class_stats, priors, strict=True)
            ]
        )

    def score(self, features: str | Column) -> Column:
        """Return the probability of label 1, computed as the sigmoid of the log-density ratio."""

        @arrow_udf("double")
        def predict_proba(batch: pa.Array) -> pa.Array:
            points = batch.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
            log_odds = self.good.log_density(points) - self.poor.log_density(points)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return predict_proba(features)


def _class_moments(df: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, statistics) per label to get count, sums and cross products."""
    terms = ["1D", *[f"statistics[{index}]" for index in range(len(FEATURE_NAMES))]]
    row_idx, col_idx = np.triu_indices(len(terms))
    sums = ", ".join(
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(row_idx, col_idx, strict=True)
    )
    labeled_df = df.withColumn("label", col("label").cast("int")).where(
        "label IN (0, 1)"
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for label, values in (
        labeled_df.groupBy("label").agg(expr(f"array({sums})")).collect()
    ):
        moments[label, row_idx, col_idx] = moments[label, col_idx, row_idx] = values
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scaled = moments / max(moments[0, 0], 1)
    mean = scaled[0, 1:]
    return mean, scaled[1:, 1:] - np.outer(mean, mean)
