"""Classifies documents as high or low quality with regularised quadratic discriminant analysis.

Each class is a Gaussian over transformed text statistics (see ``kernels.discriminant``). Its
covariance is shrunk towards the pooled covariance and then towards a diagonal (Friedman, 1989). The
score is the difference of the two Mahalanobis log-densities, converted to a probability. Fitting is
one aggregation of moments over all labelled documents, and scoring is one pass without a shuffle.

Edge cases: null text is scored as empty, and long texts are never truncated. Labels are ignored if
they are not 0 or 1, have a null id, or conflict. Without examples of both classes, every score is
0.5. Every row is scored, including duplicates. Empty input gives empty output, and other columns
pass through.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from txnscore.errors import SettingsError
from txnscore.llm.execution import with_kernel_column
from txnscore.llm.kernels.discriminant import (
    STATISTICS,
    Gaussian,
    QualityModel,
    statistics_lists,
)
from txnscore.llm.rows import sanitize_text
from txnscore.operators.joins import fits_broadcast, lookup_join
from txnscore.workspace import materialize_with_size

QUALITY_THRESHOLD = 0.3
POOLING = 0.1
SHRINKAGE = 0.1

# Keeps the covariances invertible when a feature is constant across all examples.
_MIN_VARIANCE = 1e-4


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit the model on the ``text`` of documents with a ``quality`` label, joined on ``doc_id``.

    ``pooling`` is the weight of the pooled covariance, and ``shrinkage`` is the weight of the
    diagonal matrix of overall feature variances.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise SettingsError(
            "Pooling must be from 0 to 1, and shrinkage above 0 and at most 1"
        )
    num_features = len(STATISTICS)
    moments = _compute_class_moments(_build_training_examples(docs_df, labels_df))
    if len(moments) < 2:
        return QualityModel(
            *[Gaussian(0.0, np.zeros(num_features), np.eye(num_features))] * 2
        )

    counts, means, covariances = map(np.array, zip(*moments))
    priors = counts / counts.sum()
    pooled_cov = np.tensordot(priors, covariances, 1)
    total_variance = pooled_cov.diagonal() + priors.prod() * (means[0] - means[1]) ** 2
    shrunk_covs = (1 - pooling) * covariances + pooling * pooled_cov
    shrunk_covs = (1 - shrinkage) * shrunk_covs + shrinkage * np.diag(
        total_variance + _MIN_VARIANCE
    )
    return QualityModel(
        *map(Gaussian, np.log(priors), means, np.linalg.cholesky(shrunk_covs))
    )


def score_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add a ``score`` for ``text`` and a ``predicted`` label: 1 if score >= threshold, else 0."""
    scored_df = with_kernel_column(
        docs_df, "score", "double", model.score, sanitize_text()
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _build_training_examples(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Build labelled feature vectors without shuffling the texts.

    Small label tables are broadcast. Large ones are joined after feature extraction.
    """
    valid_labels = materialize_with_size(
        labels_df.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    texts_df = docs_df.select("doc_id", "text")

    def add_features(df: DataFrame) -> DataFrame:
        return with_kernel_column(
            df, "x", "array<double>", statistics_lists, sanitize_text()
        )

    if fits_broadcast(valid_labels):
        return add_features(lookup_join(texts_df, valid_labels, ["doc_id"], "inner"))
    features_df = add_features(texts_df).drop("text")
    return lookup_join(
        features_df, valid_labels, ["doc_id"], "inner", keys_as_in=texts_df
    )


def _compute_class_moments(
    examples_df: DataFrame,
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return the count, mean and covariance of each non-empty class, low quality first."""
    indices = range(len(STATISTICS))
    means_sql = ", ".join(f"avg(x[{i}])" for i in indices)
    products_sql = ", ".join(
        f"avg(x[{i}] * x[{j}])" for i, j in combinations_with_replacement(indices, 2)
    )
    moments_df = examples_df.groupBy("quality").agg(
        F.count("*"),
        expr(f"array({means_sql}) AS mean"),
        expr(f"array({products_sql}) AS products"),
    )
    moments = []
    for _, count, mean, products in sorted(moments_df.collect()):
        second_moment = np.zeros((len(indices), len(indices)))
        second_moment[np.triu_indices_from(second_moment)] = second_moment.T[
            np.triu_indices_from(second_moment)
        ] = products
        moments.append((count, np.array(mean), second_moment - np.outer(mean, mean)))
    return moments
