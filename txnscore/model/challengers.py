"""Challenger models to benchmark against the random forest."""

import math
from itertools import compress
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if

from txnscore.functions.draws import DEFAULT_SEED
from txnscore.functions.features import is_fraud, label
from txnscore.model.encoding import (
    Encoding,
    Summary,
    aggregate_numeric_inputs,
    summarise,
)
from txnscore.model.training import build_training_set
from txnscore.operators.transactions import complete, usable
from txnscore.schema import CATEGORY_INPUTS, NUMERIC_INPUTS

# Far more than the solver needs to converge on standardised features.
_MAX_ITERATIONS = 500


class BoostedModel(NamedTuple):
    """Gradient-boosted trees that use the same feature vector as the random forest."""

    encoding: Encoding
    trees: GBTClassificationModel

    def score(self, df: DataFrame) -> DataFrame:
        """Return the complete rows with a ``boosted_probability`` column added."""
        features = array_to_vector(self.encoding.scaled_vector())
        scored = self.trees.transform(complete(df).withColumn("features", features))
        probability = vector_to_array("probability")[1].alias("boosted_probability")
        return scored.select(*df.columns, probability)


class Term(NamedTuple):
    """A logistic baseline coefficient, with the mean and stddev used to standardise its feature."""

    name: str
    mean: float | None
    stddev: float | None
    weight: float


def fit_boosted_model(
    df: DataFrame, tree_count: int = 20, max_depth: int = 5, seed: int = DEFAULT_SEED
) -> BoostedModel:
    """Fit gradient-boosted trees with logistic loss."""
    encoding, _, training_df = build_training_set(df, tree_count)
    trees = GBTClassifier(maxIter=tree_count, maxDepth=max_depth, seed=seed).fit(
        training_df
    )
    return BoostedModel(encoding, trees)


def fit_logistic_baseline(history: DataFrame, penalty: float = 0.005) -> list[Term]:
    """Fit an L2-regularised logistic regression and return its terms.

    The objective is the mean logistic loss plus ``penalty`` times the sum of squared weights.
    Weights are on the standardised scale, so they are comparable. Constant features are dropped,
    and the result is empty unless both classes are present.
    """
    usable_df = usable(history)
    moments = {
        "means": aggregate_numeric_inputs("avg"),
        "variances": aggregate_numeric_inputs("var_pop"),
    }
    summary = Summary(
        summarise(usable_df, frauds=count_if(is_fraud()), **moments).collect()
    )
    fraud_count = sum(part.frauds for part in summary.parts)
    legit_count = summary.complete_count - fraud_count
    if not fraud_count or not legit_count:
        return []
    encoding = summary.encoding()
    has_variance = np.less(encoding.slot_min, encoding.slot_max)
    if not has_variance.any():
        return [Term("intercept", None, None, math.log(fraud_count / legit_count))]

    inputs = [(name, col(name)) for name in NUMERIC_INPUTS] + [
        (f"{name}={value}", col(name).eqNullSafe(value))
        for name in CATEGORY_INPUTS
        for value in encoding.labels(name)
    ]
    terms = {
        name: value.cast("double") for name, value in compress(inputs, has_variance)
    }
    features = array_to_vector(array(*terms.values()))
    training_df = usable_df.select(features.alias("features"), label().alias("label"))

    # MLlib halves its penalty and applies it to standardised weights, but reports them unscaled.
    model = LogisticRegression(regParam=2 * penalty, maxIter=_MAX_ITERATIONS).fit(
        training_df
    )
    means, stddevs = (moment[has_variance] for moment in _pooled_moments(summary))
    coefs = model.coefficients.toArray()
    intercept = Term("intercept", None, None, float(model.intercept + coefs @ means))
    weights = coefs * stddevs
    return [
        *map(Term, terms, means.tolist(), stddevs.tolist(), weights.tolist()),
        intercept,
    ]


def _pooled_moments(summary: Summary) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's mean and sample standard deviation, numeric first and then one-hot."""
    row_count = summary.complete_count
    parts = summary.parts
    weights = np.array([part.row_count / row_count for part in parts])
    means = weights @ [part.means for part in parts]
    variances = weights @ [part.variances + (part.means - means) ** 2 for part in parts]
    counts = [
        category.row_count
        for name in CATEGORY_INPUTS
        for category in summary.labels(name)
    ]
    frequencies = np.array(counts) / row_count
    variances = np.append(variances, frequencies * (1 - frequencies))
    return np.append(means, frequencies), np.sqrt(
        variances * row_count / (row_count - 1)
    )
