"""Brute-force, row-by-row reference implementations for checking the library's results."""

import math
from collections.abc import Iterable, Mapping

import numpy as np

from txnscore.model.forest import FraudModel
from txnscore.schema import NUMERIC_INPUTS


def scaled_vector(model: FraudModel, row: Mapping) -> list[float]:
    """Return the min-max scaled feature vector of a complete row with derived features."""
    encoding = model.encoding
    values = [row[name] for name in NUMERIC_INPUTS]
    values += [row["txn_type"] == label for label in encoding.type_labels]
    values += [row["from_to"] == label for label in encoding.pair_labels]
    return [
        0.5 if high == low else (value - low) / (high - low)
        for value, low, high in zip(values, encoding.slot_min, encoding.slot_max)
    ]


def predict_probability(model: FraudModel, row: Mapping) -> float:
    """Traverse each tree and return the mean fraud probability of the leaves reached."""
    vector = scaled_vector(model, row)
    probabilities = []
    for _, nodes in model.trees:
        node = nodes[0]
        while node.slot >= 0:
            node = nodes[
                node.left_pos if vector[node.slot] <= node.threshold else node.right_pos
            ]
        probabilities.append(
            node.fraud_weight / (node.legit_weight + node.fraud_weight)
        )
    return math.fsum(probabilities) / len(probabilities)


def compute_roc_auc(
    rows: Iterable[Mapping], score_column: str = "fraud_probability"
) -> float:
    """Return ROC AUC as the fraction of fraud/legit pairs ranked correctly; ties count as half."""
    labels, scores = np.array([(row["is_fraud"], row[score_column]) for row in rows]).T
    return (
        float(np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0])) + 1) / 2
    )


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, penalty: float = 0.0
) -> np.ndarray:
    """Fit with Newton's method and return the intercept followed by the coefficients."""
    design = np.column_stack([np.ones(len(labels)), features])
    ridge = np.diag([0.0, *[2 * penalty] * (design.shape[1] - 1)])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (p - labels) / len(labels) + ridge @ weights
        hessian = design.T * (p * (1 - p)) @ design / len(labels) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def is_within_binomial_tolerance(
    successes: int, trials: int, probability: float
) -> bool:
    """Return whether the success count is within five standard deviations of its expected value."""
    return abs(successes - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )
