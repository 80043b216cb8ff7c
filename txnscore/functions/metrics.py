"""Confusion matrix counts and classification metrics for scored, labelled rows."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_OUTCOMES = {
    "tp": "is_fraud = 1 AND fraud_prediction = 1",
    "fp": "is_fraud = 0 AND fraud_prediction = 1",
    "tn": "is_fraud = 0 AND fraud_prediction = 0",
    "fn": "is_fraud = 1 AND fraud_prediction = 0",
}
OUTCOMES = tuple(_OUTCOMES)

_FRAUD_F1 = "try_divide(2 * tp, 2 * tp + fp + fn)"
_LEGIT_F1 = "try_divide(2 * tn, 2 * tn + fp + fn)"
_FORMULAS = {
    "accuracy": "try_divide(tp + tn, tp + fp + tn + fn)",
    "balanced_accuracy": "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2",
    "fraud_precision": "try_divide(tp, tp + fp)",
    "fraud_recall": "try_divide(tp, tp + fn)",
    "fraud_f1": _FRAUD_F1,
    "weighted_f1": (
        f"try_divide((tp + fn) * coalesce({_FRAUD_F1}, 0) + (tn + fp) * coalesce({_LEGIT_F1}, 0),"
        " tp + fp + tn + fn)"
    ),
}


def is_alert() -> Column:
    """Check whether the model predicts fraud for the row."""
    return expr("fraud_prediction = 1")


def confusion_counts(weight: str = "1") -> list[Column]:
    """Return ``tp``, ``fp``, ``tn`` and ``fn`` aggregates, weighting each row by ``weight``."""
    return [
        expr(f"zeroifnull(sum(if({condition}, {weight}, 0))) AS {name}")
        for name, condition in _OUTCOMES.items()
    ]


def metric(name: str) -> Column:
    """Compute a metric from the ``tp``, ``fp``, ``tn`` and ``fn`` columns, or null if undefined."""
    return expr(_FORMULAS[name])


def metrics(*names: str) -> list[Column]:
    """Return one column per metric, aliased to the metric name."""
    return [metric(name).alias(name) for name in names]


def sums(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, preserving its name."""
    return [expr(f"sum({name}) AS {name}") for name in names]


def probability_level(decimals: int) -> Column:
    """Quantize the probability to units of ``10 ** -decimals`` so float error cannot break ties."""
    return expr(f"floor(fraud_probability * 1e{decimals} + 0.5D)")
