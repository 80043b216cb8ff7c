"""Calibrates probabilities that are inflated by training on balanced classes."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit, when, zeroifnull

from txnscore.errors import TrainingError
from txnscore.functions.features import is_fraud, is_legit
from txnscore.workspace import materialize_with_size

# Newton's method converges quadratically, so after a step this small the next would be lost to
# rounding error. It usually converges within eight iterations.
_STEP_TOLERANCE = 1e-6
_MAX_ITERATIONS = 200

# Approximate relative error in the loss caused by floating-point summation order.
_LOSS_TOLERANCE = 1e-12

# Where the loss is nearly flat, damping keeps the Hessian invertible, and the step is clipped to
# this limit plus the largest absolute coefficient.
_HESSIAN_DAMPING = 1e-14
_MIN_STEP_LIMIT = 4.0


class _LossDerivatives(NamedTuple):
    """The logistic loss, gradient and Hessian at a given intercept and slope."""

    loss: float
    gradient: list[float]
    hessian: list[list[float]]


def recalibrate(scored: DataFrame) -> DataFrame:
    """Fit Platt scaling and return one row with its coefficients and before/after metrics.

    The fit uses one weighted row per distinct score and class. If the classes' scores do not
    overlap, there is no finite optimum and the columns that depend on the fit are null.
    """
    score_counts = materialize_with_size(
        scored.groupBy("fraud_probability", "is_fraud").count()
    ).frame
    intercept, slope = (
        lit(value).cast("double") for value in _fit_logistic_curve(score_counts)
    )
    raw_score = col("fraud_probability")
    label = col("is_fraud")
    weight = col("count")
    calibrated_score = 1 / (1 + exp(-(intercept + slope * raw_score)))
    metrics = {
        "fraud_rate": label,
        "mean_before": raw_score,
        "mean_after": calibrated_score,
        "brier_before": (raw_score - label) ** 2,
        "brier_after": (calibrated_score - label) ** 2,
    }
    return score_counts.agg(
        zeroifnull(F.sum(weight)).alias("row_count"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        *(
            (F.sum(value * weight) / F.sum(weight)).alias(name)
            for name, value in metrics.items()
        ),
    )


def _fit_logistic_curve(score_counts: DataFrame) -> list[float | None]:
    """Fit the intercept and slope by Newton's method, with one aggregation per iteration.

    A step that would increase the loss is halved, since full Newton steps overshoot when a single
    score represents millions of rows.
    """
    fraud_score, legit_score = (
        when(condition, col("fraud_probability"))
        for condition in (is_fraud(), is_legit())
    )
    overlap_expr = (F.min(fraud_score) < F.max(legit_score)) & (
        F.min(legit_score) < F.max(fraud_score)
    )
    has_overlap, fraud_rate = score_counts.agg(
        overlap_expr, expr("sum(is_fraud * count) / sum(count)")
    ).first()
    if not has_overlap:
        return [None, None]

    coefs = np.array([math.log(fraud_rate / (1 - fraud_rate)), 0.0])
    step = np.zeros(2)
    loss = math.inf
    for _ in range(_MAX_ITERATIONS):
        trial = _compute_loss_derivatives(score_counts, *(coefs + step).tolist())
        if trial.loss > loss * (1 + _LOSS_TOLERANCE):
            step /= 2
            continue
        coefs, loss = coefs + step, trial.loss
        hessian = trial.hessian + np.eye(2) * np.trace(trial.hessian) * _HESSIAN_DAMPING
        step = -np.linalg.solve(hessian, trial.gradient)
        if np.allclose(coefs + step, coefs, rtol=_STEP_TOLERANCE, atol=_STEP_TOLERANCE):
            return (coefs + step).tolist()
        step *= min(1, (_MIN_STEP_LIMIT + abs(coefs).max()) / abs(step).max())
    raise TrainingError("The calibration curve does not converge")


def _compute_loss_derivatives(
    score_counts: DataFrame, intercept: float, slope: float
) -> _LossDerivatives:
    loss_terms = score_counts.selectExpr(
        "fraud_probability AS p",
        f"{intercept!r}D + {slope!r}D * p AS logit",
        "count * (log1p(exp(-abs(logit))) + greatest(logit * (1 - 2 * is_fraud), 0)) AS loss",
        "count * (1 / (1 + exp(-logit)) - is_fraud) AS excess",
        "count / (2 + 2 * cosh(logit)) AS spread",
    )
    sums = loss_terms.selectExpr(
        "sum(loss)",
        "array(sum(excess), sum(excess * p))",
        "array(array(sum(spread), sum(spread * p)), array(sum(spread * p), sum(spread * p * p)))",
    )
    return _LossDerivatives(*sums.first())
