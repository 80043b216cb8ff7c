"""Training experiments, assessed on holdout data or through interpretable model weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txnscore.frames import create_small_df
from txnscore.model.calibration import recalibrate
from txnscore.model.challengers import fit_boosted_model, fit_logistic_baseline
from txnscore.model.scoring import score, score_side_by_side
from txnscore.model.training import fit_model
from txnscore.model.validation import backtest, compare_sampling_ratios
from txnscore.operators.explanation import compute_impurity_importance
from txnscore.operators.sampling import balance_classes, split_at_step
from txnscore.operators.transactions import usable
from txnscore.plans.inputs import (
    FIRST_TEST_STEP,
    HOURS_PER_WEEK,
    history,
    live_model,
    scored_history,
)


def rolling_backtest(
    spark: SparkSession, data_dir: str, num_weeks: int = 4
) -> DataFrame:
    """Simulate production by retraining weekly and scoring the next week without resampling it."""
    cutoff_steps = [week * HOURS_PER_WEEK for week in range(1, num_weeks + 1)]
    return backtest(usable(history(spark, data_dir)), cutoff_steps)


def class_weighted_forest(
    spark: SparkSession, data_dir: str, first_test_step: int = FIRST_TEST_STEP
) -> DataFrame:
    """Train on pre-cutoff rows with class weights instead of undersampling, and score the rest."""
    train_df, test_df = split_at_step(usable(history(spark, data_dir)), first_test_step)
    model = fit_model(train_df, weigh_classes_equally=True)
    return score(test_df, model).select(
        "row_id", "is_fraud", "fraud_prediction", "fraud_probability"
    )


def undersampling_ratio_study(
    spark: SparkSession,
    data_dir: str,
    ratios: Sequence[int] = (1, 3, 10),
    first_test_step: int = FIRST_TEST_STEP,
) -> DataFrame:
    """Compare false negatives and false positives across legitimate-to-fraud sampling ratios."""
    train_df, test_df = split_at_step(usable(history(spark, data_dir)), first_test_step)
    return compare_sampling_ratios(train_df, test_df, ratios)


def trained_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and rank its features by impurity-based importance."""
    model = fit_model(balance_classes(usable(history(spark, data_dir))))
    importance = compute_impurity_importance(model)
    ranked_features = sorted(importance, key=lambda name: (-importance[name], name))
    rows = [
        (name, importance[name], rank)
        for rank, name in enumerate(ranked_features, start=1)
    ]
    return create_small_df(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def boosted_challenger(
    spark: SparkSession, data_dir: str, first_test_step: int = FIRST_TEST_STEP
) -> DataFrame:
    """Train boosted trees and compare their scores with the live model's on out-of-time data."""
    train_df, test_df = split_at_step(usable(history(spark, data_dir)), first_test_step)
    boosted_model = fit_boosted_model(balance_classes(train_df))
    scored_df = boosted_model.score(
        score_side_by_side(test_df, live=live_model(spark, data_dir))
    )
    return scored_df.select(
        "row_id", "is_fraud", "live_probability", "boosted_probability"
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised logistic regression on all usable rows as an interpretable baseline."""
    schema = "term string, term_mean double, term_stddev double, weight double"
    return create_small_df(
        spark, fit_logistic_baseline(history(spark, data_dir)), schema
    )


def probability_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate scores inflated by class-balanced training to match the observed fraud rate."""
    return recalibrate(scored_history(spark, data_dir))
