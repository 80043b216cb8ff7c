"""Queries that evaluate saved models on labelled historical data without class balancing."""

from pyspark.sql import DataFrame, SparkSession

from txnscore.functions.metrics import metrics
from txnscore.model.scoring import score_side_by_side, score_with_each
from txnscore.operators import evaluation, thresholds
from txnscore.operators.transactions import usable
from txnscore.plans.inputs import FIRST_TEST_STEP, history, scored_history
from txnscore.sources.model_store import CANDIDATE, LIVE, read_catalog

_HEADLINE_METRICS = ("accuracy", "weighted_f1", "fraud_precision", "fraud_recall")


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, F1 and fraud-class metrics for each saved model."""
    confusion_df = evaluation.confusion_by_model(
        *_score_with_all_models(spark, data_dir)
    )
    return confusion_df.select("*", *metrics(*_HEADLINE_METRICS, "fraud_f1"))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare saved models on threshold-free metrics: exact ROC AUC and average precision."""
    return evaluation.ranking_areas(*_score_with_all_models(spark, data_dir))


def daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each saved model's precision and recall by day to detect degradation."""
    scored_df, _ = _score_with_all_models(spark, data_dir)
    return evaluation.quality_by_day(scored_df)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report true and false positives at each alert threshold, by transaction count and amount."""
    return thresholds.sweep_thresholds(scored_history(spark, data_dir))


def cost_optimal_thresholds(
    spark: SparkSession,
    data_dir: str,
    review_cost: float = 100.0,
    first_test_step: int = FIRST_TEST_STEP,
) -> DataFrame:
    """Find per-type thresholds minimising review cost plus fraud loss; validate out of time."""
    scored_df = scored_history(spark, data_dir)
    return thresholds.min_cost_thresholds(scored_df, review_cost, first_test_step)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed fraud rates to show miscalibration from balanced training."""
    return evaluation.calibration(scored_history(spark, data_dir))


def segment_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's confusion matrix by type and party pair, with subtotals."""
    return evaluation.confusion_by_segment(
        scored_history(spark, data_dir), "txn_type", "from_to"
    )


def flag_versus_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live model's predictions with the payment system's own fraud flag."""
    return evaluation.compare_with_flag(scored_history(spark, data_dir))


def gains_by_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains: the fraud captured in the top 1% of scores, top 2% and so on."""
    return evaluation.cumulative_gains(scored_history(spark, data_dir))


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the live model's headline metrics."""
    return evaluation.bootstrap_intervals(
        scored_history(spark, data_dir), _HEADLINE_METRICS
    )


def candidate_versus_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """List labelled rows where the candidate and live models disagree, for pre-rollout review."""
    production_model, candidate_model = read_catalog(spark, data_dir, LIVE, CANDIDATE)
    scored_df = score_side_by_side(
        usable(history(spark, data_dir)),
        live=production_model,
        candidate=candidate_model,
    )
    output_columns = (
        "row_id",
        "txn_type",
        "amount",
        "is_fraud",
        "live_probability",
        "candidate_probability",
    )
    return evaluation.prediction_disagreements(scored_df.select(*output_columns))


def _score_with_all_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    models = read_catalog(spark, data_dir)
    scored_df = score_with_each(usable(history(spark, data_dir)), models)
    return scored_df, [model.name for model in models]
