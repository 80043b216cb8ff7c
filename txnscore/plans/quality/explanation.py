"""Queries that explain the live model's predictions."""

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators import explanation
from txnscore.plans.inputs import history, live_model, live_traffic

_DEPENDENCE_GRID = {
    "amount": (10, 100, 1_000, 10_000, 100_000),
    "hour_of_day": range(0, 24, 4),
}


def alert_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature contributions to each alert's fraud probability."""
    contributions_df = explanation.explain_alerts(
        live_traffic(spark, data_dir), live_model(spark, data_dir)
    )
    return contributions_df.select(
        "msg_id", "feature", "contribution", "base_probability", "fraud_probability"
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial dependence on amount and on hour of day using historical data."""
    model = live_model(spark, data_dir)
    return explanation.compute_partial_dependence(
        history(spark, data_dir), model, _DEPENDENCE_GRID
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the drop in model performance when each is permuted across transactions."""
    model = live_model(spark, data_dir)
    return explanation.compute_permutation_importance(history(spark, data_dir), model)


def leaf_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate each leaf's fraud rate on the unbalanced history to audit the forest's rules."""
    return explanation.observed_leaf_shares(
        history(spark, data_dir), live_model(spark, data_dir)
    )
