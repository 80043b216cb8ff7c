"""Queries that monitor drift, feature coverage, alert volume and training-serving skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, when

from txnscore.functions.features import is_complete
from txnscore.jobs.publishing import publish_transactions
from txnscore.model.scoring import fraud_probability, score, score_with_each
from txnscore.operators import monitoring
from txnscore.operators.messages import decode_results
from txnscore.operators.transactions import scorable
from txnscore.plans.inputs import (
    history,
    live_model_location,
    live_model,
    live_traffic,
    replay,
    scored_traffic,
)
from txnscore.sources.channels import open_channel
from txnscore.sources.model_store import read_catalog, read_encodings
from txnscore.sources.tables import table_path
from txnscore.streaming.scorer import start_scorer
from txnscore.workspace import generate_scratch_path


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's daily drift in live traffic against the historical baseline."""
    baseline_df = scorable(history(spark, data_dir))
    return monitoring.input_stability(baseline_df, live_traffic(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the live model's daily score drift from the historical baseline, without labels."""
    model = live_model(spark, data_dir)
    baseline_df = score(scorable(history(spark, data_dir)), model)
    return monitoring.score_stability(
        baseline_df, score(live_traffic(spark, data_dir), model)
    )


def model_input_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range values and unseen categories in live traffic for each saved model."""
    return monitoring.input_coverage(
        live_traffic(spark, data_dir), read_encodings(spark, data_dir)
    )


def alert_budget_thresholds(
    spark: SparkSession,
    data_dir: str,
    budgets_per_mille: Sequence[int] = (1, 5, 10, 20, 50),
) -> DataFrame:
    """Find each model's threshold for each target alert rate on live traffic."""
    scored_df = score_with_each(
        live_traffic(spark, data_dir), read_catalog(spark, data_dir)
    )
    return monitoring.budget_thresholds(scored_df, budgets_per_mille)


def daily_alerted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of active senders and senders with alerts."""
    return monitoring.alerted_senders(scored_traffic(spark, data_dir))


def training_serving_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score historical data in batch and streaming modes to find rows scored by only one."""
    history_df = history(spark, data_dir)
    scratch_dir = generate_scratch_path(spark, "replay")
    published_path = table_path(scratch_dir, "published")
    scored_path = f"{scratch_dir}/scored"
    publish_transactions(history_df, published_path, alongside=["row_id"])
    subscription = replay(spark, published_path)
    start_scorer(
        spark,
        subscription,
        live_model_location(data_dir),
        scored_path,
        extra=["row_id"],
    ).awaitTermination()

    results_df = decode_results(open_channel(scored_path).read(spark), row_id="bigint")
    stream_scores_df = results_df.selectExpr(
        "row_id", "fraud_probability AS stream_probability"
    )
    batch_probability = when(
        is_complete(), fraud_probability(live_model(spark, data_dir))
    )
    has_batch_score = isnotnull("batch_probability")
    has_stream_score = isnotnull("stream_probability")
    scored_by = (
        when(has_batch_score & has_stream_score, "both")
        .when(has_batch_score, "batch_only")
        .when(has_stream_score, "stream_only")
        .otherwise("neither")
    )
    return (
        history_df.select(
            "row_id", "is_fraud", batch_probability.alias("batch_probability")
        )
        .join(stream_scores_df, "row_id", "left")
        .withColumn("scored_by", scored_by)
    )
