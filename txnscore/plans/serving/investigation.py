"""Queries that build review queues and investigation leads for fraud analysts."""

from pyspark.sql import DataFrame, SparkSession

from txnscore.functions.metrics import is_alert
from txnscore.model.scoring import score
from txnscore.operators.anomalies import detect_anomalies
from txnscore.operators.graph import fraud_ring_members, trace_fraud_funds
from txnscore.operators.review import find_pass_through_accounts, review_queue
from txnscore.operators.transactions import scorable
from txnscore.plans.inputs import history, live_model, live_traffic, scored_traffic


def daily_review_queue(
    spark: SparkSession, data_dir: str, queue_size: int = 100
) -> DataFrame:
    """Return each day's top alerts by expected loss for analyst review."""
    return review_queue(scored_traffic(spark, data_dir), queue_size).select(
        "log_date",
        "queue_pos",
        "msg_id",
        "name_orig",
        "name_dest",
        "amount",
        "fraud_probability",
        "expected_loss",
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fraud rings: connected components of accounts linked by known fraud."""
    return fraud_ring_members(history(spark, data_dir))


def fraud_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds from known fraud through subsequent transfers to all reachable accounts."""
    return trace_fraud_funds(history(spark, data_dir))


def pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential money mules: accounts that forward incoming funds within 24 hours."""
    return find_pass_through_accounts(history(spark, data_dir))


def unlabelled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous live transactions that do not trigger an alert.

    The baseline is the scorable history excluding known fraud. Each row includes its anomaly
    score, the threshold it exceeded, the most anomalous feature and the live model's score.
    """
    baseline_df = scorable(history(spark, data_dir)).filter("NOT is_fraud <=> 1")
    anomalies_df = detect_anomalies(live_traffic(spark, data_dir), baseline_df)
    unalerted_df = score(anomalies_df, live_model(spark, data_dir)).filter(~is_alert())
    return unalerted_df.select(
        "msg_id",
        "logged_at",
        "txn_type",
        "amount",
        "name_orig",
        "name_dest",
        "anomaly_score",
        "threshold",
        "main_reason",
        "fraud_probability",
    )
