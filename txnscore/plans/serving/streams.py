"""Queries that replay the archived topic through each streaming job and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length
from pyspark.sql.streaming import StreamingQuery

from txnscore.operators.messages import decode_results
from txnscore.plans.inputs import live_model_location, replay
from txnscore.sources.channels import open_channel
from txnscore.sources.model_store import CANDIDATE, catalog_entry
from txnscore.sources.stream_tables import AppendTable
from txnscore.sources.tables import table_path
from txnscore.streaming import labels, patterns, scorer, totals
from txnscore.streaming.feed import Subscription
from txnscore.workspace import generate_scratch_path


def score_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and score a stream of transactions and write the enriched JSON messages."""
    output_path = _run_until_drained(scorer.start_scorer, spark, data_dir)
    return decode_results(open_channel(output_path).read(spark))


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the decoded stream with the model's derived features for downstream consumers."""
    output_path = generate_scratch_path(spark, "features")
    scorer.start_feature_stream(
        spark, _replay_topic(spark, data_dir), output_path
    ).awaitTermination()
    return spark.read.parquet(output_path)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream and quarantine unscorable messages with a reason instead of dropping them."""
    quarantine_path = generate_scratch_path(spark, "quarantine")
    output_path = _run_until_drained(
        scorer.start_scorer_with_quarantine, spark, data_dir, quarantine=quarantine_path
    )
    scored_df = (
        AppendTable(output_path).read(spark).withColumn("outcome", lit(scorer.SCORED))
    )
    outcomes_df = scored_df.unionByName(
        AppendTable(quarantine_path).read(spark), allowMissingColumns=True
    )
    return outcomes_df.select(
        "msg_id",
        "topic_partition",
        "topic_offset",
        "outcome",
        "fraud_probability",
        octet_length("payload").alias("quarantined_bytes"),
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write alerts to a dedicated sink, with the accounts involved and the receiver's history."""
    history_path = table_path(data_dir, "txn_history")
    output_path = _run_until_drained(
        scorer.start_alert_stream, spark, data_dir, history=history_path
    )
    return AppendTable(output_path).read(spark)


def stream_step_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals by transaction hour and type, including late-arriving messages."""
    output_path = _run_until_drained(totals.start_step_totals, spark, data_dir)
    return totals.step_totals_table(output_path).read(spark)


def stream_receiver_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running risk profile for each receiving account."""
    output_path = _run_until_drained(totals.start_receiver_risk, spark, data_dir)
    return totals.receiver_risk_table(output_path).read(spark)


def stream_shadow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the candidate in shadow mode and track its disagreement rate with the live model."""
    comparison_path = generate_scratch_path(spark, "comparison")
    candidate_path = catalog_entry(data_dir, CANDIDATE)
    start_job = totals.start_shadow_scoring
    _run_until_drained(
        start_job,
        spark,
        data_dir,
        candidate_location=candidate_path,
        comparison=comparison_path,
    )
    return totals.read_shadow_comparison(spark, comparison_path)


def stream_repeat_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried and replayed messages so that each transaction is scored once."""
    return AppendTable(
        _run_until_drained(patterns.start_repeat_suppression, spark, data_dir)
    ).read(spark)


def stream_alert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each burst of alerts for the same receiver into a single case."""
    return patterns.read_alert_bursts(
        spark, _run_until_drained(patterns.start_alert_bursts, spark, data_dir)
    )


def stream_transfer_cashout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transfers that the receiver quickly cashes out, a pattern per-row scoring misses."""
    return AppendTable(
        _run_until_drained(patterns.start_cashout_pairs, spark, data_dir)
    ).read(spark)


def live_precision_by_label_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the live model's precision and recall on the stream as delayed labels arrive."""
    labels_path = table_path(data_dir, "message_labels")
    output_path = _run_until_drained(
        labels.start_live_precision, spark, data_dir, labels=labels_path
    )
    return labels.live_precision_table(output_path).read(spark)


def stream_fraud_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions to or from accounts known to have received funds from confirmed fraud."""
    labels_path = table_path(data_dir, "message_labels")
    output_path = _run_until_drained(
        labels.start_fraud_watchlist, spark, data_dir, labels=labels_path
    )
    return AppendTable(output_path).read(spark)


def _replay_topic(spark: SparkSession, data_dir: str) -> Subscription:
    return replay(spark, table_path(data_dir, "raw_transactions"))


def _run_until_drained(
    start: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    **job_paths: str
) -> str:
    """Run a job with the live model until the topic is fully consumed; return its output path."""
    subscription = _replay_topic(spark, data_dir)
    output_path = generate_scratch_path(spark, "output")
    start(
        spark,
        subscription,
        live_model_location(data_dir),
        output=output_path,
        **job_paths
    ).awaitTermination()
    return output_path
