"""Running totals of the scored stream, maintained in keyed tables.

No watermark is used, because messages must be counted however late they arrive. Spark's partial
aggregation before the shuffle limits skew: even a hot key produces only one row per task and batch.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, max_by, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnscore.frames import evaluate_once
from txnscore.functions.features import sum_amount_where, log_date, log_order_key
from txnscore.functions.metrics import is_alert, sums
from txnscore.model.scoring import exceeds_threshold, score_messages, score_side_by_side
from txnscore.operators.messages import scorable_transactions
from txnscore.sources.model_store import load_model
from txnscore.sources.stream_tables import AppendTable, KeyedTable
from txnscore.streaming.feed import Subscription
from txnscore.workspace import cached

_AGREEMENT_COUNT_COLUMNS = (
    "message_count",
    "both_alert",
    "live_only",
    "candidate_only",
)


def step_totals_table(path: str) -> KeyedTable:
    """Return the table maintained by ``start_step_totals``."""
    return KeyedTable(path, ("step", "txn_type"))


def start_step_totals(
    spark: SparkSession, subscription: Subscription, model_location: str, output: str
) -> StreamingQuery:
    """Aggregate message and alert totals by event hour (``step``) and transaction type."""
    model = load_model(spark, model_location)
    table = step_totals_table(output)

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        grouped = score_messages(messages, model).groupBy(*table.keys)
        mean_probability = avg("fraud_probability").alias("mean_probability")
        return table.writer(grouped.agg(*_build_alert_aggregations(), mean_probability))

    return subscription.start(spark, build_writer, output)


def receiver_risk_table(path: str) -> KeyedTable:
    """Return the table maintained by ``start_receiver_risk``."""
    return KeyedTable(path, ("name_dest",))


def start_receiver_risk(
    spark: SparkSession, subscription: Subscription, model_location: str, output: str
) -> StreamingQuery:
    """Maintain each receiver's running totals, first alert time and latest score."""
    model = load_model(spark, model_location)
    table = receiver_risk_table(output)

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        return table.writer(receiver_risk(score_messages(messages, model)))

    return subscription.start(spark, build_writer, output)


def receiver_risk(scored: DataFrame) -> DataFrame:
    """Aggregate risk metrics per receiver. All aggregates are fixed-width, which avoids a sort."""
    with_order_key = scored.withColumn("order", evaluate_once(log_order_key()))
    return with_order_key.groupBy("name_dest").agg(
        *_build_alert_aggregations(),
        F.max("fraud_probability").alias("max_probability"),
        F.min(when(is_alert(), col("logged_at"))).alias("first_alert_at"),
        max_by("msg_id", "order").alias("last_msg_id"),
        max_by("fraud_probability", "order").alias("last_probability"),
    )


def start_shadow_scoring(
    spark: SparkSession,
    subscription: Subscription,
    model_location: str,
    candidate_location: str,
    output: str,
    comparison: str,
) -> StreamingQuery:
    """Score with the live and candidate models, writing only the live predictions to ``output``.

    Each batch appends its agreement subtotals to ``comparison``; see ``read_shadow_comparison``.
    """
    live = load_model(spark, model_location)
    candidate = load_model(spark, candidate_location)
    live_alert, candidate_alert = map(
        exceeds_threshold, ("live_probability", "candidate_probability")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            predictions = batch_df.select(
                "msg_id",
                "txn_type",
                "amount",
                live_alert.cast("double").alias("fraud_prediction"),
                col("live_probability").alias("fraud_probability"),
            )
            AppendTable(output).append(predictions, batch_id)
            subtotals = batch_df.groupBy(log_date().alias("log_date"), "txn_type").agg(
                count("*").alias("message_count"),
                count_if(live_alert & candidate_alert).alias("both_alert"),
                count_if(live_alert & ~candidate_alert).alias("live_only"),
                count_if(~live_alert & candidate_alert).alias("candidate_only"),
                expr(
                    "sum(abs(live_probability - candidate_probability)) AS summed_gap"
                ),
            )
            AppendTable(comparison).append(subtotals, batch_id)

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        scored = score_side_by_side(
            scorable_transactions(messages), live=live, candidate=candidate
        )
        projected = scored.select(
            "msg_id",
            "logged_at",
            "txn_type",
            "amount",
            "live_probability",
            "candidate_probability",
        )
        return projected.writeStream.foreachBatch(write_batch)

    return subscription.start(spark, build_writer, output, comparison)


def read_shadow_comparison(spark: SparkSession, comparison: str) -> DataFrame:
    """Return model agreement counts and the mean absolute score difference by day and transaction type."""
    grouped = AppendTable(comparison).read(spark).groupBy("log_date", "txn_type")
    mean_abs_gap = expr("sum(summed_gap) / sum(message_count) AS mean_abs_gap")
    return grouped.agg(*sums(*_AGREEMENT_COUNT_COLUMNS), mean_abs_gap)


def _build_alert_aggregations() -> list[Column]:
    return [
        count("*").alias("message_count"),
        count_if(is_alert()).alias("alert_count"),
        sum_amount_where(is_alert()).alias("alert_amount"),
    ]
