"""Streaming jobs that correlate messages: deduplication, alert bursts and rapid cash-outs.

None of these jobs uses a watermark. Ordering is not guaranteed across topic partitions, so a message
is assigned to its burst and matched to its pairs no matter how late it arrives.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    expr,
    floor,
    lag,
    min_by,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnscore.functions.features import log_order_key, transaction_digest
from txnscore.functions.metrics import is_alert, sums
from txnscore.model.scoring import score, score_messages
from txnscore.operators.cashouts import PAIRING_KEYS, cashout_legs, new_cashout_pairs
from txnscore.operators.messages import scorable_transactions
from txnscore.schema import CATEGORY_INPUTS, NUMERIC_INPUTS, SCORE_COLUMNS
from txnscore.sources.model_store import load_model
from txnscore.sources.stream_tables import AppendTable, LookupTable
from txnscore.streaming.feed import Subscription
from txnscore.workspace import temporary_folder, materialize

BURST_GAP = timedelta(minutes=60)
CASHOUT_WINDOW = timedelta(hours=6)


def start_repeat_suppression(
    spark: SparkSession, subscription: Subscription, model_location: str, output: str
) -> StreamingQuery:
    """Deduplicate transactions, score the first message of each and append it to an ``AppendTable``.

    Messages are duplicates if all ten fields are equal. Deduplication state never expires.
    """
    model = load_model(spark, model_location)
    output_columns = "msg_id", "logged_at", "step", "txn_type", "amount", *SCORE_COLUMNS

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        scores = score(first_copies(scorable_transactions(messages)), model).select(
            *output_columns
        )
        return scores.writeStream.outputMode("update").foreachBatch(
            AppendTable(output).append
        )

    return subscription.start(spark, build_writer, output)


def first_copies(transactions: DataFrame) -> DataFrame:
    """Return the ID, timestamp and model inputs of the first message of each new transaction.

    Uses an aggregation because ``dropDuplicates`` keeps an arbitrary row within a batch and shuffles
    all duplicates to one task. The state stores a digest instead of the names, and only fixed-width
    values, which avoids a sort. A transaction is new if it was first and last seen in the same batch.
    """
    return (
        transactions.withColumn("batch_time", current_timestamp())
        .groupBy(transaction_digest().alias("digest"), *CATEGORY_INPUTS)
        .agg(
            min_by("msg_id", log_order_key()).alias("msg_id"),
            *(F.min(name).alias(name) for name in ("logged_at", *NUMERIC_INPUTS)),
            expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        .filter("is_new")
    )


def start_alert_bursts(
    spark: SparkSession,
    subscription: Subscription,
    model_location: str,
    output: str,
    gap: timedelta = BURST_GAP,
) -> StreamingQuery:
    """Sessionize each receiver's alerts that are at most ``gap`` apart; see ``read_alert_bursts``.

    A receiver's alerts in the same time bucket of length ``gap`` always belong to one burst, so each
    batch appends one partial burst per receiver and bucket. A late alert can thus still merge two bursts.
    """
    model = load_model(spark, model_location)

    def write_partial_bursts(alerts: DataFrame, batch_id: int) -> None:
        AppendTable(output).append(_sessionize_bursts(alerts, gap), batch_id)

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        alerts = score_messages(messages, model).filter(is_alert())
        return alerts.selectExpr(
            "name_dest",
            "logged_at AS first_at",
            "logged_at AS last_at",
            "1 AS alert_count",
            "amount AS alert_amount",
            "fraud_probability AS max_probability",
        ).writeStream.foreachBatch(write_partial_bursts)

    return subscription.start(spark, build_writer, output)


def read_alert_bursts(
    spark: SparkSession, output: str, gap: timedelta = BURST_GAP
) -> DataFrame:
    """Return one row per burst, open or closed. ``gap`` must match the value used to start the job."""
    receiver_window = Window.partitionBy("name_dest").orderBy("first_at")
    idle_micros = unix_micros("first_at") - lag(unix_micros("last_at")).over(
        receiver_window
    )
    partial_bursts = _sessionize_bursts(
        AppendTable(output).read(spark), gap
    ).withColumn("pause", idle_micros)
    burst_id = count_if(col("pause") > gap // timedelta(microseconds=1)).over(
        receiver_window
    )
    return _merge_partial_bursts(partial_bursts.withColumn("piece", burst_id))


def start_cashout_pairs(
    spark: SparkSession,
    subscription: Subscription,
    model_location: str,
    output: str,
    match_window: timedelta = CASHOUT_WINDOW,
) -> StreamingQuery:
    """Match each transfer to its receiver's cash-outs of the same amount within ``match_window``.

    Pairs are written to an ``AppendTable``. A stream-stream join would pin each key to one task for
    the life of the job, so legs are stored partitioned by period and each batch reads only those with
    matching join keys. ``match_window`` must not change across restarts.
    """
    model = load_model(spark, model_location)
    legs_table = LookupTable(
        f"{subscription.progress}/legs", PAIRING_KEYS, shelf="period"
    )

    def write_pairs(new_legs: DataFrame, batch_id: int) -> None:
        with temporary_folder(spark, "pairs") as scratch_dir:
            legs = legs_table.with_earlier(
                materialize(new_legs, scratch_dir), batch_id, scratch_dir
            )
            AppendTable(output).append(
                new_cashout_pairs(legs, match_window, scratch_dir), batch_id
            )

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        legs = cashout_legs(scorable_transactions(messages), model, match_window)
        return legs.writeStream.foreachBatch(write_pairs)

    return subscription.start(spark, build_writer, output)


def _sessionize_bursts(partial_bursts: DataFrame, gap: timedelta) -> DataFrame:
    time_bucket = floor(
        unix_micros("first_at") / max(gap // timedelta(microseconds=1), 1)
    )
    return _merge_partial_bursts(partial_bursts.withColumn("piece", time_bucket))


def _merge_partial_bursts(partial_bursts: DataFrame) -> DataFrame:
    merged = partial_bursts.groupBy("name_dest", "piece").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *sums("alert_count", "alert_amount"),
        F.max("max_probability").alias("max_probability"),
    )
    return merged.drop("piece")
