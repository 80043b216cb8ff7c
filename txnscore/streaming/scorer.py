"""Streaming jobs that process each message independently. They are stateless apart from checkpoints.

Each function loads its model once, starts its stream and returns the running query.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnull, when, zeroifnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnscore.functions.features import is_complete
from txnscore.functions.metrics import is_alert
from txnscore.model.scoring import score, score_messages
from txnscore.operators.joins import fits_broadcast, lookup_join
from txnscore.operators.messages import decode_transactions, encode_results
from txnscore.operators.review import summarise_receivers
from txnscore.operators.transactions import with_features, with_known_parties
from txnscore.schema import FIELD_COLUMNS, MODEL_INPUTS
from txnscore.sources.channels import open_channel
from txnscore.sources.model_store import load_model
from txnscore.sources.stream_tables import (
    AppendTable,
    LookupTable,
    create_parquet_writer,
)
from txnscore.sources.tables import read_history
from txnscore.streaming.feed import Subscription
from txnscore.workspace import (
    cached,
    generate_scratch_path,
    materialize_with_size,
    temporary_folder,
)

SCORED = "scored"

# Target bucket size for a large receiver table. Limits how much a batch reads per alert.
RECEIVER_SHELF_BYTES = 4 * 1024 * 1024

_POSITION_COLUMNS = ("msg_id", "topic_partition", "topic_offset")
_ALERT_DETAIL_COLUMNS = (
    "msg_id",
    "logged_at",
    "txn_type",
    "amount",
    "name_orig",
    "name_dest",
    "fraud_probability",
)


def start_scorer(
    spark: SparkSession,
    subscription: Subscription,
    model_location: str,
    output: str,
    extra: Sequence[str | Column] = (),
) -> StreamingQuery:
    """Send one scored JSON message to the channel ``output`` for every scorable transaction.

    ``extra`` adds keys after the four standard ones, such as ``msg_id`` or ``model_name``. Each
    batch's progress report includes the scored message and alert counts under ``scores``.
    """
    model = load_model(spark, model_location)
    channel = open_channel(output)

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        counts = count("*").alias("scored"), count_if(is_alert()).alias("alerts")
        scored = score_messages(messages, model).observe("scores", *counts)
        return channel.write_stream(encode_results(scored, extra))

    return subscription.start(spark, build_writer, output)


def start_feature_stream(
    spark: SparkSession, subscription: Subscription, output: str
) -> StreamingQuery:
    """Append the fields and derived features of every message with known parties to a table."""

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        df = with_known_parties(with_features(decode_transactions(messages)))
        return create_parquet_writer(
            df.select("msg_id", *FIELD_COLUMNS, "from_to", "hour_of_day"), output
        )

    return subscription.start(spark, build_writer, output)


def start_scorer_with_quarantine(
    spark: SparkSession,
    subscription: Subscription,
    model_location: str,
    output: str,
    quarantine: str,
) -> StreamingQuery:
    """Route every message to exactly one of two ``AppendTable``s.

    Scores are written to ``output``. Unscorable messages are written to ``quarantine`` with their
    topic position, raw payload and the rejection reason in ``outcome``.
    """
    model = load_model(spark, model_location)
    outcome = (
        when(
            expr(" AND ".join(f"{name} IS NULL" for name in FIELD_COLUMNS)),
            "unreadable",
        )
        .when(isnull("from_to"), "unknown_party")
        .when(~is_complete(), "missing_number")
        .otherwise(SCORED)
    )
    is_scored = col("outcome") == SCORED

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            scores = score(batch_df.filter(is_scored), model)
            scores = scores.select(
                *_POSITION_COLUMNS, "fraud_prediction", "fraud_probability"
            )
            AppendTable(output).append(scores, batch_id)
            rejected = batch_df.filter(~is_scored).select(
                *_POSITION_COLUMNS, "outcome", "payload"
            )
            AppendTable(quarantine).append(rejected, batch_id)

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        classified = with_features(decode_transactions(messages)).withColumn(
            "outcome", outcome
        )
        payload = when(~is_scored, col("payload")).alias("payload")
        projected = classified.select(
            *_POSITION_COLUMNS, "outcome", payload, *MODEL_INPUTS
        )
        return projected.writeStream.foreachBatch(route_batch)

    return subscription.start(spark, build_writer, output, quarantine)


def start_alert_stream(
    spark: SparkSession,
    subscription: Subscription,
    model_location: str,
    history: str,
    output: str,
) -> StreamingQuery:
    """Enrich each alert with its receiver's historical statistics and append it to an ``AppendTable``.

    The history is aggregated to one row per receiver once, at startup. If the result is too large to
    broadcast, it is hash-bucketed by receiver name and each batch reads only the buckets its alerts need.
    """
    model = load_model(spark, model_location)
    stats = materialize_with_size(summarise_receivers(read_history(spark, history)))
    stat_columns = [
        zeroifnull(name).alias(name) for name in ("receiver_rows", "receiver_frauds")
    ]
    bucket_expr = (
        f"pmod(hash(name_dest), {ceil(stats.byte_count / RECEIVER_SHELF_BYTES) or 1})"
    )
    stats_table = LookupTable(
        generate_scratch_path(spark, "receivers"), ["name_dest"], bucket_expr
    )
    if exceeds_broadcast_limit := not fits_broadcast(stats):
        stats_table.remember(stats.frame, batch_id=0)

    def enrich_batch(alerts: DataFrame, batch_id: int) -> None:
        with cached(alerts), temporary_folder(spark, "receivers") as scratch_dir:
            lookup = stats
            if exceeds_broadcast_limit:
                lookup = materialize_with_size(
                    stats_table.recall(alerts, stats.frame, 1, scratch_dir), scratch_dir
                )
            enriched = lookup_join(alerts, lookup, ["name_dest"]).select(
                *_ALERT_DETAIL_COLUMNS, *stat_columns
            )
            AppendTable(output).append(enriched, batch_id)

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        alerts = (
            score_messages(messages, model)
            .filter(is_alert())
            .select(*_ALERT_DETAIL_COLUMNS)
        )
        return alerts.writeStream.foreachBatch(enrich_batch)

    return subscription.start(spark, build_writer, output)
