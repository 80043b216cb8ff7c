"""Streaming jobs that match messages with late-arriving labels.

A label may arrive before its message or months after it, so both are retained indefinitely,
bucketed by message ID. Each batch loads history only for the messages it affects; see
``operators.verdicts``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnscore.functions.features import is_labelled, required_msg_id
from txnscore.functions.metrics import OUTCOMES, metrics, sums
from txnscore.model.scoring import score_messages
from txnscore.operators import verdicts
from txnscore.schema import SCORE_COLUMNS
from txnscore.sources.channels import read_table_stream
from txnscore.sources.model_store import load_model
from txnscore.sources.stream_tables import AppendTable, KeyedTable, LookupTable
from txnscore.sources.tables import SCHEMAS
from txnscore.streaming.feed import Subscription
from txnscore.workspace import temporary_folder, materialize

# IDs increase over time, so a batch's messages fall into a few buckets. Accounts span all buckets.
_ID_BUCKET_EXPR = "pmod(hash(shiftright(msg_id, 20)), 1024)"
_ACCOUNT_BUCKET_EXPR = "pmod(hash(account), 16)"

_COUNT_COLUMNS = ("message_count", "unlabelled_count", *OUTCOMES)

# Arguments: scored messages, signed labels, batch ID and scratch directory.
_BatchHandler = Callable[[DataFrame, DataFrame, int, str], None]


def live_precision_table(path: str) -> KeyedTable:
    """Return the table maintained by ``start_live_precision``."""
    return KeyedTable(path, ("log_date", "delay_hours"))


def start_live_precision(
    spark: SparkSession,
    subscription: Subscription,
    model_location: str,
    labels: str,
    output: str,
) -> StreamingQuery:
    """Start a query that maintains daily precision and recall by label delay."""
    table = live_precision_table(output)

    def update_metrics(
        _: DataFrame, signed_labels: DataFrame, batch_id: int, scratch_dir: str
    ) -> None:
        counts = verdicts.outcome_changes(signed_labels)
        if batch_id:
            counts = counts.unionByName(
                table.read(spark, before=batch_id).select(counts.columns)
            )
        totals = counts.groupBy(*table.keys).agg(*sums(*_COUNT_COLUMNS))
        table.upsert(
            totals.select("*", *metrics("fraud_precision", "fraud_recall")), batch_id
        )

    return _start_label_stream(
        spark, subscription, model_location, labels, output, update_metrics
    )


def start_fraud_watchlist(
    spark: SparkSession,
    subscription: Subscription,
    model_location: str,
    labels: str,
    output: str,
) -> StreamingQuery:
    """Flag messages to or from accounts that have received a confirmed fraudulent transaction.

    Matches are written to an ``AppendTable`` immediately, so a label only applies to messages in
    the same or a later batch.
    """
    known_frauds = LookupTable(
        f"{subscription.progress}/known-frauds", ["account"], _ACCOUNT_BUCKET_EXPR
    )

    def flag_messages(
        messages: DataFrame, signed_labels: DataFrame, batch_id: int, scratch_dir: str
    ) -> None:
        changes = materialize(
            verdicts.known_fraud_changes(signed_labels, scratch_dir), scratch_dir
        )
        accounts = messages.select(
            explode(array("name_orig", "name_dest")).alias("account")
        )
        history = known_frauds.recall(accounts, changes, batch_id, scratch_dir)
        known_frauds.remember(changes, batch_id)
        flagged = verdicts.match_watchlist(
            messages, changes.unionByName(history), scratch_dir
        )
        AppendTable(output).append(flagged, batch_id)

    return _start_label_stream(
        spark, subscription, model_location, labels, output, flag_messages
    )


def _start_label_stream(
    spark: SparkSession,
    subscription: Subscription,
    model_location: str,
    labels: str,
    output: str,
    handler: _BatchHandler,
) -> StreamingQuery:
    model = load_model(spark, model_location)
    event_log = LookupTable(
        f"{subscription.progress}/events", ["msg_id"], _ID_BUCKET_EXPR
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(spark, "labels") as scratch_dir:
            new_events = materialize(batch_df, scratch_dir)
            signed_labels = verdicts.signed_labels(
                event_log.with_earlier(new_events, batch_id, scratch_dir), scratch_dir
            )
            handler(
                new_events.filter("logged_at IS NOT NULL"),
                signed_labels,
                batch_id,
                scratch_dir,
            )

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        scored = score_messages(messages, model).select(
            required_msg_id("labelled"),
            "logged_at",
            "name_orig",
            "name_dest",
            *SCORE_COLUMNS,
        )
        valid_labels = (
            read_table_stream(spark, labels, SCHEMAS["message_labels"])
            .filter(is_labelled())
            .dropna()
        )
        events = scored.unionByName(valid_labels, allowMissingColumns=True)
        return events.writeStream.foreachBatch(process_batch)

    return subscription.start(spark, build_writer, output)
