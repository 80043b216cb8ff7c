"""Joins live messages with late-arriving labels to build history for the next training run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from txnscore.functions.features import is_labelled, required_msg_id, transaction_digest
from txnscore.operators.messages import decode_transactions
from txnscore.operators.transactions import complete
from txnscore.operators.verdicts import label_rank, decode_label_rank
from txnscore.schema import FIELD_COLUMNS, LABELLED_FIELDS
from txnscore.sources.stream_tables import KeyedTable
from txnscore.workspace import materialize_with_size, temporary_folder

_SCHEMA = ", ".join(
    [
        "digest binary, msg_id bigint",
        *(f"{field.column} {field.sql_type}" for field in LABELLED_FIELDS),
        "confirmed_at timestamp",
    ]
)


def merge_confirmed_labels(
    messages: DataFrame, labels: DataFrame, table_path: str
) -> int:
    """Upsert newly labelled and relabelled transactions, and return the table version.

    Complete messages are deduplicated on their transaction fields, keeping the smallest ``msg_id``.
    The final label is resolved across all their labels, including those from earlier runs, so each
    run needs only the new labels. A no-op run writes nothing; a failed run leaves the table intact.
    """
    spark = messages.sparkSession
    table = _table(table_path)
    version = table.next_batch_id(spark)
    max_label_ranks = (
        labels.filter(is_labelled())
        .groupBy("msg_id")
        .agg(F.max(label_rank()).alias("rank"))
    )
    existing_df = table.read(spark, _SCHEMA, version).select(
        "digest", col("msg_id").alias("known_id"), label_rank().alias("known_rank")
    )
    changed_df = (
        complete(decode_transactions(messages))
        .select(required_msg_id("labelled"), *FIELD_COLUMNS)
        .join(max_label_ranks, "msg_id", "left")
        .groupBy(*FIELD_COLUMNS)
        .agg(F.min("msg_id").alias("msg_id"), F.max("rank").alias("rank"))
        .withColumn("digest", transaction_digest())
        .join(existing_df, "digest", "left")
        .withColumn("msg_id", least("msg_id", "known_id"))
        .withColumn("rank", greatest("rank", "known_rank"))
        .filter("rank IS DISTINCT FROM known_rank OR msg_id != known_id")
        .withColumns(decode_label_rank("rank"))
        .select("digest", "msg_id", *FIELD_COLUMNS, "is_fraud", "confirmed_at")
    )
    with temporary_folder(spark, "confirming") as temp_dir:
        changes = materialize_with_size(changed_df, temp_dir)
        if changes.row_count:
            table.upsert(changes.frame, version)
    return table.next_batch_id(spark)


def read_confirmed_history(
    spark: SparkSession, table_path: str, since_version: int = 0
) -> DataFrame:
    """Read labelled transactions, with the label as of ``since_version`` in ``earlier_is_fraud``."""
    table = _table(table_path)
    previous_labels = table.read(spark, _SCHEMA, since_version).selectExpr(
        "digest", "is_fraud earlier_is_fraud"
    )
    return (
        table.read(spark, _SCHEMA)
        .join(previous_labels, "digest", "left")
        .drop("digest")
    )


def to_history_schema(confirmed_df: DataFrame) -> DataFrame:
    """Project confirmed transactions onto the history table schema used for training."""
    return confirmed_df.selectExpr("msg_id AS row_id", *FIELD_COLUMNS, "is_fraud")


def _table(path: str) -> KeyedTable:
    return KeyedTable(path, ["digest"])
