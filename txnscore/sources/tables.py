"""Schemas and readers for the Parquet tables stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from txnscore import filesystem
from txnscore.schema import LABELLED_FIELDS

TABLE_SUFFIX = ".parquet"

SCHEMAS = {
    # Labelled transactions; row_id is unique.
    "txn_history": ", ".join(
        [
            "row_id bigint",
            *(f"{field.column} {field.sql_type}" for field in LABELLED_FIELDS),
        ]
    ),
    # Raw lines of labelled CSV exports; line 1 of each file is its header.
    "history_csv": "file_name string, line_no bigint, line_text string",
    # An archive of the scorer's input topic; msg_id is unique.
    "raw_transactions": (
        "msg_id bigint, topic_partition bigint, topic_offset bigint, logged_at timestamp,"
        " payload binary"
    ),
    # Late-arriving labels for the topic's messages; zero or more per message.
    "message_labels": "msg_id bigint, is_fraud int, confirmed_at timestamp",
    # Raw lines of JSON files staged for publishing.
    "stored_lines": "file_name string, line_text string",
    # The category labels and feature ranges of each saved model.
    "fraud_models": (
        "model_name string, type_labels array<string>, pair_labels array<string>,"
        " slot_min array<double>, slot_max array<double>"
    ),
    # The trees of each saved model; nodes[0] is the root.
    "model_trees": (
        "tree_id bigint, model_name string, nodes array<struct<slot int, threshold double,"
        " left_pos int, right_pos int, legit_weight double, fraud_weight double>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}{TABLE_SUFFIX}"


def is_parquet_table(location: str) -> bool:
    """Return whether a location refers to a Parquet table rather than text files."""
    return location.rstrip("/").endswith(TABLE_SUFFIX)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its known schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_history(spark: SparkSession, location: str) -> DataFrame:
    """Read any Parquet table that has the columns of ``txn_history``."""
    filesystem.require_input(spark, location, "transaction table")
    return spark.read.parquet(location)
