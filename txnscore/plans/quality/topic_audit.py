"""Queries that audit the archive of the scorer's input topic."""

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators import topic_audit
from txnscore.plans.inputs import STEP_ZERO, archived_messages


def message_field_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily errors per field by cause: malformed message, missing, wrong type or NaN."""
    return topic_audit.count_field_errors(archived_messages(spark, data_dir))


def unknown_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys that the decoder ignores and flag likely misspellings."""
    return topic_audit.unknown_keys(archived_messages(spark, data_dir))


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily partition skew and transaction arrival lag."""
    return topic_audit.partition_health(archived_messages(spark, data_dir), STEP_ZERO)
