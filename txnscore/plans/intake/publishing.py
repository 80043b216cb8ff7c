"""Queries that publish messages for the scorer and read back the output."""

from pyspark.sql import DataFrame, SparkSession

from txnscore.jobs.publishing import (
    export_fraud_sample,
    publish_lines,
    publish_transactions,
)
from txnscore.operators.messages import decode_transactions
from txnscore.schema import FIELD_COLUMNS
from txnscore.sources.channels import open_channel
from txnscore.sources.tables import read_table, table_path
from txnscore.workspace import generate_scratch_path


def publish_stored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored lines that are JSON objects and return every line with its publish status."""
    scratch_dir = generate_scratch_path(spark, "publish")
    output_path = table_path(scratch_dir, "messages")
    rejects_path = table_path(scratch_dir, "rejects")
    publish_lines(
        spark, table_path(data_dir, "stored_lines"), output_path, rejects_path
    )
    published_df = open_channel(output_path).read(spark)
    published_df = published_df.selectExpr(
        "file_name", "string(payload) AS line_text", "true AS published"
    )
    return published_df.unionByName(
        spark.read.parquet(rejects_path).selectExpr("*", "false AS published")
    )


def history_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all historical transactions without labels for replay through the scorer."""
    output_path = generate_scratch_path(spark, "messages")
    publish_transactions(read_table(spark, data_dir, "txn_history"), output_path)
    published_df = decode_transactions(open_channel(output_path).read(spark))
    return published_df.selectExpr("string(payload) AS message_text", *FIELD_COLUMNS)


def fraud_sample_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export up to 100 known fraudulent transactions as JSON lines for the publishing job."""
    sample_path = generate_scratch_path(spark, "fraud-sample")
    export_fraud_sample(read_table(spark, data_dir, "txn_history"), sample_path)
    return decode_transactions(open_channel(sample_path).read(spark)).select(
        *FIELD_COLUMNS
    )
