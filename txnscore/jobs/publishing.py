"""Publishes transactions to the scorer's input channel."""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from txnscore import filesystem
from txnscore.functions.json_text import is_json_object
from txnscore.operators.messages import encode_transactions
from txnscore.operators.sampling import FRAUD_SAMPLE_SIZE, sample_frauds
from txnscore.sources.channels import open_channel
from txnscore.sources.line_files import read_json_lines
from txnscore.workspace import cached

logger = logging.getLogger(__name__)


class PublishReport(NamedTuple):
    """Counts of published and rejected lines."""

    published: int
    rejected: int


def publish_lines(
    spark: SparkSession,
    input_path: str,
    destination: str,
    rejects_path: str | None = None,
) -> PublishReport:
    """Publish each line that is a single JSON object unchanged, and reject the rest.

    If ``rejects_path`` is given, the rejected lines overwrite the table there.
    """
    if rejects_path:
        filesystem.require_replaceable(spark, rejects_path, input_path, destination)
    lines = read_json_lines(spark, input_path).withColumn(
        "valid", is_json_object(col("line_text"))
    )
    observation = Observation()
    count_exprs = expr("count_if(valid) AS published"), expr(
        "count_if(NOT valid) AS rejected"
    )
    with cached(lines) if rejects_path else nullcontext():
        valid_df = lines.observe(observation, *count_exprs).filter("valid")
        open_channel(destination).write(
            valid_df.selectExpr("file_name", "line_text AS payload")
        )
        if rejects_path:
            lines.filter("NOT valid").drop("valid").write.mode("overwrite").parquet(
                rejects_path
            )
    report = PublishReport(**observation.get)
    logger.info(
        "Published %d lines and skipped %d that are not one JSON object", *report
    )
    return report


def publish_transactions(
    transactions: DataFrame, destination: str, alongside: Sequence[str] = ()
) -> None:
    """Publish rows as unlabelled messages. Only message tables support ``alongside`` columns."""
    open_channel(destination).write(encode_transactions(transactions, alongside))


def export_fraud_sample(
    history: DataFrame, location: str, size: int = FRAUD_SAMPLE_SIZE
) -> None:
    """Write up to ``size`` known frauds as JSON lines, overwriting any existing sample."""
    filesystem.require_replaceable(history.sparkSession, location)
    encode_transactions(sample_frauds(history, size)).write.mode("overwrite").text(
        location
    )
