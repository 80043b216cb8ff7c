"""Spark helpers for running kernels on size-limited Arrow batches and cleaning up shuffle files."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Kernels use tens of bytes of memory per byte of text, so Spark's 64 MB default is too large.
_BATCH_BYTES = "4m"


def with_kernel_column(
    df: DataFrame,
    name: str,
    sql_type: str,
    kernel: Callable[..., pa.Array],
    *inputs: Column
) -> DataFrame:
    """Add a column by applying ``kernel`` to ``inputs`` as an Arrow UDF.

    The UDF is marked non-deterministic only to stop the optimizer from inlining it into
    every expression and filter that references the column.
    """
    _limit_arrow_batch_size(df.sparkSession)
    kernel_udf = arrow_udf(
        lambda *arrays: kernel(*arrays), sql_type
    ).asNondeterministic()
    return df.withColumn(name, kernel_udf(*inputs))


def map_batches(
    df: DataFrame, kernel: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each partition's iterator of Arrow batches."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: kernel(batches), schema)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each table write instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless the session already configures one.

    The setting is not restored, because Spark only reads it when the plan executes.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
