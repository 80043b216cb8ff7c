"""Materialize intermediate results to shared storage so they survive executor loss.

The workspace is the shared directory configured by ``spark.checkpoint.dir``. Every entry gets a new,
unique path, and only directories created this way are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from txnscore import filesystem
from txnscore.errors import SettingsError


class Stored(NamedTuple):
    """A table written to the workspace, with its size as measured during the write."""

    frame: DataFrame
    row_count: int
    byte_count: int

    def select(self, *columns: str) -> "Stored":
        """Select or rename columns, keeping the measured size as an upper bound."""
        return self._replace(frame=self.frame.selectExpr(*columns))


def get_workspace_root(spark: SparkSession) -> str:
    """Return the workspace directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise SettingsError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="txnscore-"))
    return context.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's workspace subdirectory."""
    app_dir = f"txnscore-{spark.sparkContext.applicationId}"
    return (
        f"{get_workspace_root(spark).rstrip('/')}/{app_dir}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique scratch directory path and delete the directory when the context exits."""
    scratch_dir = generate_scratch_path(spark, prefix)
    try:
        yield scratch_dir
    finally:
        file_system, path = filesystem.resolve_path(spark, scratch_dir)
        file_system.delete(path, True)


def materialize_with_size(df: DataFrame, scratch_dir: str | None = None) -> Stored:
    """Compute ``df`` once, truncate its lineage by writing it to the workspace, and record its size.

    The table is deleted on application exit, or with the ``temporary_folder`` passed as ``scratch_dir``.
    """
    observation = Observation()
    size_exprs = count("*").alias("rows"), F.sum(_estimate_row_bytes(df)).alias("bytes")
    materialized = materialize(df.observe(observation, *size_exprs), scratch_dir)
    metrics = observation.get
    return Stored(materialized, metrics["rows"], metrics["bytes"] or 0)


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, like ``materialize_with_size`` without size metrics."""
    spark = df.sparkSession
    location = (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else generate_scratch_path(spark, "table")
    )
    df.write.parquet(location)
    if not scratch_dir:
        file_system, path = filesystem.resolve_path(spark, location)
        file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(location)


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage while preserving its exact partitioning and row order."""
    root = get_workspace_root(df.sparkSession)
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` on the executors until the context exits. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's uncompressed size: one 8-byte word per column, plus variable-length data."""
    terms = [f"{8 * (len(df.columns) + 1)}L"]
    for name, sql_type in df.dtypes:
        if sql_type.startswith(("string", "binary", "array", "map", "struct")):
            terms.append(f"coalesce(octet_length(cast(`{name}` as string)), 0)")
    return expr(" + ".join(terms))
