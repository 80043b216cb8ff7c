"""General-purpose DataFrame helpers."""

import json
import zlib
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    crc32,
    explode_outer,
    from_json,
    get,
    inline_outer,
    lit,
    try_element_at,
)
from pyspark.sql.types import StructType

_TEXTS_PER_BUCKET = 16


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so it is evaluated once per row.

    The optimizer pushes filters through projections by inlining the projected expression into each
    filter. It does not push them through a generator.
    """
    return explode_outer(array(expression))


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown for every column, as in ``evaluate_once``. Rows are unchanged."""
    return df.select(inline_outer(array(F.struct(*df.columns))))


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal. Unlike ``lit``, this sends all the values to the JVM in one call."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup_index(keys: Sequence[str], value: Column) -> Column:
    """Return the zero-based index of ``value`` in the distinct ``keys``, or null if absent.

    Spark scans array and map literals linearly, so the keys are hash-bucketed into small maps.
    """
    buckets = [{} for _ in range(len(keys) // _TEXTS_PER_BUCKET + 1)]
    for index, key in enumerate(keys):
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = index
    bucket_id = (
        (crc32(value.cast("binary")) % len(buckets)).cast("int")
        if buckets[1:]
        else lit(0)
    )
    return try_element_at(
        get(literal_array(buckets, "map<string, int>"), bucket_id), value
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. They must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid a stage of Python tasks."""
    struct = StructType.fromDDL(schema)
    columns = [list(column) for column in zip(*rows)] or [[] for _ in struct]
    return spark.createDataFrame(pa.table(columns, names=struct.names), struct)


def materialize_report(report: DataFrame) -> DataFrame:
    """Eagerly materialize a small report so that it no longer depends on its source data."""
    return report.sparkSession.createDataFrame(report.toArrow(), report.schema)


def fill_missing_groups(
    totals_df: DataFrame,
    groups: Iterable[Sequence],
    schema: str,
    zero_fill_cols: Sequence[str],
) -> DataFrame:
    """Add a row for each missing group and fill nulls in ``zero_fill_cols`` with 0."""
    groups_df = create_small_df(totals_df.sparkSession, groups, schema)
    return groups_df.join(totals_df, groups_df.columns, "full").fillna(
        0, list(zero_fill_cols)
    )
