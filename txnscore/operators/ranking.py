"""Exact ranks and running totals without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from txnscore.workspace import materialize_with_size, materialize

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def with_global_rank(
    df: DataFrame, order_by: Sequence[str | Column]
) -> tuple[DataFrame, int]:
    """Add a 1-based ``rank`` and also return the row count. ``order_by`` must have no ties.

    Rows are sorted into range partitions and materialized with their position in the partition.
    A partition's offset is the row count of all preceding ones, computed from one row per partition.
    """
    indexed = materialize_with_size(
        df.orderBy(*order_by).withColumn("place", monotonically_increasing_id())
    )
    partitioned = indexed.frame.withColumn(
        "range_no", shiftright("place", _POSITION_BITS)
    )
    preceding = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = partitioned.groupBy("range_no").count()
    offsets = offsets.select(
        "range_no", zeroifnull(F.sum("count").over(preceding)).alias("offset")
    )
    rank = col("offset") + col("place") % 2**_POSITION_BITS + 1
    ranked = partitioned.join(broadcast(offsets), "range_no")
    return ranked.select(*df.columns, rank.alias("rank")), indexed.row_count


def with_running_totals(
    df: DataFrame,
    group_col: str,
    order_col: str,
    block: Column,
    totals: Mapping[str, str],
    scratch_dir: str | None = None,
) -> DataFrame:
    """Add running totals per ``group_col`` by ascending ``order_col``; tied rows must add 0.

    ``totals`` maps each output column to its source column. ``block`` must be non-decreasing in
    ``order_col`` and have bounded cardinality. Blocks are summed in parallel, and only their
    subtotals are combined in a single task.
    """
    blocks = materialize(df.withColumn("block", block), scratch_dir)
    preceding = (
        Window.partitionBy(group_col)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = Window.partitionBy(group_col, "block").orderBy(order_col)
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = blocks.groupBy(group_col, "block").agg(
        *(
            F.sum(F.sum(source)).over(preceding).alias(name)
            for name, source in totals.items()
        )
    )
    running_totals = {
        name: zeroifnull(name) + zeroifnull(F.sum(source).over(block_window))
        for name, source in totals.items()
    }
    return (
        blocks.join(offsets, [group_col, "block"])
        .withColumns(running_totals)
        .drop("block")
    )
