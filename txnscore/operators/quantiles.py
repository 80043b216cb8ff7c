"""Exact quantiles by iterative histogram refinement, without sorting or shuffling the values.

The first pass counts the values in narrow logarithmic cells. Each later pass subdivides only the
cells that contain a quantile, until each has one distinct value. Monetary amounts take two passes,
and no input takes more than four or five. Skew is harmless: a frequent value is just one cell.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    posexplode,
)

from txnscore.frames import create_small_df

_CELLS_PER_DOUBLING = 256
_SUBDIVISIONS = 65_536

# Doubles span the powers of two from -1074 to 1023, which bounds the number of cells.
_LOG_CELL = f"if(value = 0, 0, floor(signum(value) * (log2(abs(value)) + 1075) * {_CELLS_PER_DOUBLING}))"
_SUB_CELL = f"floor((value - low) / (high - low) * {_SUBDIVISIONS})"


class _Cell(NamedTuple):
    """A histogram cell spanning ``low`` to ``high`` in one column, with cumulative row counts."""

    column_no: int
    low: float
    high: float
    rows_below: int
    rows_at_most: int
    all_rows: int


_CELL_SCHEMA = (
    "column_no int, low double, high double, rows_below bigint, rows_at_most bigint,"
    " all_rows bigint"
)


def exact_quantiles(df: DataFrame, parts: int) -> dict[str, list[float]]:
    """Return each column's values at ranks ``ceil(k * n / parts)``, for k from 1 to ``parts - 1``.

    Columns must be doubles with no nulls or NaNs. The lists are empty if the input is empty.
    """
    values = df.select(posexplode(array(*df.columns)).alias("column_no", "value"))
    initial_exprs = (
        "0L AS rows_below",
        "bigint(NULL) AS all_rows",
        f"{_LOG_CELL} AS cell",
    )
    cells = _find_quantile_cells(values.selectExpr("*", *initial_exprs), parts)
    while unresolved := [cell for cell in cells if cell.low < cell.high]:
        # Safe to broadcast: there is at most one unresolved cell per column and quantile.
        bounds = broadcast(create_small_df(df.sparkSession, unresolved, _CELL_SCHEMA))
        candidates = values.join(bounds, "column_no").filter(
            "value BETWEEN low AND high"
        )
        refined = _find_quantile_cells(
            candidates.withColumn("cell", expr(_SUB_CELL)), parts
        )
        cells = [cell for cell in cells if cell.low == cell.high] + refined

    quantiles: dict[str, list[float]] = {name: [] for name in df.columns}
    for cell in sorted(cells):
        column_quantiles = quantiles[df.columns[cell.column_no]]
        quantile_count = min(cell.rows_at_most * parts // cell.all_rows, parts - 1)
        column_quantiles += [cell.low] * (quantile_count - len(column_quantiles))
    return quantiles


def _find_quantile_cells(values: DataFrame, parts: int) -> list[_Cell]:
    """Collect the cells that contain a quantile from each (``column_no``, ``rows_below``) range."""
    range_window = Window.partitionBy("column_no", "rows_below")
    cumulative_count = col("rows_below") + F.sum("size").over(
        range_window.orderBy("cell")
    )
    cells = (
        values.groupBy("column_no", "rows_below", "all_rows", "cell")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("size"),
        )
        .select(
            "column_no",
            "low",
            "high",
            (cumulative_count - col("size")).alias("before"),
            cumulative_count.alias("through"),
            coalesce("all_rows", F.sum("size").over(range_window)).alias("n"),
        )
        .filter(f"before * {parts} DIV n < least(through * {parts} DIV n, {parts - 1})")
    )
    return [_Cell(*cell) for cell in cells.collect()]
