"""Parses lines of CSV exports into records, resolving columns from each file's own header.

The input has the schema returned by ``sources.line_files.read_csv_lines``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    isnotnull,
    least,
    lit,
    posexplode,
    raise_error,
    size,
    when,
    zeroifnull,
)

from txnscore.frames import evaluate_once
from txnscore.functions.csv_text import (
    TYPE_WIDENING_ORDER,
    narrowest_type_index,
    split_cells,
    cast_cell,
)
from txnscore.operators.joins import lookup_join
from txnscore.schema import FIELDS, LABELLED_FIELDS
from txnscore.workspace import materialize_with_size


def parse_records(lines: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Parse lines into typed rows: location, ``row_id``, the fields, ``is_fraud`` and ``damaged``.

    A cell that cannot be cast to its column's type becomes null; the rest of the record is kept.
    A failed cast, or a cell count that differs from the header's, marks the record as damaged.
    ``row_id`` hashes the file name and line number, for sampling. A file without a valid header
    fails the job. Headers are materialized in the workspace, under ``scratch_dir`` if given.
    """
    layouts = materialize_with_size(_header_layouts(lines), scratch_dir)
    cells = when(isnotnull("width"), split_cells(col("line_text"))).otherwise(
        _missing_header_error()
    )

    raw_columns = {}
    typed_columns = {}
    malformed_conditions = ["size(cells) != width"]
    for name, _, sql_type in LABELLED_FIELDS:
        raw_columns[f"{name}_text"] = expr(f"get(cells, {name}_pos)")
        typed_columns[name] = cast_cell(f"{name}_text", sql_type)
        malformed_conditions.append(f"({name} IS NULL AND {name}_text != '')")
    return (
        lookup_join(_record_lines(lines), layouts, ["file_name"])
        .withColumn("cells", evaluate_once(cells))
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .selectExpr(
            "file_name",
            "line_no",
            "xxhash64(file_name, line_no) AS row_id",
            *typed_columns,
            f"({' OR '.join(malformed_conditions)}) IS TRUE AS damaged",
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty cells, per file and header column."""
    cells = posexplode(split_cells(col("line_text"))).alias("column_pos", "cell")
    column_stats = (
        _record_lines(lines)
        .select("file_name", cells)
        .filter("cell != ''")
        .groupBy("file_name", "column_pos")
        .agg(
            F.max(narrowest_type_index("cell")).alias("rung"),
            count("*").alias("filled"),
        )
    )
    column_names = posexplode("names").alias("column_pos", "column_name")
    inferred_type = coalesce(
        get(lit(list(TYPE_WIDENING_ORDER)), col("rung")), lit(TYPE_WIDENING_ORDER[-1])
    )
    return (
        _headers(lines)
        .select("file_name", column_names)
        .join(column_stats, ["file_name", "column_pos"], "left")
        .select(
            "file_name",
            "column_name",
            "column_pos",
            inferred_type.alias("inferred_type"),
            zeroifnull("filled").alias("filled_count"),
        )
    )


def _headers(lines: DataFrame) -> DataFrame:
    column_names = split_cells(col("line_text")).alias("names")
    return lines.filter("is_header").select("file_name", column_names)


def _header_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's column count and field positions (-1 if missing from the header)."""
    positions = (
        f"int(array_position(names, '{field.wire_name}')) - 1 AS {field.column}_pos"
        for field in LABELLED_FIELDS
    )
    has_required_fields = least(*(f"{field.column}_pos" for field in FIELDS)) >= 0
    layouts = _headers(lines.filter("trim(line_text) != ''")).selectExpr(
        "*", *positions
    )
    column_count = when(has_required_fields, size("names")).otherwise(
        _missing_header_error()
    )
    return layouts.withColumn("width", column_count).drop("names")


def _missing_header_error() -> Column:
    error_message = lit(" has no header that names the transaction fields")
    return raise_error(concat("file_name", error_message))


def _record_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("NOT is_header AND trim(line_text) != ''")
