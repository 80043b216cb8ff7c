"""Expressions for splitting CSV lines into cells and parsing numeric values.

Spark's CSV reader applies one column order to every file and cannot tell a short line from one with
empty cells. Exports vary in column order and short lines are malformed, so lines are split here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

# Matches a comma and the next cell: group 1 captures a quoted cell's contents, group 2 any other cell.
_CELL_PATTERN = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN)\z"

# Accepted format for each numeric type. A plain cast would also accept "1d", "0x1p3" or "nan".
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
}

# Column types from narrowest to widest; each accepts all the values of the preceding types.
TYPE_WIDENING_ORDER = (*_TYPE_PATTERNS, "string")


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, preserving quoted commas and stripping the enclosing quotes.

    A line with quotes is first rewritten with newline delimiters, since no cell contains a newline.
    """
    newline_delimited = regexp_replace(concat(lit(","), line), _CELL_PATTERN, "\n$1$2")
    unescaped = replace(substr(newline_delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unescaped, "\n")).otherwise(split(line, ","))


def cast_cell(col_name: str, sql_type: str) -> Column:
    """Cast a column to ``sql_type``, returning null for empty or invalid values."""
    if sql_type == "string":
        return expr(f"nullif({col_name}, '')")
    return expr(
        f"if({_matches_type_sql(col_name, sql_type)}, try_cast({col_name} AS {sql_type}), NULL)"
    )


def narrowest_type_index(col_name: str) -> Column:
    """Return the ``TYPE_WIDENING_ORDER`` index of the narrowest type that fits a non-empty cell."""
    type_index = TYPE_WIDENING_ORDER.index
    return expr(f"""CASE
            WHEN NOT {_matches_type_sql(col_name, "bigint")}
                THEN if({_matches_type_sql(col_name, "double")}, {type_index("double")}, {type_index("string")})
            WHEN try_cast({col_name} AS int) IS NOT NULL THEN {type_index("int")}
            WHEN try_cast({col_name} AS bigint) IS NOT NULL THEN {type_index("bigint")}
            ELSE {type_index("double")}
        END""")


def _matches_type_sql(col_name: str, sql_type: str) -> str:
    return f"rlike({col_name}, r'{_TYPE_PATTERNS[sql_type]}')"
