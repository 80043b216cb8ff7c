"""Line-based readers for CSV exports and JSON Lines files.

A location is a text file, directory or glob, or a Parquet table of archived lines. Text files are
split across tasks like any other input, regardless of file size.
"""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)

from txnscore import filesystem
from txnscore.operators.joins import lookup_join
from txnscore.sources.tables import SCHEMAS, is_parquet_table
from txnscore.workspace import materialize_with_size, materialize

# By default, file streams ignore files a week older than the newest one, dropping late arrivals.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d"}


def read_json_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return ``file_name`` and ``line_text`` for every line, including blank lines."""
    filesystem.require_input(spark, location, "JSON lines")
    if is_parquet_table(location):
        return spark.read.schema(SCHEMAS["stored_lines"]).parquet(location)
    text_df = spark.read.text(location, recursiveFileLookup=True)
    return text_df.selectExpr("_metadata.file_path AS file_name", "value AS line_text")


def read_csv_lines(
    spark: SparkSession, location: str, scratch_dir: str | None = None
) -> DataFrame:
    """Return ``file_name``, ``line_no``, ``line_text`` and ``is_header`` for every CSV line.

    File names are relative to the location and line numbers start at 1, so neither depends on
    where the files are stored or how they are split.
    """
    filesystem.require_input(spark, location, "CSV exports")
    if is_parquet_table(location):
        lines = spark.read.schema(SCHEMAS["history_csv"]).parquet(location)
        return lines.withColumn("is_header", col("line_no") == 1)
    text_df = spark.read.text(location, recursiveFileLookup=True)
    return with_line_numbers(_with_split_metadata(text_df, location), scratch_dir)


def read_line_stream(
    spark: SparkSession, folder: str, **options: str | int
) -> DataFrame:
    """Read a stream of lines for ``with_line_numbers``. A file never spans two micro-batches."""
    filesystem.require_input(spark, folder, "watched folder")
    reader = spark.readStream.options(**FILE_STREAM_OPTIONS, **options)
    return _with_split_metadata(reader.text(folder, recursiveFileLookup=True), folder)


def with_line_numbers(lines: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Add ``line_no`` and ``is_header`` to lines read directly from text files.

    A task cannot know how many lines precede its file split, so the text is read once and
    materialized with each line's index within its task. Cumulative split sizes then convert those
    indexes to line numbers. Filtering on ``is_header`` scans only each file's first split.
    """
    indexed = materialize(
        lines.withColumn("place", monotonically_increasing_id()), scratch_dir
    )
    keys = ["file_name", "split_start"]
    running_count = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = indexed.groupBy(keys).agg((running_count - F.max("place")).alias("shift"))
    return lookup_join(
        indexed, materialize_with_size(offsets, scratch_dir), keys, "inner"
    ).selectExpr(
        "file_name",
        "place + shift AS line_no",
        "line_text",
        "split_start = 0 AND place + shift = 1 AS is_header",
    )


def _with_split_metadata(text_df: DataFrame, location: str) -> DataFrame:
    """Return each line with its relative file name and split start offset.

    Names are relative to a single file's parent, or to the last directory before any wildcard.
    """
    base_path = re.sub(r"[^/]*[*?\[{].*", "", location) or "."
    fs, root = filesystem.resolve_path(text_df.sparkSession, base_path)
    depth = fs.makeQualified(root).depth() - fs.isFile(root)
    prefix_pattern = rf"^[^:/]+:(//[^/]*)?+(/[^/]+){{{depth}}}/"
    relative_path = regexp_replace("_metadata.file_path", prefix_pattern, "")
    return text_df.select(
        url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )
