"""Loads labelled CSV exports into one typed table."""

from pyspark.sql import DataFrame, SparkSession

from txnscore import filesystem
from txnscore.operators.csv_records import parse_records
from txnscore.sources.line_files import read_csv_lines


def load_exports(spark: SparkSession, exports_path: str, table_path: str) -> DataFrame:
    """Overwrite ``table_path`` with all records from the exports and return the new table."""
    filesystem.require_replaceable(spark, table_path, exports_path)
    records = parse_records(read_csv_lines(spark, exports_path))
    records.write.mode("overwrite").parquet(table_path)
    return spark.read.schema(records.schema).parquet(table_path)
