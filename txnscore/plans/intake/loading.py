"""Queries that parse CSV exports and raw messages into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from txnscore.jobs.loading import load_exports
from txnscore.operators.csv_records import infer_column_types
from txnscore.operators.messages import decode_transactions
from txnscore.plans.inputs import archived_messages
from txnscore.schema import FIELD_COLUMNS
from txnscore.sources.line_files import read_csv_lines
from txnscore.sources.tables import table_path
from txnscore.workspace import generate_scratch_path


def csv_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV exports into one typed table, retaining and flagging malformed records."""
    csv_path = table_path(data_dir, "history_csv")
    return load_exports(spark, csv_path, generate_scratch_path(spark, "history")).drop(
        "line_no", "row_id"
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV export's schema from all its rows to identify files with invalid values."""
    return infer_column_types(
        read_csv_lines(spark, table_path(data_dir, "history_csv"))
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all archived payloads, returning nulls for malformed ones instead of failing."""
    return decode_transactions(archived_messages(spark, data_dir)).select(
        "msg_id", *FIELD_COLUMNS
    )
