"""Score CSV exports as they arrive in a landing directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnscore.frames import with_pushdown_barrier
from txnscore.model.scoring import score
from txnscore.operators.csv_records import parse_records
from txnscore.operators.transactions import with_features
from txnscore.schema import FIELD_COLUMNS, SCORE_COLUMNS
from txnscore.sources.line_files import with_line_numbers, read_line_stream
from txnscore.sources.model_store import load_model
from txnscore.sources.stream_tables import AppendTable
from txnscore.streaming.feed import TriggerConfig, validate_output_ownership
from txnscore.workspace import temporary_folder


def start_csv_scorer(
    spark: SparkSession,
    folder: str,
    checkpoint_dir: str,
    model_location: str,
    output: str,
    trigger: TriggerConfig = TriggerConfig(),
    extra_cols: Sequence[str | Column] = (),
) -> StreamingQuery:
    """Score the complete records in each new file and append them to an ``AppendTable``.

    Files must arrive atomically, for example by being renamed into the directory. Each file is
    scored once, even across restarts. ``extra_cols`` adds columns to the output.
    """
    validate_output_ownership(spark, checkpoint_dir, output)
    model = load_model(spark, model_location)
    output_cols = "file_name", *FIELD_COLUMNS, *SCORE_COLUMNS, *extra_cols

    def score_batch(lines: DataFrame, batch_id: int) -> None:
        with temporary_folder(spark, "exports") as scratch_dir:
            parsed = parse_records(with_line_numbers(lines, scratch_dir), scratch_dir)
            records = with_features(with_pushdown_barrier(parsed))
            AppendTable(output).append(
                score(records, model).select(*output_cols), batch_id
            )

    lines = read_line_stream(spark, folder, **trigger.limit_as("maxFilesPerTrigger"))
    return trigger.start(lines.writeStream.foreachBatch(score_batch), checkpoint_dir)
