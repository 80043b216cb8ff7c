"""Scores stored transactions and keeps the score tables up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from txnscore import filesystem
from txnscore.functions.features import day_no, log_date, required_msg_id
from txnscore.model.forest import FraudModel
from txnscore.model.scoring import score, score_messages
from txnscore.operators.transactions import with_features
from txnscore.schema import SCORE_COLUMNS
from txnscore.sources.model_store import load_model
from txnscore.sources.stream_tables import KeyedTable
from txnscore.sources.tables import read_history
from txnscore.workspace import materialize_with_size, temporary_folder

_MESSAGE_SCORES_SCHEMA = (
    "msg_id bigint, model_name string, fraud_prediction double, fraud_probability double,"
    " replaced_probability double, log_date date"
)


def score_table(
    spark: SparkSession, table_path: str, model_location: str, output_path: str
) -> DataFrame:
    """Score a typed table's complete rows, overwrite ``output_path`` and return the new table."""
    filesystem.require_replaceable(spark, output_path, table_path, model_location)
    scored_df = score(
        with_features(read_history(spark, table_path)),
        load_model(spark, model_location),
    )
    scores = scored_df.select(
        "row_id", day_no().alias("day_no"), "txn_type", "amount", *SCORE_COLUMNS
    )
    scores.write.mode("overwrite").parquet(output_path)
    return spark.read.schema(scores.schema).parquet(output_path)


def read_message_scores(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table maintained by ``merge_message_scores``. It is empty until the first merge."""
    return KeyedTable(table_path, ["msg_id"]).read(spark, _MESSAGE_SCORES_SCHEMA)


def merge_message_scores(
    messages: DataFrame, model: FraudModel, table_path: str
) -> int:
    """Score messages, upsert them by ``msg_id``, and return the number of changed rows.

    Updated rows keep their previous probability in ``replaced_probability``. Rows with an unchanged
    model and score are skipped, so repeating a merge writes nothing. Duplicate ids resolve to the
    latest ``logged_at``. Changes are appended as a new version without rewriting existing data, so
    a crash at any point leaves the table intact.
    """
    spark = messages.sparkSession
    table = KeyedTable(table_path, ["msg_id"])
    scores = (
        score_messages(messages, model)
        .withColumn("log_date", log_date())
        .groupBy(required_msg_id("merged"), "model_name")
        .agg(
            *(
                max_by(name, "logged_at").alias(name)
                for name in (*SCORE_COLUMNS, "log_date")
            )
        )
    )
    existing_df = read_message_scores(spark, table_path)
    # Ids increase over time, so pushing down a range filter skips most older Parquet data.
    id_range = messages.agg(F.min("msg_id"), F.max("msg_id")).first()
    previous_scores = existing_df.filter(col("msg_id").between(*id_range)).selectExpr(
        "msg_id",
        "model_name AS replaced_model",
        "fraud_probability AS replaced_probability",
    )
    changed_df = scores.join(previous_scores, "msg_id", "left").filter(
        "NOT (model_name <=> replaced_model AND fraud_probability <=> replaced_probability)"
    )
    with temporary_folder(spark, "merge") as temp_dir:
        changes = materialize_with_size(
            changed_df.select(existing_df.columns), temp_dir
        )
        if changes.row_count:
            table.upsert(
                changes.frame.sortWithinPartitions("msg_id"), table.next_batch_id(spark)
            )
        return changes.row_count
