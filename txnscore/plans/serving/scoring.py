"""Queries that score full tables and stored case files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from txnscore.functions.metrics import is_alert
from txnscore.jobs.publishing import publish_lines
from txnscore.jobs.scoring import score_table
from txnscore.operators.messages import decode_results
from txnscore.plans.inputs import live_model_location, replay
from txnscore.sources.channels import open_channel
from txnscore.sources.tables import table_path
from txnscore.streaming.scorer import start_scorer
from txnscore.workspace import generate_scratch_path


def batch_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete historical transaction with the live model and store the scores."""
    history_path = table_path(data_dir, "txn_history")
    return score_table(
        spark,
        history_path,
        live_model_location(data_dir),
        generate_scratch_path(spark, "scores"),
    )


def score_stored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and score the case files, then count rejected, dropped and scored lines per file."""
    scratch_dir = generate_scratch_path(spark, "cases")
    published_path = table_path(scratch_dir, "published")
    rejects_path = table_path(scratch_dir, "rejects")
    publish_lines(
        spark, table_path(data_dir, "stored_lines"), published_path, rejects_path
    )
    subscription = replay(spark, published_path)
    scored_path = f"{scratch_dir}/scored"
    start_scorer(
        spark, subscription, live_model_location(data_dir), scored_path, ["file_name"]
    ).awaitTermination()

    published_df = (
        open_channel(published_path)
        .read(spark)
        .selectExpr("file_name", "true AS published")
    )
    rejected_df = spark.read.parquet(rejects_path).selectExpr(
        "file_name", "false AS published"
    )
    results_df = decode_results(
        open_channel(scored_path).read(spark), file_name="string"
    )
    return (
        published_df.unionByName(rejected_df)
        .unionByName(results_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count("published").alias("line_count"),
            count_if(~col("published")).alias("rejected_count"),
            (count_if("published") - count("fraud_probability")).alias("dropped_count"),
            count("fraud_probability").alias("scored_count"),
            count_if(is_alert()).alias("alert_count"),
            avg("fraud_probability").alias("mean_probability"),
        )
    )
