"""Queries that train, save and deploy the standard model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnscore.frames import union_all
from txnscore.jobs.publishing import publish_lines
from txnscore.jobs.training import (
    promote_if_better,
    train_for_mllib,
    train_from_exports,
    train_portable,
    tune_forest,
)
from txnscore.model.forest import FraudModel
from txnscore.model.interchange import score_with_pipeline_model
from txnscore.model.scoring import exceeds_threshold, score, score_side_by_side
from txnscore.model.training import fit_concurrently, fit_model
from txnscore.operators.messages import decode_results
from txnscore.operators.sampling import balance_classes, with_split
from txnscore.plans.inputs import (
    FIRST_TEST_STEP,
    history,
    live_model,
    live_traffic,
    replay,
)
from txnscore.schema import MODEL_INPUTS, SCORE_COLUMNS
from txnscore.sources.channels import open_channel
from txnscore.sources.model_store import load_model, read_catalog, save_model
from txnscore.sources.pipeline_files import export_model
from txnscore.sources.tables import table_path
from txnscore.streaming.scorer import start_scorer
from txnscore.workspace import generate_scratch_path, materialize


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the CSV exports and report row counts and holdout metrics."""
    scratch_dir = generate_scratch_path(spark, "training")
    csv_path = table_path(data_dir, "history_csv")
    return train_from_exports(
        spark, csv_path, f"{scratch_dir}/model", f"{scratch_dir}/sample"
    )


def train_portable_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model that a Scala scorer can load and return scores for the retained records."""
    scratch_dir = generate_scratch_path(spark, "training")
    csv_path = table_path(data_dir, "history_csv")
    return train_portable(
        spark, csv_path, f"{scratch_dir}/model", f"{scratch_dir}/sample"
    )


def saved_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each saved model as a Spark PipelineModel and use it to score live traffic."""
    messages_df = materialize(
        live_traffic(spark, data_dir).select("msg_id", *MODEL_INPUTS)
    )

    def export_and_score(model: FraudModel) -> DataFrame:
        export_path = generate_scratch_path(spark, "export")
        export_model(spark, model, export_path)
        scored_df = score_with_pipeline_model(
            messages_df, PipelineModel.load(export_path)
        )
        return scored_df.select(
            lit(model.name).alias("model_name"), "msg_id", *SCORE_COLUMNS
        )

    return union_all(
        fit_concurrently(spark, export_and_score, read_catalog(spark, data_dir))
    )


def train_publish_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: train, publish the fraud sample and score it as a stream."""
    scratch_dir = generate_scratch_path(spark, "end-to-end")
    model_path, sample_path, published_path, scored_path = (
        f"{scratch_dir}/{name}" for name in ("model", "sample", "published", "scored")
    )
    train_from_exports(
        spark, table_path(data_dir, "history_csv"), model_path, sample_path
    )
    publish_lines(spark, sample_path, published_path)
    start_scorer(
        spark, replay(spark, published_path), model_path, scored_path
    ).awaitTermination()
    return decode_results(open_channel(scored_path).read(spark))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance, split and train; return each sampled row's split and score for error analysis."""
    balanced_df = with_split(balance_classes(history(spark, data_dir)))
    scored_df = score(
        balanced_df, fit_model(balanced_df.filter("split_name = 'train'"))
    )
    return scored_df.select("row_id", "is_fraud", "split_name", *SCORE_COLUMNS)


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a fitted model, then compare both copies' scores on all historical data."""
    history_df = history(spark, data_dir)
    model_path = generate_scratch_path(spark, "model")
    fitted_model = fit_model(balance_classes(history_df))
    save_model(spark, fitted_model, model_path)
    scored_df = score_side_by_side(
        history_df, fitted=fitted_model, loaded=load_model(spark, model_path)
    )
    predictions_match = exceeds_threshold("fitted_probability") == exceeds_threshold(
        "loaded_probability"
    )
    return scored_df.select(
        "row_id",
        "fitted_probability",
        "loaded_probability",
        predictions_match.alias("same_prediction"),
    )


def mllib_model_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model in MLlib format, import it and check score parity on historical data."""
    history_df = history(spark, data_dir)
    model_path = generate_scratch_path(spark, "mllib-model")
    pipeline_model = train_for_mllib(history_df, model_path)
    scored_df = score_side_by_side(history_df, imported=load_model(spark, model_path))
    predictions_match = exceeds_threshold("mllib_probability") == exceeds_threshold(
        "imported_probability"
    )
    return score_with_pipeline_model(scored_df, pipeline_model, "mllib").select(
        "row_id",
        "mllib_probability",
        "imported_probability",
        predictions_match.alias("same_prediction"),
    )


def cross_validated_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the forest's tree count and depth by cross-validation and save the best model."""
    return tune_forest(history(spark, data_dir), generate_scratch_path(spark, "model"))


def retrain_and_promote(
    spark: SparkSession, data_dir: str, first_test_step: int = FIRST_TEST_STEP
) -> DataFrame:
    """Train a challenger and promote it to a scratch serving path if it beats the live model."""
    serving_path = generate_scratch_path(spark, "serving")
    save_model(spark, live_model(spark, data_dir), serving_path)
    return promote_if_better(history(spark, data_dir), serving_path, first_test_step)
