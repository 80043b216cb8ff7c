"""Jobs that train, tune and promote models."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from txnscore import filesystem
from txnscore.errors import ModelError
from txnscore.frames import materialize_report
from txnscore.functions.features import is_fraud
from txnscore.functions.metrics import OUTCOMES, confusion_counts, metrics
from txnscore.jobs.publishing import export_fraud_sample
from txnscore.model.forest import FraudModel
from txnscore.model.interchange import fit_pipeline_model, score_with_pipeline_model
from txnscore.model.mllib import ForestSettings
from txnscore.model.scoring import score, score_with_each
from txnscore.model.training import fit_model
from txnscore.model.validation import cross_validate
from txnscore.operators.csv_records import parse_records
from txnscore.operators.evaluation import confusion_by_model
from txnscore.operators.sampling import (
    ClassCounts,
    balance_classes,
    class_count_aggregates,
    count_classes,
    is_sampled_legit,
    split_at_step,
    with_split,
)
from txnscore.operators.transactions import usable, with_features
from txnscore.schema import SCORE_COLUMNS
from txnscore.sources.line_files import read_csv_lines
from txnscore.sources.model_store import LIVE, load_model, save_model
from txnscore.sources.pipeline_files import (
    export_model,
    validate_pipeline_location,
    save_pipeline,
)
from txnscore.workspace import materialize_with_size, temporary_folder, materialize

logger = logging.getLogger(__name__)

RETRAINED_MODEL_NAME = "retrained"

_IS_TRAIN = "split_name = 'train'"
_IS_TEST = "split_name = 'test'"


class _TrainingRun(NamedTuple):
    """An unsaved model, its balanced train and test records, and the row counts."""

    model: FraudModel
    kept: DataFrame
    counts: dict[str, int]


def train_from_exports(
    spark: SparkSession,
    exports_path: str,
    model_location: str,
    sample_location: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Balance and split labelled CSV exports, fit and save a model, and export a fraud sample.

    Returns one row with the class counts before and after balancing, the split sizes, and the test
    metrics. The test split is also balanced, so its metrics do not reflect the real fraud rate.
    If training or evaluation fails, nothing is written.
    """
    filesystem.require_replaceable(spark, sample_location, exports_path, model_location)
    with temporary_folder(spark, "training") as temp_dir:
        model, balanced_df, counts = _fit_on_exports(
            spark, exports_path, settings, temp_dir
        )
        count_columns = (
            lit(count).cast("bigint").alias(name) for name, count in counts.items()
        )
        report = materialize_report(
            _compute_holdout_metrics(score(balanced_df.filter(_IS_TEST), model)).select(
                *count_columns, "*"
            )
        )
        save_model(spark, model, model_location)
        export_fraud_sample(balanced_df, sample_location)
    return report


def train_portable(
    spark: SparkSession,
    exports_path: str,
    model_location: str,
    sample_location: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train like ``train_from_exports``, but save a ``PipelineModel`` that any Spark job can load.

    A trial export is reloaded and evaluated before any existing model is overwritten. Returns each
    complete sampled record with its split, the exported model's score and the hold-out metrics.
    """
    filesystem.require_replaceable(spark, sample_location, exports_path, model_location)
    validate_pipeline_location(spark, model_location)
    with temporary_folder(spark, "training") as temp_dir:
        model, balanced_df, _ = _fit_on_exports(spark, exports_path, settings, temp_dir)
        export_model(spark, model, f"{temp_dir}/trial")
        scored_df = score_with_pipeline_model(
            balanced_df, PipelineModel.load(f"{temp_dir}/trial")
        )
        output_columns = (
            "file_name",
            "line_no",
            "is_fraud",
            "split_name",
            *SCORE_COLUMNS,
        )
        records = materialize(scored_df.select(*output_columns))
        results = (
            _compute_holdout_metrics(records.filter(_IS_TEST))
            .drop(*OUTCOMES)
            .first()
            .asDict()
        )
        logger.info(
            "Hold-out accuracy %(accuracy)s, weighted F1 %(weighted_f1)s", results
        )
        export_model(spark, model, model_location)
        export_fraud_sample(balanced_df, sample_location)
    return records.withColumns(
        {name: lit(results[name]).cast("double") for name in results}
    )


def train_for_mllib(
    history: DataFrame, location: str, settings: ForestSettings = ForestSettings()
) -> PipelineModel:
    """Fit a native MLlib pipeline on the full balanced history and overwrite ``location``."""
    validate_pipeline_location(history.sparkSession, location)
    balanced_df = balance_classes(with_features(history), seed=settings.seed)
    pipeline_model = fit_pipeline_model(balanced_df, settings)
    save_pipeline(history.sparkSession, pipeline_model.stages, location)
    return pipeline_model


def tune_forest(
    history: DataFrame,
    model_location: str,
    tree_counts: Sequence[int] = (20, 100),
    depths: Sequence[int] = (3, 5, 8),
) -> DataFrame:
    """Cross-validate tree counts and depths on balanced history; refit and save the best model.

    Returns one row per hyperparameter combination.
    """
    spark = history.sparkSession
    usable_df = usable(with_features(history))
    class_counts = count_classes(usable_df)
    with temporary_folder(spark, "tuning") as temp_dir:
        balanced_df = materialize_with_size(
            balance_classes(usable_df, classes=class_counts), temp_dir
        ).frame
        results = materialize_report(cross_validate(balanced_df, tree_counts, depths))
        best = results.filter("chosen").first()
        model = fit_model(
            balanced_df, "tuned", ForestSettings(best.tree_count, best.max_depth)
        )
    save_model(spark, model, model_location)
    fraud_rows = lit(class_counts.fraud).cast("bigint").alias("fraud_rows")
    return results.select(
        "tree_count", "max_depth", fraud_rows, "mean_f1", "min_f1", "max_f1", "chosen"
    )


def promote_if_better(
    history: DataFrame, serving_location: str, first_test_step: int
) -> DataFrame:
    """Retrain on a time-based split and promote the new model if its test weighted F1 is higher.

    Returns one row each for the live and retrained models. The live model is retained on a tie or
    on any failure.
    """
    spark = history.sparkSession
    live_model = load_model(spark, serving_location).renamed(LIVE)
    train_df, test_df = split_at_step(usable(with_features(history)), first_test_step)
    retrained_model = fit_model(balance_classes(train_df), RETRAINED_MODEL_NAME)

    confusion_df = confusion_by_model(
        score_with_each(test_df, [live_model, retrained_model]),
        [LIVE, RETRAINED_MODEL_NAME],
    )
    test_rows = expr(" + ".join(OUTCOMES)).alias("test_rows")
    results = materialize_report(
        confusion_df.select("model_name", test_rows, *OUTCOMES, *metrics("weighted_f1"))
    )
    f1 = {row.model_name: row.weighted_f1 or 0.0 for row in results.collect()}
    best_model = retrained_model if f1[RETRAINED_MODEL_NAME] > f1[LIVE] else live_model
    if best_model is retrained_model:
        save_model(spark, retrained_model, serving_location)
    if load_model(spark, serving_location).renamed(best_model.name) != best_model:
        raise ModelError(
            f"{serving_location} does not serve the {best_model.name} model"
        )
    logger.info("%s serves the %s model", serving_location, best_model.name)
    return results.withColumn("serving", col("model_name") == best_model.name)


def _fit_on_exports(
    spark: SparkSession, exports_path: str, settings: ForestSettings, temp_dir: str
) -> _TrainingRun:
    """Count classes and extract frauds in one pass, parse only sampled lines, then fit a model."""
    records = parse_records(
        read_csv_lines(spark, exports_path, temp_dir), temp_dir
    ).drop("damaged")
    input_stats = Observation()
    balanced_stats = Observation()
    # Casting the remaining fields only for fraud rows avoids most of the parsing cost.
    labelled_df = records.select(
        "is_fraud", when(is_fraud(), struct("*")).alias("record")
    )
    observed_df = labelled_df.observe(input_stats, *class_count_aggregates())
    fraud_df = materialize(observed_df.filter(is_fraud()).select("record.*"), temp_dir)
    class_counts = ClassCounts(**input_stats.get)
    logger.info("Before balancing: %d legit, %d fraud, %d unlabelled", *class_counts)
    class_counts.require_both()

    sampled_df = fraud_df.unionByName(
        records.filter(is_sampled_legit(class_counts, settings.seed))
    )
    count_conditions = {
        "kept_legit_rows": "is_fraud = 0",
        "train_rows": _IS_TRAIN,
        "test_rows": _IS_TEST,
    }
    count_exprs = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in count_conditions.items()
    )
    split_df = with_split(with_features(sampled_df), seed=settings.seed)
    balanced_df = materialize(split_df.observe(balanced_stats, *count_exprs), temp_dir)
    logger.info(
        "After balancing: %d legit, %d fraud",
        balanced_stats.get["kept_legit_rows"],
        class_counts.fraud,
    )
    counts = {
        "input_rows": sum(class_counts),
        "legit_rows": class_counts.legit,
        "fraud_rows": class_counts.fraud,
    }
    counts |= {name: balanced_stats.get[name] for name in count_conditions}
    return _TrainingRun(
        fit_model(balanced_df.filter(_IS_TRAIN), settings=settings), balanced_df, counts
    )


def _compute_holdout_metrics(scored_df: DataFrame) -> DataFrame:
    return scored_df.agg(*confusion_counts()).select(
        *OUTCOMES, *metrics("accuracy", "weighted_f1")
    )
