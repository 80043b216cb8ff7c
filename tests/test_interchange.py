"""Tests for scoring parity with MLlib when importing and exporting pipeline models."""

from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    MinMaxScaler,
    OneHotEncoder,
    StringIndexer,
    StringIndexerModel,
)
from pyspark.sql.functions import col, expr

from tests import awkward_data
from tests.builders import AMOUNT_MODEL, history, make_random_model, make_transaction
from txnscore.errors import ModelError, SettingsError, TrainingError
from txnscore.jobs.training import train_for_mllib
from txnscore.model.encoding import fit_encoding
from txnscore.model.forest import FraudModel, Node, Tree
from txnscore.model.interchange import (
    fit_pipeline_model,
    from_pipeline_model,
    score_with_pipeline_model,
)
from txnscore.model.mllib import ForestSettings
from txnscore.model.scoring import score
from txnscore.operators.transactions import complete
from txnscore.plans import inputs
from txnscore.plans.modelling.training import mllib_model_import
from txnscore.schema import FIELDS
from txnscore.sources import pipeline_files
from txnscore.sources.pipeline_files import export_model


@pytest.fixture(scope="module")
def even_steps(spark):
    """Return training rows with even steps, so split thresholds fall exactly on odd steps."""
    types = ("PAYMENT", "PAYMENT", "DEBIT", "CASH_IN", None)
    rows = [
        make_transaction(step=2 * n, txn_type=types[n % 5], is_fraud=n // 2 % 2)
        for n in range(30)
    ]
    return history(
        spark, [*rows * 10, make_transaction(txn_type="REFUND", step=999, amount=None)]
    )


@pytest.fixture(scope="module")
def fitted(even_steps):
    return fit_pipeline_model(even_steps, ForestSettings(tree_count=20))


def test_imported_encoding_matches_fit_encoding(spark, even_steps, fitted):
    assert from_pipeline_model(spark, fitted, "imported").encoding == fit_encoding(
        even_steps
    )


def test_import_matches_mllib_at_split_thresholds_and_on_unseen_types(spark, fitted):
    types = ("DEBIT", "NEW", None)
    df = history(
        spark, [make_transaction(step=n, txn_type=types[n % 3]) for n in range(-5, 70)]
    )
    scored_df = score(df, from_pipeline_model(spark, fitted, "imported"))
    rows = score_with_pipeline_model(scored_df, fitted, "mllib").collect()
    assert len(rows) == 75
    for row in rows:
        assert row.fraud_probability == pytest.approx(row.mllib_probability, abs=1e-12)


def test_single_and_multi_column_indexers_import_identically(spark, fitted):
    multi_indexer, *other_stages = fitted.stages
    columns = zip(
        multi_indexer.labelsArray,
        multi_indexer.getInputCols(),
        multi_indexer.getOutputCols(),
    )
    indexers = [StringIndexerModel.from_labels(*column, "keep") for column in columns]
    model = from_pipeline_model(
        spark, PipelineModel([*indexers, *other_stages]), "imported"
    )
    assert model == from_pipeline_model(spark, fitted, "imported")


def assert_scores_match(df, model, pipeline):
    scored_rows = score_with_pipeline_model(
        score(df, model), pipeline, "mllib"
    ).collect()
    assert scored_rows
    for row in scored_rows:
        assert row.fraud_probability == pytest.approx(row.mllib_probability, abs=1e-12)
        assert row.fraud_prediction == row.mllib_prediction


def test_import_handles_reordered_indexer_encoder_and_assembler_columns(spark, fitted):
    df = history(spark, awkward_data.generate_transactions(400, seed=1)).filter(
        "txn_type != ''"
    )
    wire_cols = {field.wire_name: col(field.column) for field in FIELDS}
    wire_cols |= {"fromTo": col("from_to"), "HourOfDay": col("hour_of_day")}
    target = expr("double((txn_type = 'TRANSFER') != (from_to <=> 'CC'))")
    _, encoder, assembler, *_ = fitted.stages
    index_cols = encoder.getInputCols()
    one_hot_cols = encoder.getOutputCols()
    stages = [
        StringIndexer(
            inputCols=["fromTo", "type"], outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols[::-1]),
        assembler.copy().setInputCols(assembler.getInputCols()[::-1]),
        MinMaxScaler(inputCol="unscaled", outputCol="features"),
        ForestSettings(tree_count=10).classifier(),
    ]
    pipeline = (
        Pipeline(stages=stages)
        .fit(df.withColumns(wire_cols | {"label": target}))
        .copy()
    )
    assert_scores_match(df, from_pipeline_model(spark, pipeline, "imported"), pipeline)


def test_import_rejects_incompatible_stages(spark, fitted):
    indexer, encoder, assembler, scaler, forest = fitted.stages
    name_indexer = indexer.copy().setInputCols(["nameOrig", "fromTo"])
    incomplete_assembler = assembler.copy().setInputCols(assembler.getInputCols()[1:])
    for stages in (
        [indexer, encoder, assembler, forest],
        [name_indexer, encoder, assembler, scaler, forest],
        [indexer.copy().setHandleInvalid("skip"), encoder, assembler, scaler, forest],
        [indexer, encoder, incomplete_assembler, scaler, forest],
        [indexer, encoder, assembler, scaler, forest.copy().setFeaturesCol("unscaled")],
    ):
        with pytest.raises(ModelError, match="^Expected"):
            from_pipeline_model(spark, PipelineModel(stages), "imported")


def test_export_preserves_scores_at_split_thresholds(spark, tmp_path):
    encoding = replace(AMOUNT_MODEL.encoding, slot_max=(49.0, *[1.0] * 8))
    thresholds = [n / 49 for n in range(60)] + [n * (1 / 49) for n in range(60)]
    leaves = Node.leaf(1.0, 0.0), Node.leaf(0.0, 1.0)
    trees = [
        Tree(n, (Node(0, threshold, 1, 2, 1.0, 1.0), *leaves))
        for n, threshold in enumerate(thresholds)
    ]
    model = FraudModel("ties", encoding, tuple(trees))
    export_model(spark, model, str(tmp_path))
    df = history(spark, [make_transaction(step=step) for step in range(-2, 62)])
    assert_scores_match(df, model, PipelineModel.load(str(tmp_path)))


def test_export_with_edge_case_labels_survives_failed_overwrite(
    spark, tmp_path, monkeypatch
):
    model = make_random_model(
        "odd", 5, ("", "CASH_OUT ", "DÉBIT", "PAYMENT"), depths=(6, 6, 6)
    )
    export_model(spark, model, str(tmp_path))
    monkeypatch.setattr(
        pipeline_files, "_saved_nodes", Mock(side_effect=OSError("disk full"))
    )
    with pytest.raises(OSError, match="disk full"):
        export_model(spark, AMOUNT_MODEL, str(tmp_path))
    df = history(
        spark,
        [
            *awkward_data.generate_transactions(300, seed=2),
            make_transaction(txn_type=""),
        ],
    )
    assert_scores_match(df, model, PipelineModel.load(str(tmp_path)))


def test_saved_model_import_matches_mllib_on_edge_case_rows(spark, awkward_dir):
    rows = mllib_model_import(spark, awkward_dir).collect()
    assert len(rows) == complete(inputs.history(spark, awkward_dir)).count()
    for row in rows:
        assert row.imported_probability == pytest.approx(
            row.mllib_probability, abs=1e-12
        )
        assert row.same_prediction


def test_training_rejects_non_pipeline_overwrite_and_single_class_data(spark, tmp_path):
    df = history(spark, [make_transaction()])
    (tmp_path / "notes.txt").touch()
    with pytest.raises(SettingsError, match="exists"):
        train_for_mllib(df, str(tmp_path))
    with pytest.raises(TrainingError, match="both classes"):
        train_for_mllib(df, str(tmp_path / "model"))
