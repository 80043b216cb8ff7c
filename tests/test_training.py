"""Tests for fitting the standard model and for the training jobs that save it."""

import json
import math
from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import expr, lit

from tests.brute_force import is_within_binomial_tolerance
from tests.builders import (
    AMOUNT_MODEL,
    to_csv_lines,
    history,
    make_separable_transactions,
    make_transaction,
    write_lines,
    read_output_lines,
)
from txnscore.errors import TrainingError
from txnscore.frames import create_small_df
from txnscore.functions.metrics import confusion_counts, metric
from txnscore.jobs import training as training_jobs
from txnscore.jobs.training import promote_if_better, train_from_exports, tune_forest
from txnscore.model import encoding, validation
from txnscore.model.forest import Node, Tree
from txnscore.model.mllib import ForestSettings
from txnscore.model.training import fit_model
from txnscore.operators import vectors
from txnscore.operators.sampling import count_classes
from txnscore.operators.transactions import complete, with_features
from txnscore.plans import inputs
from txnscore.plans.intake.loading import csv_history_load
from txnscore.plans.modelling import training
from txnscore.schema import LABELLED_FIELDS
from txnscore.sources.model_store import load_model, save_model

SMALL_FOREST = ForestSettings(tree_count=10)


def test_encoding_fits_labels_on_all_rows_and_ranges_on_complete_rows(spark):
    rows = [
        make_transaction(txn_type=name, amount=5.0)
        for name in ("c", "a", "Z", None, None, None)
    ]
    rows += [make_transaction(txn_type="b", amount=1e6, old_balance_dest=math.nan)] * 2
    fitted = encoding.fit_encoding(
        history(spark, [*rows, make_transaction(txn_type=None, amount=9.0)])
    )
    assert (fitted.type_labels, fitted.pair_labels) == (("b", "Z", "a", "c"), ("CM",))
    assert fitted.slot_min == (25, 5, 500, 460, 50, 10, 1, 0, 0, 0, 0, 1)
    assert fitted.slot_max == (25, 9, 500, 460, 50, 10, 1, 0, 1, 1, 1, 1)

    unseen_df = history(spark, [make_transaction(txn_type="a", amount=13.0)])
    vector = unseen_df.select(fitted.scaled_vector()).first()[0]
    assert vector == [0.5, 2, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5, 0, 1, 0, 0.5]


def test_vectors_and_indexes_support_high_cardinality_types(spark):
    count = 110_000
    fields = make_transaction(is_fraud=None)
    df = spark.range(count).withColumns(
        {name: lit(value) for name, value in fields.items()}
    )
    df = with_features(df.withColumn("txn_type", expr("format_string('%06d', id)")))
    slots = vectors.fit_slot_encoding(df)
    type_entries = vectors.vector_entries(df, slots, "id").filter(
        f"slot BETWEEN 7 AND {count + 6}"
    )
    offsets = type_entries.groupBy(expr("slot - id"), "slot_count").count()
    assert offsets.collect() == [(7, count + 8, count)]
    scaled = vectors.scaled_entries(df.filter("id = 5"), slots, "id").drop("id")
    assert dict(scaled.collect()) == dict.fromkeys([*range(7), count + 7], 0.5) | {
        12: 1
    }
    indexes = vectors.index_categories(df).filter(
        "category_index = try_cast(category AS int)"
    )
    assert indexes.count() == len(encoding.fit_encoding(df).type_labels) == count


def test_fit_depends_on_seed_but_not_on_partitioning(spark):
    df = history(spark, make_separable_transactions(500))
    model = fit_model(df.coalesce(1), settings=SMALL_FOREST)
    assert fit_model(df.repartition(5), settings=SMALL_FOREST) == model
    assert fit_model(df, settings=replace(SMALL_FOREST, seed=7)) != model


@pytest.mark.parametrize(
    "name, mllib_name", [("accuracy", "accuracy"), ("weighted_f1", "f1")]
)
def test_metrics_match_mllib(spark, name, mllib_name):
    outcomes = [(0.0, 0.0)] * 3 + [(0.0, 1.0)] * 2 + [(1.0, 0.0), (1.0, 1.0)]
    scored = create_small_df(
        spark, outcomes, "is_fraud double, fraud_prediction double"
    )
    evaluator = MulticlassClassificationEvaluator(
        labelCol="is_fraud", predictionCol="fraud_prediction", metricName=mllib_name
    )
    value = scored.agg(*confusion_counts()).select(metric(name)).first()[0]
    assert value == pytest.approx(evaluator.evaluate(scored))


def test_training_from_csv_overwrites_model_and_sample(spark, tmp_path):
    rows = [
        *make_separable_transactions(900),
        make_transaction(is_fraud=2),
        make_transaction(is_fraud=None),
    ]
    exports_dir, model_dir, sample_dir = (
        tmp_path / name for name in ("exports", "model", "sample")
    )
    write_lines(exports_dir / "a.csv", to_csv_lines(rows[:300]))
    write_lines(exports_dir / "b.csv", to_csv_lines(rows[300:], LABELLED_FIELDS[::-1]))
    save_model(spark, AMOUNT_MODEL, str(model_dir))
    write_lines(sample_dir / "part-old", ["{}"])

    report = train_from_exports(
        spark, str(exports_dir), str(model_dir), str(sample_dir)
    ).first()

    fraud_count = sum(row["is_fraud"] == 1 for row in rows)
    assert (report.input_rows, report.legit_rows, report.fraud_rows) == (
        902,
        900 - fraud_count,
        fraud_count,
    )
    assert report.tp + report.fp + report.tn + report.fn == report.test_rows
    assert min(report.accuracy, report.weighted_f1) > 0.9
    trees = load_model(spark, str(model_dir)).trees
    assert len(trees) == 100
    assert max(len(path.moves) for tree in trees for path in tree.leaf_paths()) <= 5
    amounts = [json.loads(line)["amount"] for line in read_output_lines(sample_dir)]
    assert len(amounts) == 100 and min(amounts) > 800


def test_training_without_complete_fraud_rows_fails_and_saves_nothing(spark, tmp_path):
    rows = [make_transaction()] * 20 + [make_transaction(is_fraud=1, amount=None)] * 20
    csv_path = write_lines(tmp_path / "a.csv", to_csv_lines(rows))
    with pytest.raises(TrainingError, match="both classes.* 0 fraud"):
        train_from_exports(
            spark, csv_path, str(tmp_path / "model"), str(tmp_path / "sample")
        )
    assert [path.name for path in tmp_path.iterdir()] == ["a.csv"]


def test_training_is_deterministic_across_input_paths_and_partition_sizes(
    spark, tmp_path, setting
):
    rows = make_separable_transactions(900)
    results = []
    for folder, max_partition_bytes in (
        (tmp_path / "here", "128m"),
        (tmp_path / "far" / "a+b c", 5000),
    ):
        write_lines(folder / "in" / "a.csv", to_csv_lines(rows[:200]))
        write_lines(folder / "in" / "march" / "a.csv", to_csv_lines(rows[200:]))
        setting("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        exports_dir, model_dir, sample_dir = (
            str(folder / name) for name in ("in", "model", "sample")
        )
        report = train_from_exports(
            spark, exports_dir, model_dir, sample_dir, SMALL_FOREST
        ).first()
        results.append(
            (
                report,
                load_model(spark, model_dir),
                sorted(read_output_lines(sample_dir)),
            )
        )
    assert results[0] == results[1]


def test_failed_evaluation_leaves_outputs_unchanged(spark, tmp_path, monkeypatch):
    csv_path = write_lines(
        tmp_path / "a.csv", to_csv_lines(make_separable_transactions(200))
    )
    save_model(spark, AMOUNT_MODEL, model_dir := str(tmp_path / "model"))
    monkeypatch.setattr(training_jobs, "score", Mock(side_effect=MemoryError))
    with pytest.raises(MemoryError):
        train_from_exports(
            spark, csv_path, model_dir, str(tmp_path / "sample"), SMALL_FOREST
        )
    assert (
        load_model(spark, model_dir) == AMOUNT_MODEL
        and not (tmp_path / "sample").exists()
    )


def test_tuning_saves_model_with_chosen_hyperparameters(spark, tmp_path):
    df = history(spark, make_separable_transactions(600))
    model_dir = str(tmp_path / "model")
    results = tune_forest(df, model_dir, tree_counts=(2, 12), depths=(0, 4)).collect()
    (chosen,) = (row for row in results if row.chosen)
    assert len(results) == 4 and chosen.max_depth == 4
    assert len(load_model(spark, model_dir).trees) == chosen.tree_count


@pytest.mark.parametrize("live_limit, winner", [(100, "retrained"), (800, "live")])
def test_retrained_model_is_promoted_only_if_better(
    spark, tmp_path, live_limit, winner
):
    nodes = (
        Node(1, live_limit / 200, 1, 2, 1.0, 1.0),
        Node.leaf(1.0, 0.0),
        Node.leaf(0.0, 1.0),
    )
    save_model(spark, replace(AMOUNT_MODEL, trees=(Tree(0, nodes),)), str(tmp_path))
    results = promote_if_better(
        history(spark, make_separable_transactions(600)), str(tmp_path), 504
    )
    assert [row.model_name for row in results.collect() if row.serving] == [winner]
    assert load_model(spark, str(tmp_path)).name == winner


def test_failed_retraining_keeps_live_model(spark, tmp_path):
    save_model(spark, AMOUNT_MODEL, str(tmp_path))
    with pytest.raises(TrainingError):
        promote_if_better(history(spark, [make_transaction()]), str(tmp_path), 504)
    assert load_model(spark, str(tmp_path)) == AMOUNT_MODEL


class TestOnSampleData:
    def test_training_report_has_consistent_counts_and_acceptable_metrics(
        self, spark, medium_dir
    ):
        report = training.train_fraud_model(spark, medium_dir).first()
        counts = count_classes(csv_history_load(spark, medium_dir))
        assert report[:3] == (sum(counts), counts.legit, counts.fraud)
        assert (
            report.train_rows + report.test_rows
            == report.kept_legit_rows + counts.fraud
        )
        assert is_within_binomial_tolerance(
            report.kept_legit_rows, counts.legit, counts.fraud / counts.legit
        )
        assert is_within_binomial_tolerance(
            report.test_rows, report.train_rows + report.test_rows, 0.2
        )
        assert min(report.accuracy, report.weighted_f1) >= 0.7

    def test_end_to_end_pipeline_alerts_on_exported_frauds(self, spark, medium_dir):
        results = training.train_publish_score(spark, medium_dir)
        frauds = csv_history_load(spark, medium_dir).filter("is_fraud = 1")
        assert (
            results["txn_type", "amount"]
            .exceptAll(frauds["txn_type", "amount"])
            .isEmpty()
        )
        predictions = [row.fraud_prediction for row in results.collect()]
        assert 50 <= len(predictions) <= 100
        assert sum(predictions) >= 0.6 * len(predictions)

    def test_holdout_predictions_meet_minimum_accuracy(self, spark, medium_dir):
        rows = training.holdout_predictions(spark, medium_dir).collect()
        complete_fraud_count = count_classes(
            complete(inputs.history(spark, medium_dir))
        ).fraud
        assert sum(row.is_fraud for row in rows) == complete_fraud_count
        correct = [
            row.fraud_prediction == row.is_fraud
            for row in rows
            if row.split_name == "test"
        ]
        assert is_within_binomial_tolerance(len(correct), len(rows), 0.2)
        assert sum(correct) >= 0.75 * len(correct)

    def test_reloaded_model_produces_identical_scores(self, spark, small_dir):
        rows = training.model_save_reload(spark, small_dir).collect()
        assert len(rows) == complete(inputs.history(spark, small_dir)).count()
        assert all(row.fitted_probability == row.loaded_probability for row in rows)
        assert all(row.same_prediction for row in rows)

    def test_portable_model_metrics_match_its_test_predictions(self, spark, medium_dir):
        predictions_df = training.train_portable_model(spark, medium_dir)
        rows = predictions_df.collect()
        fraud_count = count_classes(complete(csv_history_load(spark, medium_dir))).fraud
        assert len({row[:2] for row in rows}) == len(rows)
        assert count_classes(predictions_df).fraud == fraud_count
        correct = [
            row.fraud_prediction == row.is_fraud
            for row in rows
            if row.split_name == "test"
        ]
        ((accuracy, weighted_f1),) = {row[-2:] for row in rows}
        assert (
            accuracy == sum(correct) / len(correct)
            and min(accuracy, weighted_f1) >= 0.7
        )

    def test_cross_validation_fits_full_grid_and_selects_best_mean_f1(
        self, spark, medium_dir, monkeypatch
    ):
        monkeypatch.setattr(
            validation, "fit_model", fold_fit_spy := Mock(wraps=fit_model)
        )
        monkeypatch.setattr(
            training_jobs, "fit_model", refit_spy := Mock(wraps=fit_model)
        )
        rows = training.cross_validated_tuning(spark, medium_dir).collect()
        fit_counts = Counter(
            call.kwargs["settings"] for call in fold_fit_spy.call_args_list
        )
        assert list(fit_counts.values()) == [3] * 6 and refit_spy.call_count == 1
        best = min(rows, key=lambda row: (-row.mean_f1, row.tree_count, row.max_depth))
        assert len(rows) == 6
        assert [row for row in rows if row.chosen] == [best]
        assert best.mean_f1 >= 0.8
        assert all(0 <= row.min_f1 <= row.mean_f1 <= row.max_f1 <= 1 for row in rows)

    def test_live_and_retrained_models_are_evaluated_on_same_temporal_holdout(
        self, spark, medium_dir
    ):
        live, retrained = sorted(
            training.retrain_and_promote(spark, medium_dir).collect()
        )
        holdout_df = inputs.scored_history(spark, medium_dir).filter("step >= 504")
        assert (live.tp, live.fp, live.tn, live.fn) == holdout_df.agg(
            *confusion_counts()
        ).first()
        assert live.test_rows == retrained.test_rows
        assert retrained.tp >= 0.65 * (retrained.tp + retrained.fn)
        assert (
            retrained.serving
            == (retrained.weighted_f1 > live.weighted_f1)
            != live.serving
        )
