"""Tests for model scoring, model persistence and score tables."""

import math
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from tests import awkward_data, brute_force
from tests.builders import (
    AMOUNT_MODEL,
    frame,
    history,
    message,
    get_physical_plan,
    make_random_model,
    make_transaction,
)
from txnscore import filesystem
from txnscore.errors import ModelError
from txnscore.jobs.scoring import merge_message_scores, read_message_scores
from txnscore.model import leaf_table
from txnscore.model.forest import Node, Tree
from txnscore.model.scoring import score, score_variants, score_with_each
from txnscore.operators.explanation import observed_leaf_shares
from txnscore.plans import inputs
from txnscore.sources.model_store import catalog_entry, load_model, save_model

TIED_MODEL = replace(
    AMOUNT_MODEL, name="undecided", trees=(Tree(0, (Node.leaf(3.0, 3.0),)),)
)


def test_scores_match_brute_force_tree_traversal(spark):
    deep_model = make_random_model(
        "deep", 9, ("PAYMENT", "TRANSFER"), depths=(9, 10, 11)
    )
    models = {model.name: model for model in (*awkward_data.MODELS, deep_model)}
    extreme_txns = [
        make_transaction(amount=amount) for amount in (math.inf, -math.inf, 1e308)
    ]
    history_df = history(
        spark, [*awkward_data.generate_transactions(800, seed=3), *extreme_txns]
    )
    scored_rows = score_with_each(history_df, list(models.values())).collect()
    assert len(scored_rows) > 600 * len(models)
    for row in scored_rows:
        expected = brute_force.predict_probability(models[row.model_name], row)
        assert row.fraud_probability == pytest.approx(expected, abs=1e-12)
        assert row.fraud_prediction == (expected > 0.5)


def test_value_at_split_threshold_goes_left_and_incomplete_rows_are_dropped(spark):
    amounts = (100.0, 100.0000001, None, math.nan)
    scored_df = score(
        history(spark, [make_transaction(amount=value) for value in amounts]),
        AMOUNT_MODEL,
    )
    assert dict(scored_df.select("row_id", "fraud_probability").collect()) == {
        0: 0.1,
        1: 0.9,
    }


def test_probability_of_exactly_half_is_not_predicted_as_fraud(spark):
    row = score(history(spark, [make_transaction()]), TIED_MODEL).first()
    assert (row.fraud_probability, row.fraud_prediction) == (0.5, 0.0)


def test_variant_overrides_input_for_scoring_only(spark):
    variants = [("amount", col("amount")), ("amount", lit(500.0))]
    scored_df = score_variants(
        history(spark, [make_transaction()]), AMOUNT_MODEL, variants
    )
    rows = scored_df.select("variant_no", "amount", "fraud_probability").collect()
    assert sorted(rows) == [(0, 40.0, 0.1), (1, 40.0, 0.9)]


def test_variant_scores_match_brute_force_with_overridden_input(spark):
    model = awkward_data.MODELS[0]
    overrides = [
        ("step", 700),
        ("amount", 5.0),
        ("amount", 900.0),
        ("txn_type", "PAYMENT"),
    ]
    overrides += [("hour_of_day", 3), ("from_to", "unseen")]
    history_df = history(spark, awkward_data.generate_transactions(300, seed=3))
    variants = [(name, lit(value)) for name, value in overrides]
    scored_rows = score_variants(history_df, model, variants).collect()
    assert len(scored_rows) > 200 * len(overrides)
    for row in scored_rows:
        modified_row = row.asDict() | dict([overrides[row.variant_no]])
        expected = brute_force.predict_probability(model, modified_row)
        assert row.fraud_probability == pytest.approx(expected, abs=1e-12)


def test_scoring_avoids_shuffle_and_prunes_unused_columns(spark, small_dir):
    alerts_df = inputs.scored_history(spark, small_dir).filter("fraud_prediction = 1")
    plan = get_physical_plan(alerts_df.select("fraud_prediction", "fraud_probability"))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert "is_flagged_fraud" not in plan
    assert "PushedFilters: [IsNotNull" in plan


def test_load_model_returns_latest_committed_version(spark, tmp_path):
    first_model, second_model, _ = awkward_data.MODELS
    location = str(tmp_path / "model")
    save_model(spark, first_model, location)
    save_model(spark, second_model, location)
    assert load_model(spark, location) == second_model

    (tmp_path / "model" / "version-000002" / "_COMMITTED").unlink()
    assert load_model(spark, location) == first_model
    save_model(spark, TIED_MODEL, location)
    assert load_model(spark, location) == TIED_MODEL


def test_model_loads_from_catalog_by_name(spark, awkward_dir):
    assert (
        load_model(spark, catalog_entry(awkward_dir, "retired"))
        == awkward_data.MODELS[2]
    )


def test_missing_model_raises_model_error(spark, awkward_dir, tmp_path):
    missing_path = str(tmp_path / "nowhere")
    for location in (
        missing_path,
        catalog_entry(missing_path, "live"),
        catalog_entry(awkward_dir, "other"),
    ):
        with pytest.raises(ModelError, match="^No "):
            load_model(spark, location)


def test_scores_are_independent_of_leaf_table_block_size(spark, monkeypatch):
    model = make_random_model(
        "deep", 9, ("PAYMENT", "TRANSFER", "CASH_IN"), depths=(2, 9, 10)
    )
    history_df = history(spark, awkward_data.generate_transactions(300, seed=3))

    def collect_results() -> tuple[list, list]:
        scored_df = score_variants(
            history_df, model, [("txn_type", col("txn_type")), ("step", lit(9))]
        )
        scores = (
            scored_df.orderBy("row_id", "variant_no")
            .select("fraud_probability")
            .collect()
        )
        return [value for (value,) in scores], sorted(
            observed_leaf_shares(history_df, model).collect()
        )

    scores, leaf_shares = collect_results()
    monkeypatch.setattr(leaf_table, "WORDS_PER_BLOCK", 3)
    assert collect_results() == (pytest.approx(scores, abs=1e-12), leaf_shares)


def test_supports_models_with_many_trees_and_category_labels(spark, tmp_path):
    type_labels = tuple(f"T{n}" for n in range(120_000))
    model = make_random_model("wide", 1, type_labels, depths=[1] * 21_000)
    save_model(spark, model, str(tmp_path))
    root_split_label = type_labels[model.trees[0].nodes[0].slot - 7]
    history_df = history(
        spark,
        [make_transaction(txn_type=name) for name in (root_split_label, "T0", "other")],
    )
    for row in score(history_df, load_model(spark, str(tmp_path))).collect():
        expected = brute_force.predict_probability(model, row)
        assert row.fraud_probability == pytest.approx(expected, abs=1e-12)


def run_merge(spark, table_path, day_by_msg_id: dict[int, int], model) -> int:
    rows = [
        message(msg_id, make_transaction(), day * 1440)
        for msg_id, day in day_by_msg_id.items()
    ]
    return merge_message_scores(
        frame(spark, "raw_transactions", rows * 2), model, str(table_path)
    )


def test_merge_upserts_by_msg_id_only_without_rewriting_files(spark, tmp_path):
    assert run_merge(spark, tmp_path, {0: 0, 1: 1, 2: 1}, AMOUNT_MODEL) == 3
    initial_files = set(tmp_path.rglob("*.parquet"))
    assert run_merge(spark, tmp_path, {2: 5, 3: 2}, TIED_MODEL) == 2
    files_after_upsert = set(tmp_path.rglob("*.parquet"))
    assert run_merge(spark, tmp_path, {2: 6, 3: 2}, TIED_MODEL) == 0

    assert initial_files and initial_files < files_after_upsert == set(
        tmp_path.rglob("*.parquet")
    )
    assert sorted(
        read_message_scores(spark, str(tmp_path)).drop("log_date").collect()
    ) == [
        (0, "live", 0.0, 0.1, None),
        (1, "live", 0.0, 0.1, None),
        (2, "undecided", 0.0, 0.5, 0.1),
        (3, "undecided", 0.0, 0.5, None),
    ]


def test_failed_merge_commit_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    def read_model_names() -> dict[int, str]:
        return dict(
            read_message_scores(spark, str(tmp_path))["msg_id", "model_name"].collect()
        )

    run_merge(spark, tmp_path, {0: 0, 1: 0}, AMOUNT_MODEL)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(
            filesystem, "commit_folder", Mock(side_effect=OSError("power cut"))
        )
        run_merge(spark, tmp_path, {1: 0, 2: 0}, TIED_MODEL)
    assert read_model_names() == {0: "live", 1: "live"}
    run_merge(spark, tmp_path, {0: 0}, TIED_MODEL)
    assert read_model_names() == {0: "undecided", 1: "live"}


def test_merge_rejects_messages_without_msg_id(spark, tmp_path):
    messages_df = frame(
        spark, "raw_transactions", [message(0, make_transaction()) | {"msg_id": None}]
    )
    with pytest.raises(Exception, match="without a msg_id"):
        merge_message_scores(messages_df, AMOUNT_MODEL, str(tmp_path / "scores"))
