"""Check that sketch and resampling estimates are within error bounds of brute-force values."""

from dataclasses import replace

import numpy as np
import pytest

from tests.builders import (
    AMOUNT_MODEL,
    history,
    make_separable_transactions,
    make_transaction,
)
from txnscore.errors import TrainingError
from txnscore.frames import create_small_df
from txnscore.model.forest import Node, Tree
from txnscore.operators import anomalies, evaluation, explanation, monitoring, profiling
from txnscore.operators.transactions import complete, scorable
from txnscore.plans import inputs
from txnscore.plans.listing import all_queries
from txnscore.schema import MODEL_INPUTS, NUMERIC_INPUTS

QUERIES = all_queries()


def assert_is_quantile(value, sorted_values, quantile, error):
    """Assert that ``value`` occurs in the data and is within the rank error of ``quantile``."""
    left_rank, right_rank = (
        np.searchsorted(sorted_values, value, side) for side in ("left", "right")
    )
    assert left_rank < right_rank
    assert left_rank <= (quantile + error) * len(sorted_values) + 1
    assert right_rank >= (quantile - error) * len(sorted_values) - 1


def assert_valid_bin_edges(edges, df):
    table = df.select(*NUMERIC_INPUTS).toArrow()
    sorted_values = {name: np.sort(table[name].to_numpy()) for name in NUMERIC_INPUTS}
    assert len(edges) == 7 * 31
    for feature, edge_no, value, row_count in edges:
        assert row_count == len(table)
        assert_is_quantile(value, sorted_values[feature], edge_no / 32, error=0.001)


def test_bin_edges_on_edge_case_rows(spark, awkward_dir):
    edges = QUERIES["feature_bin_edges"](spark, awkward_dir).collect()
    assert_valid_bin_edges(edges, complete(inputs.history(spark, awkward_dir)))


def test_bin_edges_beyond_sketch_capacity(spark):
    exprs = (f"greatest(hash(id, '{name}'), -1e9) AS {name}" for name in NUMERIC_INPUTS)
    df = spark.range(0, 400_000, numPartitions=16).selectExpr(*exprs)
    assert_valid_bin_edges(profiling.quantile_bin_edges(df, 32).collect(), df)


def test_budget_thresholds_beyond_sketch_capacity(spark):
    scored_df = spark.range(0, 1_000_000, numPartitions=16).selectExpr(
        "'m' AS model_name", "pow(hash(id) / 2147483648, 2) AS fraud_probability"
    )
    sorted_scores = np.sort(scored_df.toArrow()["fraud_probability"].to_numpy())
    rows = monitoring.budget_thresholds(scored_df, (1, 5, 50)).collect()
    assert len(rows) == 3
    for _, budget, threshold, message_count in rows:
        assert message_count == len(sorted_scores)
        assert_is_quantile(threshold, sorted_scores, 1 - budget / 1000, error=0.0002)


def test_budget_thresholds_for_saved_models(spark, medium_dir):
    rows = QUERIES["alert_budget_thresholds"](spark, medium_dir).collect()
    scores = (
        inputs.scored_traffic(spark, medium_dir).select("fraud_probability").collect()
    )
    assert len(rows) == 3 * 5
    for name, budget, threshold, _ in rows:
        if name == "live":
            assert_is_quantile(
                threshold, np.sort(np.ravel(scores)), 1 - budget / 1000, 0.0002
            )


def test_sender_counts_are_within_tolerance_at_high_cardinality(spark):
    scored_df = spark.range(600_000).selectExpr(
        "timestamp_seconds(id DIV 300000 * 86400) AS logged_at",
        "concat('C', id % 150000 + id DIV 300000 * 50000) AS name_orig",
        "double(id % 2) AS fraud_prediction",
    )
    first_day, second_day = sorted(monitoring.alerted_senders(scored_df).collect())
    assert first_day[1:3] == second_day[1:3] == (300_000, 150_000)
    assert first_day[3:] == pytest.approx((150_000, 75_000, 75_000), rel=0.03)
    assert second_day[3:] == pytest.approx((150_000, 75_000, 100_000), rel=0.03)


def test_sender_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    scored_rows = inputs.scored_traffic(spark, awkward_dir).toArrow().to_pylist()
    alerted_to_date = set()
    for day in sorted(QUERIES["daily_alerted_accounts"](spark, awkward_dir).collect()):
        rows = [row for row in scored_rows if row["logged_at"].date() == day.log_date]
        alerted = [row["name_orig"] for row in rows if row["fraud_prediction"]]
        senders = {row["name_orig"] for row in rows}
        alerted_to_date = alerted_to_date | set(alerted)
        assert day[1:] == (
            len(rows),
            len(alerted),
            len(senders),
            len(set(alerted)),
            len(alerted_to_date),
        )
    assert alerted_to_date


def test_confidence_intervals_match_row_level_bootstrap(spark, medium_dir):
    scored_df = inputs.scored_history(spark, medium_dir).select(
        "is_fraud", "fraud_prediction"
    )
    outcomes = np.array(
        [2 * label + int(prediction) for label, prediction in scored_df.collect()]
    )

    def compute_metrics(sample):
        tn, fp, fn, tp = np.bincount(sample, minlength=4)
        f1 = (tp + fn) * 2 * tp / (2 * tp + fp + fn) + (tn + fp) * 2 * tn / (
            2 * tn + fp + fn
        )
        return (tp + tn) / len(sample), tp / (tp + fp), tp / (tp + fn), f1 / len(sample)

    rng = np.random.default_rng(1)
    resampled = [
        compute_metrics(rng.choice(outcomes, len(outcomes))) for _ in range(3000)
    ]
    bounds = np.percentile(resampled, [2.5, 97.5], axis=0).T
    rows = sorted(QUERIES["metric_intervals"](spark, medium_dir).collect())
    for row, estimate, (low, high) in zip(
        rows, compute_metrics(outcomes), bounds, strict=True
    ):
        assert row.estimate == pytest.approx(estimate)
        assert row[2:] == pytest.approx((low, high), abs=(high - low) / 10)


def test_undefined_metric_has_null_interval(spark):
    scored_df = create_small_df(
        spark, [(0, 0.0)] * 3, "is_fraud int, fraud_prediction double"
    )
    rows = evaluation.bootstrap_intervals(
        scored_df, ["accuracy", "fraud_recall"]
    ).collect()
    assert sorted(rows) == [("accuracy", 1, 1, 1), ("fraud_recall", None, None, None)]


def test_permutation_importance_is_nonzero_only_for_used_feature(spark):
    rows = [make_transaction(amount=900.0, is_fraud=1)] * 2500 + [
        make_transaction()
    ] * 10_000
    result = explanation.compute_permutation_importance(
        history(spark, rows), AMOUNT_MODEL
    ).collect()
    importance = {row.feature: row.importance for row in result}
    assert {row.base_quality for row in result} == {1}
    assert importance.pop("amount") == pytest.approx(0.5, abs=1 / 2500**0.5)
    assert importance == {name: 0 for name in MODEL_INPUTS if name != "amount"}


def test_permutation_importance_is_deterministic(spark, awkward_dir):
    first_df, second_df = (
        QUERIES["permutation_importance"](spark, awkward_dir) for _ in range(2)
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())


def test_impurity_importance_is_normalised_per_tree_with_splits():
    leaf_only_tree = Tree(1, (Node.leaf(1.0, 1.0),))
    txn_type_tree = Tree(
        2, (Node(7, 0.5, 1, 2, 1.0, 1.0), Node.leaf(1.0, 0.0), Node.leaf(0.0, 1.0))
    )
    model = replace(
        AMOUNT_MODEL, trees=(*AMOUNT_MODEL.trees, leaf_only_tree, txn_type_tree)
    )
    expected = dict.fromkeys(MODEL_INPUTS, 0) | {"amount": 0.5, "txn_type": 0.5}
    assert explanation.compute_impurity_importance(model) == expected
    with pytest.raises(TrainingError, match="No tree splits"):
        explanation.compute_impurity_importance(replace(model, trees=(leaf_only_tree,)))


@pytest.mark.parametrize(
    "name, row_count",
    [
        ("feature_bin_edges", 0),
        ("alert_budget_thresholds", 0),
        ("daily_alerted_accounts", 0),
        ("rolling_backtest", 0),
        ("metric_intervals", 4),
        ("permutation_importance", 9),
    ],
)
def test_empty_tables_produce_no_estimates(spark, empty_dir, name, row_count):
    rows = QUERIES[name](spark, empty_dir).collect()
    assert [set(row[1:]) for row in rows] == [{None}] * row_count


def make_baseline_transactions(count, seed):
    """Build transactions whose balance changes match the amount, as in ``make_transaction()``."""
    return [
        row
        | {
            "old_balance_orig": 460 + row["amount"],
            "new_balance_dest": 10 + row["amount"],
        }
        for row in make_separable_transactions(count, seed)
    ]


def test_injected_anomalies_are_detected_with_expected_reason(spark):
    baseline_df = scorable(history(spark, make_baseline_transactions(6000, seed=0)))
    injected = {
        "amount": make_transaction(amount=9e6),
        "receiver_balance": make_transaction(
            old_balance_dest=-7e5, new_balance_dest=-7e5
        ),
        "parties": make_transaction(name_dest="C1"),
        "txn_type": make_transaction(txn_type="NEW"),
    }
    traffic_df = scorable(
        history(spark, [*injected.values(), *make_baseline_transactions(1000, seed=8)])
    )
    anomalies_df = anomalies.detect_anomalies(traffic_df, baseline_df)
    reasons = dict(anomalies_df.select("row_id", "main_reason").collect())
    assert [reasons.get(row_id) for row_id in range(len(injected))] == list(injected)
    assert len(reasons) < 25


def test_new_txn_type_is_scored_against_its_own_baseline(spark):
    new_type_rows = [
        row | {"txn_type": "NEW"} for row in make_baseline_transactions(1500, seed=1)
    ]
    traffic_df = scorable(
        history(spark, [make_transaction(txn_type="NEW", amount=9e6), *new_type_rows])
    )
    baseline_df = scorable(history(spark, make_baseline_transactions(6000, seed=0)))
    anomaly_ids = [
        row.row_id
        for row in anomalies.detect_anomalies(traffic_df, baseline_df).collect()
    ]
    assert 0 in anomaly_ids and len(anomaly_ids) < 25


def test_per_type_baseline_weight_grows_smoothly_with_row_count(spark):
    sizes = 1, 98, 99, 100, 101, 5000
    outliers = [
        make_transaction(txn_type=f"NEW{size}", amount=9e6)
        for size in sizes
        for _ in range(size)
    ]
    baseline_df, traffic_df = (
        scorable(history(spark, rows))
        for rows in (make_baseline_transactions(9000, 0), outliers)
    )
    fitted_baseline = anomalies.fit_traffic_baseline(baseline_df, traffic_df)
    scored_df = anomalies.with_anomaly_score(traffic_df, fitted_baseline).select(
        "txn_type", "anomaly_score"
    )
    scores = dict(scored_df.distinct().collect())
    rare_score, *mid_scores, common_score = (scores[f"NEW{size}"] for size in sizes)
    assert rare_score > max(mid_scores) and min(mid_scores) > common_score
    assert max(mid_scores) - min(mid_scores) < 0.3


def test_anomalies_are_rare_and_exclude_alerts(spark, medium_dir):
    rows = QUERIES["unlabelled_anomaly_scores"](spark, medium_dir).collect()
    assert 0 < len(rows) < 0.02 * inputs.live_traffic(spark, medium_dir).count()
    assert all(
        row.anomaly_score > row.threshold and row.fraud_probability <= 0.5
        for row in rows
    )
