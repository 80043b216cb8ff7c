"""Validate alternative training methods on held-out data or against reference solutions."""

from unittest.mock import Mock

import numpy as np
import pytest

from tests import brute_force
from tests.builders import (
    AMOUNT_MODEL,
    history,
    make_separable_transactions,
    make_transaction,
)
from txnscore.frames import create_small_df
from txnscore.model import validation
from txnscore.model.calibration import recalibrate
from txnscore.model.challengers import fit_logistic_baseline
from txnscore.model.validation import backtest
from txnscore.operators.sampling import count_classes
from txnscore.operators.transactions import usable
from txnscore.plans import inputs
from txnscore.plans.modelling import experiments
from txnscore.schema import MODEL_INPUTS, NUMERIC_INPUTS


@pytest.fixture(scope="module")
def usable_rows(spark, medium_dir):
    return usable(inputs.history(spark, medium_dir))


def test_backtest_scores_each_holdout_row_once_and_meets_min_auc(
    spark, medium_dir, usable_rows
):
    rows = experiments.rolling_backtest(spark, medium_dir).collect()
    steps = dict(usable_rows.where("step >= 168").select("row_id", "step").collect())
    assert sorted(row.row_id for row in rows) == sorted(steps)
    assert all(
        row.cutoff_step == min(steps[row.row_id] // 168, 4) * 168 for row in rows
    )
    for cutoff in (168, 336, 504):
        assert (
            brute_force.compute_roc_auc(
                row for row in rows if row.cutoff_step == cutoff
            )
            >= 0.8
        )


def test_backtest_has_no_leakage_and_skips_folds_without_training_fraud(spark):
    rows = [make_transaction(step=-5), *make_separable_transactions(300)]
    future_rows = [
        make_transaction(step=900, txn_type="NEW", amount=1e9, is_fraud=1)
    ] * 200

    def collect_scores(transactions):
        return set(backtest(history(spark, transactions), [0, 400]).collect())

    original_scores = collect_scores(rows)
    assert {row.cutoff_step for row in original_scores} == {400}
    assert original_scores < collect_scores([*rows, *future_rows])


@pytest.mark.parametrize("frauds", [1, 3])
def test_backtest_balances_classes_with_few_fraud_rows(spark, monkeypatch, frauds):
    monkeypatch.setattr(
        validation, "fit_model", mock_fit := Mock(return_value=AMOUNT_MODEL)
    )
    legit_counts = []
    for padding_count in range(0, 800, 100):
        padding = [make_transaction(step=None)] * padding_count
        rows = [
            *padding,
            *[make_transaction(is_fraud=1)] * frauds,
            *[make_transaction()] * 99,
        ]
        backtest(history(spark, rows), [100])
        legit_counts.append(count_classes(mock_fit.call_args.args[0]).legit)
    assert min(legit_counts) >= 1 and np.mean(legit_counts) < frauds + 1.5


def test_class_weighted_forest_detects_fraud_without_undersampling(
    spark, medium_dir, usable_rows
):
    scored_df = experiments.class_weighted_forest(spark, medium_dir)
    assert count_classes(scored_df) == count_classes(usable_rows.where("step >= 504"))
    alert_rates = dict(scored_df.groupBy("is_fraud").avg("fraud_prediction").collect())
    assert alert_rates[1] >= 0.6 and alert_rates[0] <= 0.15


def test_higher_legit_to_fraud_ratio_reduces_false_positives(
    spark, medium_dir, usable_rows
):
    results = sorted(experiments.undersampling_ratio_study(spark, medium_dir).collect())
    train, test = (
        count_classes(usable_rows.where(predicate))
        for predicate in ("step < 504", "step >= 504")
    )
    for row in results:
        fraction = row.legit_per_fraud * train.fraud / train.legit
        assert row.train_fraud_rows == train.fraud
        assert brute_force.is_within_binomial_tolerance(
            row.train_legit_rows, train.legit, fraction
        )
        assert (row.test_legit_rows, row.test_fraud_rows) == (test.legit, test.fraud)
    balanced, _, ten_to_one = results
    assert balanced.tp >= 0.65 * test.fraud and balanced.fp <= 0.2 * test.legit
    assert ten_to_one.fp < balanced.fp


def test_feature_importance_ranks_monetary_features_above_step(spark, medium_dir):
    rows = experiments.trained_feature_importance(spark, medium_dir).collect()
    ranks = {row.feature: row.importance_rank for row in rows}
    assert set(ranks) == set(MODEL_INPUTS) and sorted(ranks.values()) == list(
        range(1, 10)
    )
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert max(ranks["amount"], ranks["new_balance_orig"]) < ranks["step"]


def test_boosted_challenger_meets_min_auc_on_holdout(spark, medium_dir):
    rows = experiments.boosted_challenger(spark, medium_dir).collect()
    live_df = inputs.scored_history(spark, medium_dir).where("step >= 504")
    live_scores = dict(live_df.select("row_id", "fraud_probability").collect())
    assert {row.row_id: row.live_probability for row in rows} == live_scores
    assert all(0 <= row.boosted_probability <= 1 for row in rows)
    assert brute_force.compute_roc_auc(rows, "boosted_probability") >= 0.8


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_logistic_baseline_matches_reference_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    pdf = usable(inputs.history(spark, data_dir)).toPandas()
    features = pdf[list(NUMERIC_INPUTS)].astype(float)
    for name in ("txn_type", "from_to"):
        for value in pdf[name].dropna().unique():
            features[f"{name}={value}"] = (pdf[name] == value).astype(float)
    standardised = ((features - features.mean()) / features.std()).to_numpy()
    solution = brute_force.fit_logistic_regression(
        standardised, pdf.is_fraud.to_numpy(), penalty=0.005
    )

    fitted = {
        row.term: row
        for row in experiments.logistic_baseline(spark, data_dir).collect()
    }
    weights = {term: row.weight for term, row in fitted.items()}
    assert weights == pytest.approx(
        dict(zip(["intercept", *features], solution)), abs=1e-4
    )
    for term, values in features.items():
        assert fitted[term][1:3] == pytest.approx(
            (values.mean(), values.std()), rel=1e-9
        )


def test_logistic_baseline_handles_degenerate_training_data(spark):
    assert fit_logistic_baseline(history(spark, [])) == []
    assert (
        fit_logistic_baseline(
            history(spark, [make_transaction(), make_transaction(step=3)])
        )
        == []
    )
    constant_feature_rows = [
        make_transaction(),
        make_transaction(),
        make_transaction(is_fraud=1),
    ]
    (intercept,) = fit_logistic_baseline(history(spark, constant_feature_rows))
    assert intercept.weight == pytest.approx(np.log(1 / 2))


def test_recalibration_maximises_likelihood(spark, medium_dir):
    scored_df = inputs.scored_history(spark, medium_dir).select(
        "fraud_probability", "is_fraud"
    )
    scores, labels = np.array(scored_df.collect()).T
    report = experiments.probability_recalibration(spark, medium_dir).first()
    solution = brute_force.fit_logistic_regression(scores, labels)
    assert (report.intercept, report.slope) == pytest.approx(solution, rel=1e-9)
    assert report.row_count == len(labels)
    assert report.mean_after == pytest.approx(labels.mean(), rel=1e-9)
    assert report.brier_before == pytest.approx(np.mean((scores - labels) ** 2))
    assert report.brier_after < report.brier_before


def test_recalibration_converges_on_highly_skewed_scores(spark):
    rare_rows = [(0.9, 1)] * 99 + [(0.9, 0), (0.1, 1)]
    common_df = spark.range(2_000_000).selectExpr("0.1D", "0")
    scored_df = create_small_df(
        spark, rare_rows, "fraud_probability double, is_fraud int"
    ).union(common_df)
    report = recalibrate(scored_df).first()
    logits = [report.intercept + report.slope * score for score in (0.1, 0.9)]
    assert logits == pytest.approx(np.log([1 / 2_000_000, 99]), rel=1e-9)


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([], id="no rows"),
        pytest.param([(0.2, 0), (0.7, 0)], id="one class"),
        pytest.param([(0.2, 0), (0.7, 1)], id="separated"),
        pytest.param([(0.2, 1), (0.5, 1), (0.5, 0), (0.7, 0)], id="only touching"),
        pytest.param([(0.5, 1), (0.5, 0)], id="one score"),
    ],
)
def test_recalibration_returns_null_fit_without_unique_optimum(spark, rows):
    report = recalibrate(
        create_small_df(spark, rows, "fraud_probability double, is_fraud int")
    ).first()
    assert report.row_count == len(rows)
    assert {report.intercept, report.slope, report.mean_after, report.brier_after} == {
        None
    }
    assert (report.mean_before is None) == (not rows)
