"""Tests for class balancing and train/test splitting."""

from collections import Counter

import pytest

from tests.brute_force import is_within_binomial_tolerance
from tests.builders import history, make_transaction
from txnscore.operators.sampling import balance_classes, count_classes, with_split
from txnscore.plans import inputs
from txnscore.plans.intake.preparation import train_test_split, undersample_legit


def labelled(spark, labels):
    return history(spark, [make_transaction(is_fraud=label) for label in labels])


@pytest.mark.parametrize(
    "labels, kept",
    [
        pytest.param([0, 0, None, 2], [0, 1, 2, 3], id="no frauds"),
        pytest.param([1, None], [0, 1], id="no legit rows"),
        pytest.param([0, 1, None, 2, -1], [0, 1], id="equal classes"),
        pytest.param([1, 1, 1, 0], [0, 1, 2, 3], id="more frauds"),
        pytest.param([], [], id="no rows"),
    ],
)
def test_balancing_without_a_legit_majority(spark, labels, kept):
    assert (
        sorted(row.row_id for row in balance_classes(labelled(spark, labels)).collect())
        == kept
    )


@pytest.mark.parametrize("ratio", [1, 5])
def test_balancing_and_splitting_are_independent_with_same_seed(spark, ratio):
    labelled_df = labelled(spark, [1] * 1000 + [0] * 20_000)
    split_df = with_split(balance_classes(labelled_df, ratio))
    class_counts = count_classes(split_df)
    test_counts = count_classes(split_df.filter("split_name = 'test'"))
    assert class_counts.fraud == 1000
    assert is_within_binomial_tolerance(class_counts.legit, 20_000, ratio / 20)
    assert is_within_binomial_tolerance(test_counts.legit, class_counts.legit, 0.2)
    assert is_within_binomial_tolerance(test_counts.fraud, class_counts.fraud, 0.2)


def test_sampling_depends_on_seed_not_partitioning(spark):
    labelled_df = labelled(spark, [1] * 100 + [0] * 900)

    def sample_rows(df, seed):
        return set(with_split(balance_classes(df, seed=seed), seed=seed).collect())

    assert (
        sample_rows(labelled_df.coalesce(1), 42)
        == sample_rows(labelled_df.repartition(7), 42)
        != sample_rows(labelled_df, 43)
    )


def test_undersampling_rate_is_uniform_across_transaction_types(spark, medium_dir):
    history_df = inputs.history(spark, medium_dir)
    class_counts = count_classes(history_df)
    sampled_rows = undersample_legit(spark, medium_dir).collect()
    assert len({row.row_id for row in sampled_rows}) == len(sampled_rows)
    assert sum(row.label for row in sampled_rows) == class_counts.fraud
    sampled_legit_counts = Counter(
        row.txn_type for row in sampled_rows if row.label == 0
    )
    for txn_type, count in (
        history_df.filter("is_fraud = 0").groupBy("txn_type").count().collect()
    ):
        assert is_within_binomial_tolerance(
            sampled_legit_counts[txn_type],
            count,
            class_counts.fraud / class_counts.legit,
        )


def test_each_row_is_assigned_to_one_split_regardless_of_label(spark, medium_dir):
    split_rows = train_test_split(spark, medium_dir).collect()
    assert (
        len({row.row_id for row in split_rows})
        == inputs.history(spark, medium_dir).count()
    )
    assert {row.split_name for row in split_rows} == {"train", "test"}
    test_counts = Counter(
        row.is_fraud for row in split_rows if row.split_name == "test"
    )
    for label, count in Counter(row.is_fraud for row in split_rows).items():
        assert is_within_binomial_tolerance(test_counts[label], count, 0.2)
