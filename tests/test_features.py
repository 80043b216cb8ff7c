"""Tests for per-transaction features and the row filters that jobs apply."""

import math

import pytest

from tests.builders import history, make_transaction
from txnscore.functions import features
from txnscore.operators import transactions
from txnscore.schema import MONEY_INPUTS


def values(spark, rows, column):
    return [
        value
        for (value,) in history(spark, rows).orderBy("row_id").select(column).collect()
    ]


def test_party_pair_matches_uppercase_at_any_position_and_prefers_customer(spark):
    expected = {
        ("C1", "C2"): "CC",
        ("C1", "M2"): "CM",
        ("M1", "C2"): "MC",
        ("M1", "M2"): "MM",
        ("MC1", "M2"): "CM",
        ("M1", "MC2"): "MC",
        ("1C", "2M"): "CM",
        ("c1", "C2"): None,
        ("\N{CYRILLIC CAPITAL LETTER ES}1", "C2"): None,
        ("C1", ""): None,
        (None, "C2"): None,
    }
    rows = [
        make_transaction(name_orig=sender, name_dest=receiver)
        for sender, receiver in expected
    ]
    assert values(spark, rows, "from_to") == list(expected.values())


def test_hour_preserves_step_sign_and_day_is_floored(spark):
    rows = [make_transaction(step=step) for step in (1, 23, 24, 25, 0, -1, -25, None)]
    assert values(spark, rows, "hour_of_day") == [1, 23, 0, 1, 0, -1, -1, None]
    assert values(spark, rows, features.day_no()) == [0, 0, 1, 1, 0, -1, -2, None]


def test_label_preserves_non_binary_values(spark):
    rows = [make_transaction(is_fraud=value) for value in (0, 1, 2, -1, None)]
    assert values(spark, rows, features.label()) == [0.0, 1.0, 2.0, -1.0, None]


def test_is_complete_rejects_null_or_nan_numerics_but_allows_infinity(spark):
    incomplete = [
        make_transaction(**{name: missing})
        for name in MONEY_INPUTS
        for missing in (None, math.nan)
    ]
    complete = [
        make_transaction(amount=math.inf),
        make_transaction(txn_type=None, is_flagged_fraud=None),
    ]
    flags = values(
        spark,
        [make_transaction(step=None), *incomplete, *complete],
        features.is_complete(),
    )
    assert flags == [False] * 11 + [True] * 2


@pytest.mark.parametrize(
    "keep, row_ids",
    [
        (transactions.complete, [0, 1, 2]),
        (transactions.usable, [0, 1]),
        (transactions.with_known_parties, [0, 2, 3]),
        (transactions.scorable, [0, 2]),
    ],
)
def test_filters_keep_expected_rows(spark, keep, row_ids):
    overrides = [{}, {"name_dest": "nobody"}, {"is_fraud": 2}, {"amount": None}]
    df = history(spark, [make_transaction(**override) for override in overrides])
    assert sorted(row.row_id for row in keep(df).collect()) == row_ids


def test_balance_discrepancy_ignores_direction_and_rounds_half_away_from_zero(spark):
    rows = [
        make_transaction(old_balance_orig=100.0, new_balance_orig=balance, amount=40.0)
        for balance in (60.0, 140.0, 59.875, 60.125, math.nan, None)
    ]
    assert values(spark, rows, features.balance_discrepancy("orig")) == [
        0,
        0,
        0.13,
        -0.13,
        None,
        None,
    ]


def test_sender_drained_flag_is_null_if_any_input_is_null_or_nan(spark):
    balances = [(5.0, 0.0), (0.0, 0.0), (0.0, None), (math.nan, 3.0)]
    rows = [
        make_transaction(old_balance_orig=old, new_balance_orig=new)
        for old, new in balances
    ]
    assert values(spark, rows, features.is_sender_drained()) == [
        True,
        False,
        None,
        None,
    ]
