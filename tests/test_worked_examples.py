"""Check the reports against hand-calculated results for six transactions and three messages.

The live model scores amounts up to 100 as 0.1, up to 300 as 0.6, and above 300 as 0.9. The
candidate model alerts only above 300.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from math import log, sqrt

import pytest
from pytest import approx

from tests.builders import (
    AMOUNT_MODEL,
    message,
    to_history_rows,
    payload,
    make_transaction,
    write_data_folder,
)
from txnscore.model.forest import Node, Tree
from txnscore.plans.listing import all_queries

LIVE_NODES = (
    Node(1, 0.5, 1, 2, 14.0, 16.0),
    Node.leaf(9.0, 1.0),
    Node(1, 1.5, 3, 4, 5.0, 15.0),
    Node.leaf(4.0, 6.0),
    Node.leaf(1.0, 9.0),
)
CANDIDATE_NODES = Node(1, 1.5, 1, 2, 5.0, 5.0), Node.leaf(4.0, 1.0), Node.leaf(1.0, 4.0)

# Live scores: frauds 0.9, 0.6 and 0.1; legit rows 0.6, 0.1 and 0.1.
HISTORY = [
    make_transaction(
        amount=400.0, is_fraud=1, step=1, txn_type="TRANSFER", is_flagged_fraud=1
    ),
    make_transaction(amount=200.0, is_fraud=1, step=1, txn_type="TRANSFER"),
    make_transaction(amount=30.0, is_fraud=1, step=145),
    make_transaction(amount=150.0, step=145),
    make_transaction(amount=0.0, step=169),
    make_transaction(amount=-30.0, step=169, name_dest="C3"),
]
TRAFFIC = [
    make_transaction(amount=500.0, step=744),
    make_transaction(amount=250.0, step=740, txn_type="DEBIT"),
    make_transaction(amount=-1.0, step=768),
]
FIRST_DAY = date(2024, 4, 1)
SECOND_DAY = date(2024, 4, 2)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory) -> Callable[..., dict]:
    """Return a query runner that maps each row's first ``num_keys`` columns to the rest."""
    models = [
        replace(AMOUNT_MODEL, trees=(Tree(0, LIVE_NODES),)),
        replace(AMOUNT_MODEL, name="candidate", trees=(Tree(1, CANDIDATE_NODES),)),
    ]
    messages = list(map(message, (0, 3, 4), TRAFFIC, (0, 30, 1440)))
    tables = {"txn_history": to_history_rows(HISTORY), "raw_transactions": messages}
    folder = write_data_folder(tmp_path_factory.mktemp("worked"), models, **tables)

    def run_query(name: str, num_keys: int = 1) -> dict:
        rows = all_queries()[name](spark, folder).collect()
        return {
            row[0] if num_keys == 1 else row[:num_keys]: row[num_keys:] for row in rows
        }

    return run_query


def test_ranking_quality(report):
    concordant_pairs = 3 + 2.5 + 1
    precision_sum = 1 + 2 / 3 + 3 / 6
    assert report("ranking_quality")["live"] == approx(
        (3, 3, concordant_pairs / 9, precision_sum / 3)
    )


def test_gains_by_percentile(report):
    rows = report("gains_by_percentile")
    assert sorted(rows) == [1, 17, 34, 51, 67, 84]
    assert rows[17] == approx((1, 1, 0.6, 2 / 3, 2))
    assert rows[34] == approx((1, 0, 0.6, 2 / 3, 4 / 3))
    assert rows[84] == approx((1, 0, 0.1, 1, 1))


def test_threshold_sweep(report):
    rows = report("threshold_sweep")
    assert rows[9] == approx((3, 3, 0, 0, 1 / 2, 1, 630, 120))
    assert rows[10] == rows[59] == approx((2, 1, 2, 1, 2 / 3, 2 / 3, 600, 150))
    assert rows[60] == approx((1, 0, 3, 2, 1, 1 / 3, 400, 0))
    assert rows[90] == rows[100] == (0, 0, 3, 3, None, 0, 0, 0)


def test_calibration_bins(report):
    rows = report("calibration_bins")
    assert rows[0] == (0, 0, None, None, None)
    assert rows[1] == approx((3, 1, 0.1, 1 / 3, (0.81 + 0.01 + 0.01) / 3))
    assert rows[6] == approx((2, 1, 0.6, 1 / 2, (0.16 + 0.36) / 2))


def test_segment_confusion(report):
    assert report("segment_confusion", num_keys=3) == {
        (0, None, None): (2, 1, 2, 1, 2 / 3, 30),
        (1, "TRANSFER", None): (2, 0, 0, 0, 1, 0),
        (2, "TRANSFER", "CM"): (2, 0, 0, 0, 1, 0),
        (1, "PAYMENT", None): (0, 1, 2, 1, 0, 30),
        (2, "PAYMENT", "CM"): (0, 1, 1, 1, 0, 30),
        (2, "PAYMENT", "CC"): (0, 0, 1, 0, None, 0),
    }


def test_daily_model_quality(report):
    rows = report("daily_model_quality", num_keys=2)
    assert rows["live", 0] == (2, 0, 0, 0, 1, 1)
    assert rows["live", 6] == (0, 1, 0, 1, 2 / 3, 2 / 3)
    assert rows["live", 7] == (0, 0, 2, 0, 0, 0)
    assert rows["candidate", 7] == (0, 0, 2, 0, None, 0)


def test_flag_versus_model(report):
    assert report("flag_versus_model", num_keys=2) == {
        (True, True): (1, 1, 400, 1 / 3),
        (True, False): (0, 0, 0, 0),
        (False, True): (2, 1, 200, 1 / 3),
        (False, False): (3, 1, 30, 1 / 3),
    }


def test_candidate_versus_live(report):
    assert report("candidate_versus_live") == {
        1: ("TRANSFER", 200, 1, 0.6, 0.2, "newly_missed"),
        3: ("PAYMENT", 150, 0, 0.6, 0.2, "cleared_false_alert"),
    }


def test_leaf_refresh(report):
    assert report("leaf_refresh", num_keys=2) == {
        (0, 1): (2, 1, 0.1, 1 / 3),
        (0, 3): (1, 1, 0.6, 1 / 2),
        (0, 4): (0, 1, 0.9, 1),
    }


def test_alert_explanations(report):
    rows = report("alert_explanations", num_keys=2)
    base_score = 16 / 30
    assert len(rows) == 2 * 9
    assert rows.pop((0, "amount")) == approx((0.9 - base_score, base_score, 0.9))
    assert rows.pop((3, "amount")) == approx((0.6 - base_score, base_score, 0.6))
    assert {contribution for contribution, *_ in rows.values()} == {0}


def test_history_profile(report):
    rows = report("history_profile", num_keys=2)
    stddev = sqrt((110**2 + 40**2 + 70**2) / 2)
    assert rows["legit", "amount"] == approx((3, 0, 0, 1, 1, -30, 150, 40, stddev))
    assert rows["fraud", "hour_of_day"] == (3, 0, 0, 0, 0, 1, 1, 1, 0)
    assert len(rows) == 2 * 7


def test_fraud_rate_cube(report):
    rows = report("fraud_rate_cube", num_keys=4)
    assert rows[7, None, None, None] == rows[6, None, None, 1] == (6, 3, 1 / 2, 630)
    assert rows[5, None, "CM", None] == (5, 3, 3 / 5, 630)
    assert rows[0, "PAYMENT", "CM", 1] == (3, 1, 1 / 3, 30)
    assert len(rows) == 2 * (3 + 2 + 2 + 1)


def test_model_input_coverage(report):
    rows = report("model_input_coverage", num_keys=2)
    assert rows["live", "amount"] == (3, 1, 2, 0, 1)
    assert rows["live", "txn_type"] == (3, 0, 0, 1, 1 / 3)
    assert rows["live", "from_to"] == (3, 0, 0, 0, 0)


def test_feature_drift(report):
    def psi_term(daily_share: float, baseline_share: float) -> float:
        return (daily_share - baseline_share) * log(daily_share / baseline_share)

    rows = report("feature_drift", num_keys=2)
    epsilon = 0.0001
    type_psi = (
        psi_term(1 / 2, 4 / 6) + psi_term(epsilon, 2 / 6) + psi_term(1 / 2, epsilon)
    )
    assert rows[FIRST_DAY, "txn_type"] == approx((2, type_psi))
    # Each historical amount has its own bin. 250 falls in the bin of 400, and 500 in the overflow bin.
    amount_psi = (
        5 * psi_term(epsilon, 1 / 6) + psi_term(1 / 2, 1 / 6) + psi_term(1 / 2, epsilon)
    )
    assert rows[FIRST_DAY, "amount"] == approx((2, amount_psi))
    assert rows[SECOND_DAY, "old_balance_orig"] == approx((1, 0))


def test_score_drift(report):
    rows = report("score_drift")
    assert rows[FIRST_DAY] == approx((2, 1, 0.75, 1 / 2, 1 / 2))
    assert rows[SECOND_DAY] == approx((1, 0, 0.1, 1 / 2, 1 / 2))


def test_topic_partition_health(report):
    first_size, second_size, third_size = (len(payload(fields)) for fields in TRAFFIC)
    assert report("topic_partition_health", num_keys=2) == {
        (FIRST_DAY, 0): (2, first_size + second_size, 0, 2, 1, 4, 1),
        (SECOND_DAY, 1): (1, third_size, 2, 2, 0, 0, 1),
    }
