"""Tests for the thresholds and account reports used in analyst review, on hand-computed cases."""

from tests.builders import history, get_physical_plan, make_transaction
from txnscore.frames import create_small_df
from txnscore.operators.review import find_pass_through_accounts
from txnscore.operators.thresholds import min_cost_thresholds


def test_threshold_is_selected_on_train_period_and_evaluated_on_test_period(spark):
    rows = [
        ("TRANSFER", 1, 1, 500.0, 0.305),
        ("TRANSFER", 1, 0, 500.0, 0.295),
        ("TRANSFER", 9, 1, 80.0, 0.4),
        ("TRANSFER", 9, 1, 900.0, 0.1),
        (None, 1, 1, 4.0, 0.7),
        (None, 9, 1, -50.0, 0.2),
    ]
    schema = "txn_type string, step int, is_fraud int, amount double, fraud_probability double"
    thresholds_df = min_cost_thresholds(
        create_small_df(spark, rows, schema), 10.0, first_test_step=5
    )
    assert set(thresholds_df.collect()) == {
        ("TRANSFER", 30, 10, 910, 70),
        (None, 70, 4, 0, 0),
    }


def move(txn_type, sender, receiver, amount, step=1, is_fraud=0):
    accounts = {"name_orig": sender, "name_dest": receiver}
    return make_transaction(
        txn_type=txn_type, amount=amount, step=step, is_fraud=is_fraud, **accounts
    )


def test_flags_account_that_splits_and_forwards_funds_within_24_hours(spark):
    receivers = "mule", "slow", "saver", "paid first"
    rows = [
        *(
            move("TRANSFER", "C1", receiver, 1000.0, step=23, is_fraud=1)
            for receiver in receivers
        ),
        move("CASH_OUT", "mule", "agent", 600.0, step=24),
        move("TRANSFER", "mule", "boss", 370.0, step=47),
        move("CASH_OUT", "slow", "agent", 1000.0, step=48),
        move("CASH_OUT", "saver", "agent", 100.0, step=23),
        move("CASH_OUT", "paid first", "agent", 1000.0, step=1),
        move("TRANSFER", "self", "self", 50.0),
    ]
    assert find_pass_through_accounts(history(spark, rows)).collect() == [
        ("mule", 1, 1000, 970, 1)
    ]


def test_each_outflow_matches_one_group_of_inflows(spark):
    inflows = {1: 500.0, 2: 500.0, 5: 80.0, 9: 80.0}
    outflows = {3: 1000.0, 5: 80.0}
    rows = [
        move("TRANSFER", "C1", "mule", amount, step) for step, amount in inflows.items()
    ]
    rows += [
        move("CASH_OUT", "mule", "agent", amount, step)
        for step, amount in outflows.items()
    ]
    accounts_df = find_pass_through_accounts(history(spark, rows))
    plan = get_physical_plan(accounts_df)
    assert plan.rindex("Exchange") < plan.rindex("partial_sum")
    assert accounts_df.collect() == [("mule", 2, 1080, 1080, 0)]
