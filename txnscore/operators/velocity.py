"""Velocity features from the prior activity of each transaction's accounts.

A window partitioned by account needs only one shuffle, but sends all rows of a hot account to a
single task. Hot accounts are therefore salted: their rows contribute nothing to the window sums,
and their hourly subtotals are replicated to every salt bucket (``lane``) and summed instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from txnscore.functions.features import HOURS_PER_DAY, amount_or_null
from txnscore.operators.skew import plan_salting

_SIDES = {"sender": "name_orig", "receiver": "name_dest"}


def account_velocity(
    history: DataFrame, lookback_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Compute sender and receiver counts and amounts over ``lookback_hours`` for each ``row_id``.

    The current hour is excluded. A side's columns are null if the step or its account name is null.
    """
    df = payments = _payments(history)
    for side, account_col in _SIDES.items():
        window = (
            Window.partitionBy(account_col, "lane")
            .orderBy("step")
            .rangeBetween(-lookback_hours, -1)
        )
        totals = {
            f"{side}_count": zeroifnull(F.sum("added_count").over(window)),
            f"{side}_amount": zeroifnull(F.sum("added_amount").over(window)),
        }
        df = _with_salted_window_sums(df, payments, [account_col], totals).drop(
            account_col
        )
    return df.drop("step", "amount")


def payee_familiarity(history: DataFrame) -> DataFrame:
    """Aggregate each ``row_id``'s payments from its sender to its receiver in all earlier hours.

    For a new payee, ``earlier_count`` is 0 and ``hours_since_last`` is null. All three columns
    are null if the step or either account name is null.
    """
    payments = _payments(history)
    pair_keys = list(_SIDES.values())
    window = Window.partitionBy(*pair_keys, "lane").orderBy("step")
    window = window.rangeBetween(Window.unboundedPreceding, -1)
    features = {
        "earlier_count": zeroifnull(F.sum("added_count").over(window)),
        "earlier_amount": zeroifnull(F.sum("added_amount").over(window)),
        "hours_since_last": col("step") - F.max("step").over(window),
    }
    return _with_salted_window_sums(payments, payments, pair_keys, features).select(
        "row_id", *features
    )


def _payments(history: DataFrame) -> DataFrame:
    step = col("step").cast("bigint")
    return history.select(
        "row_id", step, amount_or_null().alias("amount"), *_SIDES.values()
    )


def _with_salted_window_sums(
    df: DataFrame,
    payments: DataFrame,
    keys: Sequence[str],
    window_exprs: dict[str, Column],
) -> DataFrame:
    """Add window sums of ``added_count`` and ``added_amount`` by ``keys`` and ``lane``.

    Subtotals come from ``payments``, which holds the same rows as ``df`` before any shuffle.
    """
    salt_plan = plan_salting(payments, keys)
    has_keys_and_step = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in (*keys, "step"))
    )
    subtotals = (
        payments.filter(has_keys_and_step & salt_plan.is_busy)
        .groupBy(*keys, "step")
        .agg(count("*").alias("added_count"), F.sum("amount").alias("added_amount"))
        .withColumn("lane", salt_plan.every())
    )
    contributes_directly = has_keys_and_step & ~salt_plan.is_busy
    helper_cols = {
        "lane": salt_plan.one("row_id"),
        "added_count": when(contributes_directly, 1),
        "added_amount": when(contributes_directly, col("amount")),
    }
    return (
        df.withColumns(helper_cols)
        .unionByName(subtotals, allowMissingColumns=True)
        .withColumns(
            {name: when(has_keys_and_step, expr) for name, expr in window_exprs.items()}
        )
        .filter("row_id IS NOT NULL")
        .drop(*helper_cols)
    )
