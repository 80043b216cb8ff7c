"""Stateless per-transaction features, computed identically in batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    floor,
    lit,
    raise_error,
    when,
)

from txnscore.schema import FIELDS, MONEY_INPUTS

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def party_kind(col_name: str) -> Column:
    """Return C (customer) or M (merchant) if the name contains it, else null. C takes precedence."""
    return expr(
        f"if(contains({col_name}, 'C'), 'C', if(contains({col_name}, 'M'), 'M', NULL))"
    )


def party_pair() -> Column:
    """Return the sender and receiver kinds as CC, CM, MC or MM, or null if either is unknown."""
    return concat(party_kind("name_orig"), party_kind("name_dest"))


def hour_of_day() -> Column:
    """Return the hour of day. A negative step keeps its sign for compatibility with saved models."""
    return col("step") % HOURS_PER_DAY


def day_no() -> Column:
    """Return the zero-based day number of the step."""
    return floor(col("step") / HOURS_PER_DAY).cast("int")


def log_date() -> Column:
    """Return the UTC date of ``logged_at``, regardless of the session time zone."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds(logged_at) / {SECONDS_PER_DAY})))"
    )


def log_order_key() -> Column:
    """Pack ``logged_at`` then ``msg_id`` into a numeric key. A struct would force sort aggregation."""
    micros = "cast(unix_micros(logged_at) AS decimal(18))"
    return expr(f"{micros} * {10**20}BD + coalesce(msg_id, 0)")


def transaction_digest() -> Column:
    """Return the SHA-256 of the ten fields. Numbers are hashed by value, so 0.0 and -0.0 match."""
    field_exprs = (
        f"{name} + 0D AS {name}" if sql_type == "double" else name
        for name, _, sql_type in FIELDS
    )
    json_expr = (
        f"to_json(struct({', '.join(field_exprs)}), map('ignoreNullFields', 'true'))"
    )
    return expr(f"unhex(sha2({json_expr}, 256))")


def required_msg_id(action: str) -> Column:
    """Return ``msg_id``, failing the job if it is null, as it is for lines read from a file."""
    missing_id_error = raise_error(f"Messages cannot be {action} without a msg_id")
    return coalesce("msg_id", missing_id_error).alias("msg_id")


def label() -> Column:
    """Cast ``is_fraud`` to the double label that classifiers expect."""
    return col("is_fraud").try_cast("double")


def is_fraud() -> Column:
    """Return whether the row is labelled as fraud."""
    return expr("is_fraud = 1")


def is_legit() -> Column:
    """Return whether the row is labelled as legitimate."""
    return expr("is_fraud = 0")


def is_labelled() -> Column:
    """Return whether the row has a valid class label (0 or 1)."""
    return expr("is_fraud IN (0, 1)")


def all_non_missing(*numeric_cols: str) -> Column:
    """Return whether none of the given numeric columns is null or NaN."""
    return expr(
        " AND ".join(
            f"{name} IS NOT NULL AND NOT isnan({name})" for name in numeric_cols
        )
    )


def is_complete() -> Column:
    """Return whether all numeric model inputs are present."""
    return all_non_missing("step", *MONEY_INPUTS)


def amount_or_null() -> Column:
    """Return the amount with NaN replaced by null, so that sums skip it."""
    return expr("nanvl(amount, NULL)")


def sum_amount_where(condition: Column) -> Column:
    """Sum the non-missing amounts of rows matching ``condition``, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, amount_or_null())), lit(0.0))


def balance_discrepancy(side: str) -> Column:
    """Return the absolute balance change of ``side`` ("orig" or "dest") minus the absolute amount."""
    old_col = f"old_balance_{side}"
    new_col = f"new_balance_{side}"
    discrepancy = expr(f"round(abs({new_col} - {old_col}) - abs(amount), 2)")
    return when(all_non_missing(old_col, new_col, "amount"), discrepancy)


def is_sender_drained() -> Column:
    """Return whether the sender's balance went from positive to zero."""
    drained = expr("old_balance_orig > 0 AND new_balance_orig = 0")
    return when(all_non_missing("old_balance_orig", "new_balance_orig"), drained)


def is_receiver_balance_unreported() -> Column:
    """Return whether both receiver balances are zero despite a non-zero amount."""
    unreported = expr("old_balance_dest = 0 AND new_balance_dest = 0 AND amount != 0")
    return when(
        all_non_missing("old_balance_dest", "new_balance_dest", "amount"), unreported
    )
