"""Matches transfers to subsequent cash-outs of the same amount from the receiving account."""

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, unix_micros

from txnscore.functions.features import required_msg_id
from txnscore.model.forest import FraudModel
from txnscore.model.scoring import score
from txnscore.operators.joins import lookup_join
from txnscore.workspace import materialize_with_size

PAIRING_KEYS = ["account_name", "amount", "period"]

# Target legs per salt bucket. Each join key's transfers and cash-outs are salted separately.
LEGS_PER_SALT_BUCKET = 500


def cashout_legs(
    transactions: DataFrame, model: FraudModel, max_delay: timedelta
) -> DataFrame:
    """Score transfers and cash-outs, and key each by the intermediary account.

    The join key is account, amount and ``period``, a time bucket of length ``max_delay``. Each
    transfer is also emitted for the next period so that it can match across the boundary.
    """
    period = (
        f"floor(unix_seconds(logged_at) / {max(1, ceil(max_delay.total_seconds()))})"
    )
    scored = score(transactions.filter("txn_type IN ('TRANSFER', 'CASH_OUT')"), model)
    return scored.withColumn("msg_id", required_msg_id("paired")).selectExpr(
        "msg_id",
        "logged_at",
        "if(txn_type = 'TRANSFER', 'transfer', 'cashout') AS kind",
        "if(txn_type = 'TRANSFER', name_dest, name_orig) AS account_name",
        "amount",
        "fraud_probability AS probability",
        f"explode(sequence({period}, {period} + int(txn_type = 'TRANSFER'))) AS period",
    )


def new_cashout_pairs(
    legs: DataFrame, max_delay: timedelta, scratch_dir: str | None = None
) -> DataFrame:
    """Pair each transfer with every matching cash-out at most ``max_delay`` later.

    Only pairs in which at least one leg has ``is_new`` set are returned. Legs are counted per join
    key first, which drops unmatched keys however skewed they are. Keys that are hot on both sides
    are salted on both sides to spread the join across tasks.
    """
    bucket_counts = (
        expr(
            f"int(ceil(count_if(kind = '{kind}') / {LEGS_PER_SALT_BUCKET})) AS {kind}_lanes"
        )
        for kind in ("transfer", "cashout")
    )
    key_stats = legs.groupBy(*PAIRING_KEYS).agg(
        *bucket_counts, bool_or("is_new").alias("has_new")
    )
    key_stats = materialize_with_size(
        key_stats.filter("has_new AND transfer_lanes > 0 AND cashout_lanes > 0"),
        scratch_dir,
    )
    matched = lookup_join(legs, key_stats, PAIRING_KEYS, "inner")
    transfers = _salt_legs(matched, "transfer", other="cashout")
    cashouts = _salt_legs(matched, "cashout", other="transfer")
    delay = unix_micros("cashout_logged_at") - unix_micros("transfer_logged_at")
    return (
        transfers.join(
            cashouts.hint("merge"), [*PAIRING_KEYS, "transfer_lane", "cashout_lane"]
        )
        .filter(delay.between(0, max_delay // timedelta(microseconds=1)))
        .filter("transfer_is_new OR cashout_is_new")
        .select(
            "transfer_msg_id",
            "cashout_msg_id",
            "account_name",
            "amount",
            "transfer_probability",
            "cashout_probability",
        )
    )


def _salt_legs(legs: DataFrame, kind: str, other: str) -> DataFrame:
    """Salt the legs of one ``kind`` and replicate them across the ``other`` side's salt buckets."""
    return legs.filter(col("kind") == kind).selectExpr(
        *PAIRING_KEYS,
        f"pmod(hash(msg_id), {kind}_lanes) AS {kind}_lane",
        f"explode(sequence(0, {other}_lanes - 1)) AS {other}_lane",
        *(
            f"{name} AS {kind}_{name}"
            for name in ("msg_id", "logged_at", "probability", "is_new")
        ),
    )
