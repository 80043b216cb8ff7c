"""Reconciliation of messages with their late-arriving labels.

Only labels of 0 or 1 are valid. A message's *verdict* is its most recently confirmed valid label,
with ties going to 1.

Messages and labels can arrive in any order, so each micro-batch is computed as a delta: rows with
``sign`` 1 hold the current state of the affected messages, and rows with ``sign`` -1 retract their
previous state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from txnscore.frames import union_all
from txnscore.functions.features import SECONDS_PER_DAY, SECONDS_PER_HOUR, log_date
from txnscore.functions.metrics import confusion_counts, sums
from txnscore.operators.joins import lookup_join
from txnscore.operators.ranking import with_running_totals
from txnscore.workspace import materialize_with_size, materialize

DELAYS_IN_HOURS = (1, 6, 24, 72, 168, 720, None)


def label_rank() -> Column:
    """Encode a valid label as a sortable integer, so that the maximum gives the verdict."""
    return expr("unix_micros(confirmed_at) * 2 + is_fraud")


def decode_label_rank(rank_col: str) -> dict[str, Column]:
    """Decode a ``label_rank`` column into ``is_fraud`` and ``confirmed_at``."""
    return {
        "is_fraud": expr(f"int({rank_col} & 1)"),
        "confirmed_at": expr(f"timestamp_micros(shiftright({rank_col}, 1))"),
    }


def signed_labels(events: DataFrame, scratch_dir: str) -> DataFrame:
    """Join each message to each of its labels and to a null label, and add ``sign``.

    Each event is a message (``logged_at`` is set) or a valid label, and has an ``is_new`` flag.
    """
    message_cols = "logged_at", "name_dest", "fraud_prediction"
    messages = materialize_with_size(
        events.filter("logged_at IS NOT NULL")
        .groupBy("msg_id")
        .agg(
            F.min(struct(col("is_new").alias("message_is_new"), *message_cols)).alias(
                "first"
            )
        )
        .select("msg_id", "first.*"),
        scratch_dir,
    )
    labels = events.select("msg_id", "confirmed_at", "is_fraud", "is_new")
    signs = expr(
        "explode(if(is_new OR message_is_new, array(1), array(1, -1))) AS sign"
    )
    matched = lookup_join(labels, messages, ["msg_id"], "inner")
    return matched.select("msg_id", *message_cols, "confirmed_at", "is_fraud", signs)


def outcome_changes(
    label_deltas: DataFrame, delays: Sequence[int | None] = DELAYS_IN_HOURS
) -> DataFrame:
    """Compute the change in message counts by outcome per ``log_date`` and ``delay_hours``.

    Each verdict uses the labels confirmed within the delay, or all labels if the delay is null.
    """

    def verdict_within(hours: int | None) -> Column:
        delay_micros = unix_micros("confirmed_at") - unix_micros("logged_at")
        within_delay = (
            lit(True)
            if hours is None
            else delay_micros <= hours * SECONDS_PER_HOUR * 10**6
        )
        latest_rank = F.max(when(within_delay, label_rank())).alias("rank")
        return struct(lit(hours).cast("int").alias("delay_hours"), latest_rank)

    return (
        label_deltas.groupBy(
            "msg_id", "sign", log_date().alias("log_date"), "fraud_prediction"
        )
        .agg(array(*map(verdict_within, delays)).alias("verdicts"))
        .select("*", inline("verdicts"))
        .withColumns(decode_label_rank("rank"))
        .groupBy("log_date", "delay_hours")
        .agg(
            F.sum("sign").alias("message_count"),
            expr("sum(if(is_fraud IS NULL, sign, 0)) AS unlabelled_count"),
            *confusion_counts(weight="sign"),
        )
    )


def known_fraud_changes(label_deltas: DataFrame, scratch_dir: str) -> DataFrame:
    """Compute the ``change`` in known frauds received per ``account``, effective just after ``at``.

    Verdicts are tracked per message and day, and each day's first label retracts the previous day's
    final verdict. This keeps a frequently relabelled message out of a single window partition.
    """
    message_keys = "msg_id", "sign", "account"
    verdicts = materialize(
        label_deltas.filter("confirmed_at IS NOT NULL")
        .withColumns(
            {"account": col("name_dest"), "at": greatest("confirmed_at", "logged_at")}
        )
        .groupBy(*message_keys, "at")
        .agg(F.max(label_rank()).alias("rank"))
        .withColumns(decode_label_rank("rank"))
        .select(*message_keys, "at", "is_fraud", _period(SECONDS_PER_DAY).alias("day")),
        scratch_dir,
    )
    day_window = Window.partitionBy(*message_keys, "day").orderBy("at")
    daily_verdicts = verdicts.groupBy(*message_keys, "day").agg(
        F.min("at").alias("at"), max_by("is_fraud", "at").alias("is_fraud")
    )
    prev_verdict = lag("is_fraud", default=0)
    changes = (
        verdicts.withColumn("change", col("is_fraud") - prev_verdict.over(day_window)),
        daily_verdicts.withColumn(
            "change",
            -prev_verdict.over(Window.partitionBy(*message_keys).orderBy("day")),
        ),
    )
    net_change = expr("sum(sign * change) AS change")
    return (
        union_all(changes)
        .groupBy("account", "at")
        .agg(net_change)
        .filter("change != 0")
    )


def match_watchlist(
    messages: DataFrame, changes: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return messages whose sender or receiver was a known fraud recipient as of ``logged_at``."""
    message_cols = "msg_id", "name_orig", "name_dest"
    count_cols = "sender_frauds", "receiver_frauds"
    parties = messages.selectExpr(
        *message_cols,
        "fraud_probability",
        "logged_at AS at",
        "stack(2, name_orig, true, name_dest, false) AS (account, is_sender)",
    )
    watchlist = materialize_with_size(changes.select("account").distinct(), scratch_dir)
    timeline = (
        lookup_join(parties, watchlist, ["account"], "inner")
        .unionByName(changes, allowMissingColumns=True)
        .withColumn("order", expr("unix_micros(at) * 2 + int(change IS NOT NULL)"))
    )
    hour = _period(SECONDS_PER_HOUR)
    totals = {"frauds": "change"}
    return (
        with_running_totals(timeline, "account", "order", hour, totals, scratch_dir)
        .filter("change IS NULL AND frauds > 0")
        .withColumn("sender_frauds", expr("if(is_sender, frauds, 0)"))
        .withColumn("receiver_frauds", expr("frauds - sender_frauds"))
        .groupBy(*message_cols, "fraud_probability")
        .agg(*sums(*count_cols))
        .select(*message_cols, *count_cols, "fraud_probability")
    )


def _period(seconds: int) -> Column:
    return floor(unix_seconds("at") / seconds)
