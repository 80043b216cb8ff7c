"""Alert ranking and account summaries for analyst review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    row_number,
    when,
)

from txnscore.functions.features import (
    HOURS_PER_DAY,
    sum_amount_where,
    is_fraud,
    amount_or_null,
    log_date,
)
from txnscore.functions.metrics import is_alert, sums

# Expected loss is rounded to this many decimals for ranking. Ties go to the earlier message.
_LOSS_DECIMALS = 4


def review_queue(scored: DataFrame, queue_size: int) -> DataFrame:
    """Return each day's top alerts by ``expected_loss``, numbered by ``queue_pos``.

    Spark applies the limit within each task before the shuffle, so even a high-volume day shuffles
    at most ``queue_size`` rows per task.
    """
    loss_desc = F.round("expected_loss", _LOSS_DECIMALS).desc()
    day_window = Window.partitionBy("log_date").orderBy(loss_desc, "msg_id")
    return (
        scored.filter(is_alert())
        .withColumn("log_date", log_date())
        .withColumn("expected_loss", expr("fraud_probability * amount"))
        .withColumn("queue_pos", row_number().over(day_window))
        .filter(col("queue_pos") <= queue_size)
    )


def summarise_receivers(history: DataFrame) -> DataFrame:
    """Count the transactions and frauds received by each account."""
    return history.groupBy("name_dest").agg(
        count("*").alias("receiver_rows"), count_if(is_fraud()).alias("receiver_frauds")
    )


def find_pass_through_accounts(
    history: DataFrame, tolerance: float = 0.05, window_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Return one row per possible money mule account, with its pass-through count and amounts.

    Account activity is split into sessions: incoming transfers, then outgoing transfers or
    cash-outs until the next receipt. A session is a pass-through if its outflow within
    ``window_hours`` steps of the first receipt matches its inflow within the relative
    ``tolerance``. Unlike matching individual amounts, this handles split payments and commissions.
    Window functions run over hourly subtotals only, regardless of an account's volume.
    """
    transactions = history.filter(
        "txn_type IN ('TRANSFER', 'CASH_OUT') AND name_orig != name_dest AND step IS NOT NULL"
    ).filter(amount_or_null() > 0)
    hourly_totals = (
        transactions.selectExpr(
            "*", "stack(2, name_orig, true, name_dest, false) AS (account_name, sent)"
        )
        .filter("sent OR txn_type = 'TRANSFER'")
        .groupBy("account_name", col("step").cast("bigint").alias("step"), "sent")
        .agg(*sums("amount"), count_if(is_fraud() & ~col("sent")).alias("frauds"))
    )
    window = Window.partitionBy("account_name").orderBy("step", "sent")
    step = col("step")
    continues_session = ~lag("sent").over(window) & (
        step - lag(step).over(window) <= window_hours
    )
    starts_session = ~col("sent") & ~coalesce(continues_session, lit(False))
    total_cols = "received_amount", "forwarded_amount", "frauds_received"
    return (
        hourly_totals.withColumn("opened", when(starts_session, step))
        .withColumn("opened", F.max("opened").over(window))
        .groupBy("account_name", "opened")
        .agg(
            sum_amount_where(~col("sent")).alias("received_amount"),
            sum_amount_where(expr(f"sent AND step - opened <= {window_hours}")).alias(
                "forwarded_amount"
            ),
            F.sum("frauds").alias("frauds_received"),
        )
        .filter(
            expr("abs(try_divide(forwarded_amount, received_amount) - 1)") <= tolerance
        )
        .groupBy("account_name")
        .agg(count("*").alias("pass_through_count"), *sums(*total_cols))
    )
