"""Alert threshold sweeps over every integer percentage, on scored and labelled rows.

Rows are pre-aggregated by the number of thresholds they exceed, and only those aggregates are
exploded per threshold. The history is therefore scanned once and never replicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct, when, zeroifnull

from txnscore.frames import fill_missing_groups
from txnscore.functions.features import sum_amount_where, is_fraud, is_legit
from txnscore.functions.metrics import OUTCOMES, confusion_counts, is_alert, metrics
from txnscore.model.scoring import ALERT_THRESHOLD

_DEFAULT_THRESHOLD_PCT = round(ALERT_THRESHOLD * 100)


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Compute metrics and flagged amounts for alerting strictly above each integer percentage."""
    by_threshold = _aggregate_by_threshold(scored).groupBy("threshold_pct")
    sweep = by_threshold.agg(
        *confusion_counts(weight="row_count"),
        sum_amount_where(is_fraud() & is_alert()).alias("caught_amount"),
        sum_amount_where(is_legit() & is_alert()).alias("blocked_legit_amount"),
    )
    amount_cols = "caught_amount", "blocked_legit_amount"
    sweep = fill_missing_groups(
        sweep, zip(range(101)), "threshold_pct int", (*OUTCOMES, *amount_cols)
    )
    metric_cols = metrics("fraud_precision", "fraud_recall")
    return sweep.select("threshold_pct", *OUTCOMES, *metric_cols, *amount_cols)


def min_cost_thresholds(
    scored: DataFrame, review_cost: float, first_test_step: int
) -> DataFrame:
    """Find each type's lowest-cost threshold before ``first_test_step`` and report its test cost.

    Each alert costs ``review_cost``, and each missed fraud costs its amount, if positive. Ties go
    to the threshold closest to the default, then to the lower one.
    """
    losses = scored.withColumns(
        {
            "amount": expr("greatest(amount, 0)"),
            "is_test": col("step") >= first_test_step,
        }
    )
    cost = when(is_alert(), col("row_count") * review_cost).when(
        is_fraud(), col("amount")
    )
    splits = {"train_cost": ~col("is_test"), "test_cost": col("is_test")}
    sort_key = f"struct(round(train_cost, 2), abs(threshold_pct - {_DEFAULT_THRESHOLD_PCT}), threshold_pct)"
    return (
        _aggregate_by_threshold(losses, "txn_type", "is_test")
        .groupBy("txn_type", "threshold_pct")
        .agg(
            *(
                zeroifnull(F.sum(when(in_split, cost))).alias(name)
                for name, in_split in splits.items()
            )
        )
        .groupBy("txn_type")
        .agg(
            min_by(struct("threshold_pct", *splits), expr(sort_key)).alias("best"),
            expr(
                f"max(test_cost) FILTER (WHERE threshold_pct = {_DEFAULT_THRESHOLD_PCT}) AS standard"
            ),
        )
        .selectExpr("txn_type", "best.*", "standard - best.test_cost AS test_saving")
    )


def _aggregate_by_threshold(scored: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate ``row_count`` and ``amount``, then add the prediction at each ``threshold_pct``."""
    exceeds_threshold = col("threshold_pct") < col("thresholds_exceeded")
    return (
        scored.groupBy(*dimensions, "is_fraud", _thresholds_exceeded())
        .agg(count("*").alias("row_count"), F.sum("amount").alias("amount"))
        .withColumn("threshold_pct", expr("explode(sequence(0, 100))"))
        .withColumn("fraud_prediction", exceeds_threshold.cast("double"))
    )


def _thresholds_exceeded() -> Column:
    """Count the thresholds exceeded, comparing the nearest directly to avoid rounding errors."""
    nearest = "floor(fraud_probability * 100 + 0.5D)"
    return expr(
        f"{nearest} + int(fraud_probability > {nearest} / 100D) AS thresholds_exceeded"
    )
