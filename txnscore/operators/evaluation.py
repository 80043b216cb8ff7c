"""Evaluates model scores against labels.

The input is usable history scored by ``model.scoring``. Every report uses partial aggregation, so
shuffle size depends on the size of the report rather than the size of the history.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    grouping_id,
    percentile,
    struct,
    try_divide,
    when,
)

from txnscore.frames import create_small_df, fill_missing_groups
from txnscore.functions.draws import DEFAULT_SEED
from txnscore.functions.features import sum_amount_where, day_no, is_fraud, is_legit
from txnscore.functions.metrics import (
    OUTCOMES,
    confusion_counts,
    is_alert,
    metric,
    metrics,
    probability_level,
    sums,
)
from txnscore.model.scoring import exceeds_threshold
from txnscore.operators.ranking import with_global_rank, with_running_totals
from txnscore.workspace import materialize_with_size

# Probabilities equal to this many decimal places are ranked as ties.
RANK_DECIMALS = 9
_LEVELS_PER_BLOCK = 1_000_000


def confusion_by_model(scored: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Return confusion counts for each named model, with zeros for models that have no rows."""
    counts = scored.groupBy("model_name").agg(*confusion_counts())
    return fill_missing_groups(counts, zip(model_names), "model_name string", OUTCOMES)


def ranking_areas(scored: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision; null if either class is empty."""
    level_counts = scored.groupBy(
        "model_name", (-probability_level(RANK_DECIMALS)).alias("level")
    ).agg(
        count_if(is_fraud()).alias("fraud_rows"),
        count_if(is_legit()).alias("legit_rows"),
    )
    block = floor(col("level") / _LEVELS_PER_BLOCK)
    running_total_columns = {
        "frauds_so_far": "fraud_rows",
        "legit_so_far": "legit_rows",
    }
    precision = expr("frauds_so_far / (frauds_so_far + legit_so_far)")
    totals = (
        with_running_totals(
            level_counts, "model_name", "level", block, running_total_columns
        )
        .groupBy("model_name")
        .agg(
            *sums("fraud_rows", "legit_rows"),
            expr("sum(legit_rows * (frauds_so_far - fraud_rows / 2)) AS ordered_pairs"),
            F.sum(precision * col("fraud_rows")).alias("precisions"),
        )
    )
    totals = fill_missing_groups(
        totals,
        zip(model_names),
        "model_name string",
        list(running_total_columns.values()),
    )
    return totals.selectExpr(
        "model_name",
        "fraud_rows",
        "legit_rows",
        "try_divide(ordered_pairs, double(fraud_rows) * legit_rows) AS roc_auc",
        "if(legit_rows > 0, try_divide(precisions, fraud_rows), NULL) AS average_precision",
    )


def calibration(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare mean predicted probability with observed fraud rate in equal-width bins."""
    bin_no = expr(
        f"int(least(floor({num_bins} * fraud_probability), {num_bins - 1})) AS bin_no"
    )
    bin_stats = scored.groupBy(bin_no).agg(
        count("*").alias("row_count"),
        count_if(is_fraud()).alias("fraud_rows"),
        avg("fraud_probability").alias("mean_probability"),
        avg("is_fraud").alias("fraud_rate"),
        expr("avg(pow(fraud_probability - is_fraud, 2)) AS brier_score"),
    )
    return fill_missing_groups(
        bin_stats, zip(range(num_bins)), "bin_no int", ("row_count", "fraud_rows")
    )


def confusion_by_segment(scored: DataFrame, *dimensions: str) -> DataFrame:
    """Roll up confusion counts and missed fraud amount by ``dimensions``, with subtotals.

    ``segment_level`` is the number of dimensions a row is grouped by.
    """
    measures = (*OUTCOMES, "missed_amount")
    level = (len(dimensions) - bit_count(grouping_id())).alias("segment_level")
    segments = (
        scored.groupBy(*dimensions)
        .agg(
            *confusion_counts(),
            sum_amount_where(is_fraud() & ~is_alert()).alias("missed_amount"),
        )
        .rollup(*dimensions)
        .agg(level, *sums(*measures))
    )
    return fill_missing_groups(segments, [(0,)], "segment_level int", measures).select(
        "segment_level",
        *dimensions,
        *OUTCOMES,
        *metrics("fraud_recall"),
        "missed_amount",
    )


def quality_by_day(scored: DataFrame, window_days: int = 7) -> DataFrame:
    """Return each model's daily confusion counts, with rolling precision and recall."""
    trailing_window = (
        Window.partitionBy("model_name")
        .orderBy("day_no")
        .rangeBetween(1 - window_days, 0)
    )
    return (
        scored.groupBy("model_name", day_no().alias("day_no"))
        .agg(struct(*confusion_counts()).alias("day"))
        .withColumns(
            {name: F.sum(f"day.{name}").over(trailing_window) for name in OUTCOMES}
        )
        .select(
            "model_name",
            "day_no",
            "day.*",
            metric("fraud_precision").alias("week_precision"),
            metric("fraud_recall").alias("week_recall"),
        )
    )


def compare_with_flag(scored: DataFrame) -> DataFrame:
    """Count the frauds detected by the payment system's flag, the model, both and neither."""
    crosstab = scored.groupBy(
        expr("is_flagged_fraud <=> 1 AS flagged"), is_alert().alias("alerted")
    )
    crosstab = crosstab.agg(
        count("*").alias("row_count"),
        count_if(is_fraud()).alias("fraud_rows"),
        sum_amount_where(is_fraud()).alias("fraud_amount"),
    )
    combinations = product((False, True), repeat=2)
    measures = "row_count", "fraud_rows", "fraud_amount"
    crosstab = fill_missing_groups(
        crosstab, combinations, "flagged boolean, alerted boolean", measures
    )
    share = expr("try_divide(fraud_rows, sum(fraud_rows) OVER ())")
    return crosstab.withColumn("share_of_frauds", share)


def prediction_disagreements(scored: DataFrame) -> DataFrame:
    """Return rows where ``live_probability`` and ``candidate_probability`` predict differently.

    ``outcome`` gives the type of disagreement.
    """
    is_candidate_alert = exceeds_threshold("candidate_probability")
    outcome = (
        when(is_fraud() & is_candidate_alert, "newly_caught")
        .when(is_fraud(), "newly_missed")
        .when(is_candidate_alert, "new_false_alert")
        .otherwise("cleared_false_alert")
    )
    disagreements = scored.filter(
        is_candidate_alert != exceeds_threshold("live_probability")
    )
    return disagreements.withColumn("outcome", outcome)


def cumulative_gains(scored: DataFrame) -> DataFrame:
    """Compute cumulative recall and lift by descending score percentile. ``row_id`` breaks ties."""
    level = probability_level(RANK_DECIMALS).alias("level")
    # A global sort samples its input first, so materialize it to avoid scoring the history twice.
    scores = materialize_with_size(
        scored.select("row_id", "is_fraud", "fraud_probability", level)
    ).frame
    ranked, total_rows = with_global_rank(scores, [desc("level"), "row_id"])
    percentile_no = expr(f"int((rank - 1) * 100 DIV {total_rows}) + 1 AS percentile_no")
    percentiles = ranked.groupBy(percentile_no).agg(
        count("*").alias("row_count"),
        count_if(is_fraud()).alias("fraud_rows"),
        F.min("fraud_probability").alias("min_probability"),
    )
    cumulative_window = Window.orderBy("percentile_no")
    recall = try_divide(
        F.sum("fraud_rows").over(cumulative_window), expr("sum(fraud_rows) OVER ()")
    )
    lift = recall * total_rows / F.sum("row_count").over(cumulative_window)
    return percentiles.withColumns(
        {"cumulative_recall": recall, "cumulative_lift": lift}
    )


def bootstrap_intervals(
    scored: DataFrame,
    metric_names: Sequence[str],
    confidence: float = 0.95,
    num_resamples: int = 4_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each named metric with a percentile bootstrap confidence interval.

    The metrics depend only on the four confusion counts, which are multinomial under resampling.
    The counts are sampled directly, so the history is scanned only once.
    """
    counts = np.array(scored.agg(*confusion_counts()).first())
    proportions = counts / max(counts.sum(), 1)
    draws = np.random.default_rng(seed).multinomial(
        counts.sum(), proportions, num_resamples
    )
    samples = create_small_df(
        scored.sparkSession,
        [(True, *counts.tolist()), *((False, *draw) for draw in draws.tolist())],
        ", ".join(["observed boolean", *(f"{name} bigint" for name in OUTCOMES)]),
    )
    resampled = expr("if(observed, NULL, value)")
    tail_probability = (1 - confidence) / 2
    return (
        samples.select("observed", *metrics(*metric_names))
        .unpivot("observed", None, "metric", "value")
        .groupBy("metric")
        .agg(
            expr("max(value) FILTER (WHERE observed) AS estimate"),
            percentile(resampled, tail_probability).alias("lower_bound"),
            percentile(resampled, 1 - tail_probability).alias("upper_bound"),
        )
    )
