"""Monitors live traffic and scores before labels are available."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    inline,
    lit,
    ln,
    posexplode,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from txnscore.functions.features import log_date
from txnscore.functions.metrics import is_alert, probability_level, sums
from txnscore.model.encoding import Encoding
from txnscore.operators.quantiles import exact_quantiles
from txnscore.operators.ranking import with_running_totals
from txnscore.operators.sketches import merge_bucket, approx_quantiles
from txnscore.schema import CATEGORY_INPUTS, MODEL_INPUTS, MONEY_INPUTS
from txnscore.workspace import materialize_with_size

# Lower bound on bin shares, so the logarithm in the stability index stays finite for empty bins.
MIN_BIN_SHARE = 0.0001

# Scores are compared at this many decimal places, which limits each CDF to a million steps.
DRIFT_DECIMALS = 6
_LEVELS_PER_BLOCK = 1000

# Keeps the rank error of a budget threshold within about 0.01% of the message count.
_THRESHOLD_SKETCH_SIZE = 32_768

# A sketch keeps 2 ** 15 hashes: exact up to that many senders, then about 0.6% standard error.
_SKETCH_BITS = 15


def input_stability(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of messages against history, by day and feature.

    Monetary features are binned at the history's exact deciles; hours and categories get one bin
    per value. A day's empty bins are never materialized: the sum starts from a baseline in which
    every bin is empty, and each populated bin adds a correction for its own term.
    """
    bin_edges = exact_quantiles(history.select(*MONEY_INPUTS), parts=10)
    counts = materialize_with_size(
        _bin_counts(
            _union_history_and_messages(history, messages, *MODEL_INPUTS), bin_edges
        )
    ).frame
    totals = counts.groupBy("log_date", "feature").agg(F.sum("count").alias("total"))
    is_history = "log_date IS NULL"
    is_live = "log_date IS NOT NULL"
    expected_shares = (
        counts.filter(is_history)
        .join(totals.filter(is_history), "feature")
        .selectExpr("feature", "bin", "count / total AS history_share")
    )

    history_share = col("history_share")
    empty_bin_term = _psi_term(lit(0), history_share)
    correction = _psi_term(expr("count / total"), history_share) - empty_bin_term
    baseline = expected_shares.groupBy("feature").agg(
        F.sum(empty_bin_term).alias("baseline")
    )
    return (
        counts.filter(is_live)
        .join(totals, ["log_date", "feature"])
        .join(expected_shares, ["feature", "bin"], "left")
        .groupBy("log_date", "feature")
        .agg(
            F.sum("count").alias("message_count"), F.sum(correction).alias("correction")
        )
        .join(baseline, "feature", "left")
        .selectExpr(
            "log_date",
            "feature",
            "message_count",
            "abs(baseline + correction) AS stability_index",
        )
    )


def score_stability(scored_history: DataFrame, scored_messages: DataFrame) -> DataFrame:
    """Compute the daily alert rate and Kolmogorov-Smirnov distance from the historical scores.

    A day's empirical CDF is constant between its own scores, so the largest gap is at or just below
    one of them. Comparing only those points avoids a cross join of days and historical scores.
    """
    scores = _union_history_and_messages(
        scored_history, scored_messages, "fraud_prediction", "fraud_probability"
    )
    level_counts = materialize_with_size(_score_levels(scores)).frame

    daily_counts = level_counts.filter("log_date IS NOT NULL").withColumn(
        "series", expr("string(log_date)")
    )
    history_counts = level_counts.groupBy("level").agg(
        lit("history").alias("series"),
        expr("sum(if(log_date IS NULL, row_count, 0)) AS row_count"),
        expr("sum(if(log_date IS NULL, alerts, 0)) AS alerts"),
    )
    cdfs = _cumulative_shares(
        daily_counts.unionByName(history_counts, allowMissingColumns=True)
    )
    baseline = cdfs.filter("series = 'history'").selectExpr(
        "level",
        "at_most AS history_at_most",
        "below AS history_below",
        "series_alert_rate AS history_alert_rate",
    )
    return (
        cdfs.filter("series != 'history'")
        .join(baseline, "level")
        .groupBy("log_date")
        .agg(
            expr("sum(row_count) AS message_count"),
            expr("sum(alerts) / sum(row_count) AS alert_rate"),
            expr("sum(fraud_probability) / sum(row_count) AS mean_probability"),
            expr("max(history_alert_rate) AS history_alert_rate"),
            expr(
                "max(greatest(abs(at_most - history_at_most), abs(below - history_below))) max_gap"
            ),
        )
    )


def input_coverage(
    transactions: DataFrame, encodings: Mapping[str, Encoding]
) -> DataFrame:
    """Count values outside the range or categories seen in training, per model and feature."""
    checks = [
        _coverage(*model, name) for model in encodings.items() for name in MODEL_INPUTS
    ]
    uncovered_share = (
        "try_divide(below_count + above_count + unknown_count, message_count)"
    )
    return (
        transactions.agg(array(*checks).alias("checks"))
        .select(inline("checks"))
        .withColumn("uncovered_share", expr(uncovered_share))
    )


def budget_thresholds(scored: DataFrame, budgets_per_mille: Sequence[int]) -> DataFrame:
    """Estimate, per model and alert budget, the probability exceeded by that share of messages."""
    quantiles = [1 - budget / 1000 for budget in budgets_per_mille]
    scores = scored.select("model_name", "fraud_probability")
    budget = get(lit(list(budgets_per_mille)), col("position")).alias(
        "budget_per_mille"
    )
    return (
        approx_quantiles(scores, ["model_name"], quantiles, _THRESHOLD_SKETCH_SIZE)
        .select("*", posexplode("fraud_probability").alias("position", "threshold"))
        .select(
            "model_name", budget, "threshold", col("row_count").alias("message_count")
        )
    )


def alerted_senders(scored: DataFrame) -> DataFrame:
    """Estimate daily distinct counts of senders, alerted senders and alerted senders to date.

    Theta sketches have a fixed size, merge across days and are insensitive to order and duplicates.
    """
    alerted_sender = when(is_alert(), col("name_orig"))
    partial_sketches = scored.groupBy(log_date().alias("log_date"), merge_bucket()).agg(
        count("*").alias("message_count"),
        count_if(is_alert()).alias("alert_count"),
        theta_sketch_agg("name_orig", _SKETCH_BITS).alias("senders"),
        theta_sketch_agg(alerted_sender, _SKETCH_BITS).alias("alerted_senders"),
    )
    daily_sketches = partial_sketches.groupBy("log_date").agg(
        *sums("message_count", "alert_count"),
        theta_union_agg("senders", _SKETCH_BITS).alias("senders"),
        theta_union_agg("alerted_senders", _SKETCH_BITS).alias("alerted_senders"),
    )
    cumulative_sketch = theta_union_agg("alerted_senders", _SKETCH_BITS).over(
        Window.orderBy("log_date")
    )
    sketch_columns = "senders", "alerted_senders", "alerted_senders_to_date"
    daily_sketches = daily_sketches.withColumn(
        "alerted_senders_to_date", cumulative_sketch
    )
    return daily_sketches.withColumns(
        {name: theta_sketch_estimate(name) for name in sketch_columns}
    )


def _union_history_and_messages(
    history: DataFrame, messages: DataFrame, *columns: str
) -> DataFrame:
    """Union the history and messages, marking history rows with a null ``log_date``."""
    dated_messages = messages.select(log_date().alias("log_date"), *columns)
    return dated_messages.unionByName(
        history.select(*columns), allowMissingColumns=True
    )


def _bin_counts(df: DataFrame, bin_edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Count rows per ``log_date``, ``feature`` and ``bin``.

    ``bin`` is a struct so that joins on it are null-safe. It holds a bin number for numeric
    features and a label for categorical ones.
    """
    bin_exprs = {name: f"NULL AS number, {name} AS label" for name in CATEGORY_INPUTS}
    bin_exprs["hour_of_day"] = "hour_of_day AS number, NULL AS label"
    for name in MONEY_INPUTS:
        bin_index = (
            " + ".join(f"int({name} > double('{edge}'))" for edge in bin_edges[name])
            or "0"
        )
        bin_exprs[name] = f"{bin_index} AS number, NULL AS label"
    bin_structs = (
        expr(f"struct('{name}' AS feature, {fields})")
        for name, fields in bin_exprs.items()
    )
    return (
        df.select("log_date", inline(array(*bin_structs)))
        .groupBy("log_date", "feature", "number", "label")
        .count()
        .selectExpr("log_date", "feature", "struct(number, label) AS bin", "count")
    )


def _psi_term(share: Column, history_share: Column) -> Column:
    actual, expected = (
        greatest(value, lit(MIN_BIN_SHARE)) for value in (share, history_share)
    )
    return (actual - expected) * ln(actual / expected)


def _score_levels(scored: DataFrame) -> DataFrame:
    return scored.groupBy(
        "log_date", probability_level(DRIFT_DECIMALS).alias("level")
    ).agg(
        count("*").alias("row_count"),
        count_if(is_alert()).alias("alerts"),
        *sums("fraud_probability"),
    )


def _cumulative_shares(level_counts: DataFrame) -> DataFrame:
    """Add the empirical CDF per ``series``: the shares ``at_most`` and ``below`` each level."""
    block = expr(f"level DIV {_LEVELS_PER_BLOCK}")
    running_totals = with_running_totals(
        level_counts, "series", "level", block, {"so_far": "row_count"}
    )
    totals = level_counts.groupBy("series").agg(
        expr("sum(row_count) AS total"),
        expr("try_divide(sum(alerts), sum(row_count)) AS series_alert_rate"),
    )
    return running_totals.join(totals, "series").selectExpr(
        "*",
        "try_divide(so_far, total) at_most",
        "try_divide(so_far - row_count, total) below",
    )


def _coverage(model_name: str, encoding: Encoding, feature: str) -> Column:
    value = col(feature)
    below_count = above_count = unknown_count = lit(0).cast("bigint")
    if feature in CATEGORY_INPUTS:
        unknown_count = count_if(
            value.isNull() | ~value.isin(*encoding.labels(feature))
        )
    else:
        (slot,) = encoding.slots(feature)
        below_count = count_if(value < encoding.slot_min[slot])
        above_count = count_if(value > encoding.slot_max[slot])
    return struct(
        lit(model_name).alias("model_name"),
        lit(feature).alias("feature"),
        count("*").alias("message_count"),
        below_count.alias("below_count"),
        above_count.alias("above_count"),
        unknown_count.alias("unknown_count"),
    )
