"""Unsupervised anomaly detection for transactions, relative to a baseline of normal traffic.

Computes a histogram-based outlier score (Goldstein and Dengel, KI 2012) per transaction type. Each
feature is binned, and a bin's *surprisal* is the log ratio of the modal bin's baseline frequency to
its own. Each type's histogram is smoothed towards the overall histogram, whose probability halves
with each bin beyond the observed range. A row's score is the sum of its feature surprisals and the
surprisal of its type. Fitting takes one aggregation, and the largest surprisal is reported as the
main reason.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_sort,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    lit,
    map_from_entries,
    posexplode,
    struct,
    transform,
    zeroifnull,
)

from txnscore.errors import TrainingError
from txnscore.frames import evaluate_once, literal_array, union_all
from txnscore.functions.metrics import sums
from txnscore.operators.joins import lookup_join
from txnscore.workspace import Stored, materialize_with_size

# Row count assumed for a bin or transaction type that is absent from the baseline.
_PSEUDOCOUNT = 0.5

# Weight, in rows, of the overall prior in each type's histogram. It matters less as counts grow.
_PRIOR_ROWS = 500

# Every feature's bin lies in [-_LAST_BIN, _LAST_BIN].
_LAST_BIN = 64
_BINS = range(-_LAST_BIN, _LAST_BIN + 1)


def _magnitude_bin_sql(column: str) -> str:
    """Return SQL for a signed log2 bin; bin 0 holds magnitudes below one currency unit."""
    return f"int(signum({column}) * least(floor(log2(1 + abs({column}))), {_LAST_BIN}))"


def _balance_mismatch_sql(side: str) -> str:
    """Return SQL comparing the balance change to the amount: less (-1), equal (0) or more (1)."""
    diff = f"abs(new_balance_{side} - old_balance_{side}) - abs(amount)"
    return f"CASE WHEN {diff} > 0.005 THEN 1 WHEN {diff} < -0.005 THEN -1 ELSE 0 END"


# Binning SQL for each feature. Total cardinality is a few hundred bins, regardless of the data.
ANOMALY_FEATURES = {
    "amount": _magnitude_bin_sql("amount"),
    "sender_balance": _magnitude_bin_sql("old_balance_orig"),
    "sender_balance_left": "int(signum(new_balance_orig))",
    "sender_balance_gap": _balance_mismatch_sql("orig"),
    "receiver_balance": _magnitude_bin_sql("old_balance_dest"),
    "receiver_balance_gap": _balance_mismatch_sql("dest"),
    "hour_of_day": "hour_of_day",
    "parties": "if(name_orig = name_dest, 0, find_in_set(from_to, 'CC,CM,MC,MM'))",
}
REASONS = (*ANOMALY_FEATURES, "txn_type")


class TrafficBaseline(NamedTuple):
    """Bin surprisals per transaction type, with an overall fallback for unseen types."""

    by_type: Stored
    overall: list[float]
    row_count: int


def fit_traffic_baseline(normal_df: DataFrame, live_df: DataFrame) -> TrafficBaseline:
    """Fit baseline histograms on scorable rows that are assumed to be normal.

    Types absent from ``normal_df`` are fitted on ``live_df``. Otherwise every transaction of a
    newly launched product would be flagged as anomalous.
    """
    feature_bins = posexplode(array(*map(expr, ANOMALY_FEATURES.values()))).alias(
        "trait_no", "bin"
    )
    bins_df = union_all(
        df.select(lit(is_live).alias("is_live"), "txn_type", feature_bins)
        for df, is_live in ((normal_df, False), (live_df, True))
    )
    counts_df = materialize_with_size(
        bins_df.groupBy(*bins_df.columns).count()
    ).frame.select("*", _type_key())
    normal_counts_df = counts_df.filter("NOT is_live")
    totals = normal_counts_df.groupBy("trait_no", "bin").agg(*sums("count")).collect()
    if not totals:
        raise TrainingError("There are no scorable rows to learn normal traffic from")
    histograms = [
        {b: count for i, b, count in totals if i == feature}
        for feature in range(len(ANOMALY_FEATURES))
    ]
    frequencies = np.array([_overall_shares(histogram) for histogram in histograms])
    baseline_df = normal_counts_df.unionByName(
        counts_df.join(normal_counts_df, "type_key", "anti")
    )
    overall = (
        np.log(frequencies.max(axis=1, keepdims=True) / frequencies).ravel().tolist()
    )
    return TrafficBaseline(
        materialize_with_size(_compute_surprisals(baseline_df, frequencies)),
        overall,
        sum(histograms[0].values()),
    )


def with_anomaly_score(
    transactions_df: DataFrame, baseline: TrafficBaseline
) -> DataFrame:
    """Add a non-negative ``anomaly_score`` and its ``main_reason`` to scorable rows."""
    overall = literal_array(baseline.overall, "double")
    surprisal_exprs = [
        f"get(surprises, ({sql}) + {feature_index * len(_BINS) + _LAST_BIN})"
        for feature_index, sql in enumerate(ANOMALY_FEATURES.values())
    ]
    surprisal_exprs.append(
        f"ln({baseline.row_count} / coalesce(type_rows, {_PSEUDOCOUNT}D))"
    )
    total = expr(" + ".join(f"by_reason[{i}]" for i in range(len(REASONS))))
    main_reason_index = expr("int(array_position(by_reason, array_max(by_reason))) - 1")
    return (
        lookup_join(
            transactions_df.select("*", _type_key()), baseline.by_type, ["type_key"]
        )
        .withColumn("surprises", coalesce("surprises", overall))
        .withColumn("by_reason", evaluate_once(array(*map(expr, surprisal_exprs))))
        .select(
            *transactions_df.columns,
            total.alias("anomaly_score"),
            get(literal_array(REASONS, "string"), main_reason_index).alias(
                "main_reason"
            ),
        )
    )


def detect_anomalies(
    transactions_df: DataFrame, normal_df: DataFrame, outlier_fraction: float = 0.005
) -> DataFrame:
    """Return rows above ``threshold``, the ``1 - outlier_fraction`` quantile of normal scores."""
    baseline = fit_traffic_baseline(normal_df, transactions_df)
    threshold = _threshold(with_anomaly_score(normal_df, baseline), outlier_fraction)
    scored_df = with_anomaly_score(transactions_df, baseline).withColumn(
        "threshold", lit(threshold)
    )
    return scored_df.filter("anomaly_score > threshold")


def _threshold(scored_df: DataFrame, outlier_fraction: float) -> float:
    """Return the lowest score, in steps of 0.01, exceeded by at most ``outlier_fraction`` of rows.

    Scores stay below 1,000, which bounds the histogram size.
    """
    histogram_df = scored_df.groupBy(
        expr("ceil(anomaly_score * 100) / 100D AS level")
    ).count()
    cdf = expr("sum(count) OVER (ORDER BY level) / sum(count) OVER ()")
    tail_df = histogram_df.withColumn("so_far", cdf).filter(
        col("so_far") >= 1 - outlier_fraction
    )
    return tail_df.agg(F.min("level")).first()[0]


def _overall_shares(histogram: dict[int, int]) -> list[float]:
    """Convert one feature's observed counts to smoothed, nonzero frequencies for every bin."""
    low = min(histogram)
    high = max(histogram)
    total = sum(histogram.values())
    return [
        histogram.get(b, _PSEUDOCOUNT) / total / 2 ** max(low - b, b - high, 0)
        for b in _BINS
    ]


def _compute_surprisals(counts_df: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """Compute each type's ``type_rows`` count and bin surprisals, flattened in feature order."""
    priors = get(
        literal_array((frequencies * _PRIOR_ROWS).tolist(), "array<double>"), "trait_no"
    )
    smoothed = transform(
        priors, lambda n, i: n + zeroifnull(col("filled")[i - _LAST_BIN])
    )
    feature_surprisals = expr(
        "transform(shrunk, rows -> ln(commonest / rows)) AS surprises"
    )
    sorted_features = array_sort(collect_list(struct("trait_no", feature_surprisals)))
    return (
        counts_df.groupBy("type_key", "trait_no")
        .agg(
            F.sum("count").alias("type_rows"),
            map_from_entries(collect_list(struct("bin", "count"))).alias("filled"),
        )
        .withColumn("shrunk", evaluate_once(smoothed))
        .withColumn("commonest", evaluate_once(array_max("shrunk")))
        .groupBy("type_key")
        .agg(
            F.max("type_rows").alias("type_rows"),
            flatten(sorted_features["surprises"]).alias("surprises"),
        )
    )


def _type_key() -> Column:
    """Return a null-safe join key that treats a null ``txn_type`` as a distinct type."""
    return expr("coalesce(concat('=', txn_type), '') AS type_key")
