"""Profiling of labelled transaction history before model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    grouping_id,
    inline,
    posexplode,
    when,
)

from txnscore.functions.features import (
    sum_amount_where,
    is_complete,
    is_fraud,
    is_labelled,
    is_legit,
)
from txnscore.functions.metrics import sums
from txnscore.operators.sketches import approx_quantiles
from txnscore.schema import NUMERIC_INPUTS

# Keeps the rank error of every bin edge well below 0.1% of the row count.
_SKETCH_SIZE = 8_192


def class_balance(history: DataFrame) -> DataFrame:
    """Return one row with total and usable counts per class and the ratio that balances them."""
    counts = history.agg(
        count("*").alias("all_rows"),
        count_if(is_legit()).alias("legit_rows"),
        count_if(is_fraud()).alias("fraud_rows"),
        count_if(is_legit() & is_complete()).alias("usable_legit_rows"),
        count_if(is_fraud() & is_complete()).alias("usable_fraud_rows"),
    )
    return counts.selectExpr(
        "legit_rows",
        "fraud_rows",
        "all_rows - legit_rows - fraud_rows AS other_rows",
        "try_divide(nullifzero(fraud_rows), legit_rows) AS sampling_ratio",
        "usable_legit_rows",
        "usable_fraud_rows",
    )


def profile_numbers(history: DataFrame) -> DataFrame:
    """Compute missing counts, range, mean and standard deviation per numeric input and class."""
    class_name = when(is_fraud(), "fraud").when(is_legit(), "legit").otherwise("other")
    return (
        history.groupBy(class_name.alias("class_name"))
        .agg(array(*map(_numeric_profile, NUMERIC_INPUTS)).alias("profiles"))
        .select("class_name", inline("profiles"))
    )


def fraud_rates(history: DataFrame, *dimensions: str) -> DataFrame:
    """Cube fraud counts and rates by ``dimensions``; ``rolled_up`` is the grouping ID bitmask.

    Rows are pre-aggregated at the finest grain, so the cube does not replicate the input rows.
    """
    base_groups = history.filter(is_labelled()).groupBy(*dimensions)
    base_groups = base_groups.agg(
        count("*").alias("row_count"),
        count_if(is_fraud()).alias("fraud_rows"),
        sum_amount_where(is_fraud()).alias("fraud_amount"),
    )
    cube = base_groups.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *sums("row_count", "fraud_rows", "fraud_amount"),
    )
    return cube.selectExpr(
        "rolled_up",
        *dimensions,
        "row_count",
        "fraud_rows",
        "fraud_rows / row_count AS fraud_rate",
        "fraud_amount",
    )


def quantile_bin_edges(df: DataFrame, num_bins: int) -> DataFrame:
    """Estimate each numeric input's inner equal-frequency bin edges from mergeable sketches."""
    probabilities = [edge_no / num_bins for edge_no in range(1, num_bins)]
    return (
        approx_quantiles(df.select(*NUMERIC_INPUTS), [], probabilities, _SKETCH_SIZE)
        .unpivot("row_count", None, "feature", "edges")
        .select("feature", "row_count", posexplode("edges"))
        .selectExpr("feature", "pos + 1 AS edge_no", "col AS edge_value", "row_count")
    )


def _numeric_profile(name: str) -> Column:
    nan_as_null = f"nanvl(double({name}), NULL)"
    return expr(f"""struct(
            '{name}' AS feature,
            count(*) AS row_count,
            count_if({name} IS NULL) AS null_count,
            count_if(isnan({name})) AS nan_count,
            count_if({name} = 0) AS zero_count,
            count_if({name} < 0) AS negative_count,
            min({nan_as_null}) AS min_value,
            max({nan_as_null}) AS max_value,
            avg({nan_as_null}) AS mean_value,
            stddev_samp({nan_as_null}) AS stddev_value)""")
