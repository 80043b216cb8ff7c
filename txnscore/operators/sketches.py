"""Single-pass approximate aggregates using mergeable sketches, without shuffling input rows.

Each task builds a sketch of a few hundred kilobytes per group. With many tasks these would overload
a single reducer, so they are merged in two stages: within each bucket, then across buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    expr,
    kll_merge_agg_double,
    kll_sketch_get_quantile_double,
    spark_partition_id,
)

from txnscore.frames import literal_array
from txnscore.functions.metrics import sums

_MERGE_BUCKETS = 512


def merge_bucket() -> Column:
    """Return the grouping key for the first merge stage, which is constant within a partition."""
    return (spark_partition_id() % _MERGE_BUCKETS).alias("merge_lane")


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], probabilities: Sequence[float], sketch_size: int
) -> DataFrame:
    """Return ``row_count`` and an array of quantiles per non-key column for each non-empty group.

    Quantiles are actual column values and are exact up to ``sketch_size`` rows. Beyond that the KLL
    sketch is randomized, with a normalized rank error within ``3 / sketch_size`` at 99% confidence.
    """
    columns = [name for name in df.columns if name not in keys]
    ranks = literal_array(probabilities, "double")
    return (
        df.groupBy(*keys, merge_bucket())
        .agg(
            count("*").alias("row_count"),
            *(
                expr(f"kll_sketch_agg_double(double({name}), {sketch_size}) {name}")
                for name in columns
            ),
        )
        .groupBy(*keys)
        .agg(
            *sums("row_count"),
            *(kll_merge_agg_double(name).alias(name) for name in columns),
        )
        .filter("row_count > 0")
        .withColumns(
            {name: kll_sketch_get_quantile_double(name, ranks) for name in columns}
        )
    )
