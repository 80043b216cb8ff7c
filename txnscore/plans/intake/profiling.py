"""Queries that profile historical transactions before training."""

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators import profiling
from txnscore.operators.transactions import complete
from txnscore.plans.inputs import history


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class imbalance and the sampling ratio needed to balance the classes."""
    return profiling.class_balance(history(spark, data_dir))


def history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric feature by class: missing values, range, mean and dispersion."""
    return profiling.profile_numbers(history(spark, data_dir))


def fraud_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rates over a cube of transaction type, party pair and hour of day."""
    return profiling.fraud_rates(
        history(spark, data_dir), "txn_type", "from_to", "hour_of_day"
    )


def feature_bin_edges(
    spark: SparkSession, data_dir: str, num_bins: int = 32
) -> DataFrame:
    """Compute quantile bin edges for each numeric feature as candidate tree splits."""
    return profiling.quantile_bin_edges(complete(history(spark, data_dir)), num_bins)
