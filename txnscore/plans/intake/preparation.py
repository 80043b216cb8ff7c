"""Queries for the individual feature engineering, sampling and encoding steps before training."""

from pyspark.sql import DataFrame, SparkSession

from txnscore.functions.features import (
    balance_discrepancy,
    label,
    is_receiver_balance_unreported,
    is_sender_drained,
)
from txnscore.operators.sampling import balance_classes, with_split
from txnscore.operators.vectors import (
    fit_slot_encoding,
    index_categories,
    scaled_entries,
    vector_entries,
)
from txnscore.operators.velocity import account_velocity, payee_familiarity
from txnscore.plans.inputs import history, live_traffic


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the party pair, hour of day and numeric label for each transaction."""
    history_df = history(spark, data_dir)
    return history_df.select("row_id", "from_to", "hour_of_day", label().alias("label"))


def balance_gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balance discrepancies and flag drained senders and unreported receiver balances."""
    return history(spark, data_dir).select(
        "row_id",
        balance_discrepancy("orig").alias("orig_gap"),
        balance_discrepancy("dest").alias("dest_gap"),
        is_sender_drained().alias("orig_emptied"),
        is_receiver_balance_unreported().alias("dest_unreported"),
    )


def account_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account velocity over the 24 hours before each transaction, without lookahead."""
    return account_velocity(history(spark, data_dir))


def new_payee_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features for each transaction from the sender's prior payments to the receiver."""
    return payee_familiarity(history(spark, data_dir))


def undersample_legit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all fraud rows and randomly undersample legitimate rows to roughly the same count."""
    balanced_df = balance_classes(history(spark, data_dir))
    return balanced_df.select("row_id", "step", "txn_type", label().alias("label"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each transaction to the training set (80%) or test set (20%)."""
    return with_split(history(spark, data_dir)).select(
        "row_id", "is_fraud", "split_name"
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index transaction types and party pairs by descending frequency, as in model encoding."""
    return index_categories(history(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of each complete transaction's unscaled feature vector."""
    history_df = history(spark, data_dir)
    return vector_entries(history_df, fit_slot_encoding(history_df), "row_id")


def scaled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature encoding on historical data and apply it unchanged to live traffic."""
    slot_encoding = fit_slot_encoding(history(spark, data_dir))
    return scaled_entries(live_traffic(spark, data_dir), slot_encoding, "msg_id")
