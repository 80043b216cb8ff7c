"""Shared inputs and constants for the built-in queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from txnscore.model.forest import FraudModel
from txnscore.model.scoring import score
from txnscore.operators.messages import scorable_transactions
from txnscore.operators.transactions import usable, with_features
from txnscore.sources.model_store import LIVE, catalog_entry, load_model
from txnscore.sources.tables import read_table
from txnscore.streaming.feed import AVAILABLE_NOW, Subscription
from txnscore.workspace import generate_scratch_path

# A transaction's step is the number of hours since this timestamp.
STEP_ZERO = datetime(2024, 3, 1, tzinfo=UTC)

# Experiments train on the first three weeks of the history and test on the rest.
HOURS_PER_WEEK = 168
FIRST_TEST_STEP = 3 * HOURS_PER_WEEK


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all historical transactions and add derived features."""
    return with_features(read_table(spark, data_dir, "txn_history"))


def archived_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw messages from the archived topic."""
    return read_table(spark, data_dir, "raw_transactions")


def live_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archived messages and return scorable transactions with derived features."""
    return scorable_transactions(archived_messages(spark, data_dir))


def live_model_location(data_dir: str) -> str:
    """Return the path to the live (production) model."""
    return catalog_entry(data_dir, LIVE)


def live_model(spark: SparkSession, data_dir: str) -> FraudModel:
    """Load the live (production) model."""
    return load_model(spark, live_model_location(data_dir))


def scored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score usable historical transactions with the live model, without class balancing."""
    return score(usable(history(spark, data_dir)), live_model(spark, data_dir))


def scored_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the live model to all scorable messages."""
    return score(live_traffic(spark, data_dir), live_model(spark, data_dir))


def replay(spark: SparkSession, source: str) -> Subscription:
    """Create a subscription that streams all available messages in a channel, then stops."""
    return Subscription(
        source,
        generate_scratch_path(spark, "progress"),
        first_start="earliest",
        pace=AVAILABLE_NOW,
    )
