"""Derived features and row filters for training and scoring."""

from pyspark.sql import DataFrame

from txnscore.functions.features import (
    hour_of_day,
    is_complete,
    is_labelled,
    party_pair,
)


def with_features(transactions: DataFrame) -> DataFrame:
    """Add the derived model inputs ``from_to`` and ``hour_of_day``."""
    return transactions.withColumns(
        {"from_to": party_pair(), "hour_of_day": hour_of_day()}
    )


def complete(transactions: DataFrame) -> DataFrame:
    """Filter to rows with no missing numeric values, for batch scoring."""
    return transactions.filter(is_complete())


def usable(transactions: DataFrame) -> DataFrame:
    """Filter to complete rows labelled fraud or legit, for training and evaluation."""
    return complete(transactions).filter(is_labelled())


def with_known_parties(transactions: DataFrame) -> DataFrame:
    """Filter to rows whose sender and receiver are each a customer or a merchant."""
    return transactions.filter("from_to IS NOT NULL")


def scorable(transactions: DataFrame) -> DataFrame:
    """Filter to complete rows with known parties, as stream scoring requires."""
    return with_known_parties(complete(transactions))
