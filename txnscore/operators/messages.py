"""Converts between typed rows and JSON messages, for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from txnscore.functions.json_text import from_message, from_trusted_message, to_message
from txnscore.operators.transactions import scorable, with_features
from txnscore.schema import FIELDS, RESULT_FIELDS, Field


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Parse each JSON ``payload`` and add its ten transaction fields as columns.

    A value of the wrong type becomes null. If the payload is not a JSON object, all ten are null.
    """
    return messages.select("*", from_message(col("payload"), FIELDS))


def scorable_transactions(messages: DataFrame) -> DataFrame:
    """Decode messages, add derived features and keep the rows that a model can score."""
    return scorable(with_features(decode_transactions(messages)))


def encode_transactions(
    transactions: DataFrame, alongside: Sequence[str] = ()
) -> DataFrame:
    """Serialize the ten transaction fields to a JSON ``payload``, which never includes the label.

    The ``alongside`` columns are passed through unchanged.
    """
    return transactions.select(*alongside, to_message(FIELDS).alias("payload"))


def encode_results(
    scored: DataFrame, extra_columns: Sequence[str | Column] = ()
) -> DataFrame:
    """Serialize type, amount, prediction, probability and ``extra_columns`` to a ``payload``."""
    return scored.select(to_message(RESULT_FIELDS, extra_columns).alias("payload"))


def decode_results(messages: DataFrame, **extra_types: str) -> DataFrame:
    """Parse scored messages into columns. ``extra_types`` maps extra JSON keys to SQL types."""
    extra_fields = [
        Field(name, name, sql_type) for name, sql_type in extra_types.items()
    ]
    return messages.select(
        from_trusted_message(col("payload"), [*extra_fields, *RESULT_FIELDS])
    )
