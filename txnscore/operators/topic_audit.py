"""Data quality reports for the scorer's input topic.

The scorer silently drops malformed messages, so a producer that renames a key or quotes its
numbers shows up only as missing scores. These reports identify the cause. Each is one aggregation.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    from_json,
    inline,
    levenshtein,
    lower,
    map_keys,
    octet_length,
    struct,
    transform,
    unix_seconds,
    when,
    zeroifnull,
)

from txnscore.frames import evaluate_once, literal_array
from txnscore.functions.features import SECONDS_PER_HOUR, log_date
from txnscore.operators.messages import decode_transactions
from txnscore.schema import FIELD_COLUMNS, FIELDS, Field

# Maximum case-insensitive edit distance at which an unknown key counts as a misspelt field.
_MAX_EDIT_DISTANCE = 2


def count_field_errors(messages: DataFrame) -> DataFrame:
    """Count decoding errors by day, field and cause.

    A message is *unreadable* if none of the ten keys has a value. Otherwise, a field can be
    *absent* (missing or null), *mistyped* (not parseable as its type) or NaN. To distinguish these,
    only the few messages that decode with a null are reparsed with an all-string schema.
    """
    string_schema = ", ".join(f"{field.wire_name} string" for field in FIELDS)
    has_null = expr(" OR ".join(f"{name} IS NULL" for name in FIELD_COLUMNS))
    raw_fields = when(has_null, from_json(col("payload").cast("string"), string_schema))
    all_fields_null = coalesce(
        *(f"texts.{field.wire_name}" for field in FIELDS)
    ).isNull()
    return (
        decode_transactions(messages)
        .withColumn("texts", evaluate_once(raw_fields))
        .withColumn("unreadable", has_null & all_fields_null)
        .groupBy(log_date().alias("log_date"))
        .agg(array(*map(_field_error_counts, FIELDS)).alias("faults"))
        .select("log_date", inline("faults"))
    )


def unknown_keys(messages: DataFrame) -> DataFrame:
    """Return one row per unknown top-level key, with the closest matching wire name, if any."""
    wire_names = literal_array((field.wire_name for field in FIELDS), "string")
    payload_map = from_json(col("payload").cast("string"), "map<string, string>")
    key = explode(array_except(map_keys(payload_map), wire_names)).alias("message_key")

    def score_match(wire_name: Column) -> Column:
        distance = levenshtein(
            lower("message_key"), lower(wire_name), _MAX_EDIT_DISTANCE
        )
        return when(
            distance >= 0, struct(distance.alias("edits"), wire_name.alias("wire_name"))
        )

    return (
        messages.select("logged_at", key)
        .groupBy("message_key")
        .agg(
            count("*").alias("message_count"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
        .withColumn(
            "resembles", array_min(transform(wire_names, score_match))["wire_name"]
        )
    )


def partition_health(
    messages: DataFrame, step_zero: datetime, grace_hours: int = 1
) -> DataFrame:
    """Report volume, offset range and late arrivals per day and topic partition.

    A transaction's delay is the hour in which it was logged, counted from ``step_zero``, minus its
    step. It is late if the delay exceeds ``grace_hours``.
    """
    elapsed_seconds = unix_seconds("logged_at") - int(step_zero.timestamp())
    delay = floor(elapsed_seconds / SECONDS_PER_HOUR) - col("step")
    daily_total = F.sum("message_count").over(Window.partitionBy("log_date"))
    return (
        decode_transactions(messages)
        .groupBy(log_date().alias("log_date"), "topic_partition")
        .agg(
            count("*").alias("message_count"),
            zeroifnull(F.sum(octet_length("payload"))).alias("payload_bytes"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
            count_if(delay > grace_hours).alias("late_count"),
            F.max(delay).alias("max_delay_hours"),
        )
        .withColumn("share_of_day", col("message_count") / daily_total)
    )


def _field_error_counts(field: Field) -> Column:
    is_null = f"{field.column} IS NULL"
    raw_value = f"texts.{field.wire_name}"
    is_nan = f"isnan({field.column})" if field.sql_type == "double" else "false"
    return expr(f"""struct(
            '{field.column}' AS field_name,
            count(*) AS message_count,
            count_if(unreadable) AS unreadable_count,
            count_if({is_null} AND {raw_value} IS NULL AND NOT unreadable) AS absent_count,
            count_if({is_null} AND {raw_value} IS NOT NULL) AS mistyped_count,
            count_if({is_nan}) AS nan_count)""")
