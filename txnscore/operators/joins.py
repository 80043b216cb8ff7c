"""Many-to-one joins that handle skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

from txnscore.operators.skew import plan_salting
from txnscore.workspace import Stored

BROADCAST_LIMIT_SETTING = "spark.txnscore.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_UNHASHABLE = re.compile("map<|variant")


def lookup_join(
    df: DataFrame,
    lookup: Stored,
    join_keys: Sequence[str],
    how: str = "left",
    keys_as_in: DataFrame | Stored | None = None,
) -> DataFrame:
    """Join ``df`` ("left" or "inner") to a lookup table that is unique on ``join_keys``.

    Broadcasts the table if its measured size is within the limit; otherwise uses ``salted_join``.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup.frame), list(join_keys), how)
    return salted_join(df, lookup.frame, join_keys, how, keys_as_in)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    keys_as_in: DataFrame | Stored | None = None,
) -> DataFrame:
    """Run a many-to-one sort-merge join, salting hot keys.

    A hot key's rows are spread across salt buckets, and its lookup row is replicated to each.
    Detecting hot keys rescans ``df``; pass ``keys_as_in`` to scan a cheaper source of those keys.
    """
    salt_plan = plan_salting(df if keys_as_in is None else keys_as_in, join_keys)
    replicated_lookup = lookup.withColumn("lane", salt_plan.every()).hint("merge")
    hashable_columns = (
        name for name, sql_type in df.dtypes if not _UNHASHABLE.search(sql_type)
    )
    # The partition ID spreads duplicate rows and, unlike row position, is stable across retries.
    salted = df.withColumn(
        "lane", salt_plan.one(*hashable_columns, spark_partition_id())
    )
    return salted.join(replicated_lookup, [*join_keys, "lane"], how).drop("lane")


def fits_broadcast(table: Stored) -> bool:
    """Return whether the table's measured size is within the session's broadcast limit."""
    conf = table.frame.sparkSession.conf
    limit = conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    return table.byte_count <= int(limit)
