"""Hot key detection and salting, to spread skewed keys across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from txnscore.frames import get_shuffle_partitions
from txnscore.workspace import Stored

# A key is split until each salt bucket holds at most 1/N of an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 4

# Approximate number of sampled rows per salt bucket, which is enough to detect a hot key.
_SAMPLE_ROWS_PER_SALT_BUCKET = 200


@dataclass(frozen=True)
class SaltPlan:
    """Expressions for whether a row has a hot key, and for the key's number of salt buckets."""

    is_busy: Column
    count: Column

    def one(self, *columns: str | Column) -> Column:
        """Return the row's salt, hashed from ``columns`` so that it is stable across retries."""
        return pmod(F.hash(*columns), self.count)

    def every(self) -> Column:
        """Explode to one row per salt value of the row's key."""
        return explode(sequence(lit(0), self.count - 1))


def plan_salting(df: DataFrame | Stored, keys: Sequence[str]) -> SaltPlan:
    """Assign each key a number of salt buckets based on its frequency; most keys get one.

    Frequencies are estimated from a sample, which affects partitioning but never the results.
    A hot key must exceed a minimum frequency, so there are at most a few per shuffle partition.
    """
    df, row_count = df[:2] if isinstance(df, Stored) else (df, df.count())
    total_buckets = get_shuffle_partitions(df) * _SALT_BUCKETS_PER_PARTITION
    rows_per_bucket = max(row_count / total_buckets, _SAMPLE_ROWS_PER_SALT_BUCKET)
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys = (
        df.select(*keys)
        .sample(_SAMPLE_ROWS_PER_SALT_BUCKET / rows_per_bucket, seed=0)
        .groupBy(expr(key_hash))
        .count()
        .filter(col("count") > _SAMPLE_ROWS_PER_SALT_BUCKET)
        .collect()
    )
    # Bucket counts are powers of two, which keeps the expression to a few set lookups.
    bucket_counts = {
        key: 2 ** ceil(log2(sample_count / _SAMPLE_ROWS_PER_SALT_BUCKET))
        for key, sample_count in hot_keys
    }

    def key_hash_in(hashes: Sequence[int]) -> Column:
        return expr(
            f"{key_hash} IN ({', '.join(map(str, hashes))})" if hashes else "false"
        )

    cases = [
        when(
            key_hash_in([key for key in bucket_counts if bucket_counts[key] == count]),
            count,
        )
        for count in sorted(set(bucket_counts.values()))
    ]
    return SaltPlan(key_hash_in(list(bucket_counts)), coalesce(*cases, lit(1)))
