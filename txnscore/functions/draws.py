"""Deterministic, hash-based random values for each row.

``rand`` and ``sample`` depend on partitioning and row order, so a recomputed task can produce
different values. Hashing the row ID gives the same value across retries and cluster sizes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42
_MANTISSA_BITS = 53


def uniform_draw(salt: str, seed: int = DEFAULT_SEED, key: str = "row_id") -> Column:
    """Return a uniform value in [0, 1). Different salts give independent values for the same seed."""
    row_hash = xxhash64(lit(f"{salt}:{seed}"), key)
    return shiftrightunsigned(row_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def random_group(salt: str, num_groups: int, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed group index from 0 to ``num_groups - 1``."""
    return floor(uniform_draw(salt, seed) * num_groups)
