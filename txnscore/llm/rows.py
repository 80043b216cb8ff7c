"""Shared input handling: pass-through columns, null texts, and null or duplicate ids.

An operator that needs temporary columns first packs the input columns into the struct ``row`` to
avoid name collisions. A result column replaces an input column of the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    forall,
    lit,
    make_valid_utf8,
    min_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from txnscore.operators.joins import lookup_join
from txnscore.workspace import materialize_with_size

_SURROGATE_KEY_START = 2**62


def pack_row() -> Column:
    """Pack all columns into a struct named ``row``."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``results``, replacing any columns of the same name."""
    row = col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def sanitize_text(column: str = "text") -> Column:
    """Make text safe to pass to Python: map null to an empty string and replace invalid UTF-8."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def is_finite_vector(column: str) -> Column:
    """Check that the array is non-null and contains only finite numbers."""
    all_finite = forall(column, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def assign_row_keys(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Deduplicate on id and content, and assign each ``row`` a unique ``key``.

    The key is the row's integer id. A row whose id is null, or taken by a row with different
    content, gets a surrogate key of at least 2^62, hashed from its id and content. Only rows with
    null or duplicate ids are shuffled in full, and detecting them reads only the id column.
    """
    key = coalesce(col(id_column).cast("bigint"), lit(_SURROGATE_KEY_START))
    keyed_df = df.select(key.alias("key"), pack_row())
    key_counts_df = keyed_df.groupBy("key").agg(count("*").alias("claims"))
    conflicting_keys = materialize_with_size(
        key_counts_df.filter(f"claims > 1 OR key = {_SURROGATE_KEY_START}")
    )
    if not conflicting_keys.row_count:
        return keyed_df

    flagged_df = lookup_join(keyed_df, conflicting_keys, ["key"])
    surrogate_key = (
        shiftrightunsigned(xxhash64("key", col("row")[content_column]), 2)
        + _SURROGATE_KEY_START
    )
    variants = materialize_with_size(
        flagged_df.filter("claims IS NOT NULL")
        .groupBy("key", surrogate_key.alias("stand_in"))
        .agg(min_by("row", xxhash64(col("row").cast("string"))).alias("row"))
    )
    canonical_variants = materialize_with_size(
        variants.frame.filter(f"key != {_SURROGATE_KEY_START}")
        .groupBy("key")
        .agg(F.min("stand_in").alias("owner"))
    )
    resolved_df = lookup_join(
        variants.frame, canonical_variants, ["key"], keys_as_in=variants
    ).selectExpr("if(stand_in = owner, key, stand_in) AS key", "row")
    return (
        flagged_df.filter("claims IS NULL")
        .select("key", "row")
        .unionByName(resolved_df)
    )
