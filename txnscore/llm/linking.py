"""Shared helpers for near-duplicate detection: bucketed self-joins and connected components."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from txnscore.frames import get_shuffle_partitions
from txnscore.llm.execution import map_batches
from txnscore.operators.graph import connected_components
from txnscore.operators.joins import lookup_join
from txnscore.workspace import materialize_with_size


def compare_in_tiles(
    bucketed_df: DataFrame,
    tile_rows: int,
    kernel: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
    clique: Column | None = None,
) -> DataFrame:
    """Self-join the rows (``bucket``, ``node``, ...) of each bucket inside ``kernel``.

    The kernel receives rows sorted by ``bucket`` and ``tile``, and candidate pairs are never
    materialized. A bucket of up to ``tile_rows`` rows is one tile. A skewed bucket is salted into
    sub-buckets of half that size, with one tile per salt and one per pair of salts. ``side`` is
    1 or 2 in a two-salt tile and 0 otherwise, so any two rows share exactly one tile in which
    their ``side`` bits are disjoint.

    Rows with the same positive ``clique`` need no comparison. A bucket's largest clique gets its
    own salts, paired only with those of the other rows, so its cost is linear in its size.
    """
    clique = lit(0) if clique is None else clique
    skewed_buckets = materialize_with_size(
        _find_skewed_buckets(
            bucketed_df.select("bucket", clique.alias("clique")), tile_rows
        )
    )
    num_regular_salts, num_salts = (
        coalesce(name, lit(1)) for name in ("open_lanes", "lanes")
    )
    in_clique = clique == col("largest_clique")
    salt_offset = when(in_clique, num_regular_salts).otherwise(0)
    salt_modulus = when(in_clique, num_salts - num_regular_salts).otherwise(
        num_regular_salts
    )
    num_replicas = when(in_clique, num_regular_salts).otherwise(num_salts)
    salt, other_salt = col("own"), col("other")
    tiles_df = (
        lookup_join(bucketed_df, skewed_buckets, ["bucket"])
        .filter(num_replicas > 0)
        .withColumn("own", salt_offset + pmod(xxhash64("node"), salt_modulus))
        .withColumn("other", explode(sequence(lit(0), num_replicas - 1)))
        .select(
            *bucketed_df.columns,
            (least(salt, other_salt) * num_salts + greatest(salt, other_salt)).alias(
                "tile"
            ),
            when(salt < other_salt, 1)
            .when(salt > other_salt, 2)
            .otherwise(0)
            .alias("side"),
        )
        .repartition(get_shuffle_partitions(bucketed_df), "bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
    )
    return map_batches(tiles_df, kernel, schema)


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with its component's minimum: ``component_id``."""
    components_df = connected_components(edges_df).withColumnRenamed("account", "node")
    component_ids = materialize_with_size(
        components_df.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    return lookup_join(components_df, component_ids, ["component"]).select(
        "node", "component_id"
    )


def _find_skewed_buckets(bucketed_df: DataFrame, tile_rows: int) -> DataFrame:
    """Return the buckets larger than ``tile_rows`` with their salt counts (``lanes``).

    The first ``open_lanes`` salts are for regular rows, and the rest for the ``largest_clique``.
    """
    clique_size = when(col("clique") > 0, col("count"))
    num_regular_salts = ceil(2 * (col("rows") - col("members")) / tile_rows)
    num_salts = num_regular_salts + ceil(2 * col("members") / tile_rows)
    return (
        bucketed_df.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("rows"),
            coalesce(F.max(clique_size), lit(0)).alias("members"),
            max_by("clique", clique_size).alias("largest_clique"),
        )
        .filter(col("rows") > tile_rows)
        .select(
            "bucket",
            "largest_clique",
            num_regular_salts.alias("open_lanes"),
            num_salts.alias("lanes"),
        )
    )
