"""Exact near-duplicate detection by cosine similarity, using a subspace pigeonhole join.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. After
rotating them and splitting the coordinates into low-dimensional blocks, at least one block is
within its proportional share of that bound. Each block is therefore range-joined on a grid using
its share, and the union of candidates is verified in double precision (see ``kernels.subspaces``).

Identical vectors are deduplicated first. Skewed cells are split into tiles, which return counts and
spanning edges instead of pairs. When near-duplicates make up at least 1% of the table, those within
half the threshold angle of their centre form a *clique*: every pair is guaranteed to match, so the
pairs are counted without being compared. Clique members are still joined with all other vectors.

Edge cases: vectors that are null, empty, zero or contain a null or non-finite element match
nothing. Shorter vectors are treated as zero-padded. The threshold is inclusive.
Duplicate rows and null or duplicate ids are handled by ``rows.assign_row_keys``. Empty input gives
an empty result, and other columns are ignored.
"""

from math import ceil, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from txnscore.errors import SettingsError
from txnscore.functions.draws import uniform_draw
from txnscore.llm.execution import shuffles_released, with_kernel_column
from txnscore.llm.kernels.subspaces import SubspaceLayout, plan_layout
from txnscore.llm.linking import compare_in_tiles, find_connected_components
from txnscore.llm.rows import is_finite_vector, assign_row_keys
from txnscore.operators.joins import lookup_join
from txnscore.workspace import (
    Stored,
    materialize_with_size,
    temporary_folder,
    materialize,
)

SIMILARITY_THRESHOLD = 0.95

# Each block reshuffles the vectors, so use wider blocks for high dimensions or a low threshold.
BLOCK_DIMS = 8

# Total number of vector elements that a task holds in memory at once.
TILE_ELEMENTS = 2**22

# Vectors near a split are replicated to both halves, so each keeps about this fraction of the rows.
_FRACTION_AFTER_SPLIT = 2 / 3

# Approximate sample size for choosing grid splits and clique centres. It never affects results.
SAMPLE_ROWS = 2000

_LOCATION_TYPE = (
    "struct<clique bigint, places array<struct<bucket bigint, guest bigint>>>"
)
_NEIGHBORS_SCHEMA = "node bigint, copies bigint, peer bigint"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    block_dims: int = BLOCK_DIMS,
    tile_numbers: int = TILE_ELEMENTS,
) -> DataFrame:
    """Return each ``vec_id`` with its ``n_links``, ``component_id`` and ``kept`` flag.

    ``n_links`` counts the other rows whose ``embedding`` meets the cosine similarity threshold.
    ``component_id`` is the smallest id in the connected component, and only that row is ``kept``.
    """
    if not -1 <= threshold <= 1:
        raise SettingsError("A cosine threshold must be from -1 to 1")
    vector = col("row.embedding")
    is_valid_vector = is_finite_vector("row.embedding") & exists(
        vector, lambda x: x != 0
    )
    digest = struct(
        *(xxhash64(lit(salt), vector).alias(salt) for salt in ("high", "low"))
    )
    keyed_df = assign_row_keys(embeddings, "vec_id", "embedding").select(
        "key",
        "row.vec_id",
        vector.alias("vector"),
        when(is_valid_vector, digest).alias("digest"),
    )
    spark = embeddings.sparkSession
    with temporary_folder(spark, "vectors") as temp_dir, shuffles_released(spark):
        distinct_vectors = materialize_with_size(
            keyed_df.filter("digest IS NOT NULL")
            .groupBy("digest", "vector")
            .agg(F.min("key").alias("node"), count("*").alias("copies")),
            temp_dir,
        )
        vector_dims = distinct_vectors.frame.agg(F.max(size("vector"))).first()[0] or 1
        tile_rows = ceil(tile_numbers / vector_dims)
        split_depth = _compute_split_depth(distinct_vectors.row_count, tile_rows)
        layout = plan_layout(
            _sample_vectors(distinct_vectors),
            vector_dims,
            threshold,
            block_dims,
            split_depth,
        )
        matches = _similarity_join(distinct_vectors, layout, tile_rows, temp_dir)
        neighbor_counts = matches.groupBy("node").agg(F.sum("copies").alias("partners"))
        components = find_connected_components(
            matches.selectExpr("node AS a", "peer AS b")
        )
        duplicates = materialize_with_size(
            distinct_vectors.frame.join(neighbor_counts, "node", "left")
            .join(components, "node", "left")
            .selectExpr(
                "digest",
                "coalesce(partners, 0) + copies - 1 AS n_links",
                "coalesce(component_id, node) AS component_id",
            )
            .filter("n_links > 0")
        )
    return lookup_join(keyed_df.drop("vector"), duplicates, ["digest"]).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, key) AS component_id",
        "coalesce(component_id, key) = key AS kept",
    )


def _compute_split_depth(row_count: int, tile_rows: int) -> int:
    """Return the split depth at which an average cell fits in a tile, plus one for skew."""
    return max(ceil(log(tile_rows / max(row_count, 1), _FRACTION_AFTER_SPLIT)) + 1, 0)


def _sample_vectors(distinct_vectors: Stored) -> pa.Array:
    is_sampled = (
        uniform_draw("grid", key="node") * distinct_vectors.row_count < SAMPLE_ROWS
    )
    return (
        distinct_vectors.frame.filter(is_sampled)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )


def _similarity_join(
    distinct_vectors: Stored, layout: SubspaceLayout, tile_rows: int, temp_dir: str
) -> DataFrame:
    """Return rows of ``node``, a partial neighbor count (``copies``) and a connected ``peer``."""
    vectors = distinct_vectors.frame.drop("digest")
    bucketed_df = with_kernel_column(
        vectors, "at", _LOCATION_TYPE, layout.locate, col("vector")
    )
    bucketed_df = materialize(bucketed_df.select(*vectors.columns, "at.*"), temp_dir)
    exploded_df = bucketed_df.select(*vectors.columns, "clique", inline("places"))
    tile_matches = compare_in_tiles(
        exploded_df, tile_rows, layout.join_tiles, _NEIGHBORS_SCHEMA, col("clique")
    )
    return materialize(
        tile_matches.unionByName(_link_clique_members(bucketed_df, temp_dir)), temp_dir
    )


def _link_clique_members(bucketed_df: DataFrame, temp_dir: str) -> DataFrame:
    members = bucketed_df.filter("clique > 0").select("clique", "node", "copies")
    totals = members.groupBy("clique").agg(
        expr("sum(copies) total"), expr("min(node) peer")
    )
    return lookup_join(
        members, materialize_with_size(totals, temp_dir), ["clique"]
    ).selectExpr("node", "total - copies AS copies", "peer")
