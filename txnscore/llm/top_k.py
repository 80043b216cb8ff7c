"""Exact top-k maximum inner product search using dual-tree traversal of cover trees.

Queries and data are both sorted by direction and split into blocks of bounded size, which keeps
clusters co-located at any table size. Each block is indexed once. A task searches a bundle of query
trees against a stripe of data trees, keeping running best scores to tighten the pruning bounds (see
``kernels.cover_tree``). It returns k rows per query, and a final step merges the stripes. How
clustered the vectors are affects pruning efficiency but not the results.

Edge cases: rows with a null id, a null vector, or a null or non-finite component are excluded.
Shorter vectors are treated as zero-padded. Rows are deduplicated by id, keeping the greatest
vector. Ties go to the smaller id. Values that overflow 64 bits saturate. The result is empty if
either input is empty, and other columns are ignored.
"""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    row_number,
    spark_partition_id,
    transform,
)

from txnscore.errors import SettingsError
from txnscore.frames import get_shuffle_partitions
from txnscore.llm.execution import map_batches
from txnscore.llm.kernels import cover_tree
from txnscore.llm.rows import is_finite_vector

SCALE = 1024
BLOCK_ROWS = 4096
LEAF_POINTS = 128

# The data is shuffled once per bundle, so a task holds as many query trees as easily fit in memory.
TREES_PER_BUNDLE = 32

# Pack the signs of the first 63 components into a bigint. Similar directions share most sign bits.
_SIGN_BITS_SQL = (
    "aggregate(slice(vector, 1, 63), 0L, (signs, x) -> signs * 2 + int(x > 0))"
)


def nearest_by_inner_product(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    scale: float = SCALE,
    skip_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
    leaf_points: int = LEAF_POINTS,
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and ``score`` of the top k matches for each ``query_id``.

    Both inputs need ``vec_id`` and ``embedding``. Each component x is quantised to
    floor(scale * x), so scores are integers and ties do not depend on summation order.
    """
    if k < 1:
        raise SettingsError("A search must ask for at least one match")
    query_trees, num_query_blocks = _build_index(
        queries, scale, block_rows, leaf_points
    )
    data_trees, num_data_blocks = _build_index(data, scale, block_rows, leaf_points)

    num_partitions = get_shuffle_partitions(data)
    num_bundles = ceil(num_query_blocks / TREES_PER_BUNDLE)
    num_stripes = min(num_data_blocks, ceil(num_partitions / num_bundles))
    first_cell_sql = f"block % {num_bundles} * {num_stripes}"
    query_cells = query_trees.selectExpr(
        f"explode(sequence({first_cell_sql}, {first_cell_sql} + {num_stripes - 1})) AS cell",
        "false AS is_data",
        "tree",
    )
    data_cells = data_trees.selectExpr(
        f"explode(sequence(block % {num_stripes}, {num_bundles * num_stripes - 1}L, {num_stripes}L)) AS cell",
        "true AS is_data",
        "tree",
    )
    cells = (
        query_cells.unionByName(data_cells)
        .repartitionById(num_bundles * num_stripes, col("cell").cast("int"))
        .sortWithinPartitions("cell", "is_data")
    )
    kernel = partial(cover_tree.search_cells, k=k, skip_own_id=skip_own_id)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        map_batches(cells, kernel, "query_id bigint, vec_id bigint, score bigint")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _build_index(
    vectors: DataFrame, scale: float, block_rows: int, leaf_points: int
) -> tuple[DataFrame, int]:
    """Build one cover tree per block and return the trees and the block count."""
    num_blocks = max(ceil(vectors.count() / block_rows), 1)
    num_partitions = min(num_blocks, get_shuffle_partitions(vectors))
    fixed_point = transform("embedding", lambda x: floor(x.cast("double") * scale))
    sorted_vectors = (
        vectors.filter(col("vec_id").isNotNull() & is_finite_vector("embedding"))
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(fixed_point).alias("vector"))
        .withColumn("direction", expr(_SIGN_BITS_SQL))
        # Include the id in the partition key to avoid skew when many vectors are identical.
        .repartitionByRange(num_partitions, "direction", "vec_id")
        .sortWithinPartitions("direction", "vec_id")
        .select("vec_id", "vector", spark_partition_id().alias("task"))
    )
    kernel = partial(
        cover_tree.index_blocks,
        block_rows=block_rows,
        leaf_points=leaf_points,
        tasks=num_partitions,
    )
    return map_batches(sorted_vectors, kernel, "block bigint, tree binary"), num_blocks
