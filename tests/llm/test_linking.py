"""Test that tiles are bounded in size, cover each pair once and do not replicate a large clique."""

from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql.functions import col

from txnscore.frames import create_small_df
from txnscore.llm.linking import compare_in_tiles

BUCKETED_SCHEMA = "bucket bigint, node bigint, clique bigint"
TILE_ROWS = 100


def collect_kernel_input(spark, clique_ids: list[int]) -> list:
    """Collect the rows passed to the kernel for a single bucket with the given clique ids."""
    bucketed_df = create_small_df(
        spark, [(7, *row) for row in enumerate(clique_ids)], BUCKETED_SCHEMA
    )
    schema = f"{BUCKETED_SCHEMA}, tile bigint, side int"
    return compare_in_tiles(
        bucketed_df, TILE_ROWS, iter, schema, col("clique")
    ).collect()


def test_rows_are_paired_exactly_once_unless_both_are_in_largest_clique(spark):
    clique_ids = [0] * 150 + [1] * 30 + [2] * 120
    rows_by_tile = defaultdict(list)
    for row in sorted(collect_kernel_input(spark, clique_ids)):
        rows_by_tile[row.tile].append(row)
    pairs = (pair for rows in rows_by_tile.values() for pair in combinations(rows, 2))
    pair_counts = Counter((a.node, b.node) for a, b in pairs if not a.side & b.side)
    assert pair_counts == Counter(
        pair for pair in combinations(range(300), 2) if clique_ids[pair[0]] != 2
    )


def test_large_clique_is_shuffled_once_into_bounded_tiles(spark):
    rows = collect_kernel_input(spark, [0] * 10 + [1] * 5000)
    assert sum(row.clique for row in rows) == 5000
    assert max(Counter(row.tile for row in rows).values()) <= TILE_ROWS
