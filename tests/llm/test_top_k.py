"""Tests that dual-tree top-k search matches brute force and prunes candidate pairs."""

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_sorted_tuples,
    make_vectors_df,
    add_conflicting_columns,
)
from txnscore.llm import top_k
from txnscore.llm.kernels import cover_tree
from txnscore.llm.top_k import nearest_by_inner_product


def make_clustered_vectors(
    seed: int, count: int, dim: int, spread: float, clusters: int = 30
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, dim))[rng.integers(clusters, size=count)]
    return (centres + spread * rng.normal(size=(count, dim))).astype(np.float32)


def brute_force_top_k(points: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple]:
    matches = []
    for query_id in query_ids.tolist():
        scores = (points @ points[query_id]).tolist()
        top_matches = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        ]
    return matches


@pytest.mark.parametrize(
    ("width", "spread", "scale"), [(3, 0.3, 4), (8, 0.02, 1024), (64, 9, 1024)]
)
def test_multi_block_search_matches_brute_force(
    spark, monkeypatch, width, spread, scale
):
    monkeypatch.setattr(top_k, "TREES_PER_BUNDLE", 2)
    points = make_clustered_vectors(width, 1500, width, spread)
    vectors_df = make_vectors_df(spark, list(enumerate(points.tolist())))
    result_df = nearest_by_inner_product(
        vectors_df.filter("vec_id % 4 = 0"),
        vectors_df,
        scale=scale,
        block_rows=150,
        leaf_points=4,
    )
    fixed_point = np.floor(points.astype(np.float64) * scale).astype(np.int64)
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        fixed_point, np.arange(0, 1500, 4), 10
    )


def test_tree_nodes_satisfy_covering_and_partition_invariants():
    points = np.floor(make_clustered_vectors(1, 2000, 6, 0.1) * 100).astype(np.int64)
    tree = cover_tree.build_tree(np.arange(2000), points, leaf_points=8)
    assert np.array_equal(tree.points, points[tree.ids]) and len(set(tree.ids)) == 2000
    for node, centre in enumerate(tree.centre):
        point_indices = tree.points_of([node])
        children = tree.children_of([node])
        assert centre in point_indices
        distances = np.linalg.norm(
            tree.points[point_indices] - tree.points[centre], axis=1
        )
        assert distances.max() <= tree.radius[node]
        assert not len(children) or np.array_equal(
            tree.points_of(children), point_indices
        )


@pytest.fixture
def count_scored(monkeypatch):
    """Return a function that starts recording the pair count of each in-process search step."""
    pair_counts = []
    inner_products = cover_tree._inner_products

    def spy_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_counts.append(len(left) * len(right))
        return inner_products(left, right)

    def start_recording() -> list[int]:
        monkeypatch.setattr(cover_tree, "_inner_products", spy_inner_products)
        return pair_counts

    return start_recording


def test_prunes_most_pairs_of_clustered_vectors(count_scored):
    pair_counts = count_scored()
    points = np.floor(make_clustered_vectors(2, 4000, 16, 0.03) * 1024).astype(np.int64)
    ids = np.arange(4000)
    search = cover_tree.TopKSearch(
        cover_tree.build_tree(ids[:400], points[:400], 16), 10, True
    )
    search.visit(cover_tree.build_tree(ids, points, 16))
    actual = sorted(tuple(row.values()) for row in search.matches().to_pylist())
    expected = brute_force_top_k(points, ids[:400], 10)
    assert actual == sorted((query_id, *match) for query_id, _, *match in expected)
    assert sum(pair_counts) < 0.15 * 400 * 4000


def test_prunes_when_cluster_count_exceeds_block_size(spark, count_scored):
    points = make_clustered_vectors(3, 12_000, 32, 0.01, clusters=300)
    vectors_df = make_vectors_df(spark, list(enumerate(points.tolist())))
    query_trees_df, data_trees_df = (
        top_k._build_index(df, 1024, 200, 4)[0].selectExpr(
            "0 AS cell", f"{is_data} AS is_data", "tree"
        )
        for df, is_data in [
            (vectors_df.filter("vec_id < 1500"), False),
            (vectors_df, True),
        ]
    )
    tree_batches = [
        *query_trees_df.toArrow().to_batches(),
        *data_trees_df.toArrow().to_batches(),
    ]
    pair_counts = count_scored()
    assert sum(map(len, cover_tree.search_cells(tree_batches, 10, True))) == 1500 * 10
    assert sum(pair_counts) / (1500 * 12_000) < 0.15


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    rows = [(n, [1.0, 1.0] if n % 3 == 0 else [-1.0, n / 1000]) for n in range(900)]
    vectors_df = make_vectors_df(spark, rows)
    result_df = nearest_by_inner_product(
        vectors_df.filter("vec_id = 3"), vectors_df, k=3, scale=1, block_rows=100
    )
    assert collect_sorted_tuples(result_df) == [
        (3, 1, 0, 2),
        (3, 2, 6, 2),
        (3, 3, 9, 2),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [2.0, 1.0]),
        (None, [9.0, 9.0]),
        *(
            (1, None),
            (2, [None, 1.0]),
            (3, [float("nan"), 1.0]),
            (4, [float("-inf"), 1.0]),
        ),
        *((5, []), (6, [3.0]), (7, [1.0, 1.0, 50.0])),
        *((8, [-0.5, 0.0]), (8, [-0.5, 0.0]), (8, [-7.0, 0.0])),
    ]
    vectors_df = add_conflicting_columns(make_vectors_df(spark, rows), "score", "rank")
    result_df = nearest_by_inner_product(
        vectors_df.filter("vec_id < 5"), vectors_df, scale=1
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 6, 6),
        (0, 2, 7, 3),
        (0, 3, 5, 0),
        (0, 4, 8, -2),
    ]
    empty_df = make_vectors_df(spark, [])
    assert nearest_by_inner_product(empty_df, vectors_df).collect() == []
    assert nearest_by_inner_product(vectors_df, empty_df).collect() == []


def test_large_scores_are_exact_until_they_saturate(spark):
    rows = [
        (0, [2.0**30, 1.0]),
        (1, [2.0**30, 1.0]),
        (2, [2.0**30, 2.0]),
        (3, [3e38, 0.0]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, (4, [-3e38, 0.0])])
    result_df = nearest_by_inner_product(
        vectors_df.filter("vec_id = 0"), vectors_df, scale=1
    )
    assert collect_sorted_tuples(result_df, "rank", "vec_id", "score") == [
        (1, 3, 2**63 - 1),
        (2, 2, 2**60 + 2),
        (3, 1, 2**60 + 1),
        (4, 4, 1 - 2**63),
    ]
