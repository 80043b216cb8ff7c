"""Test that the subspace join finds each link from an all-pairs comparison exactly once."""

import numpy as np
import pytest

from tests.llm.corpus import (
    reference_connected_components,
    collect_sorted_tuples,
    make_vectors_df,
    add_conflicting_columns,
)
from txnscore.llm import embedding_dedup
from txnscore.llm.embedding_dedup import find_near_duplicate_vectors
from txnscore.llm.linking import compare_in_tiles


def make_near_duplicate_vectors(width: int) -> np.ndarray:
    """Generate clusters near the threshold, near/exact duplicates (a third), and a long chain."""
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(60, width))
    loose_clusters = centres[rng.integers(60, size=700)] + 0.22 * rng.normal(
        size=(700, width)
    )
    near_duplicates = centres[0] + 0.01 * rng.normal(size=(300, width))
    angles = np.linspace(0, 3, 14)[:, None]
    chain = np.cos(angles) * np.eye(width)[0] + np.sin(angles) * np.eye(width)[1]
    loose_clusters *= rng.uniform(0.1, 9, (700, 1))
    vectors = np.concatenate(
        [loose_clusters, near_duplicates, [near_duplicates[0]] * 80, chain]
    )
    return rng.permutation(vectors).astype(np.float32)


def brute_force_dedup(vectors: np.ndarray, threshold: float) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_connected_components(
        list(range(len(vectors))), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), min_id, vec_id == min_id)
        for vec_id, min_id in components.items()
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "tile_rows"),
    [(64, 0.95, 16384), (64, 0.95, 256), (13, 0.9, 128)],
)
def test_links_and_components_match_brute_force(
    spark, request, width, threshold, tile_rows
):
    if width == 13:
        request.getfixturevalue("without_broadcasts")
    vectors = make_near_duplicate_vectors(width)
    vectors_df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    result = find_near_duplicate_vectors(
        vectors_df, threshold, tile_numbers=tile_rows * width
    )
    assert collect_sorted_tuples(result) == brute_force_dedup(vectors, threshold)


@pytest.mark.parametrize("tile_rows", [16384, 128])
def test_preserves_links_between_cliques_and_to_nearby_vectors(spark, tile_rows):
    rng, width = np.random.default_rng(5), 16
    # Adjacent clusters are about the threshold angle apart, so only some cross-cluster pairs link.
    angles = np.repeat([0, 0.32, 0.66], [500, 200, 100])[:, None]
    centres = np.cos(angles) * np.eye(width)[0] + np.sin(angles) * np.eye(width)[1]
    noise_scale = rng.choice([0.002, 0.04], (len(centres), 1), p=[0.7, 0.3])
    vectors = (centres + noise_scale * rng.normal(size=centres.shape)).astype(
        np.float32
    )
    vectors = rng.permutation(np.concatenate([vectors, vectors[::9]]))
    vectors_df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    result = find_near_duplicate_vectors(vectors_df, tile_numbers=tile_rows * width)
    assert collect_sorted_tuples(result) == brute_force_dedup(vectors, 0.95)


def test_skips_pairwise_comparison_when_all_vectors_are_near_duplicates(
    spark, monkeypatch
):
    comparison_row_counts = []

    def spy_compare_in_tiles(*args):
        result = compare_in_tiles(*args)
        comparison_row_counts.append(result.count())
        return result

    monkeypatch.setattr(embedding_dedup, "compare_in_tiles", spy_compare_in_tiles)
    vectors = 1 + 0.01 * np.random.default_rng(0).normal(size=(5000, 16))
    vectors_df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    result = find_near_duplicate_vectors(vectors_df, tile_numbers=1024 * 16)
    assert collect_sorted_tuples(result) == [
        (vec_id, 4999, 0, vec_id == 0) for vec_id in range(5000)
    ]
    assert comparison_row_counts == [0]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [None, 1.0],
        [float("nan")],
        [float("inf")],
    ]
    rows = [
        *enumerate(invalid_vectors),
        # The cosine similarity of this pair is exactly 19/20.
        *((10, [1.0]), (11, [19.0, 5.0, 3.0, 2.0, 1.0])),
        *((20, [0.0, 3e38]), (20, [0.0, 3e38]), (21, [0.0, 1e-40]), (None, [0.0, 1.0])),
    ]
    result = find_near_duplicate_vectors(
        add_conflicting_columns(make_vectors_df(spark, rows), "n_links", "kept")
    )
    assert collect_sorted_tuples(result) == [
        (None, 2, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *((10, 1, 10, True), (11, 1, 10, False)),
        *((20, 2, 20, True), (21, 2, 20, False)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_vectors_df(spark, [])).collect() == []
