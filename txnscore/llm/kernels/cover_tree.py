"""Dual-tree maximum inner product search using cover trees over blocks of integer vectors.

For queries within radius a of a centre q and vectors within radius b of a centre r, the inner
product is at most <q, r> + a|r| + b|q| + ab (Curtin and Ram, 2014). A node pair is pruned when
this upper bound is below the lowest kth-best score among the node's queries.
"""

import io
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from txnscore.kernels.shortcuts import ranges
from txnscore.llm.kernels.arrays import to_padded_matrix, lengths_to_offsets, rebatch

# The covering radius shrinks by this factor at each level.
_BASE = 1.3

# Approximate batch size, in points, for scoring the leaves with the highest upper bounds.
_POINTS_PER_STEP = 1024

_LARGEST = np.iinfo(np.int64).max
_UNSET = np.iinfo(np.int64).min
_FLOAT64_EXACT_LIMIT = 2.0**52


class CoverTree(NamedTuple):
    """Array-backed cover tree rooted at node 0. Each node's points and children are contiguous."""

    ids: np.ndarray
    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    points_end: np.ndarray
    point_count: np.ndarray
    children_end: np.ndarray
    child_count: np.ndarray

    def points_of(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        """Return the indices of the points in ``nodes``."""
        return ranges(self.points_end[nodes], self.point_count[nodes])

    def children_of(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        """Return the indices of the direct children of ``nodes``."""
        return ranges(self.children_end[nodes], self.child_count[nodes])


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_points: int) -> CoverTree:
    """Build a cover tree top-down, merging each node's single-point children into one leaf."""
    order, nodes = np.arange(len(points)), []
    queue = [(0, len(points), 0, True)]
    for start, end, centre, can_split in queue:
        members = order[start:end].copy()
        centred_points = points[members] - points[centre].astype(np.float64)
        radius = np.linalg.norm(centred_points, axis=1).max()
        children = []
        if can_split and len(members) > leaf_points and radius > 0:
            nearest = _assign_to_centres(centred_points, radius / _BASE)
            is_singleton = np.bincount(nearest)[nearest] == 1
            nearest[is_singleton] = np.argmax(is_singleton)
            order[start:end] = members[np.argsort(nearest, kind="stable")]
            centres, sizes = np.unique(nearest, return_counts=True)
            offsets = start + lengths_to_offsets(sizes)
            children = list(
                zip(offsets, offsets[1:], members[centres], ~is_singleton[centres])
            )
        queue += children
        nodes.append((centre, radius, end, end - start, len(queue), len(children)))
    centres, *columns = map(np.array, zip(*nodes))
    return CoverTree(ids[order], points[order], np.argsort(order)[centres], *columns)


def _assign_to_centres(points: np.ndarray, scale: float) -> np.ndarray:
    """Select centres by farthest-first traversal and return each point's nearest centre.

    Centres are more than ``scale`` apart, and every point is within ``scale`` of a centre.
    """
    sq_norms = np.einsum("ij,ij->i", points, points)
    nearest = np.full(len(points), sq_norms.argmin())
    min_sq_distances = sq_norms.copy()
    while min_sq_distances[farthest := min_sq_distances.argmax()] > scale**2:
        sq_distances = sq_norms - 2 * (points @ points[farthest]) + sq_norms[farthest]
        nearest[sq_distances < min_sq_distances] = farthest
        min_sq_distances = np.minimum(min_sq_distances, sq_distances)
    return nearest


class TopKSearch:
    """Accumulates the top-k matches for a query tree across any number of data trees."""

    def __init__(self, queries: CoverTree, k: int, skip_own_id: bool):
        self.queries = queries
        self.k = k
        self.skip_own_id = skip_own_id
        self.scores = np.full((len(queries.ids), k), _UNSET)
        self.ids = np.zeros_like(self.scores)

    def visit(self, data: CoverTree) -> None:
        """Traverse both trees, expanding the node with the larger radius in each pair."""
        stack = [(0, np.array([0]))]
        while stack:
            query_node, nodes = stack.pop()
            if not self.queries.child_count[query_node]:
                self._search_leaf(query_node, data, nodes)
                continue
            threshold = self.scores[self.queries.points_of([query_node]), -1].min()
            nodes = nodes[self._bounds(query_node, data, nodes) >= threshold]
            expand = data.radius[nodes] > self.queries.radius[query_node]
            expand &= data.child_count[nodes] > 0
            if expand.any():
                stack.append(
                    (
                        query_node,
                        np.append(nodes[~expand], data.children_of(nodes[expand])),
                    )
                )
            elif len(nodes):
                stack += [
                    (child, nodes) for child in self.queries.children_of([query_node])
                ]

    def matches(self) -> pa.RecordBatch:
        """Return the current top-k matches for each query."""
        rows, _ = match_idx = np.nonzero(self.scores != _UNSET)
        columns = [self.queries.ids[rows], self.ids[match_idx], self.scores[match_idx]]
        return pa.record_batch(columns, names=["query_id", "vec_id", "score"])

    def _search_leaf(self, query_node: int, data: CoverTree, nodes: np.ndarray) -> None:
        """Run a best-first search for a query leaf, ordered by upper bound to prune earlier."""
        rows = self.queries.points_of([query_node])
        bounds = self._bounds(query_node, data, nodes)
        step = self.k
        while (active := np.flatnonzero(bounds >= self.scores[rows, -1].min())).size:
            active = active[np.argsort(-bounds[active])]
            count = (
                np.searchsorted(data.point_count[nodes[active]].cumsum(), step, "right")
                + 1
            )
            selected = nodes[active[:count]]
            pending = active[count:]
            if (leaves := selected[data.child_count[selected] == 0]).size:
                self._score(rows, data, data.points_of(leaves))
                step = _POINTS_PER_STEP
            children = data.children_of(selected)
            nodes = np.append(nodes[pending], children)
            bounds = np.append(
                bounds[pending], self._bounds(query_node, data, children)
            )

    def _bounds(
        self, query_node: int, data: CoverTree, nodes: np.ndarray
    ) -> np.ndarray:
        """Compute inner product upper bounds, with a rounding margin so ties are never pruned."""
        centre = self.queries.points[self.queries.centre[query_node]].astype(np.float64)
        centres = data.points[data.centre[nodes]].astype(np.float64)
        norm = np.linalg.norm(centre)
        norms = np.linalg.norm(centres, axis=1)
        max_norm_product = (norm + self.queries.radius[query_node]) * (
            norms + data.radius[nodes]
        )
        dim = min(len(centre), centres.shape[1])
        bounds = (
            centres[:, :dim] @ centre[:dim]
            + max_norm_product * (1 + 1e-9)
            - norm * norms
        )
        return np.maximum(bounds, _UNSET)

    def _score(self, rows: np.ndarray, data: CoverTree, point_idx: np.ndarray) -> None:
        for batch_rows in np.array_split(rows, -(-len(rows) * len(point_idx) // 2**20)):
            scores = _inner_products(
                self.queries.points[batch_rows], data.points[point_idx]
            )
            if self.skip_own_id:
                scores[self.queries.ids[batch_rows, None] == data.ids[point_idx]] = (
                    _UNSET
                )
            self._keep_best(batch_rows, data.ids[point_idx], scores)

    def _keep_best(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        threshold = self.scores[rows, -1:]
        if len(ids) > self.k and np.count_nonzero(scores >= threshold) > self.k * len(
            rows
        ):
            threshold = np.maximum(
                threshold, np.partition(scores, -self.k)[:, -self.k, None]
            )
        row, column = np.nonzero(scores >= threshold)
        query_idx = np.append(np.repeat(np.arange(len(rows)), self.k), row)
        all_scores = np.append(self.scores[rows], scores[row, column])
        all_ids = np.append(self.ids[rows], ids[column])
        ranked = np.lexsort((all_ids, ~all_scores, query_idx))
        top_k = ranked[
            lengths_to_offsets(np.bincount(query_idx))[:-1, None] + np.arange(self.k)
        ]
        self.scores[rows], self.ids[rows] = all_scores[top_k], all_ids[top_k]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clipped to the int64 range.

    Uses BLAS when float64 is exact, and arbitrary-precision integers otherwise.
    """
    left, right = left[:, : right.shape[1]], right[:, : left.shape[1]]
    a = left.astype(np.float64)
    b = right.astype(np.float64)
    if np.linalg.norm(a) * np.linalg.norm(b) < _FLOAT64_EXACT_LIMIT or (
        (np.abs(a) @ np.abs(b).T).max() < _FLOAT64_EXACT_LIMIT
    ):
        return (a @ b.T).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(-_LARGEST, _LARGEST)
        .astype(np.int64)
    )


def index_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int, leaf_points: int, tasks: int
) -> Iterator[pa.RecordBatch]:
    """Yield a serialized ``tree`` per ``block`` of one ``task``'s (``vec_id``, ``vector``) rows.

    Block IDs are assigned round-robin across tasks.
    """
    for block_idx, rows in enumerate(rebatch(batches, block_rows)):
        ids = rows["vec_id"].to_numpy()
        points = to_padded_matrix(rows["vector"])
        min_dtype = np.min_scalar_type(
            min(points.min(initial=0), ~points.max(initial=0))
        )
        buffer = io.BytesIO()
        np.savez(buffer, *build_tree(ids, points.astype(min_dtype), leaf_points))
        block_id = block_idx * tasks + rows["task"][0].as_py()
        yield pa.record_batch({"block": [block_id], "tree": [buffer.getvalue()]})


def search_cells(
    batches: Iterator[pa.RecordBatch], k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k matches per ``cell``. Within a cell, query trees must precede data trees."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, cell_rows in groupby(rows, itemgetter("cell")):
        searches = []
        for row in cell_rows:
            tree = CoverTree(*np.load(io.BytesIO(row["tree"])).values())
            if not row["is_data"]:
                searches.append(TopKSearch(tree, k, skip_own_id))
                continue
            for search in searches:
                search.visit(tree)
        yield from map(TopKSearch.matches, searches)
