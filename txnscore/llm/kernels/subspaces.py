"""Geometry for the subspace join: rotation, blocks, grid cells, and the per-tile range join.

Rotated coordinates are quantized to small integers, whose squared distances are exact even in
single precision. All tasks therefore agree on the block and cell in which a pair is counted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa

from txnscore.kernels.shortcuts import connected_components
from txnscore.llm.kernels.arrays import (
    lists_from_offsets,
    to_padded_matrix,
    lengths_to_offsets,
    rebatch_by_tile,
)

# Length of a quantized unit vector, and the finer fixed-point scale used during rotation.
_QUANTIZATION_SCALE = 1024
_FIXED_POINT_SCALE = 2.0**22

_BOX_ROWS = 128
_COLUMN_BATCH_SIZE = 8192
_PLACEMENT_TYPE = pa.struct({"bucket": pa.int64(), "guest": pa.int64()})

# The two lowest bits of the ``guest`` mask are reserved for the tile's ``side``.
_FIRST_AXIS_BIT = 4

# Minimum number of similar sample vectors per clique centre. Also bounds the number of centres.
_CLIQUE_SAMPLE_ROWS = 20

# Well above the rounding error of a cosine, so no pair within a clique is a borderline match.
_CLIQUE_MARGIN = 1e-9


@dataclass(frozen=True)
class Subspace:
    """A block of rotated axes with its squared-distance budget and grid split points."""

    axes: slice
    budget: float
    cuts: list[np.ndarray]

    def in_range(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the left/right pairs whose squared distance is within the budget."""
        slack = (self.budget - _squared_norms(left)) / 2
        products = left @ right.T
        products += slack[:, None]
        return products >= _squared_norms(right) / 2


@dataclass(frozen=True)
class SubspaceLayout:
    """The rotation and partitioning scheme for vectors. Its size does not grow with the table."""

    threshold: float
    rotation: np.ndarray
    blocks: list[Subspace]
    centres: np.ndarray

    def locate(self, vectors: pa.Array) -> pa.StructArray:
        """Return each vector's ``clique`` id and grid cell assignments (``places``)."""
        scaled = _rescale(to_padded_matrix(vectors, len(self.rotation)))
        columns = self._cliques(_l2_normalize(scaled)), self._places(
            _rotate_and_quantize(scaled, self.rotation)
        )
        return pa.StructArray.from_arrays(columns, ["clique", "places"])

    def _cliques(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 1-based index of the first centre within half the threshold angle, or 0.

        By the triangle inequality, all vectors this close to the same centre match each other.
        """
        is_near = (
            unit_vectors @ self.centres.T
            >= sqrt((1 + self.threshold) / 2) + _CLIQUE_MARGIN
        )
        return np.column_stack([~is_near.any(axis=1), is_near]).argmax(axis=1)

    def _places(self, quantized: np.ndarray) -> pa.ListArray:
        """Assign each vector to its own cell and to any higher cells within range, per block.

        ``guest`` sets a bit for each axis on which the cell differs from the vector's own. A pair
        in range has disjoint masks in exactly one cell: that of their coordinate-wise maximum.
        """
        assignments = []
        for block_index, block in enumerate(self.blocks):
            row = np.arange(len(quantized))
            cell = np.zeros_like(row)
            replica_mask = np.zeros_like(row)
            sq_dist = np.zeros(len(row))
            for axis, split_points in enumerate(block.cuts):
                values = quantized[row, block.axes.start + axis]
                bin_index = np.searchsorted(split_points, values, side="right")
                next_sq_dist = (
                    sq_dist + (np.append(split_points, np.inf)[bin_index] - values) ** 2
                )
                cell = cell * (len(split_points) + 1) + bin_index
                needs_replica = next_sq_dist <= block.budget
                row = np.append(row, row[needs_replica])
                cell = np.append(cell, cell[needs_replica] + 1)
                replica_mask = np.append(
                    replica_mask, replica_mask[needs_replica] | _FIRST_AXIS_BIT << axis
                )
                sq_dist = np.append(sq_dist, next_sq_dist[needs_replica])
            assignments.append(
                (row, cell * len(self.blocks) + block_index, replica_mask)
            )
        row, bucket, replica_mask = map(np.concatenate, zip(*assignments))
        order = np.argsort(row, kind="stable")
        placements = pa.StructArray.from_arrays(
            [bucket[order], replica_mask[order]], fields=list(_PLACEMENT_TYPE)
        )
        return lists_from_offsets(lengths_to_offsets(np.bincount(row)), placements)

    def join_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Self-join each tile and yield one row per matched ``node``.

        ``copies`` is summed over the node's matches, and ``peer`` is a node in the same component.
        """
        for batch, offsets in rebatch_by_tile(batches):
            for start, end in pairwise(offsets):
                yield self._join_tile(batch.slice(start, end - start))

    def _join_tile(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        vectors = _rescale(to_padded_matrix(tile["vector"], len(self.rotation)))
        quantized = _rotate_and_quantize(vectors, self.rotation)
        norms = np.linalg.norm(vectors, axis=1)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        masks = tile["guest"].to_numpy() | tile["side"].to_numpy()
        block_index = tile["bucket"][0].as_py() % len(self.blocks)

        match_counts = np.zeros(len(tile), np.int64)
        components = np.arange(len(tile))
        for a, b, pair_mask in _find_pairs_in_range(
            quantized, tile["clique"].to_numpy(), self.blocks[block_index]
        ):
            pair_mask &= masks[a, None] & masks[b] == 0
            pair_mask &= (
                vectors[a] @ vectors[b].T / np.outer(norms[a], norms[b])
                >= self.threshold
            )
            for prev_block in self.blocks[:block_index]:
                if pair_mask.any():
                    pair_mask &= ~prev_block.in_range(
                        quantized[a, prev_block.axes], quantized[b, prev_block.axes]
                    )
            match_counts[a] += pair_mask @ copies[b]
            match_counts[b] += copies[a] @ pair_mask
            left, right = np.nonzero(pair_mask & (components[a, None] != components[b]))
            if len(left):
                components = connected_components(
                    len(tile), components[a[left]], components[b[right]]
                )[components]
        has_match = match_counts > 0
        columns = [
            nodes[has_match],
            match_counts[has_match],
            nodes[components[has_match]],
        ]
        return pa.record_batch(columns, names=["node", "copies", "peer"])


def plan_layout(
    sample: pa.Array, num_dims: int, threshold: float, block_dims: int, grid_depth: int
) -> SubspaceLayout:
    """Build a random rotation, grids that halve the sample ``grid_depth`` times, and clique centres."""
    gaussian = np.random.default_rng(num_dims).normal(size=(num_dims, num_dims))
    rotation = np.rint(np.linalg.qr(gaussian).Q * _FIXED_POINT_SCALE)
    scaled = _rescale(to_padded_matrix(sample, num_dims))
    quantized = _rotate_and_quantize(scaled, rotation)
    # Quantization changes each coordinate of a difference vector by at most one.
    radius = sqrt(2 - 2 * threshold) * _QUANTIZATION_SCALE + sqrt(num_dims) + 1
    blocks = []
    for axes in np.array_split(np.arange(num_dims), ceil(num_dims / block_dims)):
        budget = float(ceil(radius**2 * len(axes) / num_dims))
        axis_depths = np.bincount(np.arange(grid_depth) % len(axes))
        split_points = [
            _compute_split_points(quantized[:, axis], 2**depth, sqrt(budget))
            for axis, depth in zip(axes, axis_depths)
        ]
        blocks.append(Subspace(slice(axes[0], axes[-1] + 1), budget, split_points))
    return SubspaceLayout(
        threshold,
        rotation,
        blocks,
        _find_clique_centres(_l2_normalize(scaled), threshold),
    )


def _find_clique_centres(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalized median of each dense cluster in the sample, largest cluster first."""
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    centres = []
    while (degrees := adjacency.sum(axis=1)).max(initial=0) >= _CLIQUE_SAMPLE_ROWS:
        cluster = np.flatnonzero(adjacency[degrees.argmax()])
        adjacency[:, cluster] = False
        if (median := np.median(unit_vectors[cluster], axis=0)).any():
            centres.append(median)
    return _l2_normalize(_rescale(np.reshape(centres, (-1, unit_vectors.shape[1]))))


def _compute_split_points(
    values: np.ndarray, num_bins: int, radius: float
) -> np.ndarray:
    """Return quantiles more than ``radius`` apart, so a search range never crosses two of them."""
    split_points = []
    for quantile in (
        np.quantile(values, np.arange(1, num_bins) / num_bins) if len(values) else []
    ):
        if not split_points or quantile - split_points[-1] > radius:
            split_points.append(quantile)
    return np.array(split_points, np.float64)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Rescale to doubles near 1 to prevent overflow. Power-of-two scaling preserves cosines."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rotate_and_quantize(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    fixed_point = np.rint(
        vectors * (_FIXED_POINT_SCALE / np.linalg.norm(vectors, axis=1, keepdims=True))
    )
    return np.rint(
        fixed_point @ rotation * (_QUANTIZATION_SCALE / _FIXED_POINT_SCALE**2)
    ).astype(np.float32)


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _find_pairs_in_range(
    quantized: np.ndarray, cliques: np.ndarray, block: Subspace
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each pair within the block's budget once, in (left rows, right rows, mask) batches.

    Rows are recursively split into small bounding boxes, and candidates out of range of a box are
    pruned. Rows in the same clique are never paired.
    """
    by_axis = np.ascontiguousarray(quantized[:, block.axes].T)
    rows = np.arange(len(quantized))
    boxes = [
        (rows[cliques == clique], rows[cliques < clique])
        for clique in np.unique(cliques)
    ]
    while boxes:
        box_rows, candidates = boxes.pop()
        box_points = by_axis.take(box_rows, axis=1)
        deltas = by_axis.take(candidates, axis=1)
        deltas -= deltas.clip(
            box_points.min(axis=1)[:, None], box_points.max(axis=1)[:, None]
        )
        candidates = candidates.compress(_squared_norms(deltas.T) <= block.budget)
        in_clique = cliques[box_rows[0]] > 0
        if in_clique and not len(candidates):
            continue
        if len(box_rows) > _BOX_ROWS:
            lower, upper = np.array_split(
                box_rows[box_points[box_points.var(axis=1).argmax()].argsort()], 2
            )
            boxes += (
                lower,
                candidates if in_clique else np.append(upper, candidates),
            ), (upper, candidates)
            continue
        right_rows = candidates if in_clique else np.append(box_rows, candidates)
        for start in range(0, len(right_rows), _COLUMN_BATCH_SIZE):
            batch = right_rows[start : start + _COLUMN_BATCH_SIZE]
            pair_mask = block.in_range(box_points.T, by_axis.take(batch, axis=1).T)
            if not (start or in_clique):
                pair_mask[:, : len(box_rows)] &= box_rows[:, None] < box_rows
            rows, columns = pair_mask.any(axis=1), pair_mask.any(axis=0)
            yield box_rows[rows], batch[columns], pair_mask.compress(columns, axis=1)[
                rows
            ]
