"""Vectorized leaf lookup for a batch of rows, without tree traversal.

Each leaf is a rule with one interval per feature slot. The forest's thresholds split each input
into a few bins, and each bin has a bitmask of its matching leaves. AND-ing a row's nine masks sets
exactly one bit per tree. Based on QuickScorer (Lucchese et al., SIGIR 2015).
"""

import operator
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa

WORD_BITS = 32

# Each word has one cell per bit, plus a sentinel cell for rows whose leaf is in another word.
CELLS_PER_WORD = WORD_BITS + 1

# Rows are matched in slices of about this many words, so that the masks stay in the CPU cache.
_WORDS_PER_SLICE = 65_536

# The index of one of the nine input features, and its values or bin indices for a batch.
_IndexedArray = tuple[int, pa.Array | np.ndarray]


class LeafLookup:
    """Bitmask index over a block of leaves. Each tree uses as many words as its leaves require."""

    def __init__(
        self,
        ranges: Sequence[tuple[float, float]],
        thresholds: Sequence[np.ndarray],
        masks: Sequence[np.ndarray],
    ):
        """Store numeric ranges, plus each input's sorted thresholds and bins-by-words mask."""
        self.ranges = ranges
        self.thresholds = thresholds
        self.masks = masks
        self.word_count = masks[0].shape[1]

    def totals(self, inputs: Sequence[pa.Array], cell_values: np.ndarray) -> np.ndarray:
        """Sum ``cell_values`` over the leaves that each row reaches."""
        bins = self._bins(enumerate(inputs))
        totals = np.empty((len(inputs[0]), *cell_values.shape[1:]))
        for row_slice in self._slices(len(totals)):
            totals[row_slice] = self._sum(self._admitted(bins, row_slice), cell_values)
        return totals

    def variant_totals(
        self,
        inputs: Sequence[pa.Array],
        replacements: Iterable[_IndexedArray],
        cell_values: np.ndarray,
    ) -> np.ndarray:
        """Compute one ``totals`` column per replacement, overriding the input at its index."""
        bins = self._bins(enumerate(inputs))
        variants = self._bins(replacements)
        totals = np.empty((len(inputs[0]), len(variants)))
        for row_slice in self._slices(len(totals)):
            input_masks = [
                self._admitted([indexed_bins], row_slice) for indexed_bins in bins
            ]
            leave_one_out = {
                idx: reduce(operator.and_, input_masks[:idx] + input_masks[idx + 1 :])
                for idx in dict(variants)
            }
            for column, (idx, row_bins) in enumerate(variants):
                words = leave_one_out[idx] & self._admitted(
                    [(idx, row_bins)], row_slice
                )
                totals[row_slice, column] = self._sum(words, cell_values)
        return totals

    def visits(self, inputs: Sequence[pa.Array]) -> np.ndarray:
        """Count the rows that reach each cell."""
        bins = self._bins(enumerate(inputs))
        counts = np.zeros(self.word_count * CELLS_PER_WORD, dtype=np.int64)
        for row_slice in self._slices(len(inputs[0])):
            cells = self._cells(self._admitted(bins, row_slice))
            counts += np.bincount(cells.ravel(), minlength=len(counts))
        return counts

    def _bins(self, inputs: Iterable[_IndexedArray]) -> list[_IndexedArray]:
        """Bin each scaled numeric value or category index by the number of thresholds below it."""
        bins = []
        for idx, column in inputs:
            values = column.to_numpy(zero_copy_only=False)
            if idx < len(self.ranges):
                low, high = self.ranges[idx]
                values = (values - low) / ((high - low) or 1.0)
            bins.append((idx, self.thresholds[idx].searchsorted(values)))
        return bins

    def _slices(self, row_count: int) -> Iterator[slice]:
        length = max(1, _WORDS_PER_SLICE // self.word_count)
        return (slice(start, start + length) for start in range(0, row_count, length))

    def _admitted(self, bins: Sequence[_IndexedArray], row_slice: slice) -> np.ndarray:
        """Return each row's bitmask of the leaves that match all of its given bins."""
        masks = (
            self.masks[idx].take(row_bins[row_slice], axis=0) for idx, row_bins in bins
        )
        return reduce(operator.iand, masks)

    def _cells(self, words: np.ndarray) -> np.ndarray:
        # popcount(word - 1) is the index of the only set bit; 0 wraps around to the sentinel cell.
        return np.arange(self.word_count) * CELLS_PER_WORD + np.bitwise_count(words - 1)

    def _sum(self, words: np.ndarray, cell_values: np.ndarray) -> np.ndarray:
        # Indices are always in range, and "clip" is twice as fast as bounds checking.
        return cell_values.take(self._cells(words), axis=0, mode="clip").sum(axis=1)


def to_arrow(totals: np.ndarray) -> pa.Array:
    """Convert 1-D totals to a flat Arrow array, or 2-D totals to a list array."""
    if totals.ndim == 1:
        return pa.array(totals)
    offsets = np.arange(len(totals) + 1, dtype=np.int32) * totals.shape[1]
    return pa.ListArray.from_arrays(offsets, totals.ravel())
