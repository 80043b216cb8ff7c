"""Conversions between Arrow and NumPy arrays, mostly zero-copy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and zero-based offsets of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow string array from offsets and UTF-8 bytes."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def lists_from_offsets(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. ``offsets`` must span all of ``values``."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int32)
    return sums


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def to_padded_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert numeric lists to a zero-padded matrix with one row per list."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width or lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``size`` rows; only the last batch may be smaller."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        slices = [rows.slice(start, size) for start in range(0, len(rows), size)]
        yield from slices[:-1]
        buffered = slices[-1:]
    yield from buffered


def rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete tiles along with their tile offsets.

    The input must be sorted by ``bucket`` and ``tile``.
    """
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        bucket = rows["bucket"].to_numpy()
        tile = rows["tile"].to_numpy()
        is_boundary = (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])
        starts = np.flatnonzero(np.concatenate([[True], is_boundary]))
        buffered = [rows.slice(starts[-1])]
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts
    for rows in buffered:
        yield rows, np.array([0, len(rows)])
