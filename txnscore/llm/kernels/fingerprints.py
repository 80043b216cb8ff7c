"""SimHash fingerprinting and near-duplicate detection by Hamming distance within each tile."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

from txnscore.kernels.shortcuts import ranges, connected_components
from txnscore.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    utf8_bytes,
    rebatch_by_tile,
)
from txnscore.llm.kernels.words import pack_words

_SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 18
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)

_SMALL_TILE_ROWS = 128
_Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's 64-bit SimHash by a strict bitwise majority of its shingle hashes."""
    data, word_starts, text_offsets = pack_words(*utf8_bytes(texts))
    lowered = data.tobytes().lower()
    word_counts = np.diff(text_offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    shingle_starts = ranges(text_offsets[:-1] + shingle_counts, shingle_counts)
    shingle_rows = parent_indices(lengths_to_offsets(shingle_counts))

    bit_counts = np.zeros((len(texts), 8, 8))
    hash_fn = xxhash.xxh64_intdigest
    for i in range(0, len(shingle_starts), _SHINGLE_BATCH_SIZE):
        starts, rows = (
            arr[i : i + _SHINGLE_BATCH_SIZE] for arr in (shingle_starts, shingle_rows)
        )
        byte_ends = (
            word_starts[np.minimum(starts + shingle_words, text_offsets[rows + 1])] - 1
        )
        spans = zip(word_starts[starts].tolist(), byte_ends.tolist())
        hashes = np.array(
            [hash_fn(lowered[a:b], _SHINGLE_SEED) for a, b in spans], "<u8"
        )
        for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            byte_counts = np.bincount(rows * 256 + values, minlength=len(texts) * 256)
            bit_counts[:, byte_idx] += byte_counts.reshape(-1, 256) @ _BITS_OF_BYTE
    bits = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def close_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges (``a``, ``b``) that span the connected components of near-duplicates per tile.

    Fingerprints match within Hamming distance ``max_distance``. Emits at most one edge per row.
    """
    for rows, offsets in rebatch_by_tile(batches):
        nodes = rows["node"].to_numpy()
        hashes = rows["fingerprint"].to_numpy().view(np.uint64)
        component = np.arange(len(rows))
        for a, b in chain(
            _find_pairs_in_small_tiles(hashes, offsets, max_distance),
            _find_pairs_in_large_tiles(
                hashes, rows["side"].to_numpy(), offsets, max_distance
            ),
        ):
            if not np.array_equal(component[a], component[b]):
                component = connected_components(len(rows), component[a], component[b])[
                    component
                ]
        has_edge = nodes != nodes[component]
        yield pa.record_batch({"a": nodes[has_edge], "b": nodes[component[has_edge]]})


def _find_pairs_in_small_tiles(
    hashes: np.ndarray, offsets: np.ndarray, max_distance: int
) -> _Pairs:
    """Yield matching pairs, vectorized across small tiles: pass n compares rows i and i + n."""
    tile = parent_indices(offsets)
    left = np.arange(len(hashes))
    rows_after = (offsets[tile + 1] - left - 1) * (
        np.diff(offsets) <= _SMALL_TILE_ROWS
    )[tile]
    for step in range(1, rows_after.max() + 1):
        left = left[rows_after[left] >= step]
        matches = left[
            np.bitwise_count(hashes[left] ^ hashes[left + step]) <= max_distance
        ]
        yield matches, matches + step


def _find_pairs_in_large_tiles(
    hashes: np.ndarray, sides: np.ndarray, offsets: np.ndarray, max_distance: int
) -> _Pairs:
    """Yield matching pairs from large tiles, one block of rows at a time.

    Two-sided tiles compare each left block with the right side. Single-sided tiles compare each
    block with itself and all later rows.
    """
    for tile in np.flatnonzero(np.diff(offsets) > _SMALL_TILE_ROWS):
        rows = np.arange(offsets[tile], offsets[tile + 1])
        left = rows[sides[rows] != 2]
        right = rows[sides[rows] != 1]
        for start in range(0, len(left), _SMALL_TILE_ROWS):
            a = left[start : start + _SMALL_TILE_ROWS]
            b = right[0 if sides[rows[0]] else start :]
            matches = np.flatnonzero(
                np.bitwise_count(hashes[a, None] ^ hashes[b]) <= max_distance
            )
            yield a[matches // len(b)], b[matches % len(b)]
