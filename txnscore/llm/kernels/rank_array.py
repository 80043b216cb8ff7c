"""Byte-pair encoding (BPE) on contiguous rank arrays, vectorized across words.

Each word is a row in two arrays. Column i of ``parts`` represents the start boundary of the ith
part and holds its token ID. Column i of ``ranks`` holds the rank of merging it with the next part.
Each step finds the minimum rank, deletes that boundary and recomputes the two adjacent ranks.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from txnscore.llm.kernels.arrays import (
    lists_from_offsets,
    lengths_to_offsets,
    segment_sums,
    utf8_bytes,
)

# Scanning is quadratic in word length, so longer words use a heap of ranks instead.
SHORT_WORD_BYTES = 128

_NO_MERGE = np.iinfo(np.uint32).max
_REMOVED_TOKEN = -1


@dataclass(frozen=True)
class MergeRules:
    """BPE merge rules for a vocabulary."""

    # Token ID of each byte, in non-final and word-final position.
    byte_tokens: np.ndarray
    final_byte_tokens: np.ndarray
    # Indexed by rank: each rule's packed token pair (see pair_key) and its merged token ID.
    pairs: pd.Index
    merged_tokens: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_NO_MERGE`` if no rule applies."""
        keys = pair_key(left.astype(np.int64), right)
        return (
            self.pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )


def pair_key(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    """Pack two token IDs into a single 64-bit key."""
    return left << 32 | right


def encode_words(words: pa.Array, merges: MergeRules) -> pa.ListArray:
    """Encode each word as a list of token IDs. Words must be non-empty."""
    data, offsets = utf8_bytes(words)
    tokens = merges.byte_tokens[data]
    lengths = np.diff(offsets)
    tokens[offsets[1:] - 1] = merges.final_byte_tokens[data[offsets[1:] - 1]]
    is_short = lengths <= SHORT_WORD_BYTES
    _merge_short_words(tokens, offsets[:-1][is_short], lengths[is_short], merges)
    if not is_short.all():
        pair_ranks = dict(zip(merges.pairs.tolist(), range(len(merges.pairs))))
        for word_idx in np.flatnonzero(~is_short):
            _merge_long_word(
                tokens[offsets[word_idx] : offsets[word_idx + 1]], pair_ranks, merges
            )
    remaining = tokens != _REMOVED_TOKEN
    return lists_from_offsets(
        lengths_to_offsets(segment_sums(offsets, remaining)), tokens[remaining]
    )


def _merge_short_words(
    tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray, merges: MergeRules
) -> None:
    """Apply BPE merges in place, starting with the longest words.

    Each step shortens the active words by one token, then words of that length join the batch.
    """
    max_length = lengths.max(initial=1)
    offsets = np.empty(0, np.int64)
    parts = np.empty((0, max_length), np.int32)
    ranks = np.empty((0, max_length - 1), np.uint32)
    for width in range(max_length, 1, -1):
        indices = starts[lengths == width, None] + np.arange(width)
        new_parts = tokens[indices]
        tokens[indices] = _REMOVED_TOKEN
        offsets = np.concatenate([offsets, indices[:, 0]])
        parts = np.concatenate([parts, new_parts])
        ranks = np.concatenate(
            [ranks, merges.ranks(new_parts[:, :-1], new_parts[:, 1:])]
        )

        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
        done = min_ranks == _NO_MERGE
        tokens[offsets[done, None] + np.arange(width)] = parts[done]
        keep_mask = (np.arange(width) != merge_pos[:, None]) & ~done[:, None]
        offsets = offsets[~done]
        merge_pos = merge_pos[~done]
        min_ranks = min_ranks[~done]
        parts = parts[keep_mask].reshape(len(merge_pos), width - 1)
        ranks = ranks[keep_mask[:, :-1]].reshape(len(merge_pos), width - 2)

        parts[np.arange(len(merge_pos)), merge_pos] = merges.merged_tokens[min_ranks]
        for pair_pos in (merge_pos - 1, merge_pos):
            rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
            pos = pair_pos[rows]
            ranks[rows, pos] = merges.ranks(parts[rows, pos], parts[rows, pos + 1])
    tokens[offsets] = parts[:, 0]


def _merge_long_word(
    tokens: np.ndarray, pair_ranks: dict[int, int], merges: MergeRules
) -> None:
    """Apply BPE merges to one word in place, using a min-heap and a linked list of boundaries.

    The merge order matches ``_merge_short_words``.
    """
    parts = [*tokens.tolist(), _REMOVED_TOKEN]
    length = len(tokens)
    prev_pos = list(range(-1, length))
    next_pos = list(range(1, length + 2))

    def get_rank(pos: int) -> int | None:
        return (
            pair_ranks.get(pair_key(parts[pos], parts[next_pos[pos]]))
            if pos >= 0
            else None
        )

    heap = [
        rank * length + pos
        for pos in range(length)
        if (rank := get_rank(pos)) is not None
    ]
    heapq.heapify(heap)
    while heap:
        rank, pos = divmod(heapq.heappop(heap), length)
        if get_rank(pos) != rank:
            continue
        parts[pos], parts[next_pos[pos]] = (
            int(merges.merged_tokens[rank]),
            _REMOVED_TOKEN,
        )
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for pair_pos in (prev_pos[pos], pos):
            if (rank := get_rank(pair_pos)) is not None:
                heapq.heappush(heap, rank * length + pair_pos)
    tokens[:] = parts[:length]
