"""Segment trees of a text's character and token counts, with incremental updates after edits.

A leaf covers a run of whole segments (see ``codec``), so its tokens do not depend on its
neighbours. A tree is two lists of sums in heap order: node 1 is the root, node n has the children
2n and 2n + 1, and the second half holds the leaves.
"""

from dataclasses import dataclass
from operator import add, itemgetter

import numpy as np
import pyarrow as pa

from txnscore.llm.kernels.arrays import (
    parent_indices,
    is_utf8_char_start,
    strings_from_offsets,
    segment_sums,
    utf8_bytes,
)
from txnscore.llm.kernels.codec import Encoder, segment_offsets

# Initial number of segments per leaf. A leaf is split once edits grow it past twice this size.
LEAF_SEGMENTS = 32

_TREE_TYPE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
_EDIT_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "tree": _TREE_TYPE, "reencoded_chars": pa.int64()}
)


@dataclass
class _Region:
    """A range of leaves (``first`` to ``last`` inclusive) with its character span and edits."""

    first: int
    last: int
    start: int
    end: int
    edits: list[tuple[int, int, str]]


def build_trees(texts: pa.Array, encoder: Encoder) -> pa.StructArray:
    """Build a segment tree for each text."""
    leaves = _measure_leaves(texts, encoder, LEAF_SEGMENTS)
    return pa.array(
        [(_build_sum_tree(chars), _build_sum_tree(tokens)) for chars, tokens in leaves],
        _TREE_TYPE,
    )


def edit_texts(
    texts: pa.Array, trees: pa.Array, edits: pa.Array, encoder: Encoder
) -> pa.Array:
    """Apply edits to each text and update its tree, encoding all affected regions in one batch."""
    documents = [
        (text, tree, _find_affected_regions(tree["chars"], text_edits or []))
        for text, tree, text_edits in zip(
            texts.to_pylist(), trees.to_pylist(), edits.to_pylist()
        )
    ]
    region_texts = [
        _splice_edits(text, region.start, region.end, region.edits)
        for text, _, regions in documents
        for region in regions
    ]
    leaf_counts = iter(
        _measure_leaves(pa.array(region_texts, pa.string()), encoder, 2 * LEAF_SEGMENTS)
    )

    results = []
    for text, tree, regions in documents:
        leaves = [next(leaf_counts) for _ in regions]
        chars = _replace_leaves(tree["chars"], regions, [chars for chars, _ in leaves])
        tokens = _replace_leaves(
            tree["tokens"], regions, [tokens for _, tokens in leaves]
        )
        edited_text = _splice_edits(
            text, 0, len(text), [edit for region in regions for edit in region.edits]
        )
        results.append(
            (edited_text, (chars, tokens), sum(sum(chars) for chars, _ in leaves))
        )
    return pa.array(results, _EDIT_RESULT_TYPE)


def _measure_leaves(
    texts: pa.Array, encoder: Encoder, leaf_size: int
) -> list[tuple[list, list]]:
    """Return each text's character and token counts per leaf of ``leaf_size`` segments."""
    data, offsets = utf8_bytes(texts)
    boundaries = segment_offsets(data, offsets)
    segments = strings_from_offsets(boundaries, data).dictionary_encode()
    token_counts = (
        encoder.encode_segments(segments.dictionary)
        .value_lengths()
        .take(segments.indices)
    )

    first_segment = np.searchsorted(boundaries, offsets)
    index_in_text = (
        np.arange(len(segments)) - first_segment[parent_indices(first_segment)]
    )
    leaf_starts = np.append(
        np.flatnonzero(index_in_text % leaf_size == 0), len(segments)
    )
    chars = segment_sums(boundaries[leaf_starts], is_utf8_char_start(data)).tolist()
    tokens = segment_sums(leaf_starts, token_counts.to_numpy()).tolist()
    first_leaf = np.searchsorted(leaf_starts, first_segment).tolist()
    return [(chars[a:b], tokens[a:b]) for a, b in zip(first_leaf, first_leaf[1:])]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = level = leaves + [0] * (width - len(leaves))
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


def _find_leaf(char_tree: list[int], position: int) -> tuple[int, int]:
    """Return the leaf containing ``position`` (clamped to the text) and the leaf's start offset."""
    position = max(min(position, char_tree[1] - 1), 0)
    node = 1
    start = 0
    while 2 * node < len(char_tree):
        node *= 2
        if position >= start + char_tree[node]:
            start, node = start + char_tree[node], node + 1
    return node, start


def _find_affected_regions(
    char_tree: list[int], edits: list[dict | None]
) -> list[_Region]:
    """Group edits into regions, padded by one character so both ends remain segment boundaries."""
    regions, end = [], 0
    valid_edits = (edit for edit in edits if edit and edit["start"] is not None)
    for edit in sorted(valid_edits, key=itemgetter("start")):
        start = min(max(edit["start"], end), char_tree[1])
        end = min(max(edit["start"] + (edit["length"] or 0), start), char_tree[1])
        (first, region_start), (last, last_start) = _find_leaf(
            char_tree, start - 1
        ), _find_leaf(char_tree, end)
        if not regions or first > regions[-1].last:
            regions.append(_Region(first, last, region_start, 0, []))
        regions[-1].last, regions[-1].end = last, last_start + char_tree[last]
        regions[-1].edits.append((start, end, edit["replacement"] or ""))
    return regions


def _splice_edits(
    text: str, position: int, limit: int, edits: list[tuple[int, int, str]]
) -> str:
    parts = []
    for start, end, replacement in edits:
        parts += [text[position:start], replacement]
        position = end
    return "".join([*parts, text[position:limit]])


def _replace_leaves(
    sums: list[int], regions: list[_Region], new_leaves: list[list[int]]
) -> list[int]:
    """Replace each region's leaves in place and update their ancestors' sums.

    The tree is rebuilt from the leaf counts only if a region needs more leaves than it had.
    """
    overflow = {}
    for region, leaves in zip(regions, new_leaves):
        nodes = range(region.first, region.last + 1)
        for node, value in zip(nodes, leaves + [0] * len(nodes)):
            delta = value - sums[node]
            while node and delta:
                sums[node] += delta
                node //= 2
        overflow[region.last] = leaves[len(nodes) :]
    if not any(overflow.values()):
        return sums
    leaf_nodes = range(len(sums) // 2, len(sums))
    return _build_sum_tree(
        [
            value
            for node in leaf_nodes
            for value in [sums[node], *overflow.get(node, [])]
        ]
    )
