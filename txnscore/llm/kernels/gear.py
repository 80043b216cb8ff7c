"""Content-defined chunking with a Gear rolling hash, and removal of duplicate spans.

The hash is updated per byte as h = (h << 1) + GEAR_TABLE[byte], so its 16 bits depend only on the
last 16 bytes. Boundaries are chosen by winnowing (Schleimer et al., SIGMOD 2003): in each sliding
subwindow of a few words, the word with the minimum hash ends a chunk. Boundaries therefore depend
only on nearby text and are shift-invariant. No chunk is longer than a subwindow.

A *window* is ``min_words`` consecutive words, enough for three subwindows, so it always contains
complete chunks determined by its own words. Each window is *assigned* to the longest of these, so
identical windows map to identical chunks. A chunk's *context* is the span covered by its windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from txnscore.kernels.shortcuts import ranges
from txnscore.llm.kernels.arrays import (
    is_space,
    lengths_to_offsets,
    parent_indices,
    utf8_bytes,
)
from txnscore.llm.kernels.words import PackedWords, pack_words

_HASH_WINDOW_BYTES = 16
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)

# A word plus its space is at least two bytes, so its hash covers at most this many preceding words.
_HASH_CONTEXT_WORDS = _HASH_WINDOW_BYTES // 2 - 1
_SUBWINDOWS_PER_WINDOW = 3
MIN_WINDOW_WORDS = _HASH_CONTEXT_WORDS + _SUBWINDOWS_PER_WINDOW

# UTF-8 lead bytes of U+3000 to U+9FFF. These scripts use no spaces, so each character ends a word.
_CJK_LEAD_BYTE_RANGE = 0xE3, 0xE9

_SPAN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64()})
_REMOVAL_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash at each byte, doubling the number of bytes covered on each pass."""
    hashes, covered = GEAR_TABLE[data], 1
    while covered < _HASH_WINDOW_BYTES:
        hashes[covered:] += hashes[:-covered] << covered
        covered *= 2
    return hashes


def chunk_texts(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Chunk each ``text`` and yield the chunks that have windows assigned to them.

    Output columns are ``digest`` (chunk hash), ``context`` (context hash), ``key`` (source row),
    ``start`` (word offset of the first window) and ``windows`` (window count).
    """
    subwindow_words = (min_words - _HASH_CONTEXT_WORDS) // _SUBWINDOWS_PER_WINDOW
    for batch in batches:
        words = _split_words(batch["text"])
        boundaries = _sliding_argmin(
            gear_hashes(words.data)[words.starts[1:] - 1], subwindow_words
        )
        longest = _sliding_argmin(
            -np.diff(boundaries), min_words - _HASH_CONTEXT_WORDS - subwindow_words
        )

        counts = np.maximum(np.diff(words.first_of_text) - min_words + 1, 0)
        window_starts = ranges(words.first_of_text[:-1] + counts, counts)
        window_chunks = longest[window_starts + _HASH_CONTEXT_WORDS]
        run_starts = np.flatnonzero(np.diff(window_chunks, prepend=-1))
        chunk = window_chunks[run_starts]
        first_word = window_starts[run_starts]
        run_lengths = np.diff(run_starts, append=len(window_chunks))
        row = np.searchsorted(words.first_of_text, first_word, side="right") - 1
        yield pa.record_batch(
            {
                "digest": _hash_spans(
                    words, boundaries[chunk] + 1, boundaries[chunk + 1] + 1
                ),
                "context": _hash_spans(
                    words, first_word, first_word + run_lengths + min_words - 1
                ),
                "key": batch["key"].take(row),
                "start": (first_word - words.first_of_text[row]).astype(np.int32),
                "windows": run_lengths.astype(np.int32),
            }
        )


def single_windows(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Explode the listed ``chunks`` into windows, deduplicated within each ``text``.

    Output columns are ``digest`` (chunk hash), ``window`` (window hash), ``key`` (source row) and
    ``start`` (word offset of the first occurrence).
    """
    for batch in batches:
        words = _split_words(batch["text"])
        chunks = batch["chunks"].flatten()
        counts = chunks.field("windows").to_numpy()
        chunk = parent_indices(lengths_to_offsets(counts))
        row = parent_indices(lengths_to_offsets(batch["chunks"].value_lengths()))[chunk]
        start = ranges(chunks.field("start").to_numpy() + counts, counts)
        first_word = words.first_of_text[row] + start
        hashes = _hash_spans(words, first_word, first_word + min_words)

        order = np.lexsort((first_word, hashes))
        distinct = order[
            (np.diff(hashes[order], prepend=0) | np.diff(row[order], prepend=-1)) != 0
        ]
        yield pa.record_batch(
            {
                "digest": chunks.field("digest").take(chunk[distinct]),
                "window": hashes[distinct],
                "key": batch["key"].take(row[distinct]),
                "start": start[distinct].astype(np.int32),
            }
        )


def cut_repeats(
    texts: pa.Array, candidates: pa.Array, firsts: pa.Array, min_words: int
) -> pa.Array:
    """Remove duplicate windows, returning each remaining text and the removed character spans.

    All windows of the candidate chunks count as duplicates, except those starting at an offset in
    ``firsts`` (first occurrences). The result is null for texts without candidates.
    """
    rows = zip(
        texts.cast(pa.binary()).to_pylist(), candidates.to_pylist(), firsts.to_pylist()
    )
    results = [
        chunks and _remove_spans(text, chunks, keep_starts or [], min_words)
        for text, chunks, keep_starts in rows
    ]
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _split_words(texts: pa.Array) -> PackedWords:
    data, offsets = utf8_bytes(texts)
    breaks = _cjk_char_ends(data)
    offsets = offsets + np.searchsorted(breaks, offsets, side="right")
    return pack_words(np.insert(data, breaks, ord(" ")), offsets)


def _cjk_char_ends(data: np.ndarray) -> np.ndarray:
    return (
        np.flatnonzero(
            (data >= _CJK_LEAD_BYTE_RANGE[0]) & (data <= _CJK_LEAD_BYTE_RANGE[1])
        )
        + 3
    )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` values."""
    minima = values.astype(np.int64) << 32 | np.arange(len(values))
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima & 0xFFFFFFFF


def _hash_spans(words: PackedWords, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    content = words.data.tobytes()
    hash_fn = xxhash.xxh3_64_intdigest
    spans = zip(words.starts[starts].tolist(), words.starts[ends].tolist())
    return np.array([hash_fn(content[a:b]) for a, b in spans], np.uint64).view(np.int64)


def _remove_spans(
    text: bytes, chunks: list[dict], keep_starts: list[int], min_words: int
) -> tuple[str, list[tuple[int, int]]]:
    """Remove duplicate spans at word boundaries, including their trailing whitespace."""
    data = np.frombuffer(text, np.uint8)
    space_mask = is_space(data)
    is_boundary = np.append(True, space_mask)
    is_boundary[_cjk_char_ends(data)] = True
    word_starts = np.append(np.flatnonzero(is_boundary[:-1] & ~space_mask), len(text))

    is_duplicate = np.zeros(len(word_starts), bool)
    for chunk in chunks:
        is_duplicate[chunk["start"] : chunk["start"] + chunk["windows"]] = True
    is_duplicate[keep_starts] = False
    coverage = is_duplicate.cumsum()
    coverage[min_words:] -= coverage[:-min_words]

    parts, spans, byte_pos, char_pos = [], [], 0, 0
    for start, end in np.flatnonzero(np.diff(coverage > 0, prepend=False)).reshape(
        -1, 2
    ):
        parts.append(text[byte_pos : word_starts[start]].decode())
        byte_pos = word_starts[end]
        spans.append(
            (
                char_pos + len(parts[-1]),
                len(text[word_starts[start] : byte_pos].decode()),
            )
        )
        char_pos = sum(spans[-1])
    return "".join([*parts, text[byte_pos:].decode()]), spans
