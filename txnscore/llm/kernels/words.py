"""Splits a batch of texts into words on ASCII whitespace."""

from typing import NamedTuple

import numpy as np

from txnscore.llm.kernels.arrays import is_space, lengths_to_offsets, segment_sums


class PackedWords(NamedTuple):
    """A contiguous buffer of words, each followed by a single space."""

    data: np.ndarray
    # Byte offset of each word, followed by the buffer length.
    starts: np.ndarray
    # Index of each text's first word, followed by the total word count.
    first_of_text: np.ndarray


def pack_words(data: np.ndarray, offsets: np.ndarray) -> PackedWords:
    """Split the texts delimited by ``offsets`` into words and pack them into one buffer."""
    data = np.insert(data, offsets[1:], ord(" "))
    space_mask = is_space(data)
    data[space_mask] = ord(" ")
    is_word_end = space_mask & ~np.concatenate([[True], space_mask[:-1]])
    word_counts = segment_sums(offsets + np.arange(len(offsets)), is_word_end)
    data = data[~space_mask | is_word_end]
    starts = np.concatenate([[0], np.flatnonzero(data == ord(" ")) + 1])
    return PackedWords(data, starts, lengths_to_offsets(word_counts))
