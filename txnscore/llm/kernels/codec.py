"""Batch encoding of texts to token IDs, and decoding back to text.

Texts are first split into *segments*: a run of whitespace plus everything up to the next run.
Pre-tokens never cross segment boundaries, so each distinct segment in a batch is encoded once,
independently of the others.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from txnscore.llm.kernels.arrays import (
    is_space,
    lists_from_offsets,
    lengths_to_offsets,
    strings_from_offsets,
    utf8_bytes,
)
from txnscore.llm.kernels.rank_array import MergeRules, encode_words

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]

# A lone surrogate never occurs in valid text and is unaffected by normalisation.
_SEPARATOR = "\ud800"


def segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the final end offset."""
    space_mask = is_space(data)
    splits = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
    suffixes = data[splits - 2].astype(np.uint16) << 8 | data[splits - 1]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[splits[~np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = is_split[
        text_offsets
    ] = True
    return np.flatnonzero(is_split)


def composed(text: str) -> str:
    """Normalise the text to Unicode NFC."""
    return unicodedata.normalize("NFC", text)


def single_spaced(text: str) -> str:
    """Collapse each run of whitespace into a single space."""
    return regex.sub(r"\s{2,}|[^\S ]", " ", text)


def lower_case(text: str) -> str:
    """Lowercase each character independently, bypassing the final-sigma rule of ``str.lower``."""
    return text.replace("Σ", "σ").lower()


@dataclass(frozen=True)
class Encoder:
    """BPE encoder configured from a tokenizer file."""

    normalisers: tuple[Callable[[str], str], ...]
    word_pattern: regex.Pattern
    merges: MergeRules
    added_tokens: dict[str, int]
    added_pattern: re.Pattern
    # Unicode tables differ between libraries for recent characters. The rare segments containing
    # one, or an added token, fall back to ``tokenizers``, the library that defines the file format.
    unusual_pattern: re.Pattern
    library_normaliser: Normalizer
    library_splitter: PreTokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        data, offsets = utf8_bytes(texts)
        boundaries = segment_offsets(data, offsets)
        segments = strings_from_offsets(boundaries, data).dictionary_encode()
        ids = self.encode_segments(segments.dictionary).take(segments.indices)
        return _concat_lists(ids, np.searchsorted(boundaries, offsets))

    def encode_segments(self, segments: pa.Array) -> pa.ListArray:
        """Encode each segment as a list of token IDs."""
        pretokens = self._split(segments.to_numpy(zero_copy_only=False).tolist())
        words = pa.array(
            list(chain.from_iterable(pretokens)), pa.large_string()
        ).dictionary_encode()
        # Build a lookup table of ID lists: added tokens first, then the distinct words.
        added = lists_from_offsets(range(len(self.added_tokens) + 1), self._added_ids())
        ids = pa.concat_arrays([added, encode_words(words.dictionary, self.merges)])
        marked_tokens = pa.array(
            list(map(_mark_added_token, self.added_tokens)), pa.large_string()
        )
        word_indices = pa.array(np.arange(len(added), len(ids), dtype=np.int32))
        indices = pc.coalesce(
            pc.index_in(words.dictionary, marked_tokens), word_indices
        )
        counts = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        return _concat_lists(
            ids.take(indices.take(words.indices)), lengths_to_offsets(counts)
        )

    def _added_ids(self) -> pa.Array:
        return pa.array(list(self.added_tokens.values()), pa.int32())

    def _split(self, segments: list[str]) -> list[list[str]]:
        joined = _SEPARATOR.join([*segments, ""])
        for normalise in self.normalisers:
            joined = normalise(joined)
        pretokens = list(map(self.word_pattern.findall, joined.split(_SEPARATOR)[:-1]))
        for i in compress(count(), map(self.unusual_pattern.search, segments)):
            pretokens[i] = self._split_unusual(segments[i])
        return pretokens

    def _split_unusual(self, segment: str) -> list[str]:
        words = []
        for piece in self.added_pattern.split(segment):
            if piece in self.added_tokens:
                words.append(_mark_added_token(piece))
            else:
                normalised = self.library_normaliser.normalize_str(piece)
                words += [
                    word
                    for word, _ in self.library_splitter.pre_tokenize_str(normalised)
                ]
        return words


@dataclass(frozen=True)
class Decoder:
    """Decoder that maps token IDs to bytes and joins them with a separator."""

    pieces: pa.LargeBinaryArray
    separator: bytes

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text, skipping null and unknown IDs."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.pieces))
        offsets = lengths_to_offsets(in_vocab)[
            lengths_to_offsets(ids.value_lengths().fill_null(0))
        ]
        pieces = lists_from_offsets(offsets, self.pieces.take(flat_ids[in_vocab]))
        joined = pc.binary_join(pieces, pa.scalar(self.separator, pa.large_binary()))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _mark_added_token(added_token: str) -> str:
    """Append a space to distinguish an added token from regular words.

    Regular words never contain a space after a non-space character.
    """
    return f"{added_token} "


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return lists_from_offsets(lists.offsets.to_numpy()[offsets], lists.values)
