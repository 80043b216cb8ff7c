"""Document feature extraction and quality scoring by two-class Gaussian discriminant analysis."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from txnscore.llm.kernels.arrays import (
    lists_from_offsets,
    parent_indices,
    strings_from_offsets,
    segment_sums,
    utf8_bytes,
)
from txnscore.llm.kernels.words import pack_words

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "punctuation_share",
    "short_word_share",
    "distinct_word_share",
    "doubled_word_share",
)

# Common prose punctuation. All other ASCII punctuation characters count as symbols.
_PUNCTUATION = ".,;:?'\"()-"
_SHORT_WORD_BYTES = 3


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, transformed to be closer to Gaussian.

    Counts and lengths are log-transformed; proportions use the arcsine square root transform.
    """
    data, offsets = utf8_bytes(texts)
    byte_counts = np.bincount(
        parent_indices(offsets) << 8 | data, minlength=len(texts) << 8
    ).reshape(-1, 256)

    def count_chars(predicate: Callable[[str], bool]) -> np.ndarray:
        return byte_counts[
            :, [code for code in range(0x21, 0x7F) if predicate(chr(code))]
        ].sum(axis=1)

    char_counts = count_chars(bool) + byte_counts[:, 0xC0:].sum(axis=1)
    word_bytes, word_starts, text_offsets = pack_words(data, offsets)
    word_counts = np.diff(text_offsets)
    word_ids = (
        strings_from_offsets(word_starts, word_bytes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    word_ids = parent_indices(text_offsets) << 32 | word_ids

    def compute_word_share(mask: np.ndarray) -> np.ndarray:
        return _arcsine_proportion(segment_sums(text_offsets, mask), word_counts)

    return np.column_stack(
        [
            np.log1p(word_counts),
            np.log1p(char_counts / np.maximum(word_counts, 1)),
            np.log1p(word_counts / (byte_counts[:, ord("\n")] + 1)),
            _arcsine_proportion(count_chars(str.isupper), char_counts),
            _arcsine_proportion(count_chars(str.isdigit), char_counts),
            _arcsine_proportion(
                count_chars(lambda c: not c.isalnum() and c not in _PUNCTUATION),
                char_counts,
            ),
            _arcsine_proportion(count_chars(lambda c: c in _PUNCTUATION), char_counts),
            compute_word_share(np.diff(word_starts) - 1 <= _SHORT_WORD_BYTES),
            compute_word_share(np.diff(np.sort(word_ids), prepend=-1) != 0),
            compute_word_share(np.diff(word_ids, prepend=-1) == 0),
        ]
    )


def statistics_lists(texts: pa.Array) -> pa.ListArray:
    """Return the document statistics as an Arrow array with one list per text."""
    features = compute_document_statistics(texts)
    return lists_from_offsets(
        np.arange(len(features) + 1) * len(STATISTICS), features.ravel()
    )


def _arcsine_proportion(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(counts / np.maximum(totals, 1)))


class Gaussian(NamedTuple):
    """Gaussian model of one class, with its covariance as a precomputed lower Cholesky factor."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        whitened = np.linalg.solve(self.cholesky, (features - self.mean).T)
        mahalanobis = np.einsum("ij,ij->j", whitened, whitened)
        return self.log_prior - np.log(self.cholesky.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Binary document quality classifier with one Gaussian per class."""

    poor: Gaussian
    good: Gaussian

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the posterior probability of the ``good`` class for each text."""
        features = compute_document_statistics(texts)
        poor_log_odds = self.poor.log_density(features) - self.good.log_density(
            features
        )
        return pa.array(np.exp(-np.logaddexp(0, poor_log_odds)))
