"""Reads a byte-level BPE vocabulary from a Hugging Face ``tokenizers`` JSON file."""

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from itertools import product
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tokenizers

from txnscore.errors import MissingInputError, SettingsError
from txnscore.llm.kernels import codec
from txnscore.llm.kernels.rank_array import MergeRules, pair_key

DEFAULT_FILE = "word_bpe_49k.json"

# The split pattern used by the ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Supported normalisers as (JSON spec, function) pairs. None needs context across segments.
_NORMALISERS = (
    ({"type": "NFC"}, codec.composed),
    ({"type": "Lowercase"}, codec.lower_case),
    (
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        codec.single_spaced,
    ),
)


class Vocabulary(NamedTuple):
    """A tokenizer that can be serialised with tasks. About 1-2 MB, regardless of corpus size."""

    encoder: codec.Encoder
    decoder: codec.Decoder


def load_vocabulary(
    file_name: str = DEFAULT_FILE, folder: str | None = None
) -> Vocabulary:
    """Load a tokenizer file on the submitting machine. ``folder`` defaults to ``$TOKENIZER_DIR``.

    Raises ``SettingsError`` if the file uses a step that this library cannot reproduce exactly.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file_name)
    if not path.is_file():
        raise MissingInputError(
            f"No tokenizer file found at {path}; is TOKENIZER_DIR set?"
        )
    return _parse_vocabulary(path.read_text(encoding="utf-8"))


@lru_cache(maxsize=2)
def _parse_vocabulary(json_text: str) -> Vocabulary:
    spec = json.loads(json_text)
    added_tokens = _added_tokens(spec["added_tokens"])
    added_pattern = (
        "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or "(?!)"
    )
    pattern = _word_pattern(_steps(spec["pre_tokenizer"], "pretokenizers"))
    encoder = codec.Encoder(
        normalisers=tuple(map(_normaliser, _steps(spec["normalizer"], "normalizers"))),
        word_pattern=regex.compile(pattern),
        merges=_merges(spec["model"]),
        added_tokens=added_tokens,
        added_pattern=re.compile(f"({added_pattern})"),
        unusual_pattern=re.compile(f"{added_pattern}|{_non_legacy_char_class()}"),
        library_normaliser=tokenizers.Tokenizer.from_str(json_text).normalizer
        or tokenizers.normalizers.Sequence([]),
        library_splitter=tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "removed", invert=True
        ),
    )
    return Vocabulary(
        encoder, _decoder(spec["decoder"], spec["model"]["vocab"] | added_tokens)
    )


def _require(condition: bool, reason: str) -> None:
    if not condition:
        raise SettingsError(f"Unsupported tokenizer file: {reason}")


def _steps(step: dict | None, sequence_key: str) -> list[dict]:
    return [] if step is None else step.get(sequence_key, [step])


def _normaliser(step: dict) -> Callable[[str], str]:
    matches = [function for spec, function in _NORMALISERS if spec == step]
    _require(bool(matches), f"it has a {step['type']} normaliser")
    return matches[0]


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pattern = _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            _require(not regex.compile(pattern).groups, "its split pattern has groups")
        case _:
            raise SettingsError(
                "Unsupported tokenizer file: it does not split into words of bytes"
            )
    probe = "".join(map("".join, product("a1.", " \t\n", "a1. ")))
    invalid_words = [
        word for word in regex.findall(pattern, probe) if regex.search(r"\S\s", word)
    ]
    _require(not invalid_words, "its words run on into white space")
    return pattern


def _added_tokens(tokens: list[dict]) -> dict[str, int]:
    for token in tokens:
        has_no_flags = not any(
            map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
        )
        _require(
            has_no_flags and token["content"].split() == [token["content"]],
            "an added token is odd",
        )
    return {token["content"]: token["id"] for token in tokens}


def _merges(model: dict) -> MergeRules:
    unsupported_options = map(
        model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    _require(
        model["type"] == "BPE" and not any(unsupported_options),
        "its model is not plain BPE",
    )
    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    inner_symbols, final_symbols = (
        [symbol + end for symbol in _byte_symbols()] for end in ("", suffix)
    )
    _require(
        vocab.keys() >= {*inner_symbols, *final_symbols}, "not every byte has a token"
    )
    rules = [
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    ]
    pairs = pd.Index(
        [pair_key(vocab[left], vocab[right]) for left, right in rules], dtype=np.int64
    )
    _require(pairs.is_unique, "a merge is listed twice")

    def to_ids(tokens: list[str]) -> np.ndarray:
        return np.array([vocab[token] for token in tokens], np.int32)

    return MergeRules(
        to_ids(inner_symbols),
        to_ids(final_symbols),
        pairs,
        to_ids(list(map("".join, rules))),
    )


def _decoder(step: dict | None, vocab: dict[str, int]) -> codec.Decoder:
    """Build the decoder. If none is configured, the format joins raw tokens with spaces."""
    _require(sorted(vocab.values()) == list(range(len(vocab))), "its ids have gaps")
    tokens = sorted(vocab, key=vocab.get)
    if step is None:
        return codec.Decoder(
            pa.array(list(map(str.encode, tokens)), pa.large_binary()), b" "
        )
    _require(step["type"] == "ByteLevel", f"it has a {step['type']} decoder")
    symbol_to_byte = {symbol: value for value, symbol in enumerate(_byte_symbols())}
    token_bytes = [
        (
            bytes(map(symbol_to_byte.get, token))
            if symbol_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in tokens
    ]
    return codec.Decoder(pa.array(token_bytes, pa.large_binary()), b"")


def _byte_symbols() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 on."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(0x100))
    ]


def _non_legacy_char_class() -> str:
    """Return a regex class for characters that are outside the BMP or unassigned in Unicode 3.2."""
    legacy_ucd = unicodedata.ucd_3_2_0
    unassigned = "".join(
        c for c in map(chr, range(0x10000)) if legacy_ucd.category(c) == "Cn"
    )
    return f"[{unassigned}\U00010000-\U0010ffff]"
