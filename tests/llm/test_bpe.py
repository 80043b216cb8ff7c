"""Test that BPE encoding and decoding match the ``tokenizers`` library."""

import json
import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import get_physical_plan
from tests.llm.corpus import (
    preserves_conflicting_columns,
    reference_token_ids,
    library_tokenizer,
    generate_text,
    make_texts_df,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from txnscore.errors import MissingInputError, SettingsError
from txnscore.frames import create_small_df
from txnscore.llm import bpe, queries
from txnscore.llm.kernels.rank_array import SHORT_WORD_BYTES
from txnscore.llm.tables import read_table
from txnscore.llm.vocabulary import DEFAULT_FILE, load_vocabulary

BYTE_BPE_FILE = "byte_bpe_50k.json"
TOKENIZER_FILES = [DEFAULT_FILE, BYTE_BPE_FILE]

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0 　​\x00",
    *"aE1.'ΣİßẞǅÅ²٣日本😀̣́가࢘Ɤ",
    *(
        "  ",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
    ),
]


def assert_matches_reference_tokenizer(texts: list[str], file_name: str) -> None:
    encoder, decoder = load_vocabulary(file_name)
    ids = encoder.encode(pa.array(texts, pa.string()))
    expected_ids = [reference_token_ids(text, file_name) for text in texts]
    assert ids.to_pylist() == expected_ids
    expected_texts = library_tokenizer(file_name).decode_batch(
        expected_ids, skip_special_tokens=False
    )
    assert decoder.decode(ids).to_pylist() == expected_texts


@pytest.mark.parametrize("file_name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_matches_reference_on_arbitrary_text(file_name, texts):
    assert_matches_reference_tokenizer(texts, file_name)


@pytest.mark.parametrize("file_name", TOKENIZER_FILES)
def test_matches_reference_on_first_two_unicode_planes(file_name):
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    words = [f"a{character}̣b" for character in characters]
    texts = [" ".join(words[i : i + 500]) for i in range(0, len(words), 500)]
    assert_matches_reference_tokenizer(texts, file_name)


@pytest.mark.parametrize("file_name", TOKENIZER_FILES)
def test_matches_reference_on_short_word_boundary_and_tied_ranks(file_name):
    lengths = [
        *range(1, 12),
        *range(SHORT_WORD_BYTES - 1, SHORT_WORD_BYTES + 3),
        20_000,
    ]
    letters = "".join(random.Random(0).choices("etaoinsh", k=max(lengths)))
    words = [
        word
        for n in lengths
        for word in ("a" * n, "ha" * n, "!" * n, letters[:n], "é" * n)
    ]
    assert_matches_reference_tokenizer(words, file_name)


def test_byte_level_vocabulary_round_trips_exactly(spark):
    vocabulary = load_vocabulary(BYTE_BPE_FILE)
    texts = ["", "".join(EDGE_CASE_FRAGMENTS), " a  b\n\nC "]
    docs = make_texts_df(spark, list(enumerate(texts)))
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert collect_sorted_tuples(decoded, "doc_id", "decoded") == list(enumerate(texts))


def test_encode_handles_edge_case_rows(spark):
    rows = [
        (None, "No id"),
        (1, None),
        (2, ""),
        (3, "Twice"),
        (3, "Twice"),
        (4, generate_text(1, 200_000)),
    ]
    encoded = bpe.encode(
        add_conflicting_columns(make_texts_df(spark, rows), "token_ids"),
        load_vocabulary(),
    )
    assert collect_sorted_tuples(encoded, "doc_id", "token_ids") == [
        (doc_id, reference_token_ids(text)) for doc_id, text in rows
    ]
    assert preserves_conflicting_columns(encoded.drop("token_ids", "text"))
    assert bpe.encode(make_texts_df(spark, []), load_vocabulary()).collect() == []


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert bpe.encode(docs, load_vocabulary()).first().token_ids == reference_token_ids(
        "a�b"
    )


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, []), (3, [5, None, -1, 999_999, 7])]
    docs = create_small_df(spark, rows, "doc_id int, token_ids array<int>")
    decoded = bpe.decode(docs, load_vocabulary())
    assert collect_sorted_tuples(decoded, "doc_id", "decoded") == [
        (1, ""),
        (2, ""),
        (3, "& ("),
    ]


def test_load_vocabulary_rejects_missing_or_unsupported_file(tmp_path):
    with pytest.raises(MissingInputError):
        load_vocabulary(folder=str(tmp_path))
    spec = json.loads(library_tokenizer().to_str()) | {"normalizer": {"type": "NFKC"}}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(SettingsError, match="NFKC"):
        load_vocabulary("other.json", str(tmp_path))


def test_round_trip_query_matches_reference_digests_without_shuffle(spark, small_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = reference_token_ids(text)
        decoded = library_tokenizer().decode(ids, skip_special_tokens=False)
        digest_inputs = " ".join(map(str, ids)), decoded
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in digest_inputs),
        )

    result = queries.bpe_round_trip(spark, small_dir)
    assert "Exchange" not in get_physical_plan(result)
    docs = collect_sorted_tuples(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_tuples(result) == [build_expected_row(*row) for row in docs]
