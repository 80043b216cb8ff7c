"""Tests that substring deduplication removes only repeats and keeps each first occurrence."""

import random
import re

import numpy as np
import pytest

from tests.builders import get_physical_plan
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    make_texts_df,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from txnscore.errors import SettingsError
from txnscore.llm import queries
from txnscore.llm.kernels.gear import GEAR_TABLE, gear_hashes
from txnscore.llm.substring_dedup import (
    content_defined_chunks,
    remove_repeated_passages,
)
from txnscore.llm.tables import read_table
from txnscore.workspace import materialize


def sliding_window_dedup(
    rows: list[tuple], window_size: int = 50
) -> dict[int, list[str]]:
    """Return each document's words, excluding those covered by a previously seen window."""
    seen, remaining_words = set(), {}
    for doc_id, text in sorted(rows):
        words, duplicate_positions = text.split(), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(window)
        remaining_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
    return remaining_words


def test_gear_hashes_match_rolling_hash_reference():
    data = np.frombuffer(generate_text(1, 40).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) & 0xFFFF
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunks(spark):
    text = generate_text(1, 3000)
    shifted_text = f"a new start {text[:9000]} inserted {text[9000:]}"
    texts_df = make_texts_df(spark, [(1, text), (2, shifted_text)]).toDF("key", "text")
    rows = content_defined_chunks(texts_df).collect()
    digests_before, digests_after = (
        {row.digest for row in rows if row.key == key} for key in (1, 2)
    )
    assert len(digests_before - digests_after) <= min(5, 0.02 * len(digests_before))
    window_ranges = [
        range(row.start, row.start + row.windows) for row in rows if row.key == 1
    ]
    assert sorted(start for starts in window_ranges for start in starts) == list(
        range(3000 - 49)
    )


def test_injected_duplicates_match_sliding_window_dedup(spark, without_broadcasts):
    rng = random.Random(4)
    lengths = [20, 49, 50, 50, 51, 51, 52, 60, 75, 300] * 12
    passages = [
        generate_text(10_000 + n, num_words) for n, num_words in enumerate(lengths)
    ]
    rows = []
    for doc_id in range(600):
        # A third of the documents share one passage. Numbered fillers keep passage boundaries unique.
        injected = [*rng.choices(passages, k=2), *passages[4:5] * (doc_id % 3 == 0)]
        fillers = (
            f"<{doc_id}.{n} {generate_text(doc_id * 5 + n, n * 20)} {doc_id}.{n}>"
            for n in range(3)
        )
        parts = [part for pair in zip(fillers, injected) for part in pair]
        rows.append((doc_id, rng.choice(" \n").join(parts[doc_id % 2 :])))
    result_df = remove_repeated_passages(materialize(make_texts_df(spark, rows)))
    originals = dict(rows)
    actual = result_df.collect()
    assert re.search(r"ReusedExchange \[key\S+ text", get_physical_plan(result_df))
    assert {row.doc_id: row.text.split() for row in actual} == sliding_window_dedup(
        rows
    )
    for row in actual:
        text = originals[row.doc_id]
        assert row.removed_chars == len(text) - len(row.text)
        for start, length in reversed(row.removed_spans):
            text = text[:start] + text[start + length :]
        assert text == row.text


@pytest.mark.parametrize("size", [10, 17, 50])
def test_spliced_and_periodic_texts_match_sliding_window_dedup(spark, size):
    rng = random.Random(size)
    sources = [
        generate_text(1, 400).split(),
        rng.choices("ab", k=400),
        ["x"] * 400,
        [*"abc"] * 134,
    ]
    rows = []
    for doc_id in range(300):
        starts = (rng.randrange(300) for _ in range(rng.randrange(6)))
        fragments = (
            rng.choice(sources)[start : start + rng.randrange(size + 5)]
            for start in starts
        )
        words = (
            word + rng.choice([" ", "\n", " \t"])
            for fragment in fragments
            for word in fragment
        )
        rows.append((doc_id, "".join(words)))
    actual = remove_repeated_passages(make_texts_df(spark, rows), size).collect()
    assert {row.doc_id: row.text.split() for row in actual} == sliding_window_dedup(
        rows, size
    )


def test_keeps_adjacent_short_repeats_from_different_documents(spark):
    a, b = generate_text(1, 45), generate_text(2, 45)
    rows = [
        (1, f"{a} {generate_text(3, 30)}"),
        (2, f"{generate_text(4, 30)} {b}"),
        (3, f"{a} {b}"),
    ]
    assert (
        collect_sorted_tuples(
            remove_repeated_passages(make_texts_df(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_query_matches_sliding_window_dedup(spark, medium_dir):
    docs = collect_sorted_tuples(
        read_table(spark, medium_dir, "documents").fillna(""), "doc_id", "text"
    )
    actual = queries.passage_dedup(spark, medium_dir).fillna("").collect()
    assert {row.doc_id: row.text.split() for row in actual} == sliding_window_dedup(
        docs
    )


def test_rejects_min_words_too_small_for_a_chunk(spark):
    with pytest.raises(SettingsError):
        remove_repeated_passages(make_texts_df(spark, []), min_words=9)


@pytest.mark.parametrize(
    "letters", ["äöüéèñ ", "".join(map(chr, range(0x4E00, 0x4F00)))]
)
def test_spans_use_character_offsets_for_non_ascii_text(spark, letters):
    passage = "".join(random.Random(1).choices(letters, k=600)).strip()
    rows = [(1, f"één {passage} twee"), (2, f"drieë {passage} vier")]
    row = (
        remove_repeated_passages(make_texts_df(spark, rows))
        .filter("doc_id = 2")
        .first()
    )
    assert (row.text, row.removed_spans) == ("drieë vier", [(6, len(passage) + 1)])


def test_handles_edge_case_rows(spark):
    a = generate_text(1, 60)
    b = generate_text(2, 60)
    c = generate_text(3, 60)
    long_text = generate_text(4, 800_000)
    cases = [
        (None, f"nameless {a}", "nameless "),
        (1, None, None),
        (2, "", ""),
        (3, " \n ", " \n "),
        (4, "too short to count", "too short to count"),
        (5, "too short to count", "too short to count"),
        (6, a, a),
        (7, a, ""),
        *((8, text, text) for text in sorted([b, c])),
        (9, f"{long_text} {a}", f"{long_text} "),
        (10, " echo" * 80, " echo "),
        (11, " echo" * 80, " "),
        (12, "so" + " echo" * 70 + " on", "so on"),
    ]
    docs_df = make_texts_df(spark, [*(case[:2] for case in cases), (6, a)])
    result_df = remove_repeated_passages(
        add_conflicting_columns(docs_df, "removed_chars")
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text") == [
        (doc_id, expected_text) for doc_id, _, expected_text in cases
    ]
    assert preserves_conflicting_columns(result_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_texts_df(spark, [])).collect() == []
