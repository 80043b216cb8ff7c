"""Tests that SimHash matches a reference implementation and blocking misses no near-duplicates."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    reference_connected_components,
    make_texts_df,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from txnscore.llm import queries
from txnscore.llm.kernels.fingerprints import simhashes
from txnscore.llm.simhash import (
    block_masks,
    near_duplicate_groups,
    without_near_duplicates,
)
from txnscore.llm.tables import read_table


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = reference_connected_components(list(fingerprints), edges)
    return sorted(
        (doc_id, bits, component_ids[doc_id]) for doc_id, bits in fingerprints.items()
    )


def make_near_duplicate_texts() -> list[tuple]:
    """Generate one-word variants of earlier texts, giving chained matches and skewed buckets."""
    rng = random.Random(3)
    texts = [generate_text(seed, 120).split() for seed in range(4)]
    for n in range(500):
        words = list(rng.choice(texts))
        words[rng.randrange(len(words))] = f"w{n}"
        texts.append(words)
    texts += [texts[9]] * 250
    return list(enumerate(map(" ".join, rng.sample(texts, len(texts)))))


@settings(deadline=None)
@given(st.lists(st.text("aB É\t\n\x0b\x1c\xa0"), min_size=1))
def test_fingerprints_match_reference(texts):
    actual = simhashes(pa.array(texts, pa.string()), 4).to_pylist()
    assert [bits % 2**64 for bits in actual] == list(map(fingerprint, texts))


def test_long_text_is_hashed_without_truncation():
    texts = ["before", generate_text(1, 270_000), "after it"]
    actual = simhashes(pa.array(texts), 4).to_pylist()
    assert [bits % 2**64 for bits in actual] == list(map(fingerprint, texts))


@pytest.mark.parametrize(
    ("count", "keys"), [(1000, 5), (10**8, 15), (10**10, 35), (10**12, 70)]
)
def test_similar_fingerprints_share_blocking_key_at_any_corpus_size(count, keys):
    masks = block_masks(4, count)
    rng = random.Random(0)
    assert len(masks) == keys
    for _ in range(3000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize("tile_rows", [4096, 8])
def test_groups_match_brute_force(spark, request, tile_rows):
    if tile_rows == 8:
        request.getfixturevalue("without_broadcasts")
    rows = make_near_duplicate_texts()
    actual = collect_sorted_tuples(
        near_duplicate_groups(make_texts_df(spark, rows), tile_rows=tile_rows)
    )
    assert [
        (doc_id, bits % 2**64, component_id) for doc_id, bits, component_id in actual
    ] == brute_force_groups(rows)


def test_keeps_one_document_per_group_with_edge_case_rows(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, a),
        (4, a),
        (5, a.upper()),
        (6, b),
        (6, c),
    ]
    docs_df = add_conflicting_columns(
        make_texts_df(spark, [*rows, (None, a), (None, d), (None, d)])
    )
    deduped_df = without_near_duplicates(docs_df)
    assert set(collect_sorted_tuples(deduped_df, "doc_id", "text")) == {
        (1, None),
        (4, a),
        (6, b),
        (6, c),
        (None, d),
    }
    assert (
        deduped_df.count() == 5
        and deduped_df.columns == docs_df.columns
        and preserves_conflicting_columns(deduped_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert without_near_duplicates(make_texts_df(spark, [])).collect() == []


def test_query_formats_fingerprints_as_hex(spark, small_dir):
    docs = collect_sorted_tuples(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in brute_force_groups(docs)
    ]
    assert collect_sorted_tuples(queries.simhash_groups(spark, small_dir)) == expected


@pytest.mark.parametrize("tile_rows", [300, 4096])
def test_groups_match_brute_force_with_skewed_buckets(spark, tile_rows):
    template = generate_text(1, 300)
    texts_df = make_texts_df(
        spark, [(n, f"{template} {generate_text(10 + n, 40)}") for n in range(1500)]
    )
    actual = near_duplicate_groups(texts_df, tile_rows=tile_rows).collect()
    fingerprints = {row.doc_id: row.fingerprint % 2**64 for row in actual}
    distinct_fingerprints = set(fingerprints.values())
    bucket_sizes = Counter(
        (mask, value & mask)
        for value in distinct_fingerprints
        for mask in block_masks(4, len(fingerprints))
    )
    assert max(bucket_sizes.values()) > 300

    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    expected = reference_connected_components(list(fingerprints), edges)
    assert 1 < len(set(expected.values())) < len(distinct_fingerprints)
    assert {row.doc_id: row.component_id for row in actual} == expected
