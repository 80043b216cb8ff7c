"""Tests that incremental token counts match a full re-encoding of the edited text."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    preserves_conflicting_columns,
    reference_token_ids,
    generate_text,
    make_texts_df,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from tests.llm.test_bpe import TOKENIZER_FILES, EDGE_CASE_FRAGMENTS
from txnscore.frames import create_small_df
from txnscore.llm.kernels.segment_tree import build_trees, edit_texts
from txnscore.llm.token_counts import (
    EDITS_TYPE,
    apply_edits,
    with_logged_edits,
    with_token_trees,
)
from txnscore.llm.vocabulary import load_vocabulary
from txnscore.workspace import materialize


def make_random_edits(rng: random.Random, text: str) -> list[dict]:
    offsets = sorted(rng.randint(0, len(text)) for _ in range(rng.randint(1, 4)))
    return [
        {
            "start": start,
            "length": min(rng.choice([0, 1, 5, 600]), limit - start),
            "replacement": rng.choice(
                ["", generate_text(start, 150), *rng.sample(EDGE_CASE_FRAGMENTS, 4)]
            ),
        }
        for start, limit in zip(offsets, [*offsets[1:], len(text)])
    ]


def edited(text: str, edits: list[dict]) -> str:
    for edit in reversed(edits):
        text = (
            text[: edit["start"]]
            + edit["replacement"]
            + text[edit["start"] + edit["length"] :]
        )
    return text


def apply_edits_to_rows(spark, rows: list[tuple]):
    docs_df = spark.createDataFrame(
        rows, f"doc_id bigint, text string, edits {EDITS_TYPE}"
    )
    trees_df = with_token_trees(
        add_conflicting_columns(docs_df, "n_tokens"), load_vocabulary()
    )
    return apply_edits(trees_df, load_vocabulary())


@pytest.mark.parametrize("file_name", TOKENIZER_FILES)
def test_segment_tree_sums_stay_correct_after_repeated_edits(file_name):
    rng = random.Random(1)
    encoder = load_vocabulary(file_name).encoder
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=size)) for size in range(0, 1500, 15)
    ]
    trees = build_trees(pa.array(texts), encoder)
    for _ in range(12):
        edits = [make_random_edits(rng, text) for text in texts]
        result = edit_texts(pa.array(texts), trees, pa.array(edits), encoder)
        texts, trees = list(map(edited, texts, edits)), result.field("tree")
        assert result.field("text").to_pylist() == texts
        for text, tree in zip(texts, trees.to_pylist()):
            assert tree["chars"][1] == len(text)
            assert tree["tokens"][1] == len(reference_token_ids(text, file_name))
            for sums in tree.values():
                parents = range(1, len(sums) // 2)
                assert all(sums[n] == sums[2 * n] + sums[2 * n + 1] for n in parents)


@pytest.mark.parametrize("file_name", TOKENIZER_FILES)
def test_edit_at_any_offset_reencodes_surrounding_context(file_name):
    text = "some thing  else it 's " * 15
    encoder = load_vocabulary(file_name).encoder
    edits = [
        [{"start": start, "length": length, "replacement": replacement}]
        for start in range(len(text) + 1)
        for length, replacement in ((1, ""), (0, "s"), (0, " "))
    ]
    texts = pa.array([text] * len(edits))
    trees = edit_texts(
        texts, build_trees(texts, encoder), pa.array(edits), encoder
    ).field("tree")
    expected = [
        len(reference_token_ids(edited(text, row_edits), file_name))
        for row_edits in edits
    ]
    assert [tree["tokens"][1] for tree in trees.to_pylist()] == expected


def test_small_edit_to_long_text_reencodes_few_characters(spark):
    text = generate_text(2, 200_000)
    row = apply_edits_to_rows(spark, [(1, text, [(600_000, 3, "new")])]).first()
    assert row.n_tokens == len(
        reference_token_ids(text[:600_000] + "new" + text[600_003:])
    )
    assert 0 < row.reencoded_chars < 500


def test_handles_edge_case_rows_and_edits(spark):
    cases = [
        (None, "no id", [(0, 2, "an")], "an id"),
        (1, None, None, None),
        (2, None, [(0, 0, "born")], "born"),
        (3, "", [], ""),
        (4, "all gone", [(-5, 99, None)], ""),
        (5, "abcdef", [(1, 3, "X"), (2, 3, "Y"), (99, None, "!")], "aXYf!"),
        (6, "ac", [(1, 0, "2"), None, (None, 1, "x"), (1, 0, "1")], "a21c"),
        (7, "twice", [(5, 0, " told")], "twice told"),
        (7, "twice", [(5, 0, " told")], "twice told"),
    ]
    result_df = apply_edits_to_rows(spark, [case[:3] for case in cases])
    expected = [
        (doc_id, text, len(reference_token_ids(text))) for doc_id, _, _, text in cases
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "text", "n_tokens") == expected
    assert preserves_conflicting_columns(result_df)
    assert apply_edits_to_rows(spark, []).collect() == []


def test_applies_edit_log_to_materialized_trees(spark):
    vocabulary = load_vocabulary()
    docs_df = make_texts_df(
        spark, [(None, "nobody's"), (1, "one two"), (2, "left alone")]
    )
    edit_log_df = create_small_df(
        spark,
        [
            (1, 4, 3, "and a half"),
            (1, 4, 3, "and a half"),
            (1, 0, 0, "Just "),
            (None, 0, 2, ""),
        ],
        "doc_id bigint, start int, length int, replacement string",
    )
    trees_df = materialize(with_token_trees(docs_df, vocabulary))
    assert collect_sorted_tuples(
        apply_edits(with_logged_edits(trees_df, edit_log_df), vocabulary),
        "text",
        "n_tokens",
    ) == [
        ("Just one and a half", 5),
        ("left alone", 2),
        ("nobody's", 2),
    ]
