"""Test that each pipeline stage applies its transformation and preserves clean documents."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    reference_token_ids,
    generate_text,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from txnscore.frames import create_small_df
from txnscore.llm.tables import read_table
from txnscore.workspace import materialize

COPY, QUOTER, JUNK = 900_001, 900_002, 900_003


def run_stages(spark, docs, data_dir: str) -> list[list]:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(
            stage(spark, add_conflicting_columns(docs, "score", "token_ids"), data_dir)
        )
        results.append(docs.collect())
    return results


@pytest.fixture(scope="module")
def clean(spark, medium_dir) -> list[tuple]:
    """Return high-quality documents that have no lines in common."""
    high_quality_ids = (
        read_table(spark, medium_dir, "labels").filter("quality = 1").select("doc_id")
    )
    rows, seen_lines = [], set()
    for row in collect_sorted_tuples(
        read_table(spark, medium_dir, "documents").join(high_quality_ids, "doc_id")
    ):
        lines = row[1].split("\n")
        if row[4] > 1000 and len(set(lines) - seen_lines) == len(lines):
            rows.append(row)
        seen_lines.update(lines)
    return rows[:60]


@pytest.fixture(scope="module")
def results(spark, medium_dir, clean) -> list[list]:
    *base_rows, last_row = clean
    duplicate_passage = " ".join(base_rows[0][1].split(" ")[20:75])
    injected_rows = [
        (COPY, base_rows[1][1], "en", "src0", 1),
        (QUOTER, f"{last_row[1]}\n{duplicate_passage}", "en", "src0", 1),
        (JUNK, base_rows[2][1].upper().replace(" ", "!! "), "en", "src0", 1),
        (None, None, None, None, None),
        (900_004, "", None, None, 0),
        base_rows[3],
    ]
    return run_stages(
        spark,
        create_small_df(spark, base_rows + injected_rows, DOCUMENTS_SCHEMA),
        medium_dir,
    )


def test_all_stages_except_last_return_document_columns(results):
    for rows in results[:-1]:
        assert tuple(rows[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS


def test_stages_filter_and_deduplicate_while_preserving_clean_documents(results, clean):
    filtered, deduplicated, trimmed = (
        {row.doc_id: row for row in rows} for rows in results[:3]
    )
    assert JUNK not in filtered and COPY in filtered
    assert COPY not in deduplicated and len(deduplicated) == len(results[1])
    assert trimmed[QUOTER].text == f"{clean[-1][1]}\n"
    assert trimmed[QUOTER].n_chars == len(trimmed[QUOTER].text)
    assert [tuple(trimmed[row[0]]) for row in clean[:-1]] == clean[:-1]


def test_every_copy_in_the_mix_is_tokenized(results):
    trimmed, mix, tokenized = results[2:]
    assert set(mix) <= set(trimmed) and len(set(mix)) < len(mix)
    expected = sorted(reference_token_ids(row.text) for row in mix)
    assert sorted(row.token_ids for row in tokenized) == expected


def test_each_stage_handles_edge_case_rows_in_isolation(spark, small_dir, clean):
    clean_text = clean[0][1]
    long_text = generate_text(1, 150_000)
    rows = [
        (None, clean_text),
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (4, long_text),
    ]
    docs = add_conflicting_columns(
        create_small_df(
            spark, [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA
        )
    )
    filtered, deduplicated, trimmed, mix, tokenized = (
        stage(spark, docs, small_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert collect_sorted_tuples(
        filtered.filter(filtered.text == clean_text), "doc_id"
    ) == [(None,), (3,), (3,)]
    assert collect_sorted_tuples(deduplicated, "doc_id", "text") == [
        (1, None),
        (3, clean_text),
        (4, long_text),
    ]
    assert collect_sorted_tuples(trimmed, "doc_id", "text") == [
        (1, None),
        (2, ""),
        (3, clean_text),
        (4, long_text),
    ]
    assert set(collect_sorted_tuples(mix, "doc_id", "text")) <= set(rows)
    assert collect_sorted_tuples(tokenized, "doc_id", "token_ids") == [
        (doc_id, reference_token_ids(text)) for doc_id, text in rows
    ]


def test_all_stages_handle_empty_input(spark, small_dir):
    assert (
        run_stages(spark, create_small_df(spark, [], DOCUMENTS_SCHEMA), small_dir)
        == [[]] * 5
    )


def test_pipeline_runs_end_to_end(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert len(rows) > 100 and all(
        row.n_tokens == len(row.token_ids) > 0 for row in rows
    )
