"""Tests for the quality classifier's discriminant scores and holdout accuracy."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    make_texts_df,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from txnscore.frames import create_small_df
from txnscore.llm import queries
from txnscore.llm.kernels.discriminant import STATISTICS, compute_document_statistics
from txnscore.llm.quality import fit_quality_model, score_quality
from txnscore.llm.tables import read_table

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_document_statistics_match_hand_computed_values():
    (row,) = compute_document_statistics(pa.array(["Go go go, 42\nthen then é#"]))
    actual = dict(zip(STATISTICS, [*np.expm1(row[:3]), *np.sin(row[3:]) ** 2]))
    assert actual == pytest.approx(
        {
            "words": 7,
            "word_length": 19 / 7,
            "words_per_line": 3.5,
            "upper_case_share": 1 / 19,
            "digit_share": 2 / 19,
            "symbol_share": 1 / 19,
            "punctuation_share": 1 / 19,
            "short_word_share": 5 / 7,
            "distinct_word_share": 6 / 7,
            "doubled_word_share": 1 / 7,
        }
    )


@pytest.mark.parametrize("many_labels", [False, True])
def test_scores_match_regularized_discriminant_formula(spark, request, many_labels):
    if many_labels:
        request.getfixturevalue("without_broadcasts")
    texts = [generate_text(n, 20 + n % 30) + " ?" * (n % 3 + n % 2) for n in range(90)]
    classes = np.arange(90) % 3 == 0
    docs_df = make_texts_df(spark, list(enumerate(texts)))
    labels_df = create_small_df(
        spark, list(enumerate(classes.astype(int).tolist())), LABELS_SCHEMA
    )
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, labels_df, pooling=0.25, shrinkage=0.5)
    )

    features = compute_document_statistics(pa.array(texts))
    groups = features[~classes], features[classes]
    pooled_covariance = sum(
        np.cov(group.T, bias=True) * len(group) / 90 for group in groups
    )
    densities = []
    for group in groups:
        covariance = 0.75 * np.cov(group.T, bias=True) + 0.25 * pooled_covariance
        covariance = 0.5 * covariance + 0.5 * np.diag(features.var(axis=0) + 1e-4)
        centered = features - group.mean(axis=0)
        distances = np.sum(centered @ np.linalg.inv(covariance) * centered, axis=1)
        densities.append(
            len(group) * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    _, scores, predicted = map(
        np.array, zip(*collect_sorted_tuples(scored_df, "doc_id", "score", "predicted"))
    )
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-8)
    assert np.array_equal(predicted, scores >= 0.3)


def test_classifies_holdout_documents_accurately(spark, medium_dir):
    scores_df = queries.quality_scores(spark, medium_dir)
    rows = scores_df.join(
        read_table(spark, medium_dir, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for quality in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == quality
        ]
        assert np.mean(np.equal(predictions, quality)) > 0.9


def test_holdout_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flip_holdout_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df = read_table(spark, small_dir, "labels").selectExpr(
        "doc_id", flip_holdout_expr, "toxic"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    original_scores, relabelled_scores = (
        dict(
            collect_sorted_tuples(
                queries.quality_scores(spark, data_dir), "doc_id", "score"
            )
        )
        for data_dir in (small_dir, str(tmp_path))
    )
    assert original_scores == pytest.approx(relabelled_scores)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, generate_text(1, 9))] * 2,
        (4, "!! " * 2_000_000),
    ]
    docs_df = add_conflicting_columns(make_texts_df(spark, rows), "score", "quality")
    labels_df = create_small_df(
        spark, [(None, 0), (1, None), (2, 7), (3, 1), (3, 1), (4, 0)], LABELS_SCHEMA
    )
    model = fit_quality_model(docs_df, labels_df)
    scored_df = score_quality(docs_df, model).drop("text")
    _, null_score, empty_score, good_score, duplicate_score, poor_score = (
        score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")
    )
    assert (
        0 <= null_score == empty_score <= 1
        and good_score == duplicate_score > 0.9
        and poor_score < 0.1
    )
    assert preserves_conflicting_columns(scored_df)
    assert score_quality(make_texts_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 0), (2, 0), (2, 1)]])
def test_accepts_all_documents_when_a_class_is_missing(spark, labels):
    docs_df = make_texts_df(spark, [(1, "one"), (2, "TWO!!")])
    scored_df = score_quality(
        docs_df,
        fit_quality_model(docs_df, create_small_df(spark, labels, LABELS_SCHEMA)),
    )
    assert collect_sorted_tuples(scored_df, "score", "predicted") == [(0.5, 1)] * 2
