"""Test source mixing: target weights, Poisson copy counts and deterministic shuffling."""

from collections import Counter
from math import exp, factorial, sqrt

import numpy as np
import pytest

from tests.builders import get_physical_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    preserves_conflicting_columns,
    generate_text,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from txnscore.errors import SettingsError
from txnscore.frames import create_small_df
from txnscore.llm.mixing import compute_repetition_rates, replicate


def make_rates_df(spark, *rows: tuple):
    return create_small_df(spark, rows, "source string, rate double")


@pytest.fixture(scope="module")
def docs(spark):
    """Create a corpus in which 90% of the rows are short web documents."""
    return spark.range(20_000).selectExpr(
        "id AS doc_id",
        "'text' AS text",
        "CASE id % 20 WHEN 0 THEN 'books' WHEN 1 THEN 'code' ELSE 'web' END AS source",
        "CASE id % 20 WHEN 0 THEN 90 WHEN 1 THEN 40 ELSE 20 END AS n_chars",
    )


def test_rates_are_derived_from_weights_or_source_sizes(docs):
    weighted_rates = compute_repetition_rates(
        docs, {"web": 1, "books": 3, "absent": 5}, epochs=2
    )
    assert collect_sorted_tuples(weighted_rates, "source", "target_share", "rate") == [
        ("books", 0.75, pytest.approx(2 * 0.75 * 450 / 90)),
        ("web", 0.25, pytest.approx(2 * 0.25 * 450 / 360)),
    ]
    default_shares = dict(
        collect_sorted_tuples(compute_repetition_rates(docs), "source", "target_share")
    )
    assert default_shares == pytest.approx(
        {"books": 3 / 11, "code": 2 / 11, "web": 6 / 11}
    )
    with pytest.raises(SettingsError):
        compute_repetition_rates(docs, {"web": -1})


def test_mix_matches_target_weights_with_one_shuffle_and_no_python_udfs(docs):
    weights = {"web": 0.2, "books": 0.5, "code": 0.3}
    mix = replicate(docs, compute_repetition_rates(docs, weights))
    plan = get_physical_plan(mix)
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))
    sizes = dict(collect_sorted_tuples(mix.groupBy("source").sum("n_chars")))
    shares = {source: size / 490_000 for source, size in sizes.items()}
    assert shares == pytest.approx(weights, rel=0.06)


def test_copy_counts_follow_poisson_distribution(spark, docs):
    mix = replicate(docs, make_rates_df(spark, ("web", 1.5)))
    histogram = Counter(
        Counter(row.doc_id for row in mix.select("doc_id").collect()).values()
    )
    for count in range(1, 7):
        expected = 18_000 * exp(-1.5) * 1.5**count / factorial(count)
        assert abs(histogram[count] - expected) < 4 * sqrt(expected)


def test_large_rate_does_not_underflow_or_drop_copies(spark, docs):
    mix = replicate(
        docs.where("doc_id < 2000"), make_rates_df(spark, ("books", 2500.0))
    )
    totals = mix.groupBy("doc_id").agg({"*": "count", "copy_no": "sum"})
    counts, sums = np.array(collect_sorted_tuples(totals, "count(1)", "sum(copy_no)")).T
    assert np.array_equal(sums, counts * (counts + 1) // 2)
    assert counts.mean() == pytest.approx(2500, abs=20)
    assert counts.std() == pytest.approx(50, abs=15)


def test_order_is_random_and_independent_of_partitioning(spark, docs, setting, request):
    def collect_shuffled_ids(df, seed=42) -> list[int]:
        mix = replicate(df, make_rates_df(spark, ("web", 0.3), ("books", 4.0)), seed)
        return [row.doc_id for row in mix.collect()]

    baseline_ids = collect_shuffled_ids(docs)
    assert abs(np.corrcoef(baseline_ids, range(len(baseline_ids)))[0, 1]) < 0.05
    assert np.count_nonzero(np.diff(baseline_ids) == 0) < 12
    assert collect_shuffled_ids(docs, seed=7) != baseline_ids
    setting("spark.sql.shuffle.partitions", 5)
    request.getfixturevalue("without_broadcasts")
    assert collect_shuffled_ids(docs.repartition(3)) == baseline_ids


@pytest.mark.parametrize("epochs", [20, 200])
def test_handles_edge_case_rows(spark, epochs):
    rows = [
        (None, None, None, None, None),
        (None, "", "en", None, 10),
        (1, generate_text(1, 20_000), "en", "web", 20),
        *[(2, "twice", "en", "web", 30)] * 2,
        (3, "", "en", "blank", 0),
    ]
    docs = add_conflicting_columns(
        create_small_df(spark, rows, DOCUMENTS_SCHEMA), "copy_no", "size", "weight"
    )
    rates = compute_repetition_rates(docs, epochs=epochs)
    assert collect_sorted_tuples(rates, "source", "size", "rate") == [
        (None, 20, pytest.approx(epochs * 100 / 3 / 20)),
        ("blank", 0, epochs),
        ("web", 80, pytest.approx(epochs * 100 * 2 / 3 / 80)),
    ]
    mix = replicate(docs, rates)
    assert set(collect_sorted_tuples(mix, *docs.columns[:5])) == set(rows)
    assert set(
        Counter(collect_sorted_tuples(mix.where("doc_id = 2"), "copy_no")).values()
    ) == {2}
    assert preserves_conflicting_columns(mix)
    empty_df = create_small_df(spark, [], DOCUMENTS_SCHEMA)
    assert replicate(empty_df, compute_repetition_rates(empty_df)).collect() == []
