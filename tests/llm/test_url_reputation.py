"""Tests for URL rule matching and host reputation shrinkage towards domain and suffix priors."""

import numpy as np
import pytest

from tests.llm.corpus import (
    preserves_conflicting_columns,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from txnscore.frames import create_small_df
from txnscore.llm import queries
from txnscore.llm.url_reputation import host_reputation, classify_urls


def compute_reputation(spark, host_counts: dict[str, tuple[int, int]]):
    """Compute reputation from (good, poor) page counts, adding one unlabelled page per host."""
    rows = [
        (f"https://{host}/page", label)
        for host, (good_count, poor_count) in host_counts.items()
        for label in [None] + [True] * good_count + [False] * poor_count
    ]
    return host_reputation(create_small_df(spark, rows, "url string, good boolean"))


@pytest.fixture(scope="module")
def reputation(spark):
    host_counts = {f"h{n}.fine{n % 3}.test": (38, 2) for n in range(9)}
    host_counts |= {f"h{n}.junk.test": (2, 38) for n in range(6)}
    host_counts |= {f"h.junk{n}.invalid": (1, 39) for n in range(8)}
    host_counts |= {
        "new.junk.test": (0, 0),
        "lucky.junk.test": (1, 0),
        "unlucky.fine0.test": (0, 1),
    }
    host_counts |= {"unheard.test": (0, 0), "unheard.invalid": (0, 0)}
    host_counts |= {"me@Shop.Brand.co.uk.:8080": (0, 0), "192.0.2.7": (0, 0)}
    return compute_reputation(spark, host_counts)


def test_parses_domain_and_suffix_from_host(reputation):
    levels = collect_sorted_tuples(reputation, "site", "domain", "suffix")
    assert ("new.junk.test", "junk.test", "test") in levels
    assert ("shop.brand.co.uk", "brand.co.uk", "co.uk") in levels
    assert ("192.0.2.7", "192.0.2.7", "") in levels


def test_hosts_with_few_labels_shrink_towards_parent_prior(spark, reputation):
    expected = {
        "h0.junk.test:443": "block",
        "new.junk.test": "block",
        "lucky.junk.test": "block",
        "unlucky.fine0.test": "allow",
        "unheard.test": "allow",
        "never.listed.test": "allow",
    }
    pages_df = create_small_df(
        spark, [(f"http://{host}/",) for host in expected], "url string"
    )
    assert (
        dict(
            collect_sorted_tuples(
                classify_urls(pages_df, reputation), "host", "verdict"
            )
        )
        == expected
    )
    shares = dict(collect_sorted_tuples(reputation, "site", "good_share"))
    assert shares["unheard.invalid"] < 0.3 < 0.5 < shares["unheard.test"]


def test_posteriors_reduce_error_and_have_calibrated_bounds(spark):
    rng = np.random.default_rng(5)
    domain_shares = np.repeat(rng.beta(4, 3, 60), 10)
    true_shares = rng.beta(20 * domain_shares, 20 * (1 - domain_shares))
    page_counts = rng.integers(1, 15, len(true_shares))
    good_counts = rng.binomial(page_counts, true_shares)
    host_counts = {
        f"h{n:03}.d{n // 10}.test": (good_counts[n], page_counts[n] - good_counts[n])
        for n in range(len(true_shares))
    }
    actual = collect_sorted_tuples(
        compute_reputation(spark, host_counts), "site", "good_share", "good_share_bound"
    )
    _, shares, upper_bounds = map(np.array, zip(*actual))
    assert np.mean((shares - true_shares) ** 2) < 0.3 * np.mean(
        (good_counts / page_counts - true_shares) ** 2
    )
    assert np.mean(true_shares <= upper_bounds) == pytest.approx(0.95, abs=0.03)


def test_high_volume_host_does_not_dominate_domain_prior(spark):
    host_counts = {f"h{n}.shared.test": (19, 1) for n in range(8)}
    host_counts |= {"flood.shared.test": (0, 5000), "new.shared.test": (0, 0)}
    shares = dict(
        collect_sorted_tuples(
            compute_reputation(spark, host_counts), "site", "good_share"
        )
    )
    assert shares["flood.shared.test"] < 0.01 and shares["new.shared.test"] > 0.7


def test_applies_longest_matching_rule_to_edge_case_urls(spark, without_broadcasts):
    long_path = "/" + "x" * 200_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        ("http://a.example.net", "a.example.net", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        (
            "HTTP://A.Example.NET/en/1?q#f",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        (
            "http://example.com/de/\n?u=a://b",
            "example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("http://example.com#/de/", "example.com", "", None, "allow"),
        ("://É.org/fr/", "É.org", "/fr/", "org/fr/", "allow"),
        (f"http://a.net{long_path}", "a.net", long_path, "net/", "block"),
    ]
    pages_df = create_small_df(
        spark, [(n, case[0]) for n, case in enumerate(cases)], "n int, url string"
    )
    unlabelled_df = pages_df.selectExpr("url", "boolean(NULL) AS good")
    reputation_df = host_reputation(add_conflicting_columns(unlabelled_df, "seen"))
    classified_df = classify_urls(
        add_conflicting_columns(pages_df, "host", "verdict"),
        reputation_df,
        queries.URL_RULES,
    )
    actual = collect_sorted_tuples(
        classified_df, "n", "url", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == cases
    assert preserves_conflicting_columns(classified_df)


def test_empty_input_returns_no_rows(spark):
    empty_df = create_small_df(spark, [], "url string, good boolean")
    assert classify_urls(empty_df, host_reputation(empty_df)).collect() == []


def test_query_classifies_all_pages_and_fits_reputation_from_labels(spark, medium_dir):
    rows = queries.url_verdicts(spark, medium_dir).collect()
    assert len(rows) == spark.read.parquet(f"{medium_dir}/pages.parquet").count()
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert all(0.5 < row.good_share < row.good_share_bound for row in rows)
