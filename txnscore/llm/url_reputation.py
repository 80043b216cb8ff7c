"""URL filtering by empirical-Bayes host reputation, with allow and block rules as overrides.

The model is hierarchical: a host's share of good pages has a beta prior centred on its registered
domain's share, the domain's on its suffix's, and the suffix's on the global share. Each level's
intraclass correlation is estimated from the labelled pages by the method of moments. Counts are
aggregated bottom-up with the beta-binomial discount, so one large host cannot dominate its domain,
and priors propagate top-down. A host is blocked only if its posterior upper bound is below the
threshold.

Edge cases: a null URL, or one without ``://``, has an empty host and path and is scored like any
other host. Null outcomes add no evidence, and duplicate outcomes each count. If there are no
outcomes, all hosts are allowed. Every row gets its own verdict, empty input gives an empty result,
and other columns pass through.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from txnscore.llm.rows import sanitize_text, unpack_row, pack_row
from txnscore.operators.joins import lookup_join
from txnscore.workspace import materialize_with_size

MIN_GOOD_SHARE = 0.5
CONFIDENCE = 0.95

# Under a two-letter country code, these labels are part of the public suffix, as in co.uk.
SECOND_LEVEL_SUFFIXES = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)

# Grouping keys for each level of the hierarchy, from coarsest to finest.
_LEVELS = ["suffix"], ["suffix", "domain"], ["suffix", "domain", "site"]

# Prior for each level's correlation, with a weight equivalent to a few pages.
_GUESSED_CORRELATION, _GUESS_WEIGHT = 0.1, 1.0
_CORRELATION_RANGE = 0.001, 0.9

_BISECTION_STEPS = 20


class Rule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to any path, query or fragment; lowercase A-Z."""
    return translate(
        regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query and fragment."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def host_reputation(outcomes: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Compute the posterior for each ``site`` from a table of ``url`` and boolean ``good``.

    A site is a host without user info or port. ``good_share`` is the posterior mean of its share of
    good pages, and ``good_share_bound`` is the upper credible bound at the given confidence.
    Include unlabelled URLs with a null outcome so their hosts inherit priors from the hierarchy.
    """
    site_counts = outcomes.groupBy(
        _extract_site(extract_host(sanitize_text("url"))).alias("site")
    ).agg(expr("double(count_if(good)) AS good"), expr("double(count(good)) AS seen"))
    counts = _with_domain_and_suffix(site_counts)
    levels = []
    for keys in reversed(_LEVELS):
        groups = materialize_with_size(counts).frame
        correlation = _intraclass_correlation(groups, parent=keys[:-1])
        groups = groups.withColumn(
            "discount", 1 / (1 + (col("seen") - 1) * correlation)
        )
        levels.insert(0, (keys, groups, correlation))
        counts = groups.groupBy(keys[:-1]).agg(
            expr("sum(good * discount) AS good"), expr("sum(seen * discount) AS seen")
        )

    good_count, labelled_count = counts.fillna(0).first()
    posterior = None
    for keys, groups, correlation in levels:
        if posterior is None:
            groups = groups.withColumns(
                {"alpha": lit(good_count + 1), "strength": lit(labelled_count + 2)}
            )
        else:
            parents = materialize_with_size(
                posterior.select(*keys[:-1], "alpha", "strength")
            )
            groups = lookup_join(groups, parents, keys[:-1])
        posterior = _apply_shrinkage(groups, correlation)
    return posterior.select(
        *reversed(_LEVELS[-1]),
        col("seen").cast("bigint").alias("labelled_pages"),
        (col("alpha") / col("strength")).alias("good_share"),
        _beta_quantile("alpha", "greatest(strength - alpha, 1e-9)", confidence).alias(
            "good_share_bound"
        ),
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[Rule] = (),
    min_good_share: float = MIN_GOOD_SHARE,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matched ``rule``, ``verdict`` and reputation.

    The longest matching rule applies, with ties broken by list order. If no rule matches, a host is
    blocked when its upper bound is below ``min_good_share``. Unknown hosts are allowed.
    """
    url = sanitize_text("url")
    parsed = pages.select(
        pack_row(), extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    site_scores = materialize_with_size(
        reputation.select("site", "good_share", "good_share_bound")
    )
    scored = lookup_join(
        parsed.withColumn("site", _extract_site(col("host"))), site_scores, ["site"]
    )
    below_threshold = col("good_share_bound") < min_good_share
    return unpack_row(
        scored.withColumn("deciding", _best_matching_rule(rules)),
        host=col("host"),
        path=col("path"),
        rule=col("deciding.rule"),
        verdict=coalesce(
            "deciding.verdict", when(below_threshold, "block").otherwise("allow")
        ),
        good_share=col("good_share"),
        good_share_bound=col("good_share_bound"),
    )


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    result_type = "struct<rule string, verdict string>"
    cases = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(result_type),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return coalesce(*cases, lit(None).cast(result_type))


def _extract_site(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _with_domain_and_suffix(sites: DataFrame) -> DataFrame:
    """Add ``domain`` and ``suffix``. An IP address is its own domain and has an empty suffix."""
    is_ip_address = col("site").rlike(r"^(\[|[\d.]+\z)")
    has_two_label_suffix = col("site").rlike(
        rf"\.({'|'.join(SECOND_LEVEL_SUFFIXES)})\.[a-z]{{2}}\z"
    )

    def extract_last_labels(count: int) -> Column:
        longer, shorter = (substring_index("site", ".", -n) for n in (count + 1, count))
        return when(has_two_label_suffix, longer).otherwise(shorter)

    return sites.withColumns(
        {
            "domain": when(is_ip_address, col("site")).otherwise(
                extract_last_labels(2)
            ),
            "suffix": when(is_ip_address, "").otherwise(extract_last_labels(1)),
        }
    )


def _intraclass_correlation(groups: DataFrame, parent: list[str]) -> float:
    """Estimate the overdispersion (0 to 1) of good-page shares among groups that share a parent."""
    excess_variance, max_excess_variance = (
        groups.filter("seen > 0")
        .groupBy(parent)
        .agg(
            expr("sum(good) / sum(seen) * (1 - sum(good) / sum(seen)) AS variance"),
            expr("sum(good * good / seen) - pow(sum(good), 2) / sum(seen) AS scatter"),
            expr("sum(seen) - sum(seen * seen) / sum(seen) AS weight"),
            expr("count(*) - 1 AS freedom"),
        )
        .selectExpr(
            "sum(scatter - variance * freedom)", "sum(variance * (weight - freedom))"
        )
        .toDF("excess", "room")
        .fillna(0)
        .first()
    )
    estimate = (excess_variance + _GUESSED_CORRELATION * _GUESS_WEIGHT) / (
        max_excess_variance + _GUESS_WEIGHT
    )
    lower_bound, upper_bound = _CORRELATION_RANGE
    return min(max(estimate, lower_bound), upper_bound)


def _apply_shrinkage(groups: DataFrame, correlation: float) -> DataFrame:
    """Derive each group's posterior from its parent's (``alpha`` and ``strength``).

    The group's own counts are first subtracted from the parent's to avoid double counting. The
    prior variance combines the between-group variance with the uncertainty about the parent.
    """
    other_alpha = greatest(expr("alpha - good * discount"), lit(1e-9))
    other_strength = greatest(expr("strength - seen * discount"), other_alpha + 1e-9)
    prior_strength = 1 / (correlation + (1 - correlation) / (other_strength + 1)) - 1
    return groups.withColumns(
        {
            "alpha": prior_strength * other_alpha / other_strength + col("good"),
            "strength": prior_strength + col("seen"),
        }
    )


def _beta_quantile(alpha: str, beta: str, probability: float) -> Column:
    """Compute a beta quantile by bisection on the CDF from Commons Math, which ships with Spark."""
    midpoint = "low + pow(0.5D, step)"
    cdf_method = "'org.apache.commons.math3.special.Beta', 'regularizedBeta'"
    is_below = (
        f"double(reflect({cdf_method}, {midpoint}, {alpha}, {beta})) < {probability}"
    )
    return expr(
        f"aggregate(sequence(1, {_BISECTION_STEPS}), 0D, (low, step) -> if({is_below}, {midpoint}, low))"
    )
