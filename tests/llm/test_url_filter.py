"""Test URL rules against known cases and host reputation against the beta-binomial model."""

import re
from itertools import product

import numpy as np
import pytest

from reviewrank.llm import jobs
from reviewrank.llm.url_filter import (
    compute_host_reputation,
    classify_urls,
    with_beta_quantile,
)
from tests.llm.texts import with_conflicting_columns
from tests.support import (
    LARGE_DATA_LIMITS,
    as_rows,
    assert_same_rows,
    make_df,
    sample_data_dir,
)

EXPECTED_BY_URL = {
    "https://WWW.Example.org/es/Á?q=/x": (
        "www.example.org",
        "/es/Á",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17#top": (
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "x://com/de/a://b": ("com", "/de/a://b", "com/de/", "block"),
    "http://É.com:80/de/\n": ("É.com:80", "/de/\n", None, "allow"),
    "example.com/de/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages_df(spark, urls):
    return make_df(spark, list(enumerate(urls)), "page_id bigint, url string")


def make_labelled_pages_df(spark, counts_by_host: dict[str, tuple[int, int]]):
    """Build a DataFrame of labelled pages from each host's ``(bad, total)`` page counts."""
    rows = [
        (f"x://{host}", int(i < n_bad))
        for host, (n_bad, n_pages) in counts_by_host.items()
        for i in range(n_pages)
    ]
    return make_df(spark, [*rows, (None, None)], "url string, bad bigint")


def test_applies_longest_matching_rule_to_edge_case_and_duplicate_rows(spark):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, EXPECTED_BY_URL).selectExpr("NULL AS page_id", "url")
    )
    classified_df = classify_urls(
        pages_df.union(pages_df), make_labelled_pages_df(spark, {}), jobs.URL_RULES
    )
    assert_same_rows(
        classified_df.select("host", "path", "rule", "verdict"),
        2 * list(EXPECTED_BY_URL.values()),
    )


def apply_reference_rules(url: str, rules: dict[str, str]) -> tuple:
    host_and_path = re.split("[?#]", url.partition("://")[2])[0]
    host, slash, relative_path = host_and_path.partition("/")
    host, labels = host.encode().lower().decode(), host.lower().split(".")
    candidates = [
        ".".join(labels[i:]) + slash + relative_path for i in range(len(labels))
    ]
    matching_rules = (
        rule
        for rule in rules
        if any(candidate.startswith(rule) for candidate in candidates)
    )
    rule = max(matching_rules, key=len, default=None)
    return host, slash + relative_path, rule, rules.get(rule, "allow")


def test_classification_matches_reference_for_all_url_part_combinations(spark):
    rules = jobs.URL_RULES | {"a.com/": "block", "com/en": "allow"}
    hosts = [
        "",
        "org",
        "Example.ORG",
        "x.example.org",
        "anexample.org",
        "a.com",
        "É.com",
        "org.uk",
    ]
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/en/10",
        "/EN/1",
        "/de/x",
        "/fr/" + "long/" * 20_000,
    ]
    parts = product(
        ["http://", "://", ""], hosts, paths, ["", "?to=/de/", "#a://com/de/"]
    )
    urls = list(map("".join, parts))
    classified_df = classify_urls(
        make_pages_df(spark, urls), make_labelled_pages_df(spark, {}), rules
    )
    expected = [
        (page_id, *apply_reference_rules(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert_same_rows(
        classified_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )


@pytest.mark.parametrize("limits", [{}, LARGE_DATA_LIMITS])
def test_hosts_inherit_domain_prior_and_are_blocked_only_with_enough_evidence(
    spark, set_limits, limits
):
    set_limits(**limits)
    counts_by_host = {f"h{n}.spam.co.uk": (19, 20) for n in range(5)}
    counts_by_host |= {f"h{n}.site{n % 4}.co.uk": (n % 3, 20) for n in range(12)}
    counts_by_host |= {"rogue.site0.co.uk": (190, 200), "once.site1.co.uk": (1, 1)}
    expected = {
        "new.spam.co.uk:8080/": "block",
        "h0.spam.co.uk/pardoned/1": "allow",
        "rogue.site0.co.uk/": "block",
        "once.site1.co.uk/": "allow",
        "h1.site1.co.uk/": "allow",
        "unknown.org/": "allow",
    }
    pages_df = make_pages_df(spark, [f"http://{url}" for url in expected])
    classified_df = classify_urls(
        pages_df,
        make_labelled_pages_df(spark, counts_by_host),
        {"spam.co.uk/pardoned/": "allow"},
    )
    assert_same_rows(
        classified_df.select("page_id", "verdict"), list(enumerate(expected.values()))
    )


def test_estimates_approximate_posteriors_under_true_prior(spark):
    rng = np.random.default_rng(0)
    bad_counts = rng.binomial(12, rng.beta(3, 7, 600))
    counts_by_host = {
        f"h{n}.site.com": (n_bad, 12) for n, n_bad in enumerate(bad_counts)
    }
    hosts_df = compute_host_reputation(
        make_pages_df(spark, []), make_labelled_pages_df(spark, counts_by_host)
    ).filter("n_labelled > 0")
    for n_bad, bad_rate, lower_bound in as_rows(
        hosts_df.select("n_bad", "bad_rate", "bad_rate_bound")
    ):
        posterior = rng.beta(3 + n_bad, 19 - n_bad, 5000)
        assert bad_rate == pytest.approx(posterior.mean(), abs=0.04)
        assert lower_bound == pytest.approx(np.quantile(posterior, 0.05), abs=0.04)


def test_beta_quantiles_are_accurate_for_small_and_large_shape_parameters(spark):
    shape_params = (0.01, 0.3, 1.0, 7.0, 300.0, 1e9)
    rng = np.random.default_rng(0)
    params_df = make_df(
        spark,
        [(a, b) for a in shape_params for b in shape_params],
        "alpha double, beta double",
    )
    for a, b, quantile in as_rows(with_beta_quantile(params_df, 0.05, "quantile")):
        low, high = np.quantile(rng.beta(a, b, 200_000), [0.046, 0.054])
        assert low - 1e-9 <= quantile <= high + 1e-9


def test_classifies_all_sample_pages_and_handles_empty_input(spark):
    verdicts = jobs.url_verdicts(spark, sample_data_dir("sf0.001")).toArrow()
    assert sorted(verdicts["page_id"].to_pylist()) == list(range(50))
    assert max(verdicts["bad_rate"].to_pylist()) != 0.5
    assert (
        as_rows(
            classify_urls(
                make_pages_df(spark, []), make_labelled_pages_df(spark, {}).limit(0), {}
            )
        )
        == []
    )
