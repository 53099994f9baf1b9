"""Tests for URL rules and host reputation. All hosts and pages are synthetic and never fetched."""

import numpy as np
import pytest

from orderwake.llm.queries import URL_RULES
from orderwake.llm.url_reputation import (
    filter_urls,
    compute_host_reputation,
    label_pages,
)
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.corpora import assert_columns_preserved, with_conflicting_columns

OUTCOMES_SCHEMA = "url string, bad boolean"

# Maps each host to (bad page count, total labelled page count).
HISTORY = {
    **{f"www.site{i}.test": (i % 4, 30) for i in range(12)},
    **{f"{name}.spam.co.uk": (29, 30) for name in "abc"},
    **{f"{name}.honest.co.uk": (1, 30) for name in "abc"},
    **{f"{name}.invalid": (30, 30) for name in "abcdef"},
    "unlucky.site0.test": (3, 3),
    "young.a.invalid": (3, 3),
    "hacked.site1.test": (190, 200),
    "reformed.spam.co.uk": (0, 20),
    "10.0.0.1": (0, 3),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    pages = [
        (f"http://{host}/", i < k) for host, (k, n) in HISTORY.items() for i in range(n)
    ]
    return with_conflicting_columns(
        create_df(
            spark, [*pages, ("http://unlucky.site0.test/", None)], OUTCOMES_SCHEMA
        )
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.COM/en/x?q=/1#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://net/es/a://b.com/", "net", "/es/a://b.com/", "net/es/", "block"),
        ("http://É.net:80/fr/\n", "É.net:80", "/fr/\n", None, "allow"),
        (
            "http://a.net/fr/" + "x" * 10**6,
            "a.net",
            "/fr/" + "x" * 10**6,
            "net/fr/",
            "block",
        ),
        *[
            (url, "", "", None, "allow")
            for url in ("example.com/en/", "://", "", None, None)
        ],
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, [case[:1] for case in cases], "url string"), "host", "verdict"
    )
    actual = filter_urls(
        pages_df, create_df(spark, [], OUTCOMES_SCHEMA), URL_RULES
    ).collect()
    assert_columns_preserved(actual)
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in actual], cases
    )


def test_hosts_with_few_labels_inherit_parent_reputation(spark, outcomes):
    expected = {
        "http://a.spam.co.uk/": "block",
        "http://user@A.spam.co.uk.:8080/": "block",
        "http://a.spam.co.uk/pardoned": "allow",
        "http://reformed.spam.co.uk/": "allow",
        "http://new.honest.co.uk/": "allow",
        "http://young.a.invalid/": "block",
        "http://unlucky.site0.test/": "allow",
        "http://hacked.site1.test/": "block",
        "http://www.site1.test/": "allow",
    }
    unseen = {
        "http://new.spam.co.uk/": 0.8,
        "http://www.new.invalid/": 1,
        "http://new.test/": 0.35,
    }
    pages_df = create_df(spark, [(url,) for url in (*expected, *unseen)], "url string")
    actual = filter_urls(pages_df, outcomes, {"spam.co.uk/pardoned": "allow"}).collect()
    assert {row.url: row.verdict for row in actual if row.url in expected} == expected
    inherited_rates = {row.url: row.bad_share for row in actual if row.url in unseen}
    assert inherited_rates == pytest.approx(unseen, abs=0.05)


def test_shrinkage_reduces_mse_and_lower_bound_has_expected_coverage(spark):
    rng = np.random.default_rng(0)
    domain_rates = rng.beta(1, 2, 40).clip(0.02, 0.98)
    true_rates = {
        f"h{host}.d{i}.test": rng.beta(20 * rate, 20 * (1 - rate))
        for i, rate in enumerate(domain_rates)
        for host in range(10)
    }
    host_labels = {host: rng.random(5) < rate for host, rate in true_rates.items()}
    rows = [
        (f"http://{host}/", bool(bad))
        for host, labels in host_labels.items()
        for bad in labels
    ]
    actual = compute_host_reputation(create_df(spark, rows, OUTCOMES_SCHEMA)).collect()

    raw_mse = np.mean(
        [(host_labels[host].mean() - rate) ** 2 for host, rate in true_rates.items()]
    )
    assert (
        np.mean([(row.bad_share - true_rates[row.host]) ** 2 for row in actual])
        < raw_mse / 2
    )
    assert np.mean([row.bad_share_low <= true_rates[row.host] for row in actual]) > 0.85


def test_extracts_domain_and_suffix_from_host(outcomes):
    actual = {row.host: row[1:4] for row in compute_host_reputation(outcomes).collect()}
    assert actual["a.spam.co.uk"] == ("spam.co.uk", "co.uk", 30)
    assert actual["unlucky.site0.test"] == ("site0.test", "test", 3)
    assert actual["10.0.0.1"] == ("10.0.0.1", "", 3)


def test_pages_are_labelled_by_visible_text(spark):
    body = "<p>plain words</p>" * 30
    pages = {
        "good": (f"<script>casino('</p>')</script>{body}<!-- casino -->", False),
        "thin": (f"<style>{body}</style>too few", True),
        "spam": (f"{body} best CASINO", True),
        "noise": (body + "#" * 20, True),
        "unclosed": (body + "<" * 100_000 + "<script " * 100_000, False),
        "missing": (None, None),
    }
    pages_df = create_df(
        spark, [(url, pages[url][0]) for url in pages], "url string, html string"
    )
    assert dict(label_pages(pages_df).collect()) == {
        url: bad for url, (_, bad) in pages.items()
    }


def test_filter_urls_accepts_empty_input_and_rejects_unknown_verdict(spark):
    empty_df = create_df(spark, [], OUTCOMES_SCHEMA)
    assert filter_urls(empty_df, empty_df, {}).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        filter_urls(empty_df, empty_df, {"test/": "maybe"})
