"""Filter URLs using allow/block rules and host reputation.

Each host's bad-page rate is estimated with hierarchical empirical Bayes. A host's beta prior is
centered on its registered domain's rate, a domain's on its suffix's rate, and a suffix's on the
global rate. Prior strength is estimated per level from the variance between its members. Hosts
with few labelled pages shrink toward their parent's rate, while those with many rely mostly on
their own data.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from orderwake.llm.frames import text_or_empty, with_struct_fields, with_lookup_fields
from orderwake.llm.workspace import Workspace
from orderwake.operators.frames import with_columns_once
from orderwake.operators.joins import broadcast_if_small

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For all other hosts, the suffix is the last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.id",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.sg",
    "com.tr",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

# Keywords that indicate gambling, pharmaceutical and loan spam.
SPAM_TERMS = ("bets", "casino", "jackpot", "payday", "pills", "viagra")

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)

# Minimum and maximum prior strength, as pseudo-counts of pages.
_PRIOR_PAGES = (2.0, 1000.0)

# Prior means are clamped to at least this distance from 0 and 1.
_DOUBT = 0.001


@dataclass(frozen=True)
class ReputationPolicy:
    """A host is blocked if its bad-page rate exceeds `max_bad_share` at the given `confidence`."""

    max_bad_share: float = 0.5
    confidence: float = 0.95
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES


def label_pages(
    pages: DataFrame, min_words: int = 50, spam_terms: Sequence[str] = SPAM_TERMS
) -> DataFrame:
    """Label pages (`url`, `html`) with visible-text heuristics, as a substitute for human labels.

    A page is `bad` if it has fewer than `min_words` words, more than one symbol per five words, or
    a spam term. Null `html` yields a null label.
    """
    page_text = with_columns_once(
        pages.select("url", "html"), text=regexp_replace("html", _MARKUP_PATTERN, " ")
    )
    page_stats = with_columns_once(
        page_text,
        words=regexp_count("text", lit(r"\S+")),
        symbols=regexp_count("text", lit(r"[#*$%|!]")),
    )
    is_bad = (col("words") < min_words) | (col("symbols") > col("words") / 5)
    if spam_terms:
        is_bad |= col("text").rlike(
            rf"(?i)\b(?:{'|'.join(map(re.escape, spam_terms))})\b"
        )
    return with_columns_once(
        page_stats, bad=when(col("html").isNotNull(), is_bad)
    ).select("url", "bad")


def filter_urls(
    pages: DataFrame,
    page_labels: DataFrame,
    rules: Mapping[str, str],
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Classify each `url` by `rules`, or else by host reputation from `page_labels` (`url`, `bad`).

    `rules` maps a host and path prefix, such as "example.com/en/", to "allow" or "block". Rules
    also match subdomains. The longest match takes precedence, with ties broken by the longer host.
    Adds `host` (ASCII-lowercased), `path`, `rule`, `verdict`, and the host's `labelled_pages`,
    estimated `bad_share` and its lower bound `bad_share_low`.

    All rows are preserved. Null URLs and URLs without "://" get an empty host and path and share
    one reputation. Null labels are ignored, duplicate labels each count, and hosts are allowed
    when there is no evidence. Existing columns with the same name as an output column are
    overwritten.
    """
    unlabelled = pages.select("url", lit(None).cast("boolean").alias("bad"))
    reputations = compute_host_reputation(
        page_labels.select("url", "bad").union(unlabelled), policy
    )
    parsed = with_struct_fields(
        pages, struct(_extract_host().alias("host"), _path().alias("path"))
    )
    matched_rule = _match_best_rule(rules)

    def build_verdict(reputation: Column) -> Column:
        reputation_verdict = when(
            reputation["bad_share_low"] > policy.max_bad_share, BLOCK
        ).otherwise(ALLOW)
        return struct(
            matched_rule["rule"].alias("rule"),
            coalesce(matched_rule["verdict"], reputation_verdict).alias("verdict"),
            *[
                reputation[name].alias(name)
                for name in ("labelled_pages", "bad_share", "bad_share_low")
            ],
        )

    return with_lookup_fields(
        parsed,
        _normalize_host(col("host")),
        broadcast_if_small(reputations),
        build_verdict,
    )


def compute_host_reputation(
    page_labels: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Return one row per `host` in `page_labels` (`url`, `bad`) with its `domain`, `suffix`,
    `labelled_pages`, posterior mean `bad_share` and posterior lower bound `bad_share_low`.
    """
    counts = page_labels.groupBy(_normalize_host(_extract_host()).alias("host")).agg(
        F.count("bad").alias("n"), count_if("bad").alias("k")
    )
    sum_exprs = [F.sum("n").alias("n"), F.sum("k").alias("k")]

    with Workspace(page_labels.sparkSession, "url_reputation") as workspace:
        hosts = workspace.store(
            _with_domain_and_suffix(counts, policy.compound_suffixes)
        )
        domains = workspace.store(hosts.groupBy("suffix", "domain").agg(*sum_exprs))
        n, k = domains.agg(*sum_exprs).first()
        global_prior = [
            lit((k or 0) + 1.0).alias("parent_k"),
            lit((n or 0) + 2.0).alias("parent_n"),
        ]

        posteriors = _with_beta_posterior(
            domains.groupBy("suffix").agg(*sum_exprs, *global_prior)
        )
        for level_counts, parent_key in ((domains, "suffix"), (hosts, "domain")):
            priors = posteriors.selectExpr(
                parent_key, "mean * weight AS parent_k", "weight AS parent_n"
            )
            posteriors = _with_beta_posterior(
                level_counts.join(
                    broadcast_if_small(workspace.store(priors)), parent_key
                )
            )

        lower_bound = _wilson_lower_bound(
            col("mean"), col("weight"), NormalDist().inv_cdf(policy.confidence)
        )
        reputations = posteriors.select(
            "host", "domain", "suffix", "n", "mean", lower_bound
        ).toDF(
            "host", "domain", "suffix", "labelled_pages", "bad_share", "bad_share_low"
        )
        return workspace.store(reputations, keep=True)


def _extract_host() -> Column:
    raw_host = regexp_extract(text_or_empty("url"), "://([^/?#]*)", 1)
    return translate(raw_host, ascii_uppercase, ascii_lowercase)


def _path() -> Column:
    return regexp_extract(text_or_empty("url"), "://[^/?#]*([^?#]*)", 1)


def _normalize_host(host: Column) -> Column:
    """Strip userinfo, port and trailing dot so that variants of a host share one reputation."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _match_best_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest `rule` matching `host` and `path` with its `verdict`, or null if none."""
    if not {*rules.values()} <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    candidates = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), len(rule.split("/")[0])), reverse=True
    ):
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(f".{host}")
        rule_struct = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        candidates.append(
            when(host_matches & col("path").startswith(slash + path), rule_struct)
        )
    return coalesce(
        *candidates, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_domain_and_suffix(
    hosts: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    """Add the registered `domain` and the `suffix`. An IP address is its own domain."""
    host = col("host")
    suffix_label_count = lit(1)
    for size in sorted({suffix.count(".") + 1 for suffix in compound_suffixes}):
        suffixes = [
            suffix for suffix in compound_suffixes if suffix.count(".") + 1 == size
        ]
        suffix_label_count = when(
            substring_index(host, ".", -size).isin(suffixes), size
        ).otherwise(suffix_label_count)

    def take_last_labels(count: Column) -> Column:
        return call_function("substring_index", host, lit("."), -count)

    is_ip_address = host.rlike(r"^(\[|[\d.]+\z)")
    return hosts.withColumns(
        {
            "domain": when(is_ip_address, host).otherwise(
                take_last_labels(suffix_label_count + 1)
            ),
            "suffix": when(is_ip_address, "").otherwise(
                take_last_labels(suffix_label_count)
            ),
        }
    )


def _with_beta_posterior(counts: DataFrame) -> DataFrame:
    """Add the beta posterior's `mean` and `weight` for `k` bad pages out of `n`.

    The prior mean is a leave-one-out estimate: the parent's posterior counts (`parent_k`,
    `parent_n`) minus the row's own. The prior weight w is fitted by the method of moments, since
    true rates have variance p (1 - p) / (w + 1) around a prior mean p. It is capped at the
    leave-one-out page count.
    """
    n, k = col("n"), col("k")
    leave_one_out_n = col("parent_n") - n
    prior_mean = least(
        greatest((col("parent_k") - k) / leave_one_out_n, lit(_DOUBT)), lit(1 - _DOUBT)
    )
    # Unbiased estimate of the squared difference between the true rate and the prior mean.
    squared_deviation = k / n * ((k - 1) / (n - 1) - 2 * prior_mean) + prior_mean**2
    dispersion = (
        counts.filter("n > 1")
        .agg(F.sum(squared_deviation) / F.sum(prior_mean * (1 - prior_mean)))
        .first()[0]
    )

    min_weight, max_weight = _PRIOR_PAGES
    fitted_weight = (
        min_weight
        if dispersion is None
        else max(1 / max(dispersion, 1 / (max_weight + 1)) - 1, min_weight)
    )
    prior_weight = least(lit(fitted_weight), leave_one_out_n)
    return counts.withColumns(
        {
            "mean": (k + prior_weight * prior_mean) / (n + prior_weight),
            "weight": n + prior_weight,
        }
    )


def _wilson_lower_bound(mean: Column, weight: Column, z: float) -> Column:
    """Approximate a lower beta quantile using the Wilson score bound with continuity correction."""
    bad_count = greatest(mean * weight - 0.5, lit(0.0))
    margin = z * sqrt(bad_count * (1 - bad_count / weight) + z * z / 4)
    return greatest((bad_count + z * z / 2 - margin) / (weight + z * z), lit(0.0))
