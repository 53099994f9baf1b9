"""Test the quality rules on clean and low-quality documents. All texts are synthetic."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from orderwake.llm.quality_rules import (
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.builders import create_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LANGUAGES,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    with_conflicting_columns,
    create_documents_df,
    generate_text,
    with_duplicate_and_null_ids,
)

CLEAN_DOCUMENTS = [
    (generate_text(seed, 50 + 9 * seed, lang), lang)
    for seed in range(30)
    for lang in LANGUAGES
]
KEYWORDS = " ".join(word for word in generate_text(43, 900).split() if len(word) > 5)

# (text, language) pairs keyed by expected rejection reason; None means accepted.
CASES = {
    None: [
        *CLEAN_DOCUMENTS,
        *CLEAN_DOCUMENTS[:3],
        (generate_text(40, 200), None),
        (generate_text(41, 200), "rare"),
    ],
    "too_short": [
        *((text, "aa") for text in EDGE_CASE_TEXTS),
        (None, None),
        (generate_text(0, 49), "aa"),
    ],
    "repetitive": [
        *[("buy now " * 40, "aa")] * 60,
        ("a b\nc <d>\n \na b\n \n" * 20_000, "aa"),
    ],
    "unusual_characters": [
        (generate_text(42, 200).upper(), "aa"),
        (generate_text(42, 200, "cc").replace(" ", " | "), "cc"),
        (generate_text(42, 200).replace(" ", "$$ "), None),
    ],
    "unusual_words": [(KEYWORDS, "aa"), (generate_text(44, 600, "bb"), "aa")],
}


@pytest.fixture(scope="module")
def judged(spark) -> list:
    cases = [case for group in CASES.values() for case in group]
    df = create_df(
        spark, [(doc_id, *case) for doc_id, case in enumerate(cases)], DOCUMENT_SCHEMA
    )
    rows = evaluate_quality(
        with_conflicting_columns(with_duplicate_and_null_ids(df), "kept", "reason")
    ).collect()
    return sorted(rows, key=lambda row: row.number)


def test_keeps_clean_text_and_rejects_low_quality_with_expected_reason(judged):
    assert_columns_preserved(judged)
    assert [row.reason for row in judged] == [
        reason for reason, group in CASES.items() for _ in group
    ]
    assert all(row.kept == (row.reason is None) for row in judged)
    assert all(
        row.word_distance is None for row in judged if row.lang in (None, "rare")
    )


def test_base_counts_match_brute_force(judged):
    for row in judged:
        raw = (row.text or "").encode()
        words = raw.split()
        lines = [line for line in raw.split(b"\n") if line.split()]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated = {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
        assert (row.n_words, row.word_chars) == (
            len(words),
            len(b"".join(words).decode()),
        )
        assert row.n_symbols == sum(byte in b"#*$%&|<>" for byte in raw)
        assert (row.n_dup_lines, row.n_repeat_words) == (
            len(lines) - len({*lines}),
            len(repeated),
        )
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_jensen_shannon_distance_matches_hand_computed_values(spark):
    cases = [
        ([1, 3], [10, 30], 0),
        ([5, 0], [0, 2], 1),
        ([1, 0], [1, 1], math.sqrt(1.5 - 0.75 * math.log2(3))),
        ([0, 0], [1, 1], None),
        ([1, 1], None, None),
    ]
    df = create_df(spark, cases, "p array<int>, q array<int>, expected double")
    distances_df = df.select(jensen_shannon_distance(df.p, df.q), "expected")
    for actual, expected in distances_df.collect():
        assert actual == pytest.approx(expected)


def test_returns_empty_result_without_usable_text(spark):
    for texts in ([], EDGE_CASE_TEXTS):
        df = create_documents_df(spark, texts).withColumn("kept", lit("mine"))
        filtered_df = drop_low_quality(df)
        assert (filtered_df.dtypes, filtered_df.collect()) == (df.dtypes, [])
