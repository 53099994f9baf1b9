"""Test byte-level substring deduplication against brute force. All texts are synthetic."""

from random import Random

import pytest

from orderwake.llm.prefix_doubling import MIN_WIDTH, remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    positions_to_spans,
    assert_columns_preserved,
    with_conflicting_columns,
    create_documents_df,
    replace_random_words,
    generate_text,
    find_repeated_positions,
    with_duplicate_and_null_ids,
)


def make_edge_case_texts(width: int) -> list[str | None]:
    rng = Random(width)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(1, 99)[:width]] * 2,
        *[generate_text(2, 99)[: width - 1]] * 2,
    ]
    texts += [generate_text(3, 30_000), generate_text(3, 30_000)[70_000:71_000]]

    # Pairs sharing a passage within one byte of the window width, at their start, middle or end.
    for seed in range(45):
        passage = generate_text(100 + seed, 99)[: width + seed % 3 - 1]
        texts += [
            f"{'<' * (seed % 5)}{passage}>",
            f"{generate_text(200 + seed, seed)}[{passage}",
        ]

    # Overlapping substrings of one passage, and many near-duplicates.
    shared_text = generate_text(4, 300)
    for seed in range(40):
        start = rng.randrange(2 * width)
        texts.append(
            f"{seed}{shared_text[start : start + width + rng.randint(-9, 9)]}{seed}"
        )
    texts += [
        replace_random_words(generate_text(5, 300), seed, seed % 8)
        for seed in range(30)
    ]

    # Overlaps within a text, tiny alphabets, and matches that end inside a multi-byte character.
    texts += ["a" * width, "b" * (width + 1), "cde" * width, "f" * 40_000]
    texts += ["".join(rng.choices("xy", [width, 3], k=3 * width)) for _ in range(20)]
    return [
        *texts,
        f"é{generate_text(6, 99, 'cc')}😀",
        f"ĩ{generate_text(6, 99, 'cc')}😁",
    ]


@pytest.mark.parametrize("width", [MIN_WIDTH, 61, 400])
def test_removes_exactly_the_bytes_in_repeated_substrings(spark, width):
    texts = make_edge_case_texts(width)
    df = with_conflicting_columns(
        with_duplicate_and_null_ids(create_documents_df(spark, texts)),
        "spans",
        "kept_text",
    )
    rows = sorted(
        remove_repeated_bytes(df, width).collect(), key=lambda row: row.number
    )
    assert_columns_preserved(rows)

    encoded_texts = [(text or "").encode() for text in texts]
    for row, raw, removed in zip(
        rows, encoded_texts, find_repeated_positions(encoded_texts, width), strict=True
    ):
        assert (row.n_bytes, row.n_removed) == (len(raw), len(removed))
        assert row.spans == positions_to_spans(removed)
        assert row.kept_bytes == bytes(
            byte for i, byte in enumerate(raw) if i not in removed
        )
        assert not raw.isascii() or row.kept_text.encode() == row.kept_bytes
    assert [(len(row.kept_bytes), row.kept_text) for row in rows[-2:]] == [(2, "")] * 2


def test_merges_overlapping_windows_before_aggregating_spans_per_text(spark):
    passage = generate_text(7, 300)
    result_df = remove_repeated_bytes(
        create_documents_df(spark, ["f" * 40_000, f"<{passage}>", f"[{passage}]"])
    )
    expected = [[(0, 40_000)], *[[(1, len(passage) + 1)]] * 2]
    assert sorted(row.spans for row in result_df.collect()) == expected

    materialized_rows = spark.read.parquet(*result_df.inputFiles()).collect()
    assert [len(row.spans) for row in materialized_rows] == [1, 1, 1]


def test_handles_empty_input_and_rejects_width_below_minimum(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least"):
        remove_repeated_bytes(create_documents_df(spark, []), MIN_WIDTH - 1)
