"""Test word-level substring deduplication against brute force. All texts are synthetic."""

from random import Random

import numpy as np
import pytest

from orderwake.llm.batches import mix64
from orderwake.llm.recompression import recompress, remove_repeated_words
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
    shared_words = generate_text(0, 4 * width + 4).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(1, width)] * 2,
        *[generate_text(2, width - 1)] * 2,
        generate_text(3, 120_000),
    ]

    # Passages just under and over the window width, with varying context and whitespace.
    for seed in range(60):
        start, size = rng.randrange(3 * width), width + rng.randint(-1, 2)
        passage = rng.choice([" ", "\n", " \t "]).join(
            shared_words[start : start + size]
        )
        texts.append(
            f"{generate_text(100 + seed, seed % 7)} {passage}\n{generate_text(200 + seed, seed % 5)}"
        )
    texts += [
        replace_random_words(generate_text(4, 300), seed, seed % 12)
        for seed in range(40)
    ]

    # Single-word runs, periodic patterns and tiny vocabularies, including across text boundaries.
    length_deltas = {
        "p": [-1],
        "q": [0],
        "r": [1],
        "s": [0, 0],
        "t": [0, 9],
        "u": [-1, 9],
    }
    for word, deltas in length_deltas.items():
        texts += [
            f"{word}{i} " + f"{word} " * (width + delta)
            for i, delta in enumerate(deltas)
        ]
    texts += ["v " * size for size in range(width)] + [
        "ab cd ef " * width,
        "z " * 50_000,
    ]
    texts += [" ".join(rng.choices("xy", [9, 1], k=3 * width)) for _ in range(30)]
    return texts


@pytest.mark.parametrize("width", [1, 8, 35])
def test_removes_exactly_the_words_in_repeated_windows(spark, width):
    texts = make_edge_case_texts(width)
    df = with_conflicting_columns(
        with_duplicate_and_null_ids(create_documents_df(spark, texts)),
        "spans",
        "n_words",
    )
    rows = sorted(
        remove_repeated_words(df, width).collect(), key=lambda row: row.number
    )
    assert_columns_preserved(rows)

    sequences = [tuple((text or "").encode().split()) for text in texts]
    for row, words, removed in zip(
        rows, sequences, find_repeated_positions(sequences, width), strict=True
    ):
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert row.spans == positions_to_spans(removed)
        expected_words = [word for i, word in enumerate(words) if i not in removed]
        assert row.kept_text.encode().split() == expected_words
        assert removed or row.kept_text == (row.text or "")


def test_identical_passages_get_same_symbols_regardless_of_context():
    rng = np.random.default_rng(0)
    passage = rng.integers(0, 6, 35)

    def get_passage_symbols(offset: int) -> set[tuple]:
        words = np.concatenate(
            [rng.integers(0, 6, offset), passage, rng.integers(0, 6, 9)]
        )
        all_symbols = zip(*recompress(mix64(words.view(np.uint64) + 1), width=35))
        return {
            (symbol_id, start - offset, end - offset)
            for symbol_id, start, end, context_start, context_end in all_symbols
            if context_start >= offset and context_end <= offset + len(passage)
        }

    first, *others = map(get_passage_symbols, range(40))
    assert all(symbols == first for symbols in others)
    assert max(end - start for _, start, end in first) >= 4


def test_handles_empty_input_and_rejects_zero_width(spark):
    assert remove_repeated_words(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        remove_repeated_words(create_documents_df(spark, []), width=0)
