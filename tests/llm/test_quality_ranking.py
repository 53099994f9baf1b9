"""Test the preference model on held-out texts. All texts, clean or noisy, are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from orderwake.llm.quality_ranking import (
    QualityModel,
    fit_quality_model,
    preferences_from_labels,
    rank_by_quality,
)
from tests.builders import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    with_conflicting_columns,
    create_documents_df,
    generate_text,
    with_duplicate_and_null_ids,
)

LABELS = "doc_id long, quality int"
PREFERENCES = "winner long, loser long"


def generate_noisy_text(seed: int, noise_level: int) -> str:
    """Generate text with symbols appended to `noise_level` out of every ten words."""
    words = generate_text(seed, 100 + seed % 200).split()
    return " ".join(
        word + "###" * (i % 10 < noise_level) for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    """Train a model on preference pairs that favor less noise, with every tenth pair flipped."""
    rng = Random(0)
    df = create_documents_df(
        spark, [generate_noisy_text(seed, seed % 10) for seed in range(200)]
    )
    pairs = [
        sorted(rng.sample(range(200), 2), key=lambda doc_id: doc_id % 10)
        for _ in range(1000)
    ]
    pairs = [pair[::-1] if i % 10 == 0 else pair for i, pair in enumerate(pairs)]
    preferences_df = create_df(
        spark, [*pairs, (None, 1), (1, 999), (2, 2)], PREFERENCES
    )
    return fit_quality_model(
        with_conflicting_columns(df.union(df)), with_conflicting_columns(preferences_df)
    )


def test_learns_to_rank_held_out_texts_from_pairwise_preferences(model):
    noise_levels = np.arange(200) % 10
    strengths = model.strengths(
        pa.array([generate_noisy_text(500 + i, i % 10) for i in range(200)])
    )
    is_stronger = strengths[:, None] > strengths
    assert is_stronger[noise_levels[:, None] < noise_levels].mean() > 0.95


def test_quantile_cutoff_drops_lowest_scores_and_keeps_ties(spark, model):
    texts = [
        generate_noisy_text(1, 9),
        generate_noisy_text(2, 9),
        *[generate_noisy_text(3, 4)] * 4,
        *(generate_noisy_text(seed, 0) for seed in range(4)),
    ]
    ranked_df = rank_by_quality(
        create_documents_df(spark, texts), model, drop_share=0.3
    ).orderBy("doc_id")
    assert [row.kept for row in ranked_df.collect()] == [False] * 2 + [True] * 8


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        f"{generate_text(0, 100_000)} {'#' * 500_000}",
    ]
    df = with_conflicting_columns(
        with_duplicate_and_null_ids(create_documents_df(spark, texts)), "score", "kept"
    )
    rows = sorted(rank_by_quality(df, model, 0.0).collect(), key=lambda row: row.number)
    assert_columns_preserved(rows)
    assert len(rows) == len(texts) and all(
        0 <= row.score <= 1 and row.kept for row in rows
    )
    assert rows[0].score == rows[2].score and rows[-1].strength < rows[-2].strength


def test_preference_pairs_are_capped_and_favor_positive_labels(spark):
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(500)]
    labels_df = create_df(
        spark, [*labels, *labels, (None, 1), (700, None), (701, 2)], LABELS
    )
    pairs = preferences_from_labels(labels_df, max_labels=100, partners=3).collect()
    assert (
        len({doc_id for pair in pairs for doc_id in pair}) == 100 and len(pairs) <= 300
    )
    assert all(winner % 5 > 0 and loser % 5 == 0 for winner, loser in pairs)


def test_model_without_training_pairs_scores_equally_and_handles_empty_input(spark):
    df = create_documents_df(spark, ["some text", None])
    untrained_model = fit_quality_model(
        df, preferences_from_labels(create_df(spark, [(0, 1)], LABELS))
    )
    assert (
        rank_by_quality(df, untrained_model, 0.5).select("score", "kept").collect()
        == [(0.5, True)] * 2
    )
    assert (
        rank_by_quality(create_documents_df(spark, []), untrained_model, 0.5).collect()
        == []
    )
