"""Test language identification on held-out texts. All languages and texts are synthetic."""

import numpy as np
import pytest

from orderwake.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_language,
    subword_buckets,
)
from tests.builders import create_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LANGUAGES,
    assert_columns_preserved,
    with_conflicting_columns,
    create_documents_df,
    generate_text,
    with_duplicate_and_null_ids,
)

# Words that are equally common in all three languages.
LOANWORDS = "taxi hotel pizza radio"


@pytest.fixture(scope="module")
def labelled(spark):
    samples = [
        (generate_text(seed, 90, lang), lang)
        for seed in range(100)
        for lang in LANGUAGES
    ]
    samples += [
        (f"{LOANWORDS} {seed}", lang) for seed in range(40) for lang in LANGUAGES
    ]
    samples += [
        (None, "aa"),
        ("123", "dd"),
        (generate_text(0, 90), None),
        *[(generate_text(0, 90), "aa")] * 50,
    ]
    return with_conflicting_columns(
        create_df(spark, [(None, *sample) for sample in samples], DOCUMENT_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(labelled) -> LanguageModel:
    return fit_language_model(labelled)


@pytest.mark.parametrize("n_words, accuracy", [(3, 0.95), (60, 1)])
def test_predicts_language_of_held_out_texts(model, n_words, accuracy):
    cases = [
        (generate_text(seed, n_words, lang), lang)
        for seed in range(500, 600)
        for lang in LANGUAGES
    ]
    is_correct = [
        model.predict(text.lower().encode())[0] == lang for text, lang in cases
    ]
    assert np.mean(is_correct) >= accuracy


def test_rejects_ambiguous_text(model):
    _, score, accepted = model.predict(LOANWORDS.encode())
    assert score < 0.7 and not accepted
    assert model.predict(generate_text(700, 30, "bb").lower().encode())[::2] == (
        "bb",
        True,
    )


def test_model_is_independent_of_partitioning(labelled, model):
    assert np.array_equal(
        fit_language_model(labelled.repartition(5)).embeddings, model.embeddings
    )


def test_subwords_respect_word_boundaries_across_text_blocks():
    assert len(next(subword_buckets(b"abc"))) == 4 + 3 + 2
    base_counts = np.bincount(next(subword_buckets(b"abc, de")))
    repeated_counts = np.bincount(
        np.concatenate(list(subword_buckets(b"de abc\n" * 30_000)))
    )
    assert np.array_equal(repeated_counts, 30_000 * base_counts)


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    mixed_text = f"{generate_text(1, 20_000, 'aa')} {generate_text(1, 200_000, 'cc')}"
    texts = [
        None,
        "",
        "12 !😀",
        generate_text(2, 40, "cc").upper(),
        mixed_text,
        mixed_text,
    ]
    df = with_conflicting_columns(
        with_duplicate_and_null_ids(create_documents_df(spark, texts, "bb")), "score"
    )
    rows = sorted(identify_language(df, model).collect(), key=lambda row: row.number)
    assert_columns_preserved(rows)
    assert [row.lang_pred for row in rows] == ["und"] * 3 + ["cc"] * 3
    assert [(row.score, row.accepted) for row in rows[:3]] == [(0, False)] * 3
    assert identify_language(df.limit(0), model).collect() == []


@pytest.mark.parametrize("texts, answer", [([], "und"), (["one word"], "aa")])
def test_trains_on_empty_or_minimal_input(spark, texts, answer):
    assert (
        fit_language_model(create_documents_df(spark, texts)).predict(b"text")[0]
        == answer
    )
