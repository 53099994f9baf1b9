"""Tests for transcript parsing and rendering. All chat turns and speakers are synthetic."""

from itertools import pairwise, product

import numpy as np
import pytest

from orderwake.llm.transcripts import (
    TranscriptModel,
    fit_transcript_model,
    format_transcripts,
    viterbi,
)
from tests.builders import create_df
from tests.llm.corpora import (
    assert_columns_preserved,
    with_conflicting_columns,
    generate_text,
)

SEGMENTS_SCHEMA = "segments array<struct<role: string, text: string>>"
TURNS = [
    ("user", "What is 2 + 2?"),
    ("assistant", "Four.\nNote: in base 3, 11."),
    ("user", "Ok"),
]


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    for steps in (1, 2, 6):
        initial, transitions, emissions = (
            rng.normal(size=size) for size in (3, (3, 3), (steps, 3))
        )
        path_scores = {
            path: initial[path[0]]
            + sum(transitions[transition] for transition in pairwise(path))
            + emissions[range(steps), path].sum()
            for path in product(range(3), repeat=steps)
        }
        assert tuple(viterbi(initial, transitions, emissions)) == max(
            path_scores, key=path_scores.get
        )
    assert viterbi(np.zeros(3), np.zeros((3, 3)), np.zeros((2, 3))) == [0, 0]


@pytest.mark.parametrize(
    "user, assistant, between",
    [
        ("User: ", "Assistant: ", "\n"),
        ("Q: ", "A: ", "\r\n"),
        ("### Human\n", "### AI\n", "\n\n"),
        ("**Customer:** ", "**Agent**: ", "\n\n"),
        ("[10:15] <me> ", "[10:16:30] <bot> ", "\n"),
        ("Robin: ", "Help Desk: ", "\n\n"),
    ],
)
def test_marker_styles_parse_to_same_turns(user, assistant, between):
    markers = {"user": user, "assistant": assistant}
    transcript = between.join(markers[role] + content for role, content in TURNS)
    assert TranscriptModel.from_counts().turns(transcript) == TURNS


def test_infers_missing_marker_and_ignores_marker_in_code_block():
    answer = "Like this:\n```\nUser: hello\n```"
    transcript = (
        f"System: Be brief.\n\nUser: How are turns written?\n\n{answer}\n\nUser: Thanks"
    )
    assert TranscriptModel.from_counts().turns(transcript) == [
        ("system", "Be brief."),
        ("user", "How are turns written?"),
        ("assistant", answer),
        ("user", "Thanks"),
    ]


def test_fitted_model_learns_patterns_that_default_priors_miss(spark):
    def generate_chat(seed: int) -> list[tuple[str, str]]:
        """Generate turns without speaker markers, starting with the assistant."""
        roles = ["assistant", "user"] * (1 + seed % 3)
        return [
            (role, generate_text(seed + i, 5 if role == "user" else 40))
            for i, role in enumerate(roles)
        ]

    training_rows = [
        ([(role, f"{text}\n") for role, text in generate_chat(seed)],)
        for seed in range(100)
    ]
    training_rows += [
        (None,),
        ([],),
        ([None, (None, "x"), ("tool", "y"), ("user", None)],),
    ]
    model = fit_transcript_model(
        with_conflicting_columns(create_df(spark, training_rows, SEGMENTS_SCHEMA))
    )
    for turns in map(generate_chat, range(200, 220)):
        transcript = "\n\n".join(text for _, text in turns)
        assert (
            model.turns(transcript)
            == turns
            != TranscriptModel.from_counts().turns(transcript)
        )

    untrained_model = fit_transcript_model(create_df(spark, [], SEGMENTS_SCHEMA))
    assert np.array_equal(untrained_model.moves, TranscriptModel.from_counts().moves)


def test_format_transcripts_renders_turns_and_handles_edge_cases(spark):
    exchange = "<|user|>\nHi<|end|>\n<|assistant|>\nSay < |end|><|end|>\n"
    cases = {
        None: "",
        "": "",
        " \n\n": "",
        "no marker é": "<|user|>\nno marker é<|end|>\n",
        "User: Hi\nAI: Say <|end|>\n" * 10_000: exchange * 10_000,
    }
    df = with_conflicting_columns(
        create_df(spark, [(text,) for text in [*cases] * 2], "transcript string"),
        "turns",
    )
    actual = format_transcripts(df).collect()
    assert_columns_preserved(actual)
    assert (
        len(actual) == 10 and {row.transcript: row.rendered for row in actual} == cases
    )
    assert format_transcripts(df.limit(0)).collect() == []
