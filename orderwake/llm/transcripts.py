"""Parse raw chat transcripts into canonical turns with a hidden Markov model (HMM).

Speaker markers vary in format, can be missing, and can appear in quoted text, so lines cannot be
classified in isolation. Each non-blank line has a hidden state: a role, and whether the line opens
or continues a turn. Each line emits a few features that are conditionally independent given the
state. The Viterbi algorithm decodes the most likely state sequence for the whole transcript.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    replace,
    struct,
    transform,
)

from orderwake.llm.batches import make_text_udf
from orderwake.llm.frames import text_or_empty, with_struct_fields

# Common speaker names for each role.
ROLE_ALIASES = {
    "system": ("system", "sys", "instructions", "context", "developer"),
    "user": ("user", "human", "customer", "client", "question", "q", "me"),
    "assistant": ("assistant", "ai", "bot", "agent", "model", "answer", "a"),
}
ROLES = tuple(ROLE_ALIASES)
_ROLE_INDEX_BY_ALIAS = {
    alias: i for i, aliases in enumerate(ROLE_ALIASES.values()) for alias in aliases
}

# Match a speaker marker after an optional timestamp, with one capture group per marker style.
_SPEAKER_NAME_PATTERN = r"([^\W\d_]\w{0,19}(?: \w{1,12})?)"
_MARKER_PATTERN = re.compile(
    r"(?:\[\d\d?:\d\d(?::\d\d)?\] )?(?:"
    rf"{_SPEAKER_NAME_PATTERN}:(?= |$)|#{{1,4}} {_SPEAKER_NAME_PATTERN}(?::|$)|\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)|\[{_SPEAKER_NAME_PATTERN}\]:?"
    rf"|<\|?{_SPEAKER_NAME_PATTERN}\|?>) ?"
)

# State 2r opens a turn of role r, and state 2r + 1 continues it.
_NUM_STATES = 2 * len(ROLES)

# Priors, as unnormalized weights. For each role: how likely it is to speak first, and which role
# speaks next.
_INITIAL_ROLE_PRIOR = (3, 6, 1)
_ROLE_TRANSITION_PRIOR = ((0.2, 9, 0.8), (0.1, 0.5, 9.4), (0.1, 9.4, 0.5))

# Emission priors. Speaker categories: no marker, an alias of each of the three roles, the first or
# second unknown name in the transcript, or any later unknown name.
_OPENING_SPEAKER_PRIOR = (
    (8, 88, 0.01, 0.01, 1, 1, 2),
    (8, 0.01, 75, 0.01, 14, 1, 2),
    (8, 0.01, 0.01, 75, 1, 14, 2),
)
_CONTINUING_SPEAKER_PRIOR = (94, 0.5, 0.5, 0.5, 0.5, 0.5, 3.5)
# Position categories: default, after a blank line, marker in a non-dominant style, or fenced code.
_OPENING_POSITION_PRIOR = (40, 58, 2, 0.001)
_CONTINUING_POSITION_PRIOR = (70, 10, 10, 10)
# Line shape categories: question, short non-question, or long non-question.
_LINE_SHAPE_PRIOR = ((5, 50, 45), (40, 40, 20), (8, 42, 50))

_FEATURE_SIZES = (
    len(_CONTINUING_SPEAKER_PRIOR),
    len(_CONTINUING_POSITION_PRIOR),
    len(_LINE_SHAPE_PRIOR[0]),
)
_SECTION_OFFSETS = np.cumsum([1, _NUM_STATES, *_FEATURE_SIZES])
_PRIOR_LINES = 10

_TURNS_TYPE = "array<struct<role: string, content: string>>"
_ARROW_TURNS = pa.list_(pa.struct({"role": pa.string(), "content": pa.string()}))


class _Line(NamedTuple):
    number: int
    content_start: int
    features: tuple[int, int, int]


def _match_markers(lines: Iterable[str]) -> list[re.Match | None]:
    """Return each line's candidate speaker marker, or None.

    Unknown names are accepted only if capitalized and the user or assistant has no known marker.
    """
    matches = [_MARKER_PATTERN.match(line) for line in lines]
    names = [marker[marker.lastindex] if marker else "" for marker in matches]
    matched_roles = {
        ROLES[_ROLE_INDEX_BY_ALIAS[name.lower()]]
        for name in names
        if name.lower() in _ROLE_INDEX_BY_ALIAS
    }
    has_unmatched_role = not matched_roles >= {"user", "assistant"}

    def is_speaker(name: str) -> bool:
        is_capitalized = not any(word[0].islower() for word in name.split())
        return name.lower() in _ROLE_INDEX_BY_ALIAS or (
            has_unmatched_role and is_capitalized
        )

    return [
        marker if marker and is_speaker(name) else None
        for marker, name in zip(matches, names)
    ]


def _extract_line_features(lines: list[str]) -> list[_Line]:
    """Extract the speaker, position and shape features of each non-blank line."""
    fences = [
        line_number for line_number, line in enumerate(lines) if line.count("```") % 2
    ]
    fenced_lines = {
        n
        for start, end in zip(fences[::2], fences[1::2])
        for n in range(start + 1, end + 1)
    }
    markers = _match_markers(
        "" if line_number in fenced_lines else line
        for line_number, line in enumerate(lines)
    )
    style_counts = Counter(marker.lastindex for marker in markers if marker)
    dominant_style = max(style_counts, key=style_counts.get, default=None)

    observations, unknown_speakers = [], {}
    for line_number, (line, marker) in enumerate(zip(lines, markers)):
        if not line.strip():
            continue
        speaker = 0
        position = (
            3
            if line_number in fenced_lines
            else int(line_number == 0 or not lines[line_number - 1].strip())
        )
        if marker:
            name = marker[marker.lastindex].lower()
            position = position if marker.lastindex == dominant_style else 2
            if name in _ROLE_INDEX_BY_ALIAS:
                speaker = 1 + _ROLE_INDEX_BY_ALIAS[name]
            else:
                speaker = (
                    1
                    + len(ROLES)
                    + min(unknown_speakers.setdefault(name, len(unknown_speakers)), 2)
                )
        shape = 0 if line.rstrip().endswith("?") else 1 + (len(line) > 100)
        observations.append(
            _Line(
                line_number, marker.end() if marker else 0, (speaker, position, shape)
            )
        )
    return observations


def _split_lines(text: str) -> list[str]:
    return text.replace("\r\n", "\n").split("\n")


def viterbi(
    initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Return the most likely state sequence given initial, transition (row to column) and
    emission (step by state) log probabilities. Ties resolve to the lowest state index.
    """
    scores = initial + emissions[0]
    backpointers = np.zeros(emissions.shape, np.int8)
    for step in range(1, len(emissions)):
        path_scores = scores[:, None] + transitions
        backpointers[step] = path_scores.argmax(axis=0)
        scores = path_scores.max(axis=0) + emissions[step]
    states = [int(scores.argmax())]
    for step in range(len(emissions) - 1, 0, -1):
        states.append(int(backpointers[step, states[-1]]))
    return states[::-1]


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities: initial (`first`), transition (`moves`) and emission (`shows`)."""

    first: np.ndarray
    moves: np.ndarray
    shows: list[np.ndarray]

    @classmethod
    def from_counts(cls, counts: np.ndarray | float = 0.0) -> "TranscriptModel":
        """Build a model from the priors plus per-state initial, transition and emission counts."""
        initial, *tables = np.split(
            _build_prior_counts() + counts, _SECTION_OFFSETS[:-1], axis=1
        )
        with np.errstate(divide="ignore"):
            transitions, *emissions = (
                np.log(table / table.sum(axis=1, keepdims=True)) for table in tables
            )
            return cls(np.log(initial[:, 0] / initial.sum()), transitions, emissions)

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        lines = _split_lines(transcript)
        observations = _extract_line_features(lines)
        if not observations:
            return []
        features = np.array([line.features for line in observations]).T
        emissions = sum(table.T[values] for table, values in zip(self.shows, features))
        states = viterbi(self.first, self.moves, emissions)

        turn_starts = [
            (line, state // 2)
            for line, state in zip(observations, states)
            if state % 2 == 0
        ]
        turn_ends = [*(line.number for line, _ in turn_starts[1:]), len(lines)]
        return [
            (
                ROLES[role],
                "\n".join(lines[line.number : end])[line.content_start :].strip(),
            )
            for (line, role), end in zip(turn_starts, turn_ends)
        ]


def _build_prior_counts() -> np.ndarray:
    rows = []
    for role in range(len(ROLES)):
        transitions = np.zeros(_NUM_STATES)
        transitions[::2], transitions[2 * role + 1] = _ROLE_TRANSITION_PRIOR[role], sum(
            _ROLE_TRANSITION_PRIOR[role]
        )
        for initial_count, speaker_prior, position_prior in (
            (
                _INITIAL_ROLE_PRIOR[role],
                _OPENING_SPEAKER_PRIOR[role],
                _OPENING_POSITION_PRIOR,
            ),
            (0, _CONTINUING_SPEAKER_PRIOR, _CONTINUING_POSITION_PRIOR),
        ):
            priors = (
                transitions,
                speaker_prior,
                position_prior,
                _LINE_SHAPE_PRIOR[role],
            )
            rows.append(
                np.hstack(
                    [
                        initial_count,
                        *(_PRIOR_LINES * np.divide(p, sum(p)) for p in priors),
                    ]
                )
            )
    return np.array(rows)


def fit_transcript_model(annotated: DataFrame) -> TranscriptModel:
    """Fit the HMM by counting states and features in transcripts annotated with `segments`.

    A segment is a struct of a turn's `role` and its raw `text`, including the marker; a transcript
    is its segments joined by newlines. Null segments and segments with an unknown role are not
    counted. With no valid segments, the model falls back to the priors.
    """
    partial_counts = annotated.select("segments").mapInArrow(
        _count_states_and_features, "cell long, n long"
    )
    counts = np.zeros((_NUM_STATES, _SECTION_OFFSETS[-1]))
    for cell, n in partial_counts.groupBy("cell").agg(F.sum("n")).collect():
        counts.flat[cell] = n
    return TranscriptModel.from_counts(counts)


def _count_states_and_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((_NUM_STATES, _SECTION_OFFSETS[-1]), np.int64)
    transition_offset, *feature_offsets = _SECTION_OFFSETS[:-1].tolist()
    for transcript in (row for batch in batches for row in batch["segments"]):
        segments = [segment for segment in transcript.as_py() or [] if segment]
        segment_lines = [
            (i, line)
            for i, s in enumerate(segments)
            for line in _split_lines(s["text"] or "")
        ]
        prev_segment_index = prev_state = None
        for line in _extract_line_features([text for _, text in segment_lines]):
            segment_index = segment_lines[line.number][0]
            state = None
            if (role := segments[segment_index]["role"]) in ROLES:
                state = 2 * ROLES.index(role) + (segment_index == prev_segment_index)
                if prev_segment_index is None:
                    counts[state, 0] += 1
                elif prev_state is not None:
                    counts[prev_state, transition_offset + state] += 1
                for offset, value in zip(feature_offsets, line.features):
                    counts[state, offset + value] += 1
            prev_segment_index = segment_index
            prev_state = state
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})


def format_transcripts(
    transcripts: DataFrame, model: TranscriptModel | None = None
) -> DataFrame:
    """Parse each `transcript` into `turns` (`role`, `content`) and add their `rendered` text.

    Only speaker markers and the whitespace around each turn are removed. If `model` is omitted,
    the default priors are used.

    All rows are preserved. A null or blank transcript has no turns and renders as an empty string.
    Duplicate rows get identical results, runtime is linear in transcript length, and existing
    columns with the same name as an output column are overwritten.
    """
    model = model or TranscriptModel.from_counts()

    def parse(texts: pa.Array) -> pa.Array:
        return pa.array([model.turns(text) for text in texts.to_pylist()], _ARROW_TURNS)

    turns = make_text_udf(parse, _TURNS_TYPE)(text_or_empty("transcript"))
    parsed = with_struct_fields(transcripts, struct(turns.alias("turns")))
    return parsed.withColumn("rendered", render_turns(col("turns")))


def render_turns(turns: Column) -> Column:
    """Render each turn as `<|role|>`, a newline, its content, `<|end|>` and a newline.

    Any `<|` in the content is escaped as `< |` to prevent injection of turn delimiters.
    """

    def render(turn: Column) -> Column:
        content = replace(turn["content"], lit("<|"), lit("< |"))
        return concat(lit("<|"), turn["role"], lit("|>\n"), content, lit("<|end|>\n"))

    return array_join(transform(turns, render), "")
