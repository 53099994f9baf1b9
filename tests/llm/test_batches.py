"""Tests for the NumPy text views and the workspace. All texts are synthetic."""

from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderwake.llm.batches import TextBuffer, WordSpans, slice_by_bytes
from orderwake.llm.workspace import Workspace
from orderwake.session import get_shared_folder

TEXTS = st.text("ab\x00é \t\n\x0b\x0c\r\x1c\x85", max_size=60).map(str.encode)


@given(st.lists(TEXTS, min_size=1))
@settings(deadline=None, database=None)
def test_word_spans_match_ascii_whitespace_split(texts):
    batch = TextBuffer(texts)
    words = WordSpans(batch)
    actual = [batch.raw[start:end] for start, end in zip(words.starts, words.ends)]
    assert [actual[a:b] for a, b in pairwise(words.bounds)] == [
        text.split() for text in texts
    ]

    content, offsets = words.spaced()
    assert [content[start:end] for start, end in pairwise(offsets)] == [
        word + b" " for word in actual
    ]
    hashes = words.hashes().tolist()
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


def test_word_hash_depends_on_every_byte_and_length():
    variants = [b"a" * i + b"b" + b"a" * (69 - i) for i in range(70)]
    variants += [b"\x00" * size for size in range(1, 30)]
    assert len(set(WordSpans(TextBuffer(variants)).hashes().tolist())) == len(variants)


def test_slices_cover_all_rows_and_end_after_oversized_text():
    texts = pa.array(["aaaa", None, "", "a" * 50, "aaaa", "aaaa", "aaaa"])
    assert slice_by_bytes(texts, size=10) == [slice(0, 4), slice(4, 6), slice(6, 7)]
    assert slice_by_bytes(texts[:0]) == []


def test_workspace_uses_shared_folder_and_deletes_only_temp_tables(spark):
    with pytest.raises(ArithmeticError), Workspace(spark, "test") as workspace:
        tables = [
            workspace.store(spark.range(3)),
            workspace.store(spark.range(3), keep=True),
        ]
        temp_path, retained_path = (
            Path(urlparse(table.inputFiles()[0]).path) for table in tables
        )
        raise ArithmeticError
    assert retained_path.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert tables[1].count() == 3 and not temp_path.exists()
