"""Exact round-trip tests for tokenization and sequence packing. All texts are synthetic."""

import os
from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderwake.llm.packing import assemble_sequences, pack_best_fit, pack
from orderwake.llm.queries import TOKENIZER_FILE
from orderwake.llm.tokenization import tokenize_documents
from tests.builders import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    with_conflicting_columns,
    create_documents_df,
    generate_text,
)


def validate_and_group_by_sequence(pieces: list, capacity: int) -> dict[int, list]:
    """Group packed pieces by sequence, asserting that they are contiguous and fit in `capacity`."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.offset, piece.length)):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, end = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and end <= capacity
    return sequences


@pytest.mark.parametrize(
    "file, by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_round_trip_through_packed_sequences(spark, file, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(seed, 3 * seed, "bb") for seed in range(40)),
    ]
    texts += [
        "It's ΟΔΟΣ e\u0301 \u0301x İ\x1c1,5",
        "a<|endoftext|>b <|endof text|>",
        "x " * 127,
    ]
    alphabet = [*map(chr, range(0x20, 0x100)), *"aeT.,!' " * 30]
    texts += ["".join(Random(seed).choices(alphabet, k=2000)) for seed in range(10)]
    path = str(Path(os.environ["TOKENIZER_DIR"]) / file)
    pieces_df = tokenize_documents(
        with_conflicting_columns(create_documents_df(spark, texts), "ids"),
        path,
        64,
        0,
        by_word,
    )

    actual = defaultdict(dict)
    for sequence in assemble_sequences(pack(pieces_df, 64)).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= 64
        for piece in sequence.pieces:
            actual[piece.doc_id][piece.piece] = ids[
                piece.offset : piece.offset + piece.length
            ]

    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert actual[doc_id] == {
            i // 64: ids[i : i + 64] for i in range(0, len(ids), 64)
        }


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    actual = pack_best_fit(
        np.array([1, 2, 3, 4, 5]), np.array([2, 6, 7, 6, 3]), capacity=9
    ).to_pylist()
    expected = [(3, 3, 0, 9), (2, 2, 0, 9), (4, 4, 0, 6), (5, 2, 6, 9), (1, 3, 7, 9)]
    assert [tuple(row.values()) for row in actual] == expected


def test_hierarchical_packing_merges_underfilled_bins_across_groups(spark):
    lengths = np.random.default_rng(0).integers(1, 12, 640).tolist()
    items_df = create_df(spark, [(length,) for length in lengths], "length int")
    packed = pack(items_df, capacity=100, group_size=20).collect()
    assert sorted(row.length for row in packed) == sorted(lengths)

    unmerged = pack(items_df, capacity=100, full_share=0, group_size=20).collect()
    lower_bound = sum(lengths) / 100
    assert (
        len(validate_and_group_by_sequence(packed, 100))
        <= lower_bound + 2
        < len(validate_and_group_by_sequence(unmerged, 100)) - 10
    )


def test_handles_edge_case_lengths_duplicate_rows_and_unfillable_bins(spark):
    lengths = [None, -1, 101, 0, 100, *[51] * 200]
    items_df = with_conflicting_columns(
        create_df(spark, [(length,) for length in lengths], "length long"), "offset"
    )
    packed = pack(items_df, capacity=100, group_size=20).collect()
    assert_columns_preserved(packed)
    assert {row.length for row in packed if row.sequence_id is None} == {None, -1, 101}
    assert (
        len(
            validate_and_group_by_sequence(
                [row for row in packed if row.offset is not None], 100
            )
        )
        == 201
    )
    assert pack(items_df.limit(0), capacity=100).collect() == []
