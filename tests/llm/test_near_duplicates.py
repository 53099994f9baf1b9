"""Test signatures, union-find and grouping against brute force. All texts are synthetic."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from orderwake.llm.batches import GOLDEN_GAMMA, mix64
from orderwake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from orderwake.llm.superminhash import build_shingle_sets, compute_signatures
from orderwake.llm.union_find import EDGE_SCHEMA, find_connected_components
from orderwake.llm.workspace import Workspace
from tests.builders import create_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    with_conflicting_columns,
    create_documents_df,
    replace_random_words,
    generate_text,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def lowest_reachable(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize("size", [1, 2, 5])
def test_shingle_hashes_preserve_intersection_sizes(size):
    texts = [
        "",
        " ",
        "a",
        "A",
        "a b",
        "a  B\na b",
        "É",
        "é",
        "a b c d e f",
        "x a b c d e",
        "a b c",
    ]
    actual = [
        set(hashes.tolist())
        for hashes in build_shingle_sets([text.encode() for text in texts], size)
    ]
    expected = [shingles(text, size) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_early_termination_matches_full_permutation_signature():
    def compute_reference_signature(elements: np.ndarray, n_slots: int) -> list[int]:
        min_hashes = [2**64 - 1] * n_slots
        for seed in mix64(elements):
            order = list(range(n_slots))
            draws = mix64(
                seed + GOLDEN_GAMMA * np.arange(1, n_slots + 1, dtype=np.uint64)
            ).tolist()
            for rank, draw in enumerate(draws):
                swap_index = rank + ((draw >> 32) * (n_slots - rank) >> 32)
                order[rank], order[swap_index] = order[swap_index], order[rank]
                min_hashes[order[rank]] = min(
                    min_hashes[order[rank]], (rank << 32) + draw % 2**32
                )
        return min_hashes

    sets = [np.arange(size, dtype=np.uint64) for size in (300, 0, 1, 2, 40, 7)]
    assert compute_signatures(sets, 24).tolist() == [
        compute_reference_signature(elements, 24) for elements in sets
    ]


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    n_slots, rng = 120, np.random.default_rng(0)
    unions = rng.integers(0, 2**63, (600, 100)).view(np.uint64)
    left, right = (
        compute_signatures(list(part), n_slots)
        for part in (unions[:, :75], unions[:, 25:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.75 * (0.5 * 0.5 / n_slots)


def test_union_find_merges_chains_and_stars_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "6",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    chain = Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((leaf, 199) for leaf in range(60, 199)),
        (201, 200),
        (201, 200),
    ]
    with Workspace(spark, "test") as workspace:
        components = dict(
            find_connected_components(
                workspace, create_df(spark, edges, EDGE_SCHEMA)
            ).collect()
        )
    assert components == dict(enumerate(lowest_reachable(202, edges)))


@pytest.mark.parametrize(
    "rule", [SimilarityConfig(shingle_words=2), SimilarityConfig(block_bytes=20_000)]
)
def test_groups_match_connected_components_of_similar_pairs(spark, rule):
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        "two words",
        "Two\nwords",
        "words two",
        generate_text(0, 60_000),
    ]
    texts += [replace_random_words(texts[-1], 1, 100), *[generate_text(1, 80)] * 50]
    texts += [generate_text(seed, 80) for seed in range(2, 30)]

    # A partly connected cluster near the threshold, and a chain of edits with dissimilar endpoints.
    texts += [
        replace_random_words(generate_text(30, 200), seed, 1 + seed % 14)
        for seed in range(90)
    ]
    texts.append(generate_text(31, 200))
    for seed in range(20):
        texts.append(replace_random_words(texts[-1], seed, 3))

    # One pair at exactly 80% Jaccard similarity, and one just below.
    for prefix, n_shared in (("at", 80), ("below", 79)):
        words = [f"{prefix}{i}" for i in range(99 + rule.shingle_words)]
        texts += [" ".join(words), " ".join(words[100 - n_shared :])]
    Random(0).shuffle(texts)

    shingle_sets = [shingles(text, rule.shingle_words) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * (overlap := len(a & b)) >= 80 * (len(a) + len(b) - overlap)
    ]
    grouped_df = group_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, texts), "kept"), rule
    )
    rows = sorted(grouped_df.collect(), key=lambda row: row.doc_id)
    assert_columns_preserved(rows)
    assert [row.n_shingles for row in rows] == list(map(len, shingle_sets))
    assert [row.component_id for row in rows] == lowest_reachable(len(texts), edges)
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    a, b, c = (generate_text(seed, 200) for seed in range(3))
    expected = [(1, a), (1, b), (None, c), (7, None), (8, None), (9, " ")]
    duplicates = [
        (1, a),
        (None, replace_random_words(a, 0, 1)),
        (2, b.upper()),
        (None, c),
    ]
    df = with_conflicting_columns(
        create_df(
            spark, [(*row, None) for row in expected + duplicates], DOCUMENT_SCHEMA
        ),
        "kept",
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []
