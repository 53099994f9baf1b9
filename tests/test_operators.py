"""Tests for the skew-safe operators against brute-force reference implementations."""

import math
from collections import Counter
from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, count

from orderwake.functions.times import MIN_TIME, MAX_TIME
from orderwake.operators import joins
from orderwake.operators.graph import bipartite_page_rank, connected_components
from orderwake.operators.ordered import (
    Ordering,
    blocks,
    get_max_group_size,
    last_non_null,
    running_max,
    running_sum,
)
from orderwake.operators.ranking import exact_quantiles
from orderwake.operators.series import explode_range, fill_gaps
from orderwake.operators.versions import get_current_rows
from orderwake.schemas import PRODUCT
from tests.builders import (
    START,
    after_minutes,
    create_bronze_df,
    create_df,
    make_bronze_row,
)
from tests.compare import assert_same_rows

BLOCK_WIDTHS = [None, 1, 7]


def generate_skewed_time_series(seed: int, size: int = 150) -> list[tuple]:
    """Return `(key, at, value)` rows with a hot key, null keys and values, and unique times per key."""
    choice = Random(seed).choice
    key_times = {
        (choice(["hot", "hot", "a", "", None]), choice(range(-40, 40)))
        for _ in range(size)
    }
    return [
        (*key_time, choice([None, -3, 1, 8])) for key_time in sorted(key_times, key=str)
    ]


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_ordered_scans_are_independent_of_block_width(spark, width):
    rows = generate_skewed_time_series(seed=1)
    value_col = col("value")
    ordering = Ordering(["key"], ["at"], blocks(col("at"), width))
    actual_df = create_df(spark, rows, "key string, at bigint, value int")
    actual_df = ordering.following(
        ordering.previous(actual_df, before=value_col), after=value_col
    )
    actual_df = ordering.running(
        actual_df,
        total=running_sum(value_col),
        most=running_max(value_col),
        last=last_non_null(value_col),
    )

    def build_expected_row(key, at, current_value) -> tuple:
        history = sorted(
            (time, value) for row_key, time, value in rows if row_key == key
        )
        preceding = [None] + [value for time, value in history if time < at]
        following = [value for time, value in history if time > at] + [None]
        non_null = [value for value in (*preceding, current_value) if value is not None]
        aggregates = (
            (sum(non_null), max(non_null), non_null[-1])
            if non_null
            else (None, None, None)
        )
        return key, at, current_value, preceding[-1], following[0], *aggregates

    assert_same_rows(actual_df, [build_expected_row(*row) for row in rows])


@pytest.mark.parametrize("tasks", [1, 3, 40])
def test_as_of_join_uses_latest_version_even_if_value_is_null(spark, settings, tasks):
    settings(
        {
            "spark.sql.shuffle.partitions": str(tasks),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    versions = generate_skewed_time_series(seed=2, size=40)
    probes = [row[:2] for row in generate_skewed_time_series(seed=3)] * 2 + [
        ("hot", None),
        ("unknown", 5),
    ]

    def get_value_as_of(key, at):
        if None in (key, at):
            return None
        candidates = [
            (time, value)
            for version_key, time, value in versions
            if version_key == key and time <= at
        ]
        return max(candidates)[1] if candidates else None

    actual_df = joins.as_of_join(
        create_df(spark, probes, "key string, asked bigint"),
        create_df(spark, versions, "key string, at bigint, value int"),
        "key",
        col("asked"),
        split=tasks > 1,
    )
    assert_same_rows(actual_df, [(*probe, get_value_as_of(*probe)) for probe in probes])


@pytest.mark.parametrize("located, tasks", [(False, 1), (True, 1), (True, 9)])
def test_spans_are_split_at_interval_boundaries(spark, settings, located, tasks):
    settings(
        {
            "spark.sql.shuffle.partitions": str(tasks),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    boundaries = {"hot": range(-30, 30, 2), "a": [0]}
    intervals = [
        (key, at, until, label)
        for key, times in boundaries.items()
        for label, (at, until) in enumerate(pairwise([MIN_TIME, *times, MAX_TIME]))
    ]
    spans = [
        (key, at, at + 1 + at % 13)
        for key, at, _ in generate_skewed_time_series(seed=4, size=60)
    ]
    spans.append(("hot", 11, MAX_TIME))

    expected = [(*span, None) for span in spans if span[0] not in boundaries] + [
        (key, max(at, start), min(until, end), label)
        for key, at, until in spans
        for interval_key, start, end, label in intervals
        if interval_key == key and start < until and at < end
    ]
    spans_df = create_df(spark, spans, "key string, at bigint, until bigint")
    intervals_df = create_df(
        spark, intervals, "key string, at bigint, until bigint, label int"
    )
    join_keys = ["key"]
    if located:
        spans_df, intervals_df = joins.index_intervals(
            spans_df, intervals_df, "key", split=tasks > 1
        )
        spans_df = explode_range(spans_df, "number", col("first"), col("last"))
        join_keys = ["key", "number"]
    actual_df = joins.split_by_intervals(spans_df, intervals_df, *join_keys)
    assert_same_rows(actual_df.select("key", "at", "until", "label"), expected)


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_exact_quantiles_use_nearest_rank(spark, width):
    choice = Random(5).choice
    groups = {
        "one": [4],
        "two": [9, 1],
        "many": [choice(range(-20, 20)) for _ in range(70)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]
    quantiles = {"median": Fraction(1, 2), "upper": Fraction(9, 10)}
    actual_df = exact_quantiles(
        create_df(spark, rows, "g string, v bigint"), "g", "v", width, **quantiles
    )
    expected = [
        (
            name,
            *(
                sorted(values)[math.ceil(len(values) * q) - 1]
                for q in quantiles.values()
            ),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(actual_df, expected)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [f"c{i}" for i in range(400)]
    star = [f"s{i}" for i in range(200)]
    edges = [
        *pairwise(chain),
        *((node, "s7") for node in star),
        ("x", ""),
        ("", "x"),
        ("y", "y"),
    ]
    nodes_by_component = {}
    components_df = connected_components(create_df(spark, edges, "a string, b string"))
    for node, component in components_df.collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        ["", "x"],
        sorted(chain),
        sorted(star),
    ]


@pytest.mark.parametrize("iterations", [3, 4])
def test_page_rank_matches_synchronous_power_iteration(spark, iterations):
    choice = Random(6).choice
    edges = {(choice("aaabcd"), choice("abcdefgh")) for _ in range(25)}
    directed_edges = [(("p", p), ("c", c)) for p, c in edges] + [
        (("c", c), ("p", p)) for p, c in edges
    ]
    degree = Counter(src for src, _ in directed_edges)
    score = dict.fromkeys(degree, 1 / len(degree))
    for _ in range(iterations):
        contributions = {
            node: sum(
                score[src] / degree[src] for src, dst in directed_edges if dst == node
            )
            for node in degree
        }
        score = {
            node: 0.15 / len(degree) + 0.85 * contributions[node] for node in degree
        }

    edges_df = create_df(spark, edges, "p string, c string")
    actual_df = bipartite_page_rank(edges_df, "p", "c", iterations, 0.85)
    assert_same_rows(
        actual_df,
        [(node[1], degree[node], score[node]) for node in degree if node[0] == "p"],
    )


def test_fill_gaps_handles_ranges_spanning_multiple_arrays(spark):
    actual_df = fill_gaps(
        create_df(spark, [(-2, 5), (9000, 7)], "step bigint, total bigint"), "step"
    )
    assert_same_rows(
        actual_df, [(step, {-2: 5, 9000: 7}.get(step, 0)) for step in range(-2, 9001)]
    )


def test_max_group_size_sums_across_dataframes_and_ignores_nulls(spark):
    keys_df = create_df(
        spark, [("a",), ("a",), ("b",), (None,), (None,), (None,)], "key string"
    )
    assert (
        get_max_group_size(keys_df, keys_df),
        get_max_group_size(keys_df.limit(0)),
    ) == (4, 0)


def test_get_current_rows_handles_ties_deletes_and_reinserts(spark):
    rows = [
        make_bronze_row(PRODUCT, "tied", category="b"),
        make_bronze_row(PRODUCT, "tied", category="a", product_name="first to differ"),
        make_bronze_row(PRODUCT, "untimed", None, category="old"),
        make_bronze_row(PRODUCT, "untimed", START, category="new"),
        make_bronze_row(PRODUCT, "deleted", category="a"),
        make_bronze_row(PRODUCT, "deleted", after_minutes(1), _is_deleted=True),
        make_bronze_row(PRODUCT, "revived", _is_deleted=True),
        make_bronze_row(PRODUCT, "revived", after_minutes(1)),
        make_bronze_row(PRODUCT, None, category="no id"),
    ]
    raw_df = create_bronze_df(spark, PRODUCT, rows * 2)
    expected = [("tied", "a"), ("untimed", "new"), ("revived", None)]
    assert_same_rows(get_current_rows(raw_df, PRODUCT, ["category"]), expected)
    with_counts_df = get_current_rows(
        raw_df, PRODUCT, ["category"], versions=count("*")
    )
    assert_same_rows(with_counts_df, [(*row, 4) for row in expected])
