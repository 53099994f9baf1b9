"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import pytest

from tests.compare import parametrize_queries

DATASETS = ["large", "tangled", "empty"]
RANK_ERROR = 0.005


def pair_rows_by_key(
    estimates, exact_rows: list[tuple], key_size: int
) -> list[tuple[tuple, tuple]]:
    """Join rows on the first `key_size` columns and return (estimated, exact) non-key values."""
    actual, expected = (
        {row[:key_size]: row[key_size:] for row in rows}
        for rows in (estimates, exact_rows)
    )
    assert actual.keys() == expected.keys() and len(actual) == len(estimates)
    return [(actual[key], expected[key]) for key in actual]


def assert_quantiles(estimates: list, probabilities: tuple, values: list) -> None:
    assert estimates == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert (
            sum(value < estimate for value in values) / len(values)
            <= probability + RANK_ERROR
        )
        assert (
            sum(value <= estimate for value in values) / len(values)
            >= probability - RANK_ERROR
        )


def assert_counts(actual: tuple, expected: tuple) -> None:
    """Assert that the first count matches exactly and the rest are within tolerance."""
    assert actual[0] == expected[0]
    assert actual[1:] == pytest.approx(expected[1:], rel=0.05, abs=2)


@parametrize_queries(["approx_order_value_quantiles"], DATASETS)
def test_order_value_quantiles(result):
    query = "SELECT city, list(net) FROM described_orders WHERE net IS NOT NULL GROUP BY ALL"
    for (order_count, *estimates), (values,) in pair_rows_by_key(
        result.rows, result.sql(query), 1
    ):
        assert order_count == len(values)
        assert_quantiles(estimates, (0.5, 0.9, 0.99), values)


@parametrize_queries(["approx_lag_percentiles"], DATASETS)
def test_lag_percentiles(result):
    query = """SELECT topic, CAST(record_ts AS DATE), list(epoch_ms(record_ts) - ts_ms)
               FROM log_payloads WHERE op IN ('c', 'u', 'd') AND ts_ms IS NOT NULL GROUP BY ALL"""
    for (record_count, max_lag, *estimates), (lags,) in pair_rows_by_key(
        result.rows, result.sql(query), 2
    ):
        assert (record_count, max_lag) == (len(lags), max(lags))
        assert_quantiles(estimates, (0.5, 0.95, 0.99), lags)


@parametrize_queries(["hot_change_keys"], DATASETS)
def test_hot_keys(result):
    query = """SELECT topic, record_key, count(*), sum(count(*)) OVER (PARTITION BY topic)
               FROM live_payloads WHERE record_key IS NOT NULL GROUP BY topic, record_key"""
    actual = {row[:2]: row for row in result.rows}
    for topic, key, key_records, topic_records in result.sql(query):
        if hot_key_row := actual.pop((topic, key), None):
            assert (
                key_records >= 0.005 * topic_records
                and hot_key_row.topic_records == topic_records
            )
            assert (
                abs(hot_key_row.estimated_records - key_records)
                <= 0.005 * topic_records
            )
        else:
            assert key_records < 0.01 * topic_records
    assert not actual


@parametrize_queries(["buyer_sketch_rollup"], DATASETS)
def test_daily_and_weekly_buyers(result):
    query = """
        WITH known AS (
            FROM described_orders WHERE order_day IS NOT NULL AND customer_id IS NOT NULL
        )
        SELECT d.*, (
            SELECT count(DISTINCT customer_id) FROM known k
            WHERE k.category IS NOT DISTINCT FROM d.category
                AND k.order_day BETWEEN d.order_day - 6 AND d.order_day
        )
        FROM (
            SELECT category, order_day, count(*), count(DISTINCT customer_id)
            FROM known GROUP BY ALL
        ) d"""
    for counts in pair_rows_by_key(result.rows, result.sql(query), 2):
        assert_counts(*counts)


@parametrize_queries(["stream_approx_active_orders"], DATASETS)
def test_active_orders(result):
    query = """
        SELECT CAST(epoch_ms(ts_ms) + INTERVAL 7 HOUR AS DATE), count(*),
            count(DISTINCT image ->> '$.order_id'), count(DISTINCT image ->> '$.customer_id')
        FROM live_payloads
        WHERE entity = 'orders' AND op IN ('c', 'u') AND ts_ms IS NOT NULL AND $is_object(image)
        GROUP BY ALL"""
    for counts in pair_rows_by_key(result.rows, result.sql(query), 1):
        assert_counts(*counts)
