"""Tests for physical plan properties that only matter at scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when

from orderwake.analytics.payments import match_confirmations
from orderwake.jobs.customer_history import build_history
from orderwake.operators import joins
from orderwake.operators.ordered import Ordering
from orderwake.operators.series import explode_range
from orderwake.plans.catalog import QUERIES
from orderwake.schemas import CUSTOMER, get_topics
from orderwake.sources.change_log import FileLog
from tests.builders import (
    START,
    after_minutes,
    create_bronze_df,
    append_log_file,
    record,
    make_bronze_row,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_dimension_join_between_aggregations_uses_skew_join(spark, settings, plan_of):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kB",
        }
    )
    skewed_key = (
        when(col("id") % 3 == 0, 0).otherwise(col("id")).cast("string").alias("key")
    )
    facts_df = spark.range(0, 9000, 1, 4).select(
        skewed_key, md5(col("id").cast("string")).alias("text")
    )
    joined_df = joins.join_dimension(facts_df, facts_df.groupBy("key").count(), "key")
    aggregated_df = joined_df.groupBy("key").agg(F.max("text"), F.max("count"))
    assert len(aggregated_df.collect()) == 6001
    assert "skew=true" in plan_of(aggregated_df)


def test_semi_join_broadcasts_only_below_size_threshold(
    spark, settings, monkeypatch, plan_of
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df, keys_df = spark.range(1000), spark.range(100)
    assert "BroadcastHashJoin" in plan_of(joins.semi_join(df, keys_df))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert "Broadcast" not in plan_of(joins.semi_join(df, keys_df))


def count_rows_per_task(df: DataFrame) -> list[int]:
    pdf = df.withColumn("task", spark_partition_id()).toPandas()
    return pdf.groupby("task").size().tolist()


def test_explode_range_distributes_long_range_across_tasks(spark, settings):
    settings({"spark.sql.shuffle.partitions": "8"})
    single_row_df = spark.range(1).select(lit(100_000).alias("owned"))
    partition_sizes = count_rows_per_task(
        explode_range(single_row_df, "place", lit(1), col("owned"))
    )
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 20_000


def test_as_of_join_distributes_hot_key_with_tied_timestamps(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    orders_df = spark.range(6400).selectExpr("'hot' AS key", "id")
    prices_df = spark.range(10).selectExpr(
        "'hot' AS key", "id AS at", "100 + id AS price"
    )
    joined_df = joins.as_of_join(
        orders_df, prices_df, "key", lit(5).cast("long"), split=True
    )
    assert joined_df.groupBy("price").count().collect() == [(105, 6400)]
    assert max(count_rows_per_task(joined_df)) < 6400 / 4

    repartitioned_df, _ = Ordering(["key"], ["id"]).balanced(orders_df)
    assert max(count_rows_per_task(repartitioned_df)) < 6400 / 16


@pytest.fixture
def largest_blocks(settings, monkeypatch) -> list[float]:
    """Record the fraction of rows in the largest block for each `Ordering.balanced` call."""
    settings(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    max_block_fractions = []
    original_balanced = Ordering.balanced

    def spy_balanced(*args):
        df, ordering = original_balanced(*args)
        block_sizes = [size for _, size in df.groupBy(ordering.block).count().collect()]
        max_block_fractions.append(max(block_sizes) / sum(block_sizes))
        return df, ordering

    monkeypatch.setattr(Ordering, "balanced", spy_balanced)
    return max_block_fractions


def test_match_confirmations_distributes_hot_key_with_tied_timestamps(
    spark, largest_blocks
):
    events_df = spark.range(900).selectExpr(
        "id AS event_id",
        "id % 3 = 0 AS is_confirmation",
        "'hot' AS order_id",
        "5L AS ts_ms",
    )
    matches_df = match_confirmations(events_df, before_ms=0, after_ms=0, split=True)
    assert matches_df.groupBy(
        "confirmations", "first_paid_ts_ms"
    ).count().collect() == [(300, 5, 600)]
    assert max(largest_blocks) < 1 / 4


def test_build_history_distributes_burst_of_changes_for_hot_key(spark, largest_blocks):
    timestamps = [START + timedelta(microseconds=i) for i in range(400)]
    rows = [
        make_bronze_row(CUSTOMER, "hot", ts, city=str(i // 2))
        for i, ts in enumerate(timestamps)
    ]
    history_df = build_history(create_bronze_df(spark, CUSTOMER, rows), split=True)
    actual = sorted(history_df.select("version_no", "valid_from", "valid_to").collect())
    assert actual == list(
        zip(range(1, 201), timestamps[::2], [*timestamps[2::2], None])
    )
    assert max(largest_blocks) < 1 / 4


def test_decoding_avoids_python_udfs_and_pushes_down_topic_filter(
    spark, shops, plan_of
):
    plan = plan_of(QUERIES["route_counts"](spark, shops["small"]))
    assert not re.search("Python|Pandas|Arrow", plan)
    assert "PushedFilters: [In(topic" in plan
    assert "ReadSchema: struct<topic:string," in plan and "record_key" not in plan


def test_seek_pushes_down_min_timestamp_filter_to_value_scan(spark, tmp_path, plan_of):
    append_log_file(
        tmp_path, [record("", arrived=after_minutes(minute)) for minute in (1, 10, 2)]
    )
    records_df = FileLog(spark, str(tmp_path)).read(
        get_topics(), since=after_minutes(10)
    )
    pushdown_pattern = r"GreaterThanOrEqual\(record_ts,2026-03-01T00:02\).*\nReadSchema: .*value:string"
    assert re.search(pushdown_pattern, plan_of(records_df))


def test_partially_deduplicates_versions_before_shuffle_and_prunes_columns(
    spark, shops, plan_of
):
    plan = plan_of(QUERIES["order_stage"](spark, shops["small"]))
    assert plan.count("row_number(), 1, Partial") == 3
    assert "total_amount" not in plan and "shipping_cost" not in plan


@pytest.mark.parametrize(
    "name",
    ["price_at_order_time", "stage_backlog_daily", "sales_by_hour", "offset_gaps"],
)
def test_range_queries_avoid_cross_joins_and_unpartitioned_windows(
    spark, shops, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, shops["small"]))
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"windowspecdefinition\(\w+#\d+L? (ASC|DESC)", plan)


def test_spans_with_null_keys_do_not_cause_partition_skew(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    spans_df = spark.range(800).selectExpr(
        "if(id = 0, 'a', NULL) key", "id at", "id + 1 until"
    )
    split_df = joins.split_by_intervals(spans_df, spans_df.dropna(), "key")
    assert max(split_df.groupBy(spark_partition_id()).count().toPandas()["count"]) < 200
