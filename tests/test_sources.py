"""Tests for change logs, connectors and synthetic data. Hostnames are fake and never contacted."""

from datetime import datetime, timezone
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orderwake.analytics.quality import find_amount_violations
from orderwake.functions.times import timestamp_literal
from orderwake.operators.versions import cast_columns
from orderwake.schemas import CUSTOMER, LOG_SCHEMA, ORDERS, PAYMENTS, PRODUCT, SHIPPING
from orderwake.session import CHECKPOINT_DIR, get_shared_folder
from orderwake.sources.change_log import RECORDS_PER_TASK, FileLog, KafkaLog, from_kafka
from orderwake.sources.database import (
    PAGES_PER_TASK,
    SourceDatabase,
    build_page_predicates,
)
from orderwake.sources.synthetic import generate_shop_activity
from orderwake.streaming.runtime import start_query
from tests.builders import (
    START,
    after_minutes,
    create_bronze_df,
    append_log_file,
    create_df,
    record,
    make_bronze_row,
)
from tests.compare import assert_same_rows


def test_read_since_seeks_to_offset_instead_of_filtering_by_timestamp(spark, tmp_path):
    minutes = [0, 1, 10, 2, 11]
    records = [record(str(minute), arrived=after_minutes(minute)) for minute in minutes]
    append_log_file(
        tmp_path,
        [*records, record("idle") | {"partition_no": 1}, record("other", PRODUCT)],
    )
    result_df = FileLog(spark, str(tmp_path)).read(
        [ORDERS.topic()], since=after_minutes(10)
    )
    assert_same_rows(result_df.select("value"), [("10",), ("2",), ("11",)])


def test_replay_delivers_each_record_exactly_once_in_its_interval(spark, tmp_path):
    append_log_file(
        tmp_path / "log",
        [record(str(minute), arrived=after_minutes(minute)) for minute in range(5)],
    )
    archive = FileLog(spark, f"{tmp_path}/log")
    counts = []
    for log in archive.replay([after_minutes(1), after_minutes(3)]):
        writer = log.stream([ORDERS.topic()]).writeStream.option(
            "path", f"{tmp_path}/seen"
        )
        start_query(writer, f"{tmp_path}/checkpoint", follow=False).awaitTermination()
        counts.append(spark.read.parquet(f"{tmp_path}/seen").count())
    assert counts == [1, 3, 5]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/seen"), archive.scan())


def test_from_kafka_converts_messages_to_log_records(spark):
    schema = """key binary, value binary, topic string, partition int, offset bigint,
                timestamp timestamp"""
    message = (None, "é".encode(), "t", 2, 7, START.replace(tzinfo=timezone.utc))
    records_df = from_kafka(create_df(spark, [message], schema))
    assert records_df.schema.simpleString() == LOG_SCHEMA.simpleString()
    assert_same_rows(records_df, [("t", 2, 7, START, None, "é")])


def test_kafka_starting_offsets(spark):
    log = KafkaLog(spark, "broker.invalid:9092", {"maxOffsetsPerTrigger": "9"})
    backfill_options = log.batch_options(["a", "b"], since=datetime(1970, 1, 1, 1))
    assert (backfill_options["subscribe"], backfill_options["startingTimestamp"]) == (
        "a,b",
        "3600000",
    )
    assert backfill_options["startingOffsetsByTimestampStrategy"] == "latest"
    assert log.batch_options(["a"], since=None)["startingOffsets"] == "earliest"
    stream_options = log.stream_options(["a"], "latest")
    assert (
        stream_options["startingOffsets"],
        stream_options["maxOffsetsPerTrigger"],
    ) == ("latest", "9")
    assert stream_options["maxRecordsPerPartition"] == str(RECORDS_PER_TASK)


def test_kafka_consumer_group_and_batch_size_defaults_and_overrides(spark):
    defaults = KafkaLog(spark, "broker.invalid:9092").stream_options(["a"], "latest")
    assert (defaults["groupIdPrefix"], defaults["maxOffsetsPerTrigger"]) == (
        "orderwake",
        "10000000",
    )
    custom_log = KafkaLog(spark, "broker.invalid:9092", group="lake", batch_records=7)
    options = custom_log.stream_options(["a"], "latest")
    assert (options["groupIdPrefix"], options["maxOffsetsPerTrigger"]) == ("lake", "7")


def test_file_log_respects_configured_batch_size(spark, tmp_path):
    for value in "abc":
        append_log_file(tmp_path / "log", [record(value)])
    stream_df = FileLog(spark, f"{tmp_path}/log", batch_bytes=1).stream(
        [ORDERS.topic()]
    )
    query = start_query(
        stream_df.writeStream.format("noop"), f"{tmp_path}/checkpoint", follow=False
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]


def test_kafka_backlog_sums_offset_lag_across_partitions(spark):
    source_progress = {
        "endOffset": {"a": {"0": 5, "1": 5}},
        "latestOffset": {"a": {"0": 9, "1": 6}},
    }
    assert (
        KafkaLog(spark, "broker.invalid:9092").backlog(["a"], "unused")(
            source_progress, 10
        )
        == 5
    )


def test_page_predicates_cover_table_without_overlap():
    assert build_page_predicates(0) == ["ctid >= '(0,0)'"]
    assert build_page_predicates(21, pages_per_task=10) == [
        "ctid >= '(0,0)' AND ctid < '(10,0)'",
        "ctid >= '(10,0)' AND ctid < '(20,0)'",
        "ctid >= '(20,0)'",
    ]


def test_jdbc_partition_count_scales_with_table_size(spark):
    bronze_df = create_bronze_df(spark, ORDERS, [make_bronze_row(ORDERS, "o")])
    predicates_by_table = {}

    def jdbc(url, table, properties, predicates=None):
        predicates_by_table[table] = predicates
        page_count_df = create_df(spark, [(2 * PAGES_PER_TASK + 1,)], "pages bigint")
        return (
            bronze_df.select(sorted(bronze_df.columns)) if predicates else page_count_df
        )

    fake_spark = SimpleNamespace(read=SimpleNamespace(jdbc=jdbc))
    database = SourceDatabase(fake_spark, "jdbc:postgresql://database.invalid/shop")
    assert_same_rows(database.raw(ORDERS), bronze_df)
    assert len(predicates_by_table["public.bronze_orders_raw"]) == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(fake_spark)
    fake_spark.conf[CHECKPOINT_DIR] = "hdfs:///shared/"
    assert get_shared_folder(fake_spark) == "hdfs:///shared"


def test_generated_rows_depend_on_seed_not_partitioning(spark):
    def build_seeded_orders(num_partitions: int, seed: int):
        return generate_shop_activity(
            spark.range(0, 50, 1, num_partitions), timestamp_literal(START), seed
        )[ORDERS]

    assert_same_rows(build_seeded_orders(1, seed=0), build_seeded_orders(7, seed=0))
    assert (
        build_seeded_orders(1, seed=0)
        .join(build_seeded_orders(1, seed=1), "order_id")
        .isEmpty()
    )


def test_generated_orders_are_valid_and_use_source_join_keys(spark):
    tables = generate_shop_activity(spark.range(200), timestamp_literal(START))
    orders_df = tables[ORDERS]
    assert find_amount_violations(cast_columns(orders_df)).isEmpty()
    assert orders_df.agg(F.min("quantity"), F.max("quantity")).first() == ("1", "5")
    for entity in (CUSTOMER, PRODUCT, SHIPPING):
        assert orders_df.join(tables[entity], entity.id_column).count() == 200
    assert orders_df.join(tables[PAYMENTS], "order_id").count() == 200
    assert orders_df.join(tables[PAYMENTS], "payment_id").isEmpty()
