"""Ingest job runs over an archived log. Each returns its output as read back from the lake."""

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, from_json, lit, map_keys, size

from orderwake.functions.columns import case_of
from orderwake.functions.rows import extract_row_id
from orderwake.functions.times import timestamp_literal
from orderwake.jobs import capture, dead_letters
from orderwake.operators.frames import union_all, with_columns_once
from orderwake.schemas import DATABASES, ENTITIES, LOG_POSITION
from orderwake.session import new_run_folder
from orderwake.sources.lake import Lake, count_lines, with_line_fields
from orderwake.sources.shop import ShopData
from orderwake.sources.store import Store
from orderwake.streaming.ingest import (
    BACKFILL,
    IngestConfig,
    ingest_databases,
    ingest_with_snapshot,
    run_ingest,
    start_ingest,
    stream_to_lake,
)
from orderwake.streaming.monitoring import PROGRESS, record_progress
from orderwake.streaming.runtime import await_all

LOG_START = datetime(2026, 3, 1)


def _create_job(spark: SparkSession, ingest_date: date) -> tuple[Lake, IngestConfig]:
    """Create an empty lake and the config for a job that ingests the whole log, then stops."""
    folder = new_run_folder(spark, "ingest")
    config = IngestConfig(
        checkpoint=f"{folder}/checkpoint",
        ingest_date=ingest_date,
        from_start=True,
        follow=False,
    )
    return Lake(spark, f"{folder}/lake"), config


def lake_ingest_stream(
    spark: SparkSession, data_dir: str, ingest_date: date = LOG_START.date()
) -> DataFrame:
    """Run the main job, streaming five change topics into one JSON Lines folder per table."""
    lake, config = _create_job(spark, ingest_date)
    run_ingest(ShopData(spark, data_dir).log, lake, config)
    fields = col("fields")
    return with_columns_once(
        lake.read(), fields=from_json("line", "map<string,string>")
    ).select(
        "folder",
        *[fields[name].alias(name) for name in ("op", "db", "table_name")],
        fields["_ingest_date"].alias("ingest_date"),
        fields["date"].alias("business_date"),
        fields["_row_hash"].alias("row_hash"),
        extract_row_id(fields, col("folder")).alias("row_id"),
        size(array_distinct(map_keys(fields))).alias("field_count"),
        "line",
    )


def lake_ingest_from_latest(
    spark: SparkSession, data_dir: str, first_start: datetime = datetime(2026, 3, 8)
) -> DataFrame:
    """Start the ingest job from the latest offsets, skipping records already in the log."""
    lake, config = _create_job(spark, first_start.date())
    log = replace(ShopData(spark, data_dir).log, present=first_start)
    run_ingest(log, lake, replace(config, from_start=False))
    return count_lines(lake.read(), ["folder", "business_date", "ingest_date"])


def lake_ingest_restart(
    spark: SparkSession, data_dir: str, restart: datetime = datetime(2026, 3, 11)
) -> DataFrame:
    """Restart the ingest job twice from its checkpoint without losing or duplicating records."""
    lake, config = _create_job(spark, LOG_START.date())
    for log in ShopData(spark, data_dir).log.replay([restart]):
        run_ingest(log, lake, config)
        config = replace(config, ingest_date=restart.date())
    run_ingest(log, lake, config)
    return count_lines(lake.read(), ["folder", "ingest_date"])


def lake_ingest_two_databases(
    spark: SparkSession, data_dir: str, ingest_date: date = LOG_START.date()
) -> DataFrame:
    """Ingest the topics of both source databases into a separate lake per database."""
    lake, config = _create_job(spark, ingest_date)
    lakes = ingest_databases(
        ShopData(spark, data_dir).log, lake, config, DATABASES, ENTITIES
    )
    lines = union_all(
        db_lake.read().withColumn("db_name", lit(db)) for db, db_lake in lakes.items()
    )
    return count_lines(lines, ["db_name", "folder", "business_date"])


def lake_backfill_day(
    spark: SparkSession, data_dir: str, day: date = date(2026, 3, 3), hour: int = 0
) -> DataFrame:
    """Backfill one business day, replaying the log from `hour`; return one row per line."""
    lake = Lake(spark, new_run_folder(spark, "lake"))
    run_ingest(
        ShopData(spark, data_dir).log,
        lake,
        IngestConfig(mode=BACKFILL, day=day, hour=hour),
    )
    row_hash = col("fields._row_hash").alias("row_hash")
    lines = with_line_fields(lake.read(), "_row_hash")
    return lines.select("folder", "ingest_date", "business_date", "row_id", row_hash)


def lake_backfill_rerun(
    spark: SparkSession,
    data_dir: str,
    normal_from: datetime = datetime(2026, 3, 10, 12),
    hour: int = 6,
) -> DataFrame:
    """Run a backfill twice for the day the normal job started late, preserving that job's lines."""
    shop = ShopData(spark, data_dir)
    day = normal_from.date()
    lake, config = _create_job(spark, day)
    records = shop.log.stream(config.topics).filter(
        col("record_ts") >= timestamp_literal(normal_from)
    )
    await_all(stream_to_lake(records, lake, config))
    for _ in range(2):
        run_ingest(shop.log, lake, IngestConfig(mode=BACKFILL, day=day, hour=hour))
    return count_lines(lake.read(), ["folder", "origin"])


def snapshot_publish(
    spark: SparkSession, data_dir: str, taken_at: datetime = LOG_START
) -> DataFrame:
    """Publish every row of the five source tables as a read event; return one row per envelope."""
    raw_tables = ShopData(spark, data_dir).raw_tables()
    published = capture.publish_snapshot(
        Store.fresh(spark, "snapshot"), raw_tables, taken_at
    )
    schema = "payload struct<op string, ts_ms bigint, after map<string,string>>"
    after = col("payload.after")
    return with_columns_once(
        published, payload=from_json("value", schema)["payload"]
    ).select(
        "topic",
        "payload.op",
        "payload.ts_ms",
        case_of(col("topic"), {e.topic(): after[e.id_column] for e in ENTITIES}).alias(
            "row_id"
        ),
        after["date"].alias("raw_date"),
        after["_ingestion_time"].cast("bigint").alias("ingestion_us"),
        after["_load_date"].cast("int").alias("load_days"),
        after["_is_deleted"].cast("boolean").alias("is_deleted"),
        after["_row_hash"].alias("row_hash"),
        size(after).alias("field_count"),
        "value",
    )


def source_to_lake(
    spark: SparkSession, data_dir: str, taken_at: datetime = LOG_START
) -> DataFrame:
    """Ingest an initial snapshot of the five tables into the lake, then their live changes."""
    shop = ShopData(spark, data_dir)
    lake, config = _create_job(spark, taken_at.date())
    ingest_with_snapshot(shop.log, lake, config, shop.raw_tables(), taken_at)
    return count_lines(lake.read(), ["folder", "business_date"])


def dead_letter_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each change record reaches the lake; dead-letter the rest with a reason."""
    records = ShopData(spark, data_dir).changes()
    return dead_letters.capture_dead_letters(
        Store.fresh(spark, "dead_letters"), records
    )


def dead_letter_replay(
    spark: SparkSession, data_dir: str, ingest_date: date = date(2026, 3, 27)
) -> DataFrame:
    """Replay dead letters that lack only the payload wrapper into the lake exactly once."""
    store = Store.fresh(spark, "dead_letters")
    lake = Lake(spark, new_run_folder(spark, "lake"))
    dead_letters.capture_dead_letters(store, ShopData(spark, data_dir).changes())
    rejected = dead_letters.read_dead_letters(store)
    recovered = with_line_fields(
        dead_letters.replay_dead_letters(lake, rejected, ingest_date)
    )
    return recovered.select(*LOG_POSITION, "folder", "op", "row_id", "business_date")


def stream_batch_progress(
    spark: SparkSession, data_dir: str, weeks: int = 3
) -> DataFrame:
    """Report ingest metrics per batch: throughput, duration, consumer lag and checkpoint age."""
    lake, config = _create_job(spark, LOG_START.date())
    store = Store.fresh(spark, "progress")
    restart_times = [LOG_START + timedelta(weeks=week) for week in range(1, weeks)]
    for log in ShopData(spark, data_dir).log.replay(restart_times):
        (query,) = start_ingest(log, lake, config)
        record_progress(query, log, config, store)
    return store.read(PROGRESS)
