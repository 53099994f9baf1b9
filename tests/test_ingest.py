"""Tests for ingestion from the change log to the lake, using synthetic valid and invalid records."""

import json
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest

from orderwake.jobs.dead_letters import UNRECOVERED, replay_dead_letters
from orderwake.jobs.lake_maintenance import compact
from orderwake.schemas import ORDERS, PRODUCT
from orderwake.sources.change_log import FileLog
from orderwake.sources.lake import Lake, with_line_fields
from orderwake.streaming.ingest import (
    BACKFILL,
    OBSERVATION,
    IngestConfig,
    ingest_with_snapshot,
    run_ingest,
    start_ingest,
)
from orderwake.streaming.monitoring import PROGRESS, record_progress
from tests.builders import (
    START,
    create_bronze_df,
    make_change_record,
    append_log_file,
    record,
    make_bronze_row,
)
from tests.compare import assert_same_rows, parametrize_queries

DAY = START.date()


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    (tmp_path / "log").mkdir()
    return tmp_path / "log"


@pytest.fixture
def log(spark, inbox) -> FileLog:
    return FileLog(spark, str(inbox))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def config(tmp_path) -> IngestConfig:
    checkpoint = str(tmp_path / "checkpoint")
    return IngestConfig(checkpoint, ingest_date=DAY, from_start=True, follow=False)


def read_row_ids(lake: Lake) -> list[str]:
    return sorted(row.row_id for row in with_line_fields(lake.read()).collect())


@parametrize_queries(["lake_ingest_stream"], ["small", "tangled", "empty"])
def test_writes_one_line_per_accepted_record(result):
    accepted_sql = """SELECT folder, op, origin, image, business_date FROM sound_records
              WHERE db_name = 'data_lake' AND folder IS NOT NULL"""
    expected = []
    for folder, op, origin, image, day in result.sql(accepted_sql):
        values = [op, *map(json.loads(origin).get, ("db", "schema", "table")), str(DAY)]
        fields = dict(zip(("op", "db", "schema", "table_name", "_ingest_date"), values))
        fields |= json.loads(image) | ({"date": day} if day else {})
        expected.append(
            (folder, day, fields.get("_row_hash"), len(fields), json.dumps(fields))
        )

    actual = [
        (
            row.folder,
            row.business_date,
            row.row_hash,
            row.field_count,
            json.dumps(json.loads(row.line)),
        )
        for row in result.rows
    ]
    assert_same_rows(actual, expected)


def test_writes_json_lines_partitioned_by_folder_and_ingest_date(
    inbox, log, lake, config
):
    append_log_file(
        inbox, [make_change_record(PRODUCT, "c", "p", product_name=' é "😀",\n\\')]
    )
    run_ingest(log, lake, config)
    (file,) = Path(lake.stream_path).glob(
        f"folder=product/ingest_date={DAY}/[!.]*.json"
    )
    (line,) = file.read_text(encoding="utf-8").splitlines()
    assert json.loads(line)["product_name"] == ' é "😀",\n\\'


def test_first_run_skips_existing_records_and_restart_resumes_from_checkpoint(
    inbox, log, lake, config
):
    config = replace(config, from_start=False)
    for order_id in ("before the first start", "first outage", "second outage"):
        append_log_file(inbox, [make_change_record(ORDERS, "c", order_id)])
        run_ingest(log, lake, config)
    assert read_row_ids(lake) == ["first outage", "second outage"]


@pytest.mark.parametrize("lost_logs", [["commits"], ["commits", "_spark_metadata"]])
def test_recovers_from_mid_batch_crash_without_duplicates(
    tmp_path, inbox, log, lake, config, lost_logs
):
    for order_id in ("a", "b"):
        append_log_file(inbox, [make_change_record(ORDERS, "c", order_id)])
        run_ingest(log, lake, config)
    for name in lost_logs:
        for entry in (
            *tmp_path.glob(f"**/{name}/1"),
            *tmp_path.glob(f"**/{name}/.1.crc"),
        ):
            entry.unlink()
    assert read_row_ids(lake) == (
        ["a"] if "_spark_metadata" in lost_logs else ["a", "b"]
    )

    run_ingest(log, lake, config)
    assert read_row_ids(lake) == ["a", "b"]


def test_follow_mode_ingests_new_records_and_reports_invalid_ones(
    inbox, log, lake, config
):
    (query,) = start_ingest(log, lake, replace(config, follow=True))
    try:
        append_log_file(
            inbox,
            [
                make_change_record(ORDERS, "c", "a"),
                record("torn {\n"),
                make_change_record(ORDERS, "d", "a"),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    (counts,) = [
        batch.observedMetrics[OBSERVATION]
        for batch in query.recentProgress
        if batch.numInputRows
    ]
    assert (counts.records, counts.kept, counts.bad_json, counts.no_after) == (
        3,
        1,
        1,
        1,
    )
    assert read_row_ids(lake) == ["a"]
    malformed_df = lake.dead_letters().filter("outcome = 'bad_json'")
    assert_same_rows(
        malformed_df, [(ORDERS.topic(), 0, 1, START, None, "torn {\n", "bad_json")]
    )


def test_debug_output_includes_unrouted_records(inbox, log, lake, config):
    valid_record = make_change_record(ORDERS, "c", "a")
    append_log_file(
        inbox,
        [
            valid_record,
            record(valid_record["value"].replace(ORDERS.table, "vouchers")),
            record("x"),
        ],
    )
    lake_query, debug_query = start_ingest(log, lake, replace(config, debug=True))
    for query in (lake_query, debug_query):
        query.awaitTermination()
    assert debug_query.lastProgress.sink.numOutputRows == 2
    assert read_row_ids(lake) == ["a"]


def test_supports_ingest_date_rollover_and_hourly_partitions(inbox, log, lake, config):
    append_log_file(inbox, [make_change_record(ORDERS, "c", "a")])
    started_at = datetime.now(timezone.utc)
    run_ingest(log, lake, replace(config, roll_over=True, hourly_folders=True))
    (partition_dir,) = Path(lake.stream_path).glob("folder=orders/*/*")
    timestamps = (started_at, datetime.now(timezone.utc))
    assert partition_dir.parts[-2:] in [
        (f"ingest_date={ts:%F}", f"hour={ts:%F--%H}") for ts in timestamps
    ]
    assert read_row_ids(lake) == ["a"]


def test_accepts_bare_payloads_when_enabled(inbox, log, lake, config):
    append_log_file(
        inbox,
        [
            record(
                json.dumps(
                    json.loads(make_change_record(ORDERS, "c", "a")["value"])["payload"]
                )
            )
        ],
    )
    run_ingest(log, lake, replace(config, accept_bare=True))
    assert read_row_ids(lake) == ["a"]


def test_dead_letter_replay_deduplicates_and_is_idempotent(inbox, log, lake, config):
    bare_record = record(
        json.dumps(
            json.loads(make_change_record(ORDERS, "c", "bare")["value"])["payload"]
        )
    )
    append_log_file(
        inbox,
        [
            make_change_record(ORDERS, "c", "a"),
            bare_record,
            bare_record,
            record("junk"),
        ],
    )
    run_ingest(log, lake, config)
    for _ in range(2):
        replay_dead_letters(lake, lake.dead_letters(), DAY)
        assert read_row_ids(lake) == ["a", "bare"]
    assert_same_rows(lake.replay_store().read(UNRECOVERED).select("value"), [("junk",)])


def test_replay_matches_ingest_output_for_fractional_values(inbox, log, lake, config):
    create_record, truncate_record = (
        make_change_record(ORDERS, op, "a", item_price=19.5) for op in "ct"
    )
    payloads = [
        json.dumps(json.loads(change["value"])["payload"])
        for change in (create_record, truncate_record)
    ]
    append_log_file(inbox, [create_record, *map(record, payloads)])
    run_ingest(log, lake, config)
    (ingested_row,) = lake.read().select("line").collect()
    replay_dead_letters(lake, lake.dead_letters(), DAY)
    assert lake.read().select("line").collect() == [ingested_row] * 2
    assert_same_rows(
        lake.replay_store().read(UNRECOVERED).select("value"), [(payloads[1],)]
    )


def test_backfill_starts_at_local_hour_and_overwrites_previous_run(inbox, log, lake):
    append_log_file(
        inbox,
        [
            make_change_record(ORDERS, "c", "early", 59, date=str(DAY)),
            make_change_record(ORDERS, "c", "on the day", 60, date="2026-02-28T17:00"),
            make_change_record(ORDERS, "c", "next day", 61, date="2026-03-01T17:00"),
            make_change_record(ORDERS, "c", "undated", 62),
        ],
    )
    backfill_config = IngestConfig(mode=BACKFILL, day=DAY)
    run_ingest(log, lake, backfill_config)
    assert read_row_ids(lake) == ["early", "on the day", "undated"]
    run_ingest(
        log, lake, replace(backfill_config, hour=8, zone=timezone(timedelta(hours=7)))
    )
    assert read_row_ids(lake) == ["on the day", "undated"]


def test_restart_skips_initial_snapshot(spark, inbox, log, lake, config):
    for run in ("first", "second"):
        append_log_file(inbox, [make_change_record(ORDERS, "c", f"{run} change")])
        raw_df = create_bronze_df(
            spark, ORDERS, [make_bronze_row(ORDERS, f"{run} row", date=str(DAY))]
        )
        ingest_with_snapshot(log, lake, config, {ORDERS: raw_df}, START)
    assert read_row_ids(lake) == ["first change", "first row", "second change"]


@pytest.mark.parametrize(
    "settings",
    [
        {"mode": "sideways"},
        {"checkpoint": None},
        {"topics": ()},
        {"mode": BACKFILL},
        {"mode": BACKFILL, "day": "2026-03-01"},
        {"mode": BACKFILL, "day": date(2026, 3, 1), "hour": 24},
    ],
)
def test_rejects_invalid_config(config, settings):
    with pytest.raises(ValueError):
        replace(config, **settings)


@parametrize_queries(["stream_batch_progress"], ["small", "tangled", "empty"])
def test_progress_accounts_for_every_record(result):
    batches = sorted(result.rows)
    ((unread_count,),) = result.sql("SELECT count(*) FROM live_payloads")
    assert len(batches) > 1
    for batch in batches:
        unread_count -= batch.records
        assert batch.unread_records == unread_count
        assert batch.kept + batch.unrouted + batch.dropped == batch.records
        assert batch.rows_per_second == pytest.approx(
            1000 * batch.records / batch.duration_ms
        )
    assert unread_count == 0
    assert batches[0].checkpoint_age_ms is None and batches[1].checkpoint_age_ms > 0


def test_lag_excludes_records_skipped_by_starting_at_latest(
    inbox, log, lake, config, store
):
    config = replace(config, from_start=False)
    for ids in ("abcde", "f"):
        append_log_file(
            inbox, [make_change_record(ORDERS, "c", row_id) for row_id in ids]
        )
        record_progress(start_ingest(log, lake, config)[0], log, config, store)
    assert_same_rows(
        store.read(PROGRESS).select("records", "unread_records"), [(0, 0), (1, 0)]
    )


def test_stalled_batch_emits_heartbeats_with_increasing_checkpoint_age(
    inbox, log, config, store
):
    def fake_await_termination(timeout: float) -> bool:
        append_log_file(inbox, [make_change_record(ORDERS, "c", "waiting")])
        return len(list(inbox.iterdir())) > 2

    record_progress(
        SimpleNamespace(awaitTermination=fake_await_termination, recentProgress=[]),
        log,
        config,
        store,
    )
    first, second = store.read(PROGRESS).orderBy("started_at").collect()
    assert (first.batch_id, first.unread_records, second.unread_records) == (None, 1, 2)
    assert 0 < first.checkpoint_age_ms < second.checkpoint_age_ms


def test_snapshot_is_streamed_in_bounded_batches(spark, log, lake, config):
    rows = {
        entity: [make_bronze_row(entity, "a", date=str(DAY))]
        for entity in (ORDERS, PRODUCT)
    }
    tables = {entity: create_bronze_df(spark, entity, rows[entity]) for entity in rows}
    ingest_with_snapshot(log, lake, config, tables, START, batch_bytes=1)
    assert len(list(Path(config.checkpoint).glob("lake/commits/[0-9]*"))) == 2
    assert read_row_ids(lake) == ["a", "a"]


def test_limits_output_files_and_reads_closed_partitions_from_compacted_output(
    inbox, log, lake, config, store, tmp_path
):
    for _ in range(3):
        append_log_file(inbox, [make_change_record(ORDERS, "c", "repeated")])
    run_ingest(log, lake, replace(config, write_tasks=1))
    assert len(list(Path(lake.stream_path).glob("*/*/*.json"))) == 1

    next_day = DAY + timedelta(days=1)
    append_log_file(inbox, [make_change_record(ORDERS, "c", "new")])
    run_ingest(log, lake, replace(config, ingest_date=next_day))
    compact(store, lake.numbered_lines(), next_day, f"{tmp_path}/tree")
    lines_df = with_line_fields(lake.read_with(f"{tmp_path}/tree", next_day))
    expected = [("compacted", "repeated"), ("normal", "new")]
    assert_same_rows(lines_df.select("origin", "row_id"), expected)
