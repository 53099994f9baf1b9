"""Test the output and idempotency of table jobs."""

import hashlib
import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from orderwake.functions.rows import from_image
from orderwake.jobs import bronze, capture, daily_sales, replica, sales_mart, silver
from orderwake.jobs.customer_history import HISTORY, build_history, merge_customer_load
from orderwake.operators.events import with_images
from orderwake.operators.versions import get_current_rows
from orderwake.plans import tables
from orderwake.schemas import CUSTOMER, ENTITIES, ORDERS, PRODUCT, SchemaMismatchError
from orderwake.sources.shop import ShopData
from tests.builders import (
    START,
    create_bronze_df,
    make_change_record,
    create_log_df,
    record,
    make_order_insert,
    make_bronze_row,
    write_dataset,
)
from tests.compare import assert_same_rows, parametrize_queries, collect_rows


@pytest.fixture
def shop(spark, shops) -> ShopData:
    return ShopData(spark, shops["tangled"])


@parametrize_queries(["bronze_tables_create"], ["tangled"])
def test_bronze_profile_counts_loaded_rows(result):
    def build_profile_row(database: str, entity, position: int, field) -> tuple:
        loaded_tables = {
            ("data_lake", entity): entity.table,
            ("data_staging", ORDERS): "staging_orders_raw",
        }
        table = loaded_tables.get((database, entity), f"{entity.table} WHERE false")
        count_sql = f'SELECT count(*), count(*) - count("{field.name}") FROM {table}'
        data_type = field.dataType.simpleString().removesuffix("_ntz")
        has_default = field.name in ("_is_deleted", "_ingestion_time", "_load_date")
        (counts,) = result.sql(count_sql)
        return (
            database,
            entity.table,
            field.name,
            position,
            data_type,
            has_default,
            *counts,
        )

    expected = [
        build_profile_row(database, entity, position, field)
        for database in ("data_lake", "data_staging")
        for entity in ENTITIES
        for position, field in enumerate(entity.schema, start=1)
    ]
    assert_same_rows(result.rows, expected)


def test_insert_orders_populates_amounts_row_hash_and_defaults(spark, tmp_path):
    request = make_bronze_row(
        ORDERS, "o", _op_type="I", quantity="03", item_price="100", discount="301"
    )
    excluded_requests = [
        request | overrides
        for overrides in ({"_op_type": "U"}, {"discount": "1.5"}, {"quantity": None})
    ]
    data_dir = write_dataset(
        tmp_path, {ORDERS.table: [request, request, *excluded_requests]}
    )
    first, second = tables.bronze_orders_insert(spark, data_dir).collect()

    row_hash = hashlib.sha256(
        b"o|None|None|None|None|None|03|100|300|301|-1"
    ).hexdigest()
    assert first == second
    assert first[:8] == (
        "o",
        "300",
        "-1",
        row_hash,
        "I",
        "bronze_topic.orders",
        "bulk_load",
        False,
    )
    ingestion_time = first["_ingestion_time"].replace(tzinfo=timezone.utc)
    assert (
        timedelta(0)
        <= datetime.now(timezone.utc) - ingestion_time
        < timedelta(minutes=10)
    )
    assert first["_load_date"] == ingestion_time.date()


def test_insert_orders_returns_rejected_requests(spark, tmp_path):
    database = bronze.BronzeDatabase(spark, "refusing", str(tmp_path))
    database.create()
    request = make_bronze_row(ORDERS, "o", quantity="-1", item_price="1", discount="0")
    rejected_df = bronze.insert_orders(
        database, create_bronze_df(spark, ORDERS, [request]), "test"
    )
    assert (rejected_df.count(), database.read(ORDERS).count()) == (1, 0)


def test_silver_load_quarantines_null_ids_and_overwrites_previous_load(spark, store):
    for order_id in ("first", "second"):
        rows = [
            make_bronze_row(ORDERS, order_id, date="2026-03-01T18:00"),
            make_bronze_row(ORDERS, None),
        ]
        silver.load_silver(store, {ORDERS: create_bronze_df(spark, ORDERS, rows)})
    table = silver.silver_table(ORDERS)
    assert_same_rows(store.read(table).select("order_id"), [("second",)])
    assert (Path(*store.paths(table)) / "date=2026-03-02").is_dir()
    assert store.read(silver.quarantine_table(ORDERS)).count() == 1


def test_silver_load_writes_nothing_on_schema_mismatch(shop, store):
    with pytest.raises(SchemaMismatchError):
        silver.load_silver(
            store, {ORDERS: shop.raw(ORDERS), PRODUCT: shop.raw(CUSTOMER)}
        )
    assert not store.has(silver.silver_table(ORDERS))


def test_incremental_customer_history_matches_full_rebuild(shop, store):
    raw_df = shop.raw(CUSTOMER)
    for bucket in (0, 1, 2, 1):
        merge_customer_load(
            store, raw_df.filter(pmod(xxhash64(*raw_df.columns), lit(3)) == bucket)
        )
    assert_same_rows(store.read(HISTORY), build_history(raw_df))


def test_snapshot_envelopes_round_trip_source_rows(shop, store):
    published_df = capture.publish_snapshot(store, shop.raw_tables([CUSTOMER]), START)
    images_df = with_images(published_df, [CUSTOMER], after=CUSTOMER.columns)
    assert_same_rows(
        images_df.select(from_image(col("after"), CUSTOMER)), shop.raw(CUSTOMER)
    )


@parametrize_queries(["snapshot_publish"], ["tangled", "empty"])
def test_published_snapshot_has_one_read_event_per_row(result):
    expected_sql = " UNION ALL ".join(
        f"""SELECT '{entity.topic()}', 'r', 1772323200000, {entity.id_column}, date,
                epoch_us(_ingestion_time), _load_date - DATE '1970-01-01', _is_deleted, _row_hash,
                {len(entity.columns)}
            FROM {entity.table}""" for entity in ENTITIES
    )
    assert_same_rows([row[:-1] for row in result.rows], result.sql(expected_sql))
    for row in result.rows:
        payload = json.loads(row.value)["payload"]
        assert (
            payload["before"] is None
            and ".".join(payload["source"].values()) == row.topic
        )


def test_applying_cdc_events_syncs_replica_idempotently(shop, store):
    old_df = shop.as_stored(shop.STAGING_ORDERS).filter("order_id < 'or8'")
    new_df = shop.raw(ORDERS)
    position_columns = dict.fromkeys(
        ("partition_no", "offset_no"), lit(0).cast("bigint")
    )
    changes_df = capture.diff_changes(old_df, new_df, ORDERS, START)
    assert {row.op for row in changes_df.collect()} == {"c", "u", "d"}
    records_df = changes_df.select("topic", "value").withColumns(position_columns)
    events_df = replica.extract_replica_events(records_df, [ORDERS])

    replica.seed_replicas(store, {ORDERS: old_df})
    for _ in range(2):
        with store.transaction() as transaction:
            replica.apply_events(transaction, events_df, [ORDERS])
        actual_df = replica.read_replica(store, ORDERS).select(*ORDERS.business_columns)
        assert_same_rows(
            actual_df, get_current_rows(new_df, ORDERS, ORDERS.business_columns)
        )


def test_log_compaction_keeps_latest_envelope_per_non_deleted_key(spark):
    latest_record = make_change_record(ORDERS, "u", "a", 5)
    deleted_key_records = [
        make_change_record(ORDERS, "c", "b"),
        make_change_record(ORDERS, "d", "b", 1),
    ]
    records = [
        latest_record,
        make_change_record(ORDERS, "c", "a"),
        *deleted_key_records,
    ]
    compacted_df = replica.compact_log(create_log_df(spark, [*records, latest_record]))
    assert_same_rows(
        compacted_df.select("offset_no", "changes", "value"),
        [(4, 2, latest_record["value"])],
    )


def test_daily_sales_refresh_writes_only_affected_days_and_is_idempotent(spark, store):
    def make_order_row(order_id: str, day: str) -> dict:
        return make_bronze_row(
            ORDERS, order_id, date=day, quantity="1", item_price="10"
        )

    def get_last_written_days() -> list[str]:
        latest_part_df = spark.read.parquet(store.paths(daily_sales.DAILY)[-1])
        return sorted(str(row.sales_day) for row in latest_part_df.collect())

    raw_df = create_bronze_df(
        spark,
        ORDERS,
        [make_order_row("still", "2026-02-01"), make_order_row("moved", "2026-02-03")],
    )
    update = make_change_record(
        ORDERS, "u", "moved", date="2026-02-02", quantity="3", item_price="10"
    )
    daily_sales.refresh_from_log(store, raw_df, create_log_df(spark, [update]))
    assert get_last_written_days() == ["2026-02-02", "2026-02-03"]

    rerun_df = daily_sales.refresh_from_log(
        store, raw_df, create_log_df(spark, [update])
    )
    assert get_last_written_days() == []
    assert [row[1:] for row in sorted(collect_rows(rerun_df))] == [
        (1, 10, 1, 10),
        (1, 30, 1, 30),
    ]


def test_sales_mart_quarantines_malformed_records(spark, store):
    # The truncated JSON record is synthetic test data.
    records = [
        make_order_insert("a", 0, price=5, date="2026-03-01"),
        record('{"payload": {"op"'),
    ]
    sales_mart.build_sales_mart(store, create_log_df(spark, records))
    assert_same_rows(
        store.read(sales_mart.QUARANTINE).select("value"), [('{"payload": {"op"',)]
    )
    assert (Path(*store.paths(sales_mart.MART)) / "sales_day=2026-03-01").is_dir()


def test_sales_mart_is_not_published_when_reconciliation_fails(
    spark, store, monkeypatch
):
    original_aggregate = sales_mart.by_day_category_city
    monkeypatch.setattr(
        sales_mart,
        "by_day_category_city",
        lambda *args: original_aggregate(*args).dropna(),
    )
    with pytest.raises(sales_mart.MartReconciliationError):
        sales_mart.build_sales_mart(
            store, create_log_df(spark, [make_order_insert("a", 0, price=5)])
        )
    assert not store.has(sales_mart.MART)
