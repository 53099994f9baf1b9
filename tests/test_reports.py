"""Test reports on small synthetic datasets against manually calculated results."""

import hashlib
import json
from datetime import date, datetime

import pytest

from orderwake.plans.catalog import QUERIES
from orderwake.schemas import CUSTOMER, ORDERS, PAYMENTS, PRODUCT, SHIPPING
from tests.builders import (
    START,
    after_minutes,
    make_change_record,
    assign_offsets,
    make_bronze_row,
    write_dataset,
)
from tests.compare import assert_same_rows, parametrize_queries, collect_rows

DAY = START.date()


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on a change log and bronze rows keyed by entity name."""

    def run_query(name: str, log=(), parameters=None, **rows_by_entity):
        tables = {
            f"bronze_{entity}_raw": rows for entity, rows in rows_by_entity.items()
        }
        data_dir = write_dataset(
            tmp_path / name, tables | {"change_log": assign_offsets(log)}
        )
        return QUERIES[name](spark, data_dir, **parameters or {})

    return run_query


def order(
    order_id: str,
    price: int | str,
    ingestion_time: datetime | None = START,
    **overrides,
) -> dict:
    amounts = {"quantity": "1", "item_price": str(price), "total_amount": str(price)}
    return make_bronze_row(ORDERS, order_id, ingestion_time, **amounts | overrides)


def make_payment_row(
    payment_id: str, order_id: str, amount: str, status: str = "PAID", minute=0
) -> dict:
    values = {"order_id": order_id, "amount": amount, "payment_status": status}
    return make_bronze_row(PAYMENTS, payment_id, after_minutes(minute), **values)


def with_arrival_time(minute: float, record: dict) -> dict:
    return record | {"record_ts": after_minutes(minute)}


def with_before_image(record: dict, **overrides) -> dict:
    envelope = json.loads(record["value"])
    envelope["payload"]["before"] = envelope["payload"]["after"] | overrides
    return record | {"value": json.dumps(envelope)}


def test_gmv_revisions_reconcile_original_and_current_totals(report):
    revised_at = after_minutes(3000)
    orders = [
        order("same", 100),
        *[order("raised", 10), order("raised", 25, revised_at)],
        *[order("cancelled", 7), order("cancelled", 7, revised_at, _is_deleted=True)],
        order("untimed", 1000, None),
    ]
    expected = [(DAY, 3, 1, 1, 117, 15, 7, 125), (None, 1, 0, 0, 1000, 0, 0, 1000)]
    assert_same_rows(report("gmv_revisions", orders=orders), expected)
    assert report("gmv_total", orders=orders).select("orders", "gmv").first() == (
        3,
        125 + 1000,
    )


@parametrize_queries(["gmv_revisions"], ["large", "tangled"])
def test_gmv_revisions_sum_to_gmv_total(spark, result):
    total = QUERIES["gmv_total"](spark, result.data_dir).first()
    assert sum(row.orders - row.cancelled_orders for row in result.rows) == total.orders
    assert sum(row.gmv for row in result.rows) == total.gmv


def test_delivery_stalls_exclude_idle_periods_with_late_records(report):
    def make_insert(minute: int) -> dict:
        return make_change_record(ORDERS, "c", str(minute), minute)

    on_time = [
        make_insert(start + minute)
        for start in (0, 300, 600, 900)
        for minute in range(100)
    ]
    single_late = [with_arrival_time(300, make_insert(150))]
    stalled = [with_arrival_time(600 + i % 2, make_insert(410 + i)) for i in range(8)]
    scattered_late = [
        with_arrival_time(900 + 13 * i, make_insert(710 + i)) for i in range(8)
    ]
    actual_df = report(
        "delivery_stalls", on_time + single_late + stalled + scattered_late
    )
    assert collect_rows(actual_df) == [
        (ORDERS.topic(), after_minutes(400), after_minutes(600), 200, 8, 8)
    ]


@parametrize_queries(["delivery_stalls"], ["large"])
def test_delivery_stalls_detect_only_known_stall(result):
    assert {row.silent_from.date() for row in result.rows} == {date(2026, 3, 10)}


def test_hot_change_keys_accept_small_share_threshold(report):
    log = [make_change_record(ORDERS, "c", key) | {"record_key": key} for key in "aab"]
    actual_df = report("hot_change_keys", log, {"share": 0.0001}).drop("topic")
    assert_same_rows(actual_df, [("a", 2, 3), ("b", 1, 3)])


def test_snapshot_audit(report):
    snapshot_hashes = {"matching": "h", "differing": "old", "unknown": "h"}
    log = [
        make_change_record(PRODUCT, "r", key, _row_hash=row_hash)
        for key, row_hash in snapshot_hashes.items()
    ]
    log.append(make_change_record(PRODUCT, "u", "unread", _row_hash="h"))
    product_ids = ("matching", "differing", "unread", "new")
    bronze_rows = [make_bronze_row(PRODUCT, key, _row_hash="h") for key in product_ids]
    assert collect_rows(report("snapshot_audit", log, product=bronze_rows)) == [
        ("product", 1, 1, 1, 2)
    ]


def test_change_ordering_hazards(report):
    log = [
        *[
            make_change_record(ORDERS, "c", "split", 0),
            make_change_record(ORDERS, "u", "split", 1) | {"partition_no": 1},
        ],
        *[
            make_change_record(ORDERS, "u", "stale", 1),
            with_arrival_time(9, make_change_record(ORDERS, "c", "stale", 0)),
        ],
        *[
            make_change_record(ORDERS, "d", "revived", 1),
            with_arrival_time(9, make_change_record(ORDERS, "c", "revived", 0)),
        ],
        *[
            make_change_record(ORDERS, "c", "repeated", 0),
            with_arrival_time(9, make_change_record(ORDERS, "c", "repeated", 0)),
        ],
    ]
    assert collect_rows(report("change_ordering_hazards", log)) == [
        ("orders", 4, 1, 2, 1)
    ]


def test_change_chain_breaks_only_at_missing_changes(report):
    def make_update(minute: int, old_hash: str, new_hash: str) -> dict:
        return with_before_image(
            make_change_record(ORDERS, "u", "o", minute, _row_hash=new_hash),
            _row_hash=old_hash,
        )

    log = [
        make_update(2, "b", "c"),
        make_update(1, "a", "b"),
        make_update(1, "a", "b"),
        make_update(4, "d", "e"),
    ]
    actual_df = report("change_chain_breaks", log).select(
        "offset_no", "before_hash", "previous_hash"
    )
    assert collect_rows(actual_df) == [(3, "d", "c")]


def test_changed_fields(report):
    update = make_change_record(
        PRODUCT, "u", "p", brand="same", category="new", _row_hash="2"
    )
    update = with_before_image(update, category="old", base_price="5", _row_hash="1")
    actual_df = report(
        "changed_fields",
        [update, update, make_change_record(PRODUCT, "u", "p", 1, brand="b")],
    )
    changes_df = actual_df.select("column_name", "old_value", "new_value")
    assert_same_rows(
        changes_df, [("category", "old", "new"), ("base_price", "5", None)]
    )


def test_schema_drift_report(report):
    log = [
        make_change_record(PRODUCT, "c", "p", 0, base_price="5"),
        make_change_record(PRODUCT, "u", "p", 1, base_price=5.5, tags=[]),
        make_change_record(PRODUCT, "u", "p", 2, tags=["x"]),
    ]
    actual_df = report("schema_drift_report", log).filter(
        "field_name IN ('base_price', 'tags')"
    )
    first_ts, second_ts, third_ts = map(after_minutes, range(3))
    expected = [
        ("base_price", "string", True, 1, first_ts, first_ts),
        ("base_price", "number", True, 1, second_ts, second_ts),
        ("base_price", "missing", True, 1, third_ts, third_ts),
        ("tags", "array", False, 2, second_ts, third_ts),
    ]
    assert_same_rows(actual_df.drop("entity"), expected)


def test_delivery_disorder_report(report):
    log = [
        make_change_record(ORDERS, "c", "o", minute)
        for minute in (100, 90, 90, 39, 101)
    ]
    log += [log[0] | {"value": None}] * 2
    expected = (ORDERS.topic(), 0, 7, 1, 4, 2, 1, 61 * 60_000)
    assert collect_rows(report("delivery_disorder_report", log)) == [expected]


def test_quality_report(report):
    valid_hash = hashlib.sha256(b"sound|2026-03-01|None|None|None|5").hexdigest()
    valid_row = make_bronze_row(
        PRODUCT, "sound", date="2026-03-01", base_price="5", _row_hash=valid_hash
    )
    reingested_row = valid_row | {"_ingestion_time": START.replace(microsecond=1)}
    invalid_row = make_bronze_row(PRODUCT, None, date="2026-02-30", base_price="5e2")
    actual_df = report(
        "quality_report",
        product=[valid_row, valid_row, reingested_row, invalid_row, invalid_row],
    )
    assert collect_rows(actual_df.filter("row_count > 0")) == [
        (PRODUCT.table, 5, 2, 2, 1, 2, 2, 2)
    ]


def test_orphan_references(report):
    customer_ids = ["live", "live", "deleted", "unknown", "unknown", "", None]
    orders = [
        order(str(i), 1, customer_id=customer_id)
        for i, customer_id in enumerate(customer_ids)
    ]
    customers = [
        make_bronze_row(CUSTOMER, "live"),
        make_bronze_row(CUSTOMER, "deleted", _is_deleted=True),
    ]
    actual_rows = report(
        "orphan_references", orders=orders, customer=customers
    ).collect()
    assert len(actual_rows) == 5
    assert {
        ("orders.customer_id", 7, 1, 2, 1, 3, 2),
        ("payments.order_id", *[0] * 6),
    } <= {*actual_rows}


def test_payment_reconciliation(report):
    payments = [
        *[
            make_payment_row("half", "settled", "40"),
            make_payment_row("rest", "settled", "60"),
        ],
        *[
            make_payment_row("undone", "pending", "100"),
            make_payment_row("undone", "pending", "100", "PENDING", 1),
        ],
        *[
            make_payment_row(key, key, amount)
            for key, amount in (("underpaid", "99"), ("overpaid", "101"))
        ],
        *[
            make_payment_row("odd", "unreadable", "N/A"),
            make_payment_row("stray", "no_order", "5"),
        ],
    ]
    balances = {"settled": 0, "underpaid": 1, "overpaid": -1}
    balances |= dict.fromkeys(["pending", "unreadable", "no_payment"], 100)
    orders = [order(status, 100) for status in balances]
    actual_df = report("payment_reconciliation", orders=orders, payments=payments)
    expected = [
        (status, status, balance)
        for status, balance in (balances | {"no_order": None}).items()
    ]
    assert_same_rows(actual_df.select("order_id", "status", "balance"), expected)


def test_order_milestones_are_preserved_after_status_reversals(report):
    status_by_minute = {3: "IN_TRANSIT", 5: "DELIVERED", 6: "RETURNED", 7: "DELIVERED"}
    actual_df = report(
        "order_milestones",
        orders=[
            order("o", 1),
            order("o", 1, after_minutes(9), shipping_id="s"),
            order("new", 1),
        ],
        payments=[
            make_payment_row("p", "o", "1", minute=2),
            make_payment_row("p", "o", "1", "PENDING", 4),
        ],
        shipping=[
            make_bronze_row(
                SHIPPING, "s", after_minutes(minute), shipping_status=status
            )
            for minute, status in status_by_minute.items()
        ],
    )
    delivered_row = (
        "o",
        START,
        *map(after_minutes, (2, 3, 5)),
        120 * 10**6,
        300 * 10**6,
    )
    assert_same_rows(actual_df, [delivered_row, ("new", START, *[None] * 5)])


def test_sales_cube(report):
    orders = [
        order("1", 1, date="2026-03-01", customer_id="c", product_id="p"),
        order("2", 20, date="2026-03-01T17:00", customer_id="c", product_id="p"),
        order("3", 300, date="2026-03-01", product_id="unknown"),
    ]
    products = [make_bronze_row(PRODUCT, "p", category="toys")]
    customers = [make_bronze_row(CUSTOMER, "c", city="X")]
    cube = collect_rows(
        report("sales_cube", orders=orders, product=products, customer=customers)
    )
    assert len(cube) == 1 + (2 + 2 + 2) + (3 + 3 + 2) + 3
    assert {
        (True, True, True, None, None, None, 3, 1, 321, 321),
        (False, True, True, DAY, None, None, 2, 1, 301, 301),
        (True, False, True, None, None, None, 1, 0, 300, 300),
        (True, False, False, None, "toys", "X", 2, 1, 21, 21),
    } <= {*cube}


def test_gmv_daily_rolling_window_uses_calendar_days(report):
    price_by_day = {"2026-03-01": 1, "2026-03-07": 20, "2026-03-08": 300, "soon": 4000}
    actual_df = report(
        "gmv_daily",
        orders=[order(day, price, date=day) for day, price in price_by_day.items()],
    )
    expected = [(1, 1, 1), (20, 21, 21), (300, 321, 320), (4000, None, None)]
    assert_same_rows(actual_df.select("gmv", "running_gmv", "gmv_7d"), expected)


def test_bronze_tables_use_expected_namespaces_and_can_be_recreated(spark, report):
    for row_count in (2, 1):
        profile_df = report("bronze_tables_create", orders=[order("o", 1)] * row_count)
        assert profile_df.agg({"row_count": "max"}).first() == (row_count,)
    assert spark.table("data_lake.bronze_orders_raw").count() == 1
    database_names = [
        database.name for database in spark.catalog.listDatabases("data_*")
    ]
    assert database_names == ["data_lake", "data_staging"]


def test_bronze_tables_create_rejects_externally_owned_namespace(
    spark, report, tmp_path
):
    spark.sql("DROP DATABASE IF EXISTS data_lake CASCADE")
    spark.sql(f"CREATE DATABASE data_lake LOCATION '{tmp_path}/theirs'")
    try:
        with pytest.raises(RuntimeError, match="in use"):
            report("bronze_tables_create")
    finally:
        spark.sql("DROP DATABASE data_lake")
