"""Tests that results are unchanged with every key treated as hot and broadcast joins disabled."""

import pytest

from orderwake.analytics import timeline
from orderwake.operators import joins, ordered
from orderwake.schemas import ORDERS, PAYMENTS, SHIPPING
from orderwake.sources.shop import ShopData
from tests.builders import after_minutes, make_bronze_row, write_dataset
from tests.compare import (
    STATEMENTS,
    assert_same_rows,
    parametrize_queries,
    run_statement,
)


@pytest.fixture(scope="module", autouse=True)
def everything_is_large(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "HOT_KEY_ROWS", 0)
        patch.setattr(joins, "BROADCAST_BYTES", -1)
        yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@parametrize_queries(
    [
        "stream_stage_transitions",
        "stage_transitions",
        "customer_history_merge",
        "stream_enriched_orders",
        "stream_order_payment_join",
        "daily_sales_refresh",
        "price_at_order_time",
        "courier_delivery_times",
        "backfill_start_offsets",
        "lake_ingest_from_latest",
    ],
    ["tangled"],
)
def test_query_matches_reference_sql(result):
    result.assert_matches_its_sql()


def test_aggregates_transitions_for_orders_sharing_hot_shipment(spark, tmp_path):
    statuses = ("CREATED", "IN_TRANSIT", "DELIVERED")
    tables = {entity.table: [] for entity in (ORDERS, PAYMENTS, SHIPPING)}
    for i in range(30):
        order_id, updated_at = str(i), after_minutes(i**2)
        tables[SHIPPING.table] += [
            make_bronze_row(SHIPPING, "s", updated_at, shipping_status=statuses[i % 3])
        ]
        tables[PAYMENTS.table] += [
            make_bronze_row(
                PAYMENTS,
                order_id,
                after_minutes(9 * i),
                order_id=order_id,
                payment_status="PAID",
            )
        ]
        tables[ORDERS.table] += [
            make_bronze_row(ORDERS, order_id, shipping_id="s"),
            make_bronze_row(
                ORDERS, order_id, updated_at, shipping_id="s", _is_deleted=i % 2 == 1
            ),
        ]
    dataset_dir = write_dataset(tmp_path, tables)
    raw_tables = ShopData(spark, dataset_dir).raw_tables([ORDERS, PAYMENTS, SHIPPING])
    transitions_df = (
        timeline.build_order_history(*raw_tables.values()).moves().checkpoint()
    )

    assert (
        transitions_df.count()
        <= 4 * 30
        < sum(row.orders for row in transitions_df.collect())
    )
    _, expected = run_statement(dataset_dir, STATEMENTS["stage_transitions"])
    assert_same_rows(timeline.summarize_transitions(transitions_df), expected)
