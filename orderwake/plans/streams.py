"""Streaming jobs, run over an archived log until they have caught up."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderwake.operators.events import EVENT_KEY
from orderwake.schemas import CUSTOMER, PRODUCT
from orderwake.session import new_run_folder
from orderwake.sources.shop import ShopData
from orderwake.streaming import monitoring, orders, sales, tables
from orderwake.streaming.board import LakeOrderBoard
from orderwake.streaming.runtime import StreamJob, await_all

RESTART_AT = datetime(2026, 3, 11)


def _run(
    spark: SparkSession, data_dir: str, kind: type[StreamJob], *inputs
) -> DataFrame:
    """Run a streaming job that reads the archived log in place."""
    job = kind(spark, new_run_folder(spark, "stream"), *inputs)
    return job.catch_up(ShopData(spark, data_dir).log)


def _run_with_restart(
    spark: SparkSession, data_dir: str, kind: type[StreamJob], *inputs
) -> DataFrame:
    """Run a streaming job up to `RESTART_AT`, then resume a new instance from the same folder."""
    folder = new_run_folder(spark, "stream")
    for log in ShopData(spark, data_dir).log.replay([RESTART_AT]):
        job = kind(spark, folder, *inputs)
        await_all(job.start(log, follow=False))
    return job.result()


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered change events while keeping every distinct update to a row."""
    return _run_with_restart(spark, data_dir, tables.DistinctEvents).select(*EVENT_KEY)


def stream_upsert_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change stream into five current-state tables, across a restart."""
    return _run_with_restart(
        spark, data_dir, tables.UpsertTables, ShopData(spark, data_dir).raw_tables()
    )


def stream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the five table schemas as new source fields appear, and return the added values."""
    return _run_with_restart(spark, data_dir, tables.EvolvingTables)


def stream_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag and input, dropped, unrouted and per-operation write counts by hour and topic."""
    return _run_with_restart(spark, data_dir, monitoring.IngestMetrics)


def stream_gmv_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live GMV per business day, retracting old values of updated and deleted orders."""
    return _run_with_restart(spark, data_dir, sales.LiveGmv)


def stream_sales_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new orders by event-time hour; route records over an hour late to a side table."""
    return _run_with_restart(spark, data_dir, sales.HourlySales)


def stream_sales_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales over one-hour event-time windows that slide every 15 minutes."""
    return _run(spark, data_dir, sales.SlidingSales)


def stream_sales_by_category_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live daily sales by category and city, using product and customer lookups."""
    shop = ShopData(spark, data_dir)
    products = shop.current(PRODUCT, "category")
    customers = shop.current(CUSTOMER, "city")
    return _run(spark, data_dir, sales.SalesByCategoryAndCity, products, customers)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live leaderboard of each day's five best-selling products."""
    return _run(spark, data_dir, sales.TopProducts)


def stream_gmv_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly GMV, flagging large deviations from the same hour on previous days."""
    return _run(spark, data_dir, sales.GmvAlerts)


def stream_approx_active_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate live daily counts of changed orders and customers, keeping state small."""
    return _run(spark, data_dir, sales.ActiveOrders)


def stream_provisional_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provisional hourly totals with bounded state, dropping sales for closed windows."""
    return _run_with_restart(spark, data_dir, sales.ProvisionalGmv)


def stream_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each new order with its product and customer as of its event time."""
    return _run(spark, data_dir, orders.EnrichedSales)


def stream_order_payment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join new orders to their payment confirmations, including orders not paid within a day."""
    return _run(spark, data_dir, orders.PaymentMatches)


def stream_order_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's current stage from three change streams that may arrive out of order."""
    return _run_with_restart(spark, data_dir, orders.OrderStages)


def stream_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's stage transitions in event time, with time spent in the previous stage."""
    return _run_with_restart(spark, data_dir, orders.StageTransitions)


def stream_stalled_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for in-transit shipments not delivered within 72 hours."""
    return _run(spark, data_dir, orders.StalledShipments)


def stream_lake_order_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lake files across a restart to aggregate orders and GMV by day and stage."""
    folder = new_run_folder(spark, "stream")
    for lines in ShopData(spark, data_dir).replay_lake(starts=2):
        board = LakeOrderBoard(spark, folder)
        await_all(board.start_on(lines, follow=False))
    return board.result()
