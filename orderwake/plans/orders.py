"""Order lifecycle, payment and shipment reports over the bronze tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderwake.analytics import lifecycle, payments, timeline
from orderwake.schemas import CUSTOMER, ORDERS, PAYMENTS, PRODUCT, SHIPPING
from orderwake.sources.shop import ShopData
from orderwake.sources.store import materialize


def order_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's stage (NEW, PAID, SHIPPED, COMPLETED) and flag those shipped unpaid."""
    shop = ShopData(spark, data_dir)
    return lifecycle.compute_order_stages(
        shop.current(ORDERS, "shipping_id"),
        shop.current(PAYMENTS, "order_id", "payment_method", "payment_status"),
        shop.current(SHIPPING, "shipping_status"),
    )


def order_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each business day's orders that reached payment, shipment and completion."""
    shop = ShopData(spark, data_dir)
    return lifecycle.compute_daily_funnel(
        shop.current(ORDERS, "date", "shipping_id"),
        shop.current(PAYMENTS, "order_id", "payment_status"),
        shop.current(SHIPPING, "shipping_status"),
    )


def stuck_orders(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2026, 3, 1),
    idle_hours: int = 72,
) -> DataFrame:
    """Find open orders with no activity for more than `idle_hours` hours."""
    shop = ShopData(spark, data_dir)
    return lifecycle.find_stuck_orders(
        shop.current(ORDERS, "_ingestion_time", "shipping_id"),
        shop.current(PAYMENTS, "_ingestion_time", "order_id", "payment_status"),
        shop.current(SHIPPING, "_ingestion_time", "courier", "shipping_status"),
        now,
        idle_hours,
    )


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the times at which each order was first placed, paid, shipped and delivered."""
    shop = ShopData(spark, data_dir)
    orders = shop.placed_orders("shipping_id")
    milestones = lifecycle.compute_order_milestones(
        orders, shop.raw(PAYMENTS), shop.raw(SHIPPING)
    )
    return materialize(milestones, "order_milestones")


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stage transition counts and durations, flagging backward transitions."""
    shop = ShopData(spark, data_dir)
    history = timeline.build_order_history(
        shop.raw(ORDERS), shop.raw(PAYMENTS), shop.raw(SHIPPING)
    )
    return timeline.summarize_transitions(history.moves())


def stage_backlog_daily(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 1, 1),
    last_day: date = date(2026, 2, 28),
) -> DataFrame:
    """Compute the order count and value in each stage at the end of each day."""
    shop = ShopData(spark, data_dir)
    return timeline.compute_daily_backlog(
        shop.raw(ORDERS), shop.raw(PAYMENTS), shop.raw(SHIPPING), first_day, last_day
    )


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a wide table of orders with their customer, product, shipment and payments."""
    shop = ShopData(spark, data_dir)
    enriched = lifecycle.enrich_orders(
        *map(shop.current, (ORDERS, CUSTOMER, PRODUCT, PAYMENTS, SHIPPING))
    )
    return materialize(enriched, "enriched_orders")


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order totals with payments received: unpaid, underpaid, overpaid and orphaned."""
    shop = ShopData(spark, data_dir)
    return payments.reconcile_payments(shop.current(ORDERS), shop.current(PAYMENTS))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize counts and amounts of initiated and paid payments per day and payment method."""
    return payments.summarize_payment_methods(
        ShopData(spark, data_dir).current(PAYMENTS)
    )


def courier_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare couriers per pickup city by exact median and p90 transit time and by cost."""
    shipments = lifecycle.compute_transit_times(ShopData(spark, data_dir).raw(SHIPPING))
    return lifecycle.summarize_courier_performance(shipments)
