"""Order lifecycle stages: NEW, PAID, SHIPPED or COMPLETED.

Orders have no status column, so the stage is derived from their payments and shipment. Payments
are joined on `order_id`; the `payment_id` on an order does not match any payment.
"""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from orderwake.functions.columns import is_true
from orderwake.functions.money import sum_money, safe_divide
from orderwake.functions.times import (
    HOUR_US,
    SECOND_US,
    epoch_micros,
    floor_div,
    timestamp_literal,
)
from orderwake.operators.joins import join_dimension
from orderwake.operators.ordered import get_max_group_size, choose_block_width
from orderwake.operators.ranking import exact_quantiles
from orderwake.operators.versions import get_current_rows, is_deleted, cast_columns
from orderwake.schemas import SHIPPING
from orderwake.session import checkpoint

# Lifecycle stages in their expected order, and the source system codes they are derived from.
STAGES = ("NEW", "PAID", "SHIPPED", "COMPLETED")
PAYMENT_RECEIVED = "PAID"
CASH_ON_DELIVERY = "COD"
IN_TRANSIT = "IN_TRANSIT"
DELIVERED = "DELIVERED"


def is_payment_received() -> Column:
    """Return whether a payment has been received."""
    return is_true(col("payment_status") == PAYMENT_RECEIVED)


def is_shipped() -> Column:
    """Return whether a shipment is in transit or delivered."""
    return is_true(col("shipping_status").isin(IN_TRANSIT, DELIVERED))


def received_total() -> Column:
    """Aggregate over payments: the total amount received."""
    return sum_money(when(is_payment_received(), col("amount")))


def has_cod_payment() -> Column:
    """Aggregate over an order's payments: whether any is cash on delivery."""
    return bool_or(col("payment_method") == CASH_ON_DELIVERY)


def is_shipped_unpaid() -> Column:
    """Return whether an order has shipped although neither `paid` nor `pays_on_delivery` holds."""
    return ~col("paid") & is_shipped() & ~is_true(col("pays_on_delivery"))


def derive_stage(is_paid: Column, shipping_status: Column) -> Column:
    new, paid, shipped, completed = STAGES
    return (
        when(~is_true(is_paid), new)
        .when(shipping_status == DELIVERED, completed)
        .when(shipping_status == IN_TRANSIT, shipped)
        .otherwise(paid)
    )


def stage_number(stage: Column) -> Column:
    """Return the 1-based position of a stage in `STAGES`."""
    return array_position(lit(list(STAGES)), stage)


def with_payment_summary(
    orders: DataFrame, payments: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Add each order's `payments` count, `paid` flag and any `extra_aggs` over its payments."""
    summary = (
        payments.dropna(subset=["order_id"])
        .groupBy("order_id")
        .agg(
            count("*").alias("payments"),
            bool_or(is_payment_received()).alias("paid"),
            *[agg.alias(name) for name, agg in extra_aggs.items()],
        )
    )
    return orders.join(summary, "order_id", "left").fillna(
        {"payments": 0, "paid": False}
    )


def with_stage(
    orders: DataFrame, payments: DataFrame, shipments: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Add the payment summary, shipment columns and `stage`. Inputs must have one row per id."""
    joined = join_dimension(
        with_payment_summary(orders, payments, **extra_aggs), shipments, "shipping_id"
    )
    return joined.withColumn("stage", derive_stage(col("paid"), col("shipping_status")))


def compute_order_stages(
    orders: DataFrame, payments: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return each order's stage and whether it shipped without payment or cash on delivery."""
    order_stages = with_stage(
        orders, payments, shipments, pays_on_delivery=has_cod_payment()
    )
    return order_stages.select(
        "order_id",
        "stage",
        "paid",
        "shipping_status",
        is_shipped_unpaid().alias("unpaid_shipment"),
    )


def compute_daily_funnel(
    orders: DataFrame, payments: DataFrame, shipments: DataFrame
) -> DataFrame:
    def count_reached(stage: str) -> Column:
        return count_if(stage_number(col("stage")) > STAGES.index(stage))

    return (
        with_stage(orders, payments, shipments.select("shipping_id", "shipping_status"))
        .groupBy(col("date").alias("order_day"))
        .agg(
            count("*").alias("orders"),
            count_reached("PAID").alias("reached_paid"),
            count_reached("SHIPPED").alias("reached_shipped"),
            count_reached("COMPLETED").alias("completed"),
        )
        .withColumn("completion_rate", safe_divide(col("completed"), col("orders")))
    )


def find_stuck_orders(
    orders: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    now: datetime,
    idle_hours: int,
) -> DataFrame:
    """Find incomplete orders with no order, payment or shipment activity for over `idle_hours`."""
    shipments = shipments.select(
        "shipping_id",
        "shipping_status",
        "courier",
        col("_ingestion_time").alias("shipped"),
    )
    order_stages = with_stage(
        orders, payments, shipments, last_payment=F.max("_ingestion_time")
    )
    last_activity = greatest("_ingestion_time", "last_payment", "shipped")
    idle_us = epoch_micros(timestamp_literal(now)) - epoch_micros(last_activity)
    return order_stages.filter(
        (col("stage") != STAGES[-1]) & (idle_us > idle_hours * HOUR_US)
    ).select(
        "order_id",
        "stage",
        last_activity.alias("last_activity"),
        floor_div(idle_us, HOUR_US).alias("idle_hours"),
        "courier",
    )


def _first_ingestion_time(condition: Column) -> Column:
    return F.min(when(condition, col("_ingestion_time")))


def _micros_between(start: str, end: str) -> Column:
    return epoch_micros(col(end)) - epoch_micros(col(start))


def compute_order_milestones(
    placed_orders: DataFrame, payment_versions: DataFrame, shipment_versions: DataFrame
) -> DataFrame:
    """Return when each order was first paid, shipped and delivered, ignoring later reversals."""
    payment_times = (
        payment_versions.filter(~is_deleted() & is_payment_received())
        .groupBy("order_id")
        .agg(F.min("_ingestion_time").alias("paid_at"))
    )
    shipment_times = (
        shipment_versions.filter(~is_deleted() & is_shipped())
        .groupBy("shipping_id")
        .agg(
            F.min("_ingestion_time").alias("shipped_at"),
            _first_ingestion_time(col("shipping_status") == DELIVERED).alias(
                "delivered_at"
            ),
        )
    )
    return join_dimension(
        placed_orders.join(payment_times, "order_id", "left"),
        shipment_times,
        "shipping_id",
    ).select(
        "order_id",
        "placed_at",
        "paid_at",
        "shipped_at",
        "delivered_at",
        _micros_between("placed_at", "paid_at").alias("micros_to_pay"),
        _micros_between("placed_at", "delivered_at").alias("micros_to_deliver"),
    )


def compute_transit_times(shipment_versions: DataFrame) -> DataFrame:
    """Return current shipments with `departed_at` and, if delivered since, `transit_micros`."""
    status = col("shipping_status")
    shipments = get_current_rows(
        shipment_versions,
        SHIPPING,
        ["courier", "pick_up", "delivery", "shipping_cost"],
        departed_at=_first_ingestion_time(status == IN_TRANSIT),
        delivered_at=_first_ingestion_time(status == DELIVERED),
    )
    transit_us = _micros_between("departed_at", "delivered_at")
    return cast_columns(shipments).withColumn(
        "transit_micros", when(transit_us >= 0, transit_us)
    )


def summarize_courier_performance(shipments: DataFrame) -> DataFrame:
    """Compute exact percentiles and mean cost per courier and city from `compute_transit_times`."""
    lanes = checkpoint(
        shipments.select(
            struct("courier", "pick_up").alias("lane"),
            "transit_micros",
            "shipping_cost",
        )
    )
    block_width = choose_block_width(
        get_max_group_size(lanes.select("lane")), SECOND_US
    )
    quantiles = exact_quantiles(
        lanes,
        "lane",
        "transit_micros",
        block_width,
        p50=Fraction(1, 2),
        p90=Fraction(9, 10),
    )
    totals = lanes.groupBy("lane").agg(
        count("*").alias("shipments"),
        count("transit_micros").alias("timed_shipments"),
        safe_divide(F.sum("shipping_cost"), count("shipping_cost")).alias("avg_cost"),
    )
    return totals.join(quantiles, "lane", "left").select(
        "lane.*",
        "shipments",
        "timed_shipments",
        (col("p50") / HOUR_US).alias("p50_hours"),
        (col("p90") / HOUR_US).alias("p90_hours"),
        "avg_cost",
    )


def enrich_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
) -> DataFrame:
    """Return one denormalized row per order. Payments are pre-aggregated to avoid join fan-out."""
    enriched = with_payment_summary(
        orders.select(
            "order_id", "customer_id", "product_id", "shipping_id", "total_amount"
        ),
        payments,
        paid_amount=received_total(),
    )
    dimensions = {
        "customer_id": (customers, ["full_name", "city"]),
        "product_id": (products, ["product_name", "category", "brand"]),
        "shipping_id": (shipments, ["courier", "shipping_status"]),
    }
    for join_key, (dimension, columns) in dimensions.items():
        enriched = join_dimension(
            enriched, dimension.select(join_key, *columns), join_key
        )
    return enriched.select(
        "order_id",
        *[name for _, columns in dimensions.values() for name in columns],
        "payments",
        "paid",
        coalesce("paid_amount", lit(0)).alias("paid_amount"),
        "total_amount",
    )
