"""Payment reconciliation and payment method reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from orderwake.analytics.lifecycle import is_payment_received, received_total
from orderwake.functions.money import MONEY_TOTAL_TYPE, sum_money, safe_divide
from orderwake.functions.times import saturating_add
from orderwake.operators.ordered import Ordering, running_min, running_sum


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile amounts due and received for each order id in the current orders or payments."""
    payment_totals = (
        payments.dropna(subset=["order_id"])
        .groupBy("order_id")
        .agg(
            count("*").alias("payments"),
            count_if(is_payment_received()).alias("paid_payments"),
            received_total().alias("paid_amount"),
            bool_or(is_payment_received() & col("amount").isNull()).alias(
                "unreadable_payment"
            ),
        )
    )
    order_totals = orders.select("order_id", "total_amount", lit(True).alias("ordered"))
    metric_columns = ("payments", "paid_payments", "paid_amount")
    balance = (col("total_amount") - col("paid_amount")).cast(MONEY_TOTAL_TYPE)
    status = (
        when(col("ordered").isNull(), "no_order")
        .when(col("payments") == 0, "no_payment")
        .when(col("paid_payments") == 0, "pending")
        .when(balance.isNull() | col("unreadable_payment"), "unreadable")
        .when(balance == 0, "settled")
        .when(balance > 0, "underpaid")
        .otherwise("overpaid")
    )
    return (
        order_totals.join(payment_totals, "order_id", "full")
        .withColumns({name: coalesce(name, lit(0)) for name in metric_columns})
        .withColumns({"balance": balance, "status": status})
        .select("order_id", "total_amount", *metric_columns, "balance", "status")
    )


def summarize_payment_methods(payments: DataFrame) -> DataFrame:
    """Summarize current payment counts, paid rate and amounts per business day and method."""
    return payments.groupBy(col("date").alias("payment_day"), "payment_method").agg(
        count("*").alias("payments"),
        count_if(is_payment_received()).alias("paid_payments"),
        safe_divide(count_if(is_payment_received()), count("*")).alias("paid_rate"),
        received_total().alias("paid_amount"),
        sum_money(when(~is_payment_received(), col("amount"))).alias("open_amount"),
    )


def match_confirmations(
    events: DataFrame, before_ms: int, after_ms: int, split: bool = False
) -> DataFrame:
    """Return the count and earliest time of the order's confirmations in each sale's time window.

    `events` holds distinct sales and confirmations: `event_id`, `is_confirmation`, `order_id` and
    `ts_ms`. To avoid a range join, a running count of each order's confirmations is computed in
    descending time order, and each sale takes the difference between its window bounds. With
    `split`, an order's scan is spread across tasks, even if all its events share one timestamp.
    """
    ts_ms = col("ts_ms")
    is_confirmation = col("is_confirmation")

    def build_point(time_ms: Column, side: int) -> Column:
        return struct(time_ms.alias("at"), lit(side).alias("side"))

    bounds = array(
        build_point(saturating_add(ts_ms, after_ms), -1),
        build_point(saturating_add(ts_ms, -before_ms), 1),
    )
    sweep_points = events.select(
        "*",
        inline(when(is_confirmation, array(build_point(ts_ms, 0))).otherwise(bounds)),
        # A sale with a null order id matches nothing, so it gets its own window partition.
        when(col("order_id").isNull(), col("event_id")).alias("alone"),
    )
    desc_ordering = Ordering(["order_id", "alone"], [desc("at"), "side", "event_id"])
    sweep_points, desc_ordering = desc_ordering.balanced(sweep_points, split)
    running_counts = desc_ordering.running(
        sweep_points,
        later=running_sum(is_confirmation.cast("int")),
        next_ms=running_min(when(is_confirmation, ts_ms)),
    )
    confirmation_count = F.sum(col("side") * col("later"))
    return (
        running_counts.filter(~is_confirmation)
        .groupBy("order_id", "alone", "event_id", ts_ms.alias("order_ts_ms"))
        .agg(
            confirmation_count.alias("confirmations"),
            when(confirmation_count > 0, F.min("next_ms")).alias("first_paid_ts_ms"),
            (confirmation_count == 0).alias("timed_out"),
        )
        .drop("alone")
    )
