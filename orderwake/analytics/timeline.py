"""Order stage history, reconstructed from order, payment and shipment versions.

The time column `at` is an integer in any unit, so the same code handles bronze rows
(microseconds), change events (milliseconds) and end-of-day snapshots (days).
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_subtract,
    unix_date,
    when,
)

from orderwake.analytics.lifecycle import (
    is_shipped,
    is_payment_received,
    stage_number,
    derive_stage,
)
from orderwake.functions.money import sum_money, safe_divide
from orderwake.functions.times import (
    MIN_TIME,
    MAX_TIME,
    SECOND_US,
    epoch_micros,
    from_epoch_days,
)
from orderwake.operators.joins import index_intervals, split_by_intervals
from orderwake.operators.ordered import (
    Ordering,
    is_hot_key,
    get_max_group_size,
    last_non_null,
    running_sum,
)
from orderwake.operators.series import explode_range
from orderwake.operators.versions import is_deleted, get_latest_versions, cast_columns
from orderwake.schemas import ORDERS, PAYMENTS, SHIPPING, Entity
from orderwake.session import checkpoint

# Columns needed to derive the stage, in addition to each table's id.
STAGE_INPUTS = {
    ORDERS: ("shipping_id",),
    PAYMENTS: ("order_id", "payment_status"),
    SHIPPING: ("shipping_status",),
}


@dataclass(frozen=True)
class OrderHistory:
    """Row versions with the id, `at`, `gone` and `STAGE_INPUTS` columns, unique by id and `at`.

    Extra columns in `orders` are passed through. `longest` is the maximum number of versions
    affecting any one id, and can be omitted if the date range already bounds it. Long histories
    are split evenly across tasks to avoid skew.
    """

    orders: DataFrame
    payments: DataFrame
    shipments: DataFrame
    longest: int = 0

    def spans(self) -> DataFrame:
        """Return each order's `stage` over [`at`, `until`); null while the order does not exist."""
        spans, intervals = self._located()
        spans = explode_range(spans, "number", col("first"), col("last"))
        return _assign_stages(spans.drop("first", "last"), intervals)

    def changes(self) -> DataFrame:
        """Return a row for each time an order is created or changes stage.

        `dwell` is the time spent in `from_stage`; both are null when the order is (re)created.
        """
        return self._changes(self.spans())

    def moves(self) -> DataFrame:
        """Return the stage-to-stage transitions in `changes`, without order ids or timestamps.

        Orders that share a shipment with a long history are aggregated into rows weighted by
        `orders`. This keeps the cost linear when a shipment has both many orders and many versions.
        """
        columns = ("from_stage", "to_stage", "dwell")

        # For a span covering many intervals, evaluate only the first two and the last per order.
        # In between, mark the order as `gone` and count its transitions per interval instead.
        spans, intervals = self._located()
        first, last = col("first"), col("last")
        spans = spans.withColumn("skip_at", when(last > first + 2, first + 2))
        interval_numbers = array_union(
            sequence(first, least(first + 2, last)), array(last)
        )
        exploded = spans.withColumn("number", explode(interval_numbers))
        exploded = exploded.withColumn("gone", expr("gone OR number <=> skip_at"))
        changes = self._changes(_assign_stages(exploded, intervals))
        shared_transitions = self._shared_moves(
            spans.dropna(subset="skip_at"), intervals
        )
        order_transitions = changes.dropna(subset="from_stage").select(
            *columns, lit(1).alias("orders")
        )
        return order_transitions.unionByName(
            shared_transitions.select(*columns, "orders")
        )

    def _located(self) -> tuple[DataFrame, DataFrame]:
        spans = checkpoint(self._order_spans())
        is_skewed = is_hot_key(
            self.longest + get_max_group_size(spans.select("shipping_id"))
        )
        return index_intervals(
            spans, self._shipment_intervals(), "shipping_id", is_skewed
        )

    def _changes(self, spans: DataFrame) -> DataFrame:
        spans = spans.select("order_id", "at", col("stage").alias("to_stage"))
        spans, ordering = self._in_time(spans, "order_id")
        transitions = ordering.previous(spans, from_stage=col("to_stage"))
        transitions = ordering.previous(
            transitions.filter("NOT from_stage <=> to_stage"), entered=col("at")
        )
        dwell_time = when(col("from_stage").isNotNull(), try_subtract("at", "entered"))
        return transitions.filter("to_stage IS NOT NULL").select(
            "order_id", "at", "from_stage", "to_stage", dwell_time.alias("dwell")
        )

    def _shared_moves(self, spans: DataFrame, intervals: DataFrame) -> DataFrame:
        """Return each interval's closing transition and how many spans extend past both its ends."""
        deltas = array(
            struct((col("first") + 1).alias("number"), lit(1).alias("step")),
            struct(col("last").alias("number"), lit(-1).alias("step")),
        )
        join_keys = ["shipping_id", "number"]
        grouped_deltas = spans.select("shipping_id", inline(deltas)).groupBy(*join_keys)
        intervals = intervals.join(
            grouped_deltas.agg(F.sum("step").alias("step")), join_keys, "left"
        )

        intervals, ordering = self._in_time(intervals, "shipping_id")
        stage = derive_stage(lit(True), col("shipping_status"))
        interval_counts = ordering.running(
            ordering.following(intervals, to_stage=stage),
            orders=running_sum(col("step")),
        )
        return interval_counts.filter("orders > 0").withColumns(
            {"from_stage": stage, "dwell": try_subtract("until", "at")}
        )

    def _in_time(self, df: DataFrame, key: str) -> tuple[DataFrame, Ordering]:
        return Ordering([key], ["at"]).balanced(df, is_hot_key(self.longest))

    def _payment_steps(self) -> DataFrame:
        """Emit +1 when a payment starts counting as received for an order, and -1 when it stops."""
        paid_order_id = when(~col("gone") & is_payment_received(), col("order_id"))
        versions = self.payments.select(
            "payment_id", "at", paid_order_id.alias("pays_for")
        )
        versions, ordering = self._in_time(versions, "payment_id")
        deltas = array(
            struct(col("pays_for").alias("order_id"), lit(1).alias("step")),
            struct(col("paid_for").alias("order_id"), lit(-1).alias("step")),
        )
        return (
            ordering.previous(versions, paid_for=col("pays_for"))
            .filter("NOT pays_for <=> paid_for")
            .select("at", inline(deltas))
            .filter("order_id IS NOT NULL")
        )

    def _order_spans(self) -> DataFrame:
        """Return the time spans in which an order's row and received payments are unchanged."""
        state = struct(*self.orders.drop("order_id", "at").columns).alias("state")
        events = (
            self.orders.select("order_id", "at", state)
            .unionByName(self._payment_steps(), allowMissingColumns=True)
            .groupBy("order_id", "at")
            .agg(
                F.first("state", ignorenulls=True).alias("state"),
                F.sum("step").alias("step"),
            )
        )
        events, ordering = self._in_time(events, "order_id")
        forward_filled = ordering.running(
            ordering.following(events, until=col("at")),
            row=last_non_null(col("state")),
            received=running_sum(col("step")),
        )
        spans = forward_filled.select(
            "order_id",
            "at",
            _fill_open_end("until"),
            "row.*",
            (col("received") > 0).alias("paid"),
        )
        # The shipment matters only while the order exists and is paid.
        depends_on_shipment = col("paid") & ~col("gone")
        return spans.withColumn(
            "shipping_id", when(depends_on_shipment, col("shipping_id"))
        )

    def _shipment_intervals(self) -> DataFrame:
        """Return each shipment's status intervals over all time: in transit, delivered or null."""
        status = when(~col("gone") & is_shipped(), col("shipping_status"))
        versions = self.shipments.select(
            "shipping_id", "at", status.alias("shipping_status")
        )
        versions, ordering = self._in_time(versions, "shipping_id")
        versions = ordering.previous(
            versions, earlier_at=col("at"), earlier_status=col("shipping_status")
        )
        initial_state = struct(
            lit(MIN_TIME).alias("at"), lit(None).cast("string").alias("shipping_status")
        )
        status_changed = expr("NOT shipping_status <=> earlier_status")
        interval_starts = array(
            when(col("earlier_at").isNull(), initial_state),
            when(status_changed, struct("at", "shipping_status")),
        )
        changes = versions.select("shipping_id", inline(interval_starts)).filter(
            "at IS NOT NULL"
        )
        changes, ordering = self._in_time(changes, "shipping_id")
        intervals = ordering.following(changes, until=col("at"))
        return intervals.withColumn("until", _fill_open_end("until"))


def _assign_stages(spans: DataFrame, intervals: DataFrame) -> DataFrame:
    join_keys = ("shipping_id", "number")
    stage = when(~col("gone"), derive_stage(col("paid"), col("shipping_status")))
    spans_with_stage = split_by_intervals(spans, intervals, *join_keys).withColumn(
        "stage", stage
    )
    return spans_with_stage.drop("gone", "paid", "shipping_status", *join_keys)


def _fill_open_end(end_column: str) -> Column:
    return coalesce(end_column, lit(MAX_TIME)).alias(end_column)


def _bronze_versions(
    raw_df: DataFrame, entity: Entity, version_time: Column, *extra_columns: str
) -> DataFrame:
    timestamped_df = raw_df.withColumn("at", version_time).filter("at IS NOT NULL")
    versions = get_latest_versions(
        timestamped_df, entity, [*STAGE_INPUTS[entity], *extra_columns], per=["at"]
    )
    return cast_columns(versions).withColumn("gone", is_deleted()).drop("_is_deleted")


def build_order_history(
    orders: DataFrame, payments: DataFrame, shipments: DataFrame
) -> OrderHistory:
    """Build an `OrderHistory` from the three raw tables, with times in epoch microseconds."""
    max_versions = get_max_group_size(
        orders.select("order_id"),
        payments.select(explode(array("payment_id", "order_id"))),
        shipments.select("shipping_id"),
    )
    ingestion_micros = epoch_micros(col("_ingestion_time"))
    return OrderHistory(
        _bronze_versions(orders, ORDERS, ingestion_micros),
        _bronze_versions(payments, PAYMENTS, ingestion_micros),
        _bronze_versions(shipments, SHIPPING, ingestion_micros),
        max_versions,
    )


def summarize_transitions(transitions: DataFrame) -> DataFrame:
    """Return the count and mean dwell time per transition in `build_order_history(...).moves()`."""
    transition_count = F.sum("orders")
    mean_micros = safe_divide(
        F.sum(col("dwell").cast("decimal(18,0)") * col("orders")), transition_count
    )
    is_backward = stage_number(col("to_stage")) < stage_number(col("from_stage"))
    return (
        transitions.groupBy("from_stage", "to_stage")
        .agg(
            transition_count.alias("transitions"),
            (mean_micros / SECOND_US).alias("avg_seconds"),
        )
        .withColumn("backward", is_backward)
    )


def compute_daily_backlog(
    orders: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Compute the order count and value per stage at the end of each UTC day, from raw tables.

    Only each id's latest version per day is used, so the date range bounds the history length.
    Spans are aggregated before being exploded into days, which avoids a row per order per day.
    """
    first, last = (unix_date(lit(day)).cast("bigint") for day in (first_day, last_day))
    ingestion_day = unix_date(col("_ingestion_time").cast("date"))
    effective_day = when(ingestion_day <= last, greatest(ingestion_day, first))
    history = OrderHistory(
        _bronze_versions(orders, ORDERS, effective_day, "total_amount"),
        _bronze_versions(payments, PAYMENTS, effective_day),
        _bronze_versions(shipments, SHIPPING, effective_day),
    )
    span_totals = (
        history.spans()
        .filter("stage IS NOT NULL")
        .groupBy("stage", "at", "until")
        .agg(count("*").alias("orders"), sum_money("total_amount").alias("net_amount"))
    )
    return (
        explode_range(span_totals, "day", col("at"), least(col("until") - 1, last))
        .groupBy(from_epoch_days(col("day")).alias("backlog_day"), "stage")
        .agg(F.sum("orders").alias("orders"), F.sum("net_amount").alias("net_amount"))
    )
