"""Streaming jobs that track orders across several topics: stages, prices, payments and shipments.

Events can arrive out of order and arbitrarily late. Each job keeps only the fields it needs in
keyed state, and recomputes results only for the keys affected by a micro-batch.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    array_min,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from orderwake.analytics.lifecycle import (
    DELIVERED,
    IN_TRANSIT,
    PAYMENT_RECEIVED,
    is_payment_received,
    derive_stage,
)
from orderwake.analytics.payments import match_confirmations
from orderwake.analytics.timeline import STAGE_INPUTS, OrderHistory
from orderwake.functions.columns import digest, is_true, let
from orderwake.functions.rows import parse_column
from orderwake.functions.times import (
    MIN_TIME,
    HOUR_MS,
    MINUTE_MS,
    floor_div,
    saturating_add,
)
from orderwake.operators.events import (
    EVENT_ORDER,
    ROW_KEY,
    parse_change_events,
    is_delete_event,
    is_change_event,
    with_images,
)
from orderwake.operators.joins import as_of_join, join_dimension
from orderwake.operators.ordered import is_hot_key, get_max_group_size
from orderwake.operators.versions import get_latest_per_key
from orderwake.schemas import CUSTOMER, ORDERS, PAYMENTS, PRODUCT, SHIPPING, Entity
from orderwake.session import checkpoint
from orderwake.sources.store import Table, Transaction, replace_by_key, upsert
from orderwake.streaming.runtime import RoutedStream, StreamJob
from orderwake.streaming.sales import is_sale
from orderwake.streaming.state import gathered, histories


def _is_entity(entity: Entity) -> Column:
    return col("entity") == entity.name


class StageStream(RoutedStream):
    """Routes order, payment and shipment versions to every order they have ever been linked to.

    The first query stores each row's versions and linked order ids: an order's own id, the orders
    a payment has referenced, or the orders that have referenced a shipment. An order is therefore
    also updated when one of its payments is reassigned. Each routed row contains a `version`, its
    row key and the target order id (`addressee`).
    """

    entities = tuple(STAGE_INPUTS)

    def versions(self, records_df: DataFrame) -> DataFrame:
        """Return each event's row key and `version`, a struct that sorts in event order."""
        fields = [
            name for input_columns in STAGE_INPUTS.values() for name in input_columns
        ]
        version = struct(
            *EVENT_ORDER, "gone", *[col("after")[c].alias(c) for c in fields]
        )
        events_df = parse_change_events(records_df, self.entities, after=fields)
        return events_df.select(*ROW_KEY, version.alias("version"))

    @abstractmethod
    def worth_keeping(self, version: Column) -> Column:
        """Aggregate a row's versions into an array of those that can affect the results."""

    def gather(self, records_df: DataFrame) -> DataFrame:
        def make_entry(
            entity: Column, row_id: Column, version: Column, order_id: Column
        ) -> Column:
            fields = zip(
                (entity, row_id, version, order_id), (*ROW_KEY, "version", "linked")
            )
            return struct(*[value.alias(name) for value, name in fields])

        version = col("version")
        row_id = col("row_id")
        linked_order_id = when(_is_entity(ORDERS), row_id).when(
            _is_entity(PAYMENTS), version["order_id"]
        )
        shipping_id = when(_is_entity(ORDERS), version["shipping_id"])
        entries = array(
            make_entry(col("entity"), row_id, version, linked_order_id),
            make_entry(lit(SHIPPING.name), shipping_id, lit(None), row_id),
        )
        return gathered(
            self.versions(records_df)
            .select(inline(entries))
            .filter("row_id IS NOT NULL"),
            ROW_KEY,
            self.lanes,
            versions=self.worth_keeping(col("row.version")),
            linked=collect_set("row.linked"),
        ).filter("size(versions) + size(linked) > 0")

    def route(self, batch_df: DataFrame) -> DataFrame:
        versions_df = batch_df.select(*ROW_KEY, explode("versions").alias("version"))
        links_df = batch_df.select(*ROW_KEY, explode("linked").alias("addressee"))
        return versions_df.join(links_df, list(ROW_KEY))

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return histories(records_df, ["addressee"], self.lanes)


def compute_current_stages(routed_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each order's latest `version`, `stage`, `payments` and `shipping_status`.

    The routed versions are grouped by order and by any additional columns in `extra_keys`.
    """
    version = col("version")
    group_keys = ["addressee", *extra_keys]
    latest_df = routed_df.groupBy(*group_keys, *ROW_KEY).agg(
        F.max(version).alias("version")
    )
    flattened_df = latest_df.select("*", "version.gone", "version.payment_status")
    is_active_payment = (
        _is_entity(PAYMENTS) & ~col("gone") & (version["order_id"] == col("addressee"))
    )
    is_active_shipment = _is_entity(SHIPPING) & ~col("gone")
    shipment = when(is_active_shipment, struct("row_id", "version.shipping_status"))
    orders_df = flattened_df.groupBy(*group_keys).agg(
        F.max(when(_is_entity(ORDERS), version)).alias("version"),
        count_if(is_active_payment).alias("payments"),
        bool_or(is_active_payment & is_payment_received()).alias("paid"),
        map_from_entries(collect_list(shipment)).alias("shipments"),
    )
    shipping_status = try_element_at("shipments", version["shipping_id"])
    return orders_df.filter(version.isNotNull()).select(
        col("addressee").alias("order_id"),
        *extra_keys,
        "version",
        derive_stage(col("paid"), shipping_status).alias("stage"),
        "payments",
        shipping_status.alias("shipping_status"),
    )


class OrderStages(StageStream):
    """Tracks each order's current stage, which regresses if a payment or shipment is reverted."""

    results = Table("order_stages", merge=upsert("order_id"))

    def worth_keeping(self, version: Column) -> Column:
        return array_compact(array(F.max(version)))

    def merge(self, batch_df: DataFrame, transaction: Transaction) -> None:
        stages_df = (
            compute_current_stages(batch_df).select("*", "version.gone").drop("version")
        )
        transaction.append(self.results, stages_df)

    def result(self) -> DataFrame:
        return self.store.read(self.results).filter("NOT gone").drop("gone")


class StageTransitions(StageStream):
    """Tracks stage transitions in event time. A late event rewrites them for affected orders."""

    results = Table("stage_transitions", merge=replace_by_key("order_id"))

    def versions(self, records_df: DataFrame) -> DataFrame:
        return super().versions(records_df).filter("version.ts_ms IS NOT NULL")

    def worth_keeping(self, version: Column) -> Column:
        return collect_set(version)

    def merge(self, batch_df: DataFrame, transaction: Transaction) -> None:
        def scope_to_order(id_column: str) -> Column:
            """Namespace an id so each order is evaluated on its own payment and shipment copies."""
            return when(
                col(id_column).isNotNull(), to_json(array("addressee", id_column))
            )

        scoped_df = batch_df.select("addressee", *ROW_KEY, "version.*").withColumns(
            {
                "row_id": when(_is_entity(ORDERS), col("row_id")).otherwise(
                    scope_to_order("row_id")
                ),
                "shipping_id": scope_to_order("shipping_id"),
                "order_id": when(col("order_id") == col("addressee"), col("order_id")),
            }
        )
        events_df = checkpoint(
            get_latest_per_key(scoped_df, [*ROW_KEY, "ts_ms"], EVENT_ORDER)
        )
        version_dfs = [
            events_df.filter(_is_entity(entity)).select(
                col("row_id").alias(entity.id_column),
                *input_columns,
                col("ts_ms").alias("at"),
                "gone",
            )
            for entity, input_columns in STAGE_INPUTS.items()
        ]
        history = OrderHistory(
            *version_dfs, get_max_group_size(events_df.select("addressee"))
        )
        transitions_df = history.changes().withColumnsRenamed(
            {"at": "ts_ms", "dwell": "dwell_ms"}
        )
        # A delete can remove all of an order's transitions; a tombstone row then replaces them.
        tombstones_df = history.orders.filter("gone").select("order_id")
        transaction.append(
            self.results,
            transitions_df.unionByName(tombstones_df, allowMissingColumns=True),
        )

    def result(self) -> DataFrame:
        return self.store.read(self.results).filter("to_stage IS NOT NULL")


def _merge_latest_versions(rows: DataFrame) -> DataFrame:
    """Merge as-of join matches, keeping the latest product and customer version for each sale."""
    latest_versions = [
        F.max(entity.name).alias(entity.name) for entity in (PRODUCT, CUSTOMER)
    ]
    return rows.groupBy("sale").agg(*latest_versions)


class EnrichedSales(RoutedStream):
    """Enriches each sale with its product and customer attributes as of the time of sale.

    A late product or customer event corrects the sales made at or after its event time.

    Sales and versions are keyed by id and time bucket of `block_ms`, to avoid rereading a hot
    product's full history. The first query tracks only which buckets hold sales or versions for
    each id. Besides its own bucket, a sale is routed to the latest earlier bucket with versions,
    and a version to the subsequent buckets with sales.
    """

    entities = (ORDERS, PRODUCT, CUSTOMER)
    details = {PRODUCT: ("category", "base_price"), CUSTOMER: ("city",)}
    block_ms = 10 * MINUTE_MS
    results = Table("enriched_sales", merge=_merge_latest_versions)

    def gather(self, records_df: DataFrame) -> DataFrame:
        attribute_names = [name for names in self.details.values() for name in names]
        sale = struct(digest(col("value")).alias("sale_id"), "after.order_id", "ts_ms")
        attributes = [
            when(~is_delete_event(), parse_column(c, col("after")[c])).alias(c)
            for c in attribute_names
        ]
        is_dimension_change = (
            ~_is_entity(ORDERS) & is_change_event() & col("ts_ms").isNotNull()
        )

        def make_join_key(entity: Column, row_id: Column) -> Column:
            """Build the dimension join key. A sale with a null id gets a unique, unmatched key."""
            return coalesce(concat(entity, lit("/"), row_id), F.hex(sale["sale_id"]))

        sale_keys = [
            make_join_key(lit(dim.name), col("after")[dim.id_column])
            for dim in self.details
        ]
        version_keys = array(make_join_key(col("entity"), col("row_id")))
        events_df = (
            with_images(
                records_df,
                self.entities,
                after=["_op_type", "_is_deleted", *attribute_names],
            )
            .filter(is_sale() | is_dimension_change)
            .select(
                explode(
                    when(is_sale(), array(*sale_keys)).otherwise(version_keys)
                ).alias("subject"),
                floor_div(col("ts_ms"), self.block_ms).alias("block"),
                when(is_sale(), sale).alias("sale"),
                when(is_dimension_change, struct(*EVENT_ORDER, *attributes)).alias(
                    "version"
                ),
            )
        )
        bucket_index_df = events_df.groupBy("subject").agg(
            *[
                collect_set(when(col(kind).isNotNull(), col("block"))).alias(
                    f"{kind}s_in"
                )
                for kind in ("sale", "version")
            ]
        )
        return events_df.unionByName(bucket_index_df, allowMissingColumns=True)

    def route(self, batch_df: DataFrame) -> DataFrame:
        bucket = col("block")
        events_df = batch_df.filter(bucket.isNotNull()).select(
            "subject", "block", "sale", "version"
        )
        bucket_index_df = batch_df.filter(bucket.isNull()).select(
            "subject", "sales_in", "versions_in"
        )
        bounds_df = join_dimension(
            events_df.select("subject", "block").distinct(), bucket_index_df, "subject"
        ).withColumns(
            {
                "previous": array_max(F.filter("versions_in", lambda x: x < bucket)),
                "next": array_min(F.filter("versions_in", lambda x: x > bucket)),
            }
        )
        following_buckets = let(
            col("next"),
            lambda end: F.filter(
                "sales_in", lambda x: (x > bucket) & ~is_true(x > end)
            ),
        )
        bucket_key = concat_ws("@", "subject", "block").alias("place")
        routes_df = bounds_df.select(
            bucket_key, "previous", following_buckets.alias("following")
        )
        extra_buckets = when(col("sale").isNull(), col("following")).otherwise(
            array("previous")
        )
        return join_dimension(
            events_df.select("*", bucket_key), routes_df, "place"
        ).select(
            "subject",
            explode(array_compact(array_append(extra_buckets, bucket))).alias("block"),
            "sale",
            "version",
        )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return histories(records_df, ["subject", "block"], self.lanes)

    def merge(self, batch_df: DataFrame, transaction: Transaction) -> None:
        events_df = checkpoint(batch_df)
        sales_df = events_df.filter("sale IS NOT NULL").select("subject", "sale")
        versions_df = events_df.groupBy(
            "subject", col("version.ts_ms").alias("at")
        ).agg(F.max("version").alias("found"))
        is_skewed = is_hot_key(get_max_group_size(events_df.select("subject")))
        matched_df = as_of_join(
            sales_df, versions_df, "subject", col("sale.ts_ms"), is_skewed
        )
        dimension_columns = {
            entity.name: when(col("subject").startswith(entity.name), col("found"))
            for entity in self.details
        }
        transaction.append(
            self.results,
            _merge_latest_versions(matched_df.withColumns(dimension_columns)),
        )

    def result(self) -> DataFrame:
        attributes = [
            f"{entity.name}.{c}"
            for entity, names in self.details.items()
            for c in names
        ]
        return self.store.read(self.results).select(
            "sale.order_id", "sale.ts_ms", *attributes
        )


class PaymentMatches(StreamJob):
    """Matches each sale to its payment confirmations from five minutes before to one day after.

    A sale is `timed_out` until a confirmation in that window arrives. State is keyed by order and
    day of sale; a confirmation is replicated to every day whose sales it could match.
    """

    entities = (ORDERS, PAYMENTS)
    before_ms = 5 * MINUTE_MS
    after_ms = 24 * HOUR_MS
    results = Table("payment_matches", merge=upsert("event_id"))

    def prepare(self, records_df: DataFrame) -> DataFrame:
        def get_epoch_day(offset_ms: int) -> Column:
            return floor_div(saturating_add(col("ts_ms"), offset_ms), 24 * HOUR_MS)

        is_confirmation = (
            _is_entity(PAYMENTS)
            & expr(
                "op IN ('c', 'u') AND ts_ms IS NOT NULL AND after.order_id IS NOT NULL"
            )
            & (col("after.payment_status") == PAYMENT_RECEIVED)
        )
        candidate_days = sequence(
            get_epoch_day(-self.after_ms), get_epoch_day(self.before_ms)
        )
        # A sale with a null order id never matches, so it gets its own state key.
        sale_bucket = when(col("after.order_id").isNull(), xxhash64("value")).otherwise(
            get_epoch_day(0)
        )
        events_df = (
            with_images(records_df, self.entities, after=["_op_type", "payment_status"])
            .filter(is_sale() | is_confirmation)
            .select(
                "after.order_id",
                explode(
                    when(is_confirmation, candidate_days).otherwise(array(sale_bucket))
                ).alias("day"),
                digest(col("value")).alias("event_id"),
                _is_entity(PAYMENTS).alias("is_confirmation"),
                "ts_ms",
            )
        )
        return histories(events_df, ["order_id", "day"], self.lanes)

    def merge(self, batch_df: DataFrame, transaction: Transaction) -> None:
        events_df = checkpoint(batch_df.drop("day").distinct())
        is_skewed = is_hot_key(get_max_group_size(events_df.select("order_id")))
        matches_df = match_confirmations(
            events_df, self.before_ms, self.after_ms, is_skewed
        )
        transaction.append(self.results, matches_df)

    def result(self) -> DataFrame:
        return self.store.read(self.results).drop("event_id")


def _merge_earliest_times(rows: DataFrame) -> DataFrame:
    """Keep each shipment's earliest transit and delivery times; new events can only lower them."""
    reverse_sort_keys = [
        bitwise_not(name) for name in ("transit_ts_ms", "delivered_ts_ms")
    ]
    return get_latest_per_key(rows, ["shipping_id"], reverse_sort_keys)


class StalledShipments(StreamJob):
    """Alerts on shipments that were not delivered within `allowed_ms` of going into transit.

    The watermark is the topic's maximum event time. Pending shipments are stored in a table
    partitioned by deadline day, and each batch reads only the range the watermark has advanced
    over. This also detects shipments that emit no further events. A late event showing an on-time
    delivery retracts the alert.
    """

    entities = (SHIPPING,)
    allowed_ms = 72 * HOUR_MS
    waiting = Table("waiting_shipments", partition_by=("due_day",))
    checked = Table("shipment_checks", merge=_merge_earliest_times)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        def get_status_time(status: str) -> Column:
            return when(col("after.shipping_status") == status, col("ts_ms"))

        events_df = (
            parse_change_events(records_df, self.entities, after=["shipping_status"])
            .filter("op <> 'd' AND ts_ms IS NOT NULL")
            .select(
                col("row_id").alias("shipping_id"),
                "ts_ms",
                get_status_time(IN_TRANSIT).alias("departed"),
                get_status_time(DELIVERED).alias("delivered"),
            )
        )
        return gathered(
            events_df,
            ["shipping_id"],
            self.lanes,
            newest=F.max("row.ts_ms"),
            departed=F.min("row.departed"),
            deliveries=collect_set("row.delivered"),
        ).filter("newest IS NOT NULL")

    def merge(self, batch_df: DataFrame, transaction: Transaction) -> None:
        shards_df = checkpoint(batch_df)
        previous_watermark = transaction.notes.get("clock", MIN_TIME)
        watermark = shards_df.agg(
            greatest(F.max("newest"), lit(previous_watermark))
        ).first()[0]
        transaction.notes["clock"] = watermark

        shipments_df = self._shipments(shards_df)
        deadline = col("deadline_ts_ms")
        day_ms = 24 * HOUR_MS
        due_df = shipments_df.filter(deadline < watermark)
        if self.store.has(self.waiting):
            partition_filter = col("due_day").between(
                previous_watermark // day_ms, watermark // day_ms
            )
            is_newly_due = (
                partition_filter
                & (deadline >= previous_watermark)
                & (deadline < watermark)
            )
            due_df = due_df.unionByName(
                self.store.read(self.waiting).filter(is_newly_due).drop("due_day")
            )
        due_day = floor_div(deadline, day_ms).alias("due_day")
        pending_df = shipments_df.filter(deadline >= watermark).select("*", due_day)
        transaction.append_all(
            {self.checked: _merge_earliest_times(due_df), self.waiting: pending_df}
        )

    def result(self) -> DataFrame:
        is_on_time = is_true(col("delivered_ts_ms") <= col("deadline_ts_ms"))
        return self.store.read(self.checked).filter(~is_on_time)

    def _shipments(self, shards_df: DataFrame) -> DataFrame:
        transit_ts = col("transit_ts_ms")
        departures_df = shards_df.groupBy("shipping_id").agg(
            F.min("departed").alias("transit_ts_ms")
        )
        delivered_ts = array_min(F.filter("deliveries", lambda ts: ts >= transit_ts))
        return (
            join_dimension(shards_df, departures_df.dropna(), "shipping_id", "inner")
            .groupBy("shipping_id", transit_ts)
            .agg(
                saturating_add(transit_ts, self.allowed_ms).alias("deadline_ts_ms"),
                F.min(delivered_ts).alias("delivered_ts_ms"),
            )
        )
