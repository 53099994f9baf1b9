"""Incrementally maintain daily sales, handling updates, deletes and backdated orders.

Each order's contribution is stored alongside the totals. A change retracts the old contribution
and adds the new one, so only the affected orders and days are written.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline, lit, struct

from orderwake.analytics.sales import sales_measures
from orderwake.functions.columns import sum_or_zero
from orderwake.functions.money import gross_value, sum_money
from orderwake.operators.events import EVENT_ORDER, parse_change_events
from orderwake.operators.joins import semi_join
from orderwake.operators.versions import (
    get_current_rows,
    get_latest_per_key,
    cast_columns,
)
from orderwake.schemas import ORDERS
from orderwake.sources.store import Store, Table, Transaction, upsert

ORDER_COLUMNS = ("date", "quantity", "item_price", "total_amount")

CONTRIBUTIONS = Table(
    "contributions", merge=lambda df: get_latest_per_key(df, ["order_id"], EVENT_ORDER)
)
DAILY = Table("daily_sales", merge=upsert("sales_day"))


def load_daily_sales(store: Store, orders_df: DataFrame) -> None:
    """Initialize the table from typed current orders. Any later event supersedes these rows."""
    null_ordering_columns = [
        lit(None).cast("bigint").alias(name) for name in EVENT_ORDER
    ]
    initial_df = orders_df.select(
        "order_id", *null_ordering_columns, lit(False).alias("gone"), *ORDER_COLUMNS
    )
    with store.transaction() as transaction:
        transaction.replace(
            DAILY, _daily_totals(transaction.replace(CONTRIBUTIONS, initial_df))
        )


def extract_order_events(records_df: DataFrame) -> DataFrame:
    """Parse each event in the orders topic into a typed sales contribution."""
    events_df = parse_change_events(records_df, [ORDERS], after=ORDER_COLUMNS).select(
        col("row_id").alias("order_id"),
        *EVENT_ORDER,
        "gone",
        *[f"after.{name}" for name in ORDER_COLUMNS],
    )
    return cast_columns(events_df)


def refresh_daily_sales(
    store: Store, transaction: Transaction, events_df: DataFrame
) -> None:
    """Apply events from `extract_order_events`. Already applied or stale events have no effect."""
    incoming_df = transaction.append(CONTRIBUTIONS, CONTRIBUTIONS.merge(events_df))
    if not store.has(DAILY):
        transaction.append(DAILY, _daily_totals(incoming_df))
        return

    existing_df = semi_join(
        store.unmerged(CONTRIBUTIONS), incoming_df.select("order_id")
    )
    deltas_df = _compute_daily_deltas(existing_df, incoming_df).withColumn(
        "touched", lit(True)
    )
    updated_df = (
        deltas_df.unionByName(store.read(DAILY), allowMissingColumns=True)
        .groupBy("sales_day")
        .agg(
            *[F.sum(name).alias(name) for name in ("orders", "gmv", "net_sales")],
            bool_or("touched").alias("touched"),
        )
    )
    transaction.append(DAILY, updated_df.filter("touched").drop("touched"))


def read_daily_sales(store: Store) -> DataFrame:
    return store.read(DAILY).filter("orders > 0")


def refresh_from_log(
    store: Store, raw_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Apply records from the orders topic and return the daily metrics before and after.

    If the table does not exist, it is first initialized from the orders in `raw_df`.
    """
    if not store.has(DAILY):
        load_daily_sales(
            store, cast_columns(get_current_rows(raw_df, ORDERS, ORDER_COLUMNS))
        )
    renames = {"orders": "orders_before", "gmv": "gmv_before"}
    before_df = read_daily_sales(store).withColumnsRenamed(renames)
    with store.transaction() as transaction:
        refresh_daily_sales(store, transaction, extract_order_events(records_df))
    combined_df = before_df.unionByName(
        read_daily_sales(store), allowMissingColumns=True
    )
    aggregates = [
        sum_or_zero(name).alias(name) for name in (*renames.values(), *renames)
    ]
    return combined_df.groupBy("sales_day").agg(*aggregates)


def _daily_totals(contributions_df: DataFrame) -> DataFrame:
    active_df = contributions_df.filter(~col("gone"))
    return active_df.groupBy(col("date").alias("sales_day")).agg(*sales_measures())


def _compute_daily_deltas(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute the daily deltas from applying incoming events to each order's latest state."""
    state = struct(*EVENT_ORDER, "gone", *ORDER_COLUMNS)
    candidates_df = existing_df.select(
        "order_id", state.alias("old"), state.alias("new")
    ).unionByName(
        incoming_df.select("order_id", state.alias("new")), allowMissingColumns=True
    )

    def with_sign(name: str, sign: int) -> Column:
        return col(name).withField("sign", lit(sign))

    return signed_totals(
        candidates_df.groupBy("order_id")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter("NOT old <=> new")
        .select(inline(array(with_sign("old", -1), with_sign("new", 1))))
    )


def signed_totals(contributions_df: DataFrame) -> DataFrame:
    """Sum contributions by day, where `sign` is 1 for an addition and -1 for a retraction."""
    sign = col("sign")
    return (
        contributions_df.filter(~col("gone"))
        .groupBy(col("date").alias("sales_day"))
        .agg(
            F.sum(sign).alias("orders"),
            sum_money(sign.cast("tinyint") * gross_value()).alias("gmv"),
            sum_money(sign * col("total_amount")).alias("net_sales"),
        )
    )
