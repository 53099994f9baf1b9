"""Jobs that create and maintain tables. Each returns its output as read back from those tables."""

from datetime import date, datetime
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, lit, split

from orderwake.jobs import (
    bronze,
    capture,
    customer_history,
    daily_sales,
    replica,
    sales_mart,
)
from orderwake.jobs.silver import load_silver
from orderwake.operators.frames import union_all
from orderwake.operators.versions import cast_columns
from orderwake.schemas import (
    CUSTOMER,
    DATABASES,
    ENTITIES,
    LIVE_DATABASE,
    ORDERS,
    PAYMENTS,
    PRODUCT,
    SHIPPING,
    STAGING_DATABASE,
    Entity,
)
from orderwake.session import is_run_folder, new_run_folder, run_concurrently
from orderwake.sources.shop import ShopData
from orderwake.sources.store import Store, materialize

# Serialize runs, since those in the same session share namespaces.
_NAMESPACE_LOCK = Lock()


def _recreate_database(spark: SparkSession, name: str) -> bronze.BronzeDatabase:
    """Create empty bronze tables in the namespace `name`, replacing those of a previous run.

    The previous run's files are kept. A namespace not created by such a run is never modified.
    """
    database = bronze.BronzeDatabase(spark, name, new_run_folder(spark, name))
    if spark.catalog.databaseExists(name):
        existing_location = spark.catalog.getDatabase(name).locationUri
        if not is_run_folder(existing_location, name):
            raise RuntimeError(
                f"The namespace {name} is in use, at {existing_location}"
            )
        for entity in ENTITIES:
            spark.sql(f"DROP TABLE IF EXISTS {database.table(entity)}")
    database.create()
    return database


def bronze_tables_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the bronze tables of both databases, rerun the setup, and profile them."""
    shop = ShopData(spark, data_dir)

    def load(database: str, entity: Entity, table: str) -> None:
        databases[database].load(entity, shop.as_stored(table))

    load_tasks = [
        partial(load, LIVE_DATABASE, entity, entity.table) for entity in ENTITIES
    ]
    with _NAMESPACE_LOCK:
        databases = {name: _recreate_database(spark, name) for name in DATABASES}
        run_concurrently(
            spark,
            [*load_tasks, partial(load, STAGING_DATABASE, ORDERS, shop.STAGING_ORDERS)],
        )
        for database in databases.values():
            database.create()
        return union_all(
            database.profile(entity).select(lit(database.name).alias("db_name"), "*")
            for database in databases.values()
            for entity in ENTITIES
        )


def bronze_orders_insert(
    spark: SparkSession, data_dir: str, source_system: str = "bulk_load"
) -> DataFrame:
    """Insert new orders as the shop does: derive amounts, compute row hashes and apply defaults."""
    requests = ShopData(spark, data_dir).raw(ORDERS).filter("_op_type = 'I'")
    requests = requests.select(*ORDERS.business_columns).drop(
        "subtotal", "total_amount"
    )
    with _NAMESPACE_LOCK:
        database = _recreate_database(spark, LIVE_DATABASE)
        materialize(
            bronze.insert_orders(database, requests, source_system), "refused_orders"
        )
        inserted = database.read(ORDERS)
    return inserted.select(
        "order_id",
        "subtotal",
        "total_amount",
        "_row_hash",
        "_op_type",
        "_topic_name",
        "_source_system",
        "_is_deleted",
        "_ingestion_time",
        "_load_date",
    )


def _load_silver_tables(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> list[DataFrame]:
    shop = ShopData(spark, data_dir)
    store = Store.fresh(spark, "silver")
    return load_silver(
        store, {entity: shop.as_stored(entity.table) for entity in entities}
    )


def silver_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw orders into a typed table with one row per order, flagging parse errors."""
    (orders,) = _load_silver_tables(spark, data_dir, ORDERS)
    return orders.withColumnRenamed("date", "order_day").drop("payment_id")


def silver_customers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw customers into a typed table with one row each, flagging unparseable dates."""
    (customers,) = _load_silver_tables(spark, data_dir, CUSTOMER)
    projected = customers.drop("name_id", "place_of_birth", "gender", "phone")
    return projected.withColumnRenamed("date", "business_day")


def silver_products_payments_shipping_load(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Load raw products, payments and shipments into typed tables, flagging parse errors."""
    output_columns = {
        PRODUCT: ("category", "base_price"),
        PAYMENTS: ("payment_status", "amount"),
        SHIPPING: ("shipping_status", "shipping_cost"),
    }
    failed_columns = split("failed_columns", ",")
    return union_all(
        df.select(
            lit(entity.name).alias("entity"),
            col(entity.id_column).alias("row_id"),
            col("date").alias("business_day"),
            col(label).alias("label"),
            col(amount).alias("amount"),
            array_contains(failed_columns, "date").alias("date_failed"),
            array_contains(failed_columns, amount).alias("amount_failed"),
        )
        for df, (entity, (label, amount)) in zip(
            _load_silver_tables(spark, data_dir, *output_columns),
            output_columns.items(),
        )
    )


def customer_history_merge(
    spark: SparkSession,
    data_dir: str,
    first_load_from: date = date(2026, 1, 1),
    first_load_to: date = date(2026, 1, 31),
) -> DataFrame:
    """Build the customer history from one month's rows, then merge in all older and newer rows."""
    raw = ShopData(spark, data_dir).raw(CUSTOMER)
    store = Store.fresh(spark, "customer_history")
    in_first_load = (
        col("_load_date").between(first_load_from, first_load_to).eqNullSafe(True)
    )
    for batch in (raw.filter(in_first_load), raw.filter(~in_first_load)):
        customer_history.merge_customer_load(store, batch)
    return store.read(customer_history.HISTORY).select(
        "customer_id",
        "version_no",
        "valid_from",
        "valid_to",
        "email",
        "city",
        "deleted",
    )


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change log to the latest envelope for each active row."""
    compacted = materialize(
        replica.compact_log(ShopData(spark, data_dir).changes()), "compacted_log"
    )
    return compacted.select(
        "entity",
        "row_id",
        col("op").alias("last_op"),
        col("ts_ms").alias("last_ts_ms"),
        "row_hash",
        "changes",
    )


def change_replay_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the log's inserts, updates and deletes to the orders replica."""
    shop = ShopData(spark, data_dir)
    store = Store.fresh(spark, "replica")
    replica.seed_replicas(store, shop.raw_tables([ORDERS]))
    with store.transaction() as transaction:
        events = replica.extract_replica_events(shop.changes([ORDERS]), [ORDERS])
        replica.apply_events(transaction, events, [ORDERS])
    return replica.read_replica(store, ORDERS).select(
        "order_id",
        col("date").alias("raw_date"),
        "customer_id",
        "product_id",
        "quantity",
        "item_price",
        "total_amount",
        col("op").alias("last_op"),
    )


def payments_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2026, 3, 10, 4)
) -> DataFrame:
    """Restore the payments table to a past point in time."""
    shop = ShopData(spark, data_dir)
    store = Store.fresh(spark, "restored")
    raw = shop.raw(PAYMENTS)
    records = shop.changes([PAYMENTS])
    restored = replica.restore_as_of(store, PAYMENTS, raw, records, moment)
    return cast_columns(
        restored.select(
            "payment_id", "order_id", "payment_method", "payment_status", "amount"
        )
    )


def change_capture_diff(
    spark: SparkSession, data_dir: str, captured_at: datetime = datetime(2026, 3, 1)
) -> DataFrame:
    """Write the diff from staging to live orders as insert, update and delete events."""
    shop = ShopData(spark, data_dir)
    staging = shop.as_stored(shop.STAGING_ORDERS)
    live = shop.as_stored(ORDERS.table)
    events = capture.diff_changes(staging, live, ORDERS, captured_at).select(
        "order_id",
        "op",
        "changed_columns",
        col("before.total_amount").alias("before_total"),
        col("after.total_amount").alias("after_total"),
        "topic",
        "value",
    )
    return materialize(events, "captured_changes").drop("topic", "value")


def daily_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily sales table from the log and return each day's values before and after."""
    shop = ShopData(spark, data_dir)
    store = Store.fresh(spark, "daily_sales")
    return daily_sales.refresh_from_log(store, shop.raw(ORDERS), shop.changes([ORDERS]))


def changes_to_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales mart by day, category and city from raw change records in a single run."""
    records = ShopData(spark, data_dir).changes(sales_mart.MART_ENTITIES)
    return sales_mart.build_sales_mart(Store.fresh(spark, "sales_mart"), records)
