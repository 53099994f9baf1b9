"""Commands that create and maintain tables."""

from argparse import Action, ArgumentParser, Namespace
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from orderwake.cli import options
from orderwake.functions.times import timestamp_literal
from orderwake.jobs import (
    bronze,
    capture,
    customer_history,
    replica,
    sales_mart,
    silver,
)
from orderwake.jobs.daily_sales import refresh_from_log
from orderwake.schemas import CUSTOMER, LIVE_DATABASE, ORDERS, get_topics
from orderwake.sources.store import Store
from orderwake.streaming.runtime import await_all
from orderwake.streaming.traffic import start_order_generator


def add_commands(subparsers: Action) -> None:
    _add_database_options(options.add_command(subparsers, create_bronze))

    parser = _add_database_options(options.add_command(subparsers, generate_orders))
    parser.add_argument(
        "--orders", type=int, required=True, help="how many, or how many per batch"
    )
    parser.add_argument(
        "--seed", type=int, default=0, help="another seed gives other orders"
    )
    parser.add_argument(
        "--checkpoint", help="keep inserting until stopped, and resume from here"
    )

    for command in (publish_snapshot, load_silver):
        parser = options.add_command(subparsers, command)
        options.add_source_options(parser)
        options.add_tables_option(parser)
        options.add_store_option(parser)

    parser = options.add_command(subparsers, merge_customer_history)
    options.add_source_options(parser)
    options.add_store_option(parser)

    parser = options.add_command(subparsers, refresh_daily_sales)
    options.add_source_options(parser)
    options.add_log_options(parser)
    parser.add_argument(
        "--since", type=datetime.fromisoformat, help="skip the log up to then"
    )
    options.add_store_option(parser)
    options.add_output_option(parser)

    parser = options.add_command(subparsers, restore_table)
    parser.add_argument("table", type=options.entity)
    parser.add_argument("--moment", type=datetime.fromisoformat, required=True)
    options.add_source_options(parser)
    options.add_log_options(parser)
    options.add_store_option(parser)

    parser = options.add_command(subparsers, build_sales_mart)
    options.add_log_options(parser)
    options.add_store_option(parser)


def _add_database_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--database", default=LIVE_DATABASE, help="namespace in Spark's catalog"
    )
    parser.add_argument(
        "--location", required=True, help="folder for the tables' files"
    )
    return parser


def _get_database(spark: SparkSession, args: Namespace) -> bronze.BronzeDatabase:
    return bronze.BronzeDatabase(spark, args.database, args.location)


def create_bronze(spark: SparkSession, args: Namespace) -> None:
    """Create the five bronze tables, unless they exist."""
    _get_database(spark, args).create()


def generate_orders(spark: SparkSession, args: Namespace) -> None:
    """Insert made-up orders with their customers, products, shipments and payments."""
    database = _get_database(spark, args)
    database.create()
    if args.checkpoint:
        await_all(
            [start_order_generator(database, args.orders, args.checkpoint, args.seed)]
        )
    else:
        now = timestamp_literal(datetime.now(timezone.utc))
        bronze.insert_synthetic_orders(
            database, spark.range(args.orders), now, args.seed
        )


def publish_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Write every row of the source tables as a read event, in a folder per topic."""
    raw_tables = options.source(spark, args).raw_tables(args.tables)
    capture.publish_snapshot(
        Store(spark, args.store), raw_tables, datetime.now(timezone.utc)
    )


def load_silver(spark: SparkSession, args: Namespace) -> None:
    """Replace the typed tables that hold one row per live id."""
    raw_tables = options.source(spark, args).raw_tables(args.tables)
    silver.load_silver(Store(spark, args.store), raw_tables)


def merge_customer_history(spark: SparkSession, args: Namespace) -> None:
    """Merge a load of raw customer rows into the stored history."""
    raw_customers = options.source(spark, args).raw(CUSTOMER)
    customer_history.merge_customer_load(Store(spark, args.store), raw_customers)


def refresh_daily_sales(spark: SparkSession, args: Namespace) -> None:
    """Correct the stored daily sales from the log; the first run starts them from the source."""
    raw_orders = options.source(spark, args).raw(ORDERS)
    records = options.log(spark, args).read([ORDERS.topic()], args.since)
    options.write_or_show(
        refresh_from_log(Store(spark, args.store), raw_orders, records), args
    )


def restore_table(spark: SparkSession, args: Namespace) -> None:
    """Write a source table as it stood at a past moment."""
    raw_df = options.source(spark, args).raw(args.table)
    records = options.log(spark, args).read([args.table.topic()])
    replica.restore_as_of(
        Store(spark, args.store), args.table, raw_df, records, args.moment
    )


def build_sales_mart(spark: SparkSession, args: Namespace) -> None:
    """Rebuild sales by day, category and city from the change log."""
    records = options.log(spark, args).read(get_topics(sales_mart.MART_ENTITIES))
    sales_mart.build_sales_mart(Store(spark, args.store), records)
