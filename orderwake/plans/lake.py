"""Jobs that read and maintain an existing lake."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderwake.jobs import lake_gaps, lake_maintenance
from orderwake.schemas import ORDERS
from orderwake.session import new_run_folder
from orderwake.sources.lake import Lake, filter_committed, count_lines, read_line_tree
from orderwake.sources.shop import ShopData
from orderwake.sources.store import Store

LAKE_START = datetime(2026, 2, 22)

# The ingest date of the job that is still running.
OPEN_FROM = date(2026, 2, 27)


def lake_read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lake orders as typed rows, skipping uncommitted files and quarantining corrupt lines."""
    lines = ShopData(spark, data_dir).lake_lines()
    return lake_maintenance.read_folder(
        Store.fresh(spark, "quarantine"), lines, ORDERS
    ).select(
        "ingest_date",
        "op",
        "order_id",
        "customer_id",
        col("date").alias("order_day"),
        col("_ingestion_time").alias("ingestion_time"),
        col("_load_date").alias("load_date"),
        col("_is_deleted").alias("is_deleted"),
        "quantity",
        "total_amount",
    )


def lake_compaction(
    spark: SparkSession, data_dir: str, open_from: date = OPEN_FROM
) -> DataFrame:
    """Compact the small files of closed ingest dates, removing duplicate and corrupt lines."""
    lines = ShopData(spark, data_dir).lake_lines()
    store = Store.fresh(spark, "quarantine")
    return lake_maintenance.compact(
        store, lines, open_from, new_run_folder(spark, "compacted_lake")
    )


def lake_current_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five current-state tables from the append-only lake, partitioned by business date."""
    lines = ShopData(spark, data_dir).lake_lines()
    return lake_maintenance.build_current_tables(
        Store.fresh(spark, "lake_tables"), lines
    ).select(
        "folder",
        "row_id",
        col("record.date").alias("business_date"),
        col("record._row_hash").alias("row_hash"),
        col("record._ingestion_time").alias("ingestion_us"),
        "lines",
    )


def lake_gap_audit(
    spark: SparkSession, data_dir: str, since: datetime = LAKE_START
) -> DataFrame:
    """Reconcile the lake with the source tables by hour to find missing or duplicate records."""
    shop = ShopData(spark, data_dir)
    return lake_gaps.audit_gaps(shop.lake_lines(), shop.raw_tables(), since)


def lake_gap_repair(
    spark: SparkSession,
    data_dir: str,
    since: datetime = LAKE_START,
    now: datetime = datetime(2026, 3, 1),
) -> DataFrame:
    """Backfill lake gaps from the source tables for changes the log no longer retains."""
    shop = ShopData(spark, data_dir)
    lake = Lake(spark, new_run_folder(spark, "lake"))
    added_lines = lake_gaps.repair_gaps(
        lake, shop.lake_lines(), shop.raw_tables(), since, now
    )
    return count_lines(added_lines, ["folder", "business_date"])


def lake_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers, orders and other rows from the lake, as ingestion only appends."""
    shop = ShopData(spark, data_dir)
    store = Store.fresh(spark, "erasure")
    target = new_run_folder(spark, "cleaned_lake")
    return lake_maintenance.erase_deleted(
        store, shop.lake_lines(), shop.changes(), target
    )


def lake_replacement_publish(
    spark: SparkSession, data_dir: str, open_from: date = OPEN_FROM
) -> DataFrame:
    """Apply deletes, compact and publish a full replacement lake; return one row per line."""
    shop = ShopData(spark, data_dir)
    store = Store.fresh(spark, "upkeep")
    lines = shop.lake_lines()
    target = new_run_folder(spark, "new_lake")
    lake_maintenance.publish_replacement(
        store, lines, shop.changes(), open_from, target
    )
    published = filter_committed(read_line_tree(spark, target))
    return published.select("folder", "ingest_date", "file_path", "line")
