"""Reports on change log delivery and record contents."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderwake.analytics import changes, delivery
from orderwake.schemas import get_topics
from orderwake.sources.shop import ShopData


def topic_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each topic with its volume and whether it is captured and ingested."""
    return delivery.summarize_topics(ShopData(spark, data_dir).log.scan())


def backfill_start_offsets(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2026, 3, 10, 6)
) -> DataFrame:
    """Compute the backfill start offset and record count for each partition."""
    return delivery.compute_backfill_range(
        ShopData(spark, data_dir).log.scan(get_topics()), since
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each partition, which may indicate lost records."""
    return delivery.find_offset_gaps(ShopData(spark, data_dir).log.scan())


def delivery_disorder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered and out-of-order records per partition, to help tune watermarks."""
    return delivery.compute_out_of_order_stats(
        ShopData(spark, data_dir).log.read(topics=None)
    )


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate database-to-log lag percentiles per topic and day."""
    return delivery.compute_lag_percentiles(
        ShopData(spark, data_dir).log.read(topics=None)
    )


def delivery_stalls(
    spark: SparkSession, data_dir: str, min_minutes: int = 60
) -> DataFrame:
    """Detect periods when a topic received no records while its source rows kept changing."""
    return delivery.detect_connector_stalls(
        ShopData(spark, data_dir).changes(), min_minutes
    )


def hot_change_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys that account for a disproportionate share of a topic's changes."""
    return delivery.find_hot_keys(
        ShopData(spark, data_dir).log.scan(get_topics()), share
    )


def business_date_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each change's UTC date to a business date, flagging shifts and failures."""
    return changes.detect_date_shifts(ShopData(spark, data_dir).changes())


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid records by topic, table, operation and lake folder, including unrouted ones."""
    return changes.count_by_route(ShopData(spark, data_dir).changes())


def record_fields_overlay(
    spark: SparkSession, data_dir: str, ingest_date: date = date(2026, 3, 1)
) -> DataFrame:
    """Flatten records to the lake format, showing where source columns override metadata."""
    return changes.flatten_records(ShopData(spark, data_dir).changes(), ingest_date)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, missing and retyped columns in the change stream, and when each was seen."""
    return changes.detect_schema_drift(ShopData(spark, data_dir).changes())


def changed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level audit trail with the old and new values of each update."""
    return changes.extract_field_changes(ShopData(spark, data_dir).changes())


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find before images that differ from the previous after image, a sign of lost changes."""
    return changes.find_before_image_mismatches(ShopData(spark, data_dir).changes())


def change_ordering_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would be incorrect if changes were applied in arrival order."""
    return changes.detect_ordering_risks(ShopData(spark, data_dir).changes())


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile snapshot reads with the source tables: matching, differing and missing rows."""
    shop = ShopData(spark, data_dir)
    return changes.reconcile_snapshot(shop.changes(), shop.raw_tables())
