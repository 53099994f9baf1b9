"""Data quality audits of the bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from orderwake.analytics import quality
from orderwake.schemas import ORDERS
from orderwake.sources.shop import ShopData
from orderwake.sources.store import materialize


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize metrics per raw table: missing IDs, duplicates, parse errors, hash mismatches."""
    return materialize(
        quality.compute_quality_metrics(ShopData(spark, data_dir).raw_tables()),
        "quality_report",
    )


def row_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose stored hash is missing or differs from the recomputed hash."""
    return quality.find_hash_mismatches(ShopData(spark, data_dir).raw_tables())


def order_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose subtotal, discount or total violates the shop's calculation rules."""
    return quality.find_amount_violations(ShopData(spark, data_dir).current(ORDERS))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count references to active, deleted and unknown rows for each foreign key."""
    return quality.check_referential_integrity(ShopData(spark, data_dir).raw_tables())
