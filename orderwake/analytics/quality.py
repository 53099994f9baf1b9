"""Data quality checks for the raw bronze tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    call_function,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    struct,
    to_json,
    when,
)

from orderwake.functions.columns import case_of, digest, sum_or_zero
from orderwake.functions.dates import extract_iso_date
from orderwake.functions.money import MONEY_TOTAL_TYPE, gross_value
from orderwake.functions.rows import NUMBER_PARSERS, row_hash, to_image, is_unparseable
from orderwake.operators.frames import union_all
from orderwake.operators.versions import (
    get_current_rows,
    is_deleted,
    get_latest_versions,
)
from orderwake.schemas import CUSTOMER, ORDERS, PAYMENTS, PRODUCT, SHIPPING, Entity

# Maps each child table to its parents. A foreign key has the same name as the parent's id column.
FOREIGN_KEYS = {ORDERS: (CUSTOMER, PRODUCT, SHIPPING, PAYMENTS), PAYMENTS: (ORDERS,)}

# The shop caps discounts at 20% of the subtotal.
MAX_DISCOUNT_DIVISOR = 5


def _any(conditions: list[Column]) -> Column:
    return array_contains(array(lit(False), *conditions), True)


def _compute_table_metrics(raw: DataFrame, entity: Entity) -> DataFrame:
    """Compute a table's quality metrics, comparing row digests to avoid shuffling large values."""
    row_id = col(entity.id_column)
    checks = {
        "bad_dates": extract_iso_date(col("date")).isNull(),
        "bad_numbers": _any(
            [is_unparseable(c) for c in entity.columns if c in NUMBER_PARSERS]
        ),
        "hash_mismatches": ~col("_row_hash").eqNullSafe(row_hash(entity)),
    }
    counts_by_id = (
        raw.withColumns({"digest": digest(to_json(to_image(entity))), **checks})
        .groupBy(row_id, "digest", *checks)
        .count()
        .groupBy(row_id)
        .agg(
            F.sum("count").alias("rows"),
            count("*").alias("distinct_rows"),
            *[F.sum(when(col(name), col("count"))).alias(name) for name in checks],
        )
    )
    row_count = col("rows")
    return counts_by_id.agg(
        lit(entity.table).alias("table_name"),
        sum_or_zero(row_count).alias("row_count"),
        sum_or_zero(when(row_id.isNull(), row_count)).alias("null_ids"),
        sum_or_zero(row_count - col("distinct_rows")).alias("repeated_rows"),
        count(when(row_count > 1, row_id)).alias("repeated_ids"),
        *[sum_or_zero(name).alias(name) for name in checks],
    )


def compute_quality_metrics(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count null ids, duplicates, unparseable values and hash mismatches for each table."""
    return union_all(
        _compute_table_metrics(raw, entity) for entity, raw in raw_tables.items()
    )


def find_hash_mismatches(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Find rows whose stored hash differs from the hash of their business columns."""
    hashed = union_all(
        raw.select(
            lit(entity.table).alias("table_name"),
            col(entity.id_column).alias("row_id"),
            col("_ingestion_time").alias("ingestion_time"),
            col("_row_hash").alias("stored_hash"),
            row_hash(entity).alias("expected_hash"),
        )
        for entity, raw in raw_tables.items()
    )
    mismatch_type = (
        when(col("stored_hash").isNull(), "missing")
        .when(lower("stored_hash") == col("expected_hash"), "letter_case")
        .otherwise("mismatch")
    )
    return hashed.filter("NOT stored_hash <=> expected_hash").withColumn(
        "problem", mismatch_type
    )


def find_amount_violations(orders: DataFrame) -> DataFrame:
    """Validate amounts on typed current orders, returning one row per order and violated rule."""
    subtotal = col("subtotal")
    discount = col("discount")
    total = col("total_amount")
    max_discount = call_function("div", subtotal, lit(MAX_DISCOUNT_DIVISOR))

    def build_check(
        rule: str, is_violated: Column, expected: Column, actual: Column
    ) -> Column:
        return struct(
            lit(rule).alias("rule"),
            expected.cast(MONEY_TOTAL_TYPE).alias("expected"),
            actual.cast(MONEY_TOTAL_TYPE).alias("actual"),
            is_violated.alias("broken"),
        )

    amount_checks = array(
        build_check("subtotal", subtotal != gross_value(), gross_value(), subtotal),
        build_check("total", total != subtotal - discount, subtotal - discount, total),
        build_check(
            "discount",
            (discount < 0) | (discount > max_discount),
            max_discount,
            discount,
        ),
    )
    has_nulls = _any(
        [col(name).isNull() for name in ORDERS.columns if name in NUMBER_PARSERS]
    )
    parse_failure = array(build_check("unreadable", lit(True), lit(None), lit(None)))
    checks = when(has_nulls, parse_failure).otherwise(amount_checks)
    return orders.select("order_id", inline(checks)).filter("broken").drop("broken")


def check_referential_integrity(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """For each of `FOREIGN_KEYS`, count current rows referencing a live, deleted or unknown id."""
    parent_by_fk = {
        f"{child.name}.{parent.id_column}": parent
        for child, parents in FOREIGN_KEYS.items()
        for parent in parents
    }

    def get_references(child: Entity) -> DataFrame:
        fk_columns = [parent.id_column for parent in FOREIGN_KEYS[child]]
        qualified_names = {column: f"{child.name}.{column}" for column in fk_columns}
        return (
            get_current_rows(raw_tables[child], child, fk_columns)
            .unpivot([], fk_columns, "column", "target_id")
            .select(case_of(col("column"), qualified_names).alias("link"), "target_id")
        )

    def get_parent_ids(fk: str, parent: Entity) -> DataFrame:
        return get_latest_versions(raw_tables[parent], parent).select(
            lit(fk).alias("link"),
            col(parent.id_column).alias("target_id"),
            is_deleted().alias("deleted"),
        )

    def count_children(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    ref_counts = (
        union_all(map(get_references, FOREIGN_KEYS))
        .groupBy("link", "target_id")
        .count()
    )
    parent_ids = union_all(
        get_parent_ids(fk, parent) for fk, parent in parent_by_fk.items()
    )
    is_orphan = col("target_id").isNotNull() & col("deleted").isNull()
    counts = (
        ref_counts.join(parent_ids, ["link", "target_id"], "left")
        .groupBy("link")
        .agg(
            F.sum("count").alias("children"),
            count_children(col("target_id").isNull()).alias("null_refs"),
            count_children(~col("deleted")).alias("matched"),
            count_children(col("deleted")).alias("deleted_parents"),
            count_children(is_orphan).alias("orphans"),
            count_if(is_orphan).alias("orphan_ids"),
        )
    )
    all_fks = counts.sparkSession.range(1).select(
        explode(lit(list(parent_by_fk))).alias("link")
    )
    return all_fks.join(counts, "link", "left").fillna(0)
