"""Select the latest version of each row.

A bronze table is append-only: each change adds a row with the same id. Versions are ordered by
`_ingestion_time`, with ties broken by all columns in table order, so the result is deterministic
regardless of how the data is partitioned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct

from orderwake.functions.columns import is_true
from orderwake.functions.rows import PARSERS, parse_column
from orderwake.schemas import ORDERS, Entity


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row that sorts highest by `order_by` for each key, with nulls sorting lowest.

    Spark also applies the `row_number` limit before the shuffle, so each task shuffles only one
    row per key, however many versions the key has.
    """
    window = Window.partitionBy(*keys).orderBy(*[desc(column) for column in order_by])
    ranked = rows.withColumn("_rank", row_number().over(window))
    return ranked.filter("_rank = 1").drop("_rank")


def is_deleted() -> Column:
    """Return whether a version marks its id as deleted."""
    return is_true(col("_is_deleted"))


def _version_order(entity: Entity, columns: Sequence[str]) -> list[str]:
    """Return the sort columns, pruning trailing columns that can't affect the requested ones."""
    last_index = max(entity.columns.index(name) for name in ("_is_deleted", *columns))
    sort_columns = dict.fromkeys(["_ingestion_time", *entity.columns[: last_index + 1]])
    return [name for name in sort_columns if name != entity.id_column]


def get_latest_versions(
    bronze: DataFrame,
    entity: Entity,
    columns: Sequence[str] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the latest version for each id and any extra `per` keys, including deletes."""
    keys = [entity.id_column, *per]
    rows_with_id = bronze.filter(col(entity.id_column).isNotNull())
    output_columns = dict.fromkeys([*keys, "_is_deleted", *columns])
    return get_latest_per_key(
        rows_with_id, keys, _version_order(entity, columns)
    ).select(*output_columns)


def get_latest_with_aggregates(
    bronze: DataFrame, entity: Entity, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each id's latest version and `aggregates` over all its versions in a single pass."""
    latest = F.max(struct(*_version_order(entity, columns))).alias("newest")
    return (
        bronze.filter(col(entity.id_column).isNotNull())
        .groupBy(entity.id_column)
        .agg(latest, *[value.alias(name) for name, value in aggregates.items()])
        .select(entity.id_column, "newest.*", *aggregates)
    )


def get_current_rows(
    bronze: DataFrame,
    entity: Entity,
    columns: Sequence[str] | None = None,
    **aggregates: Column
) -> DataFrame:
    """Return the id and `columns` (default: all) of each id's latest version, unless it is a delete.

    `aggregates` are computed over all versions of the id.
    """
    output_columns = (
        entity.columns
        if columns is None
        else [*dict.fromkeys([entity.id_column, *columns])]
    )
    if aggregates:
        latest = get_latest_with_aggregates(
            bronze, entity, output_columns, **aggregates
        )
    else:
        latest = get_latest_versions(bronze, entity, output_columns)
    return latest.filter(~is_deleted()).select(*output_columns, *aggregates)


def cast_columns(rows: DataFrame) -> DataFrame:
    """Parse date and numeric strings into typed columns; `date` becomes the business day."""
    return rows.withColumns(
        {name: parse_column(name) for name in rows.columns if name in PARSERS}
    )


def placed_orders(bronze: DataFrame, *columns: str) -> DataFrame:
    """Return current orders with typed `columns` and `placed_at`, their earliest ingestion time."""
    orders = get_current_rows(
        bronze, ORDERS, columns or None, placed_at=F.min("_ingestion_time")
    )
    return cast_columns(orders)
