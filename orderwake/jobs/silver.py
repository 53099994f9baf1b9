"""Typed silver tables with one row per non-deleted id."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderwake.functions.columns import join_matching_names
from orderwake.functions.rows import PARSERS, is_unparseable
from orderwake.operators.versions import get_current_rows, cast_columns
from orderwake.schemas import ORDERS, Entity
from orderwake.sources.store import Store, Table


def silver_table(entity: Entity) -> Table:
    """Define a silver table. Orders are queried and partitioned by date; others are looked up by id."""
    return Table(entity.name, partition_by=("date",) if entity is ORDERS else ())


def quarantine_table(entity: Entity) -> Table:
    return Table(f"{entity.name}_without_id")


def to_silver(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the typed business columns of the current rows, plus `failed_columns`.

    An unparseable value becomes null and its column is listed in `failed_columns`; the row is kept.
    """
    current_df = get_current_rows(raw_df, entity, entity.business_columns)
    failed_columns = join_matching_names(
        {name: is_unparseable(name) for name in current_df.columns if name in PARSERS}
    )
    return cast_columns(current_df.withColumn("failed_columns", failed_columns))


def load_silver(
    store: Store, raw_tables: Mapping[Entity, DataFrame]
) -> list[DataFrame]:
    """Overwrite the silver tables in one transaction and return them. Quarantine rows with a null id."""
    silver_outputs, quarantine_outputs = {}, {}
    for entity, unvalidated_df in raw_tables.items():
        raw_df = entity.check(unvalidated_df)
        silver_outputs[silver_table(entity)] = to_silver(raw_df, entity)
        quarantine_outputs[quarantine_table(entity)] = raw_df.filter(
            col(entity.id_column).isNull()
        )
    with store.transaction() as transaction:
        return transaction.replace_all(silver_outputs | quarantine_outputs)[
            : len(silver_outputs)
        ]
