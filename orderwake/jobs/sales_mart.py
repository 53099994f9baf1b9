"""Build the sales mart from raw change records in a single run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from orderwake.analytics.sales import by_day_category_city
from orderwake.functions.columns import sum_or_zero
from orderwake.operators.events import (
    EVENT_KEY,
    is_delete_event,
    is_change_event,
    get_latest_events,
    with_images,
)
from orderwake.operators.versions import cast_columns
from orderwake.schemas import (
    CUSTOMER,
    LOG_POSITION,
    ORDERS,
    PRODUCT,
    Entity,
    get_distinct_columns,
)
from orderwake.sources.store import Store, Table

MART_ENTITIES = (ORDERS, PRODUCT, CUSTOMER)

# Decoded records by entity. Non-event records go to the `accepted=false` partition with their raw value.
DECODED = Table("decoded", partition_by=("accepted", "entity"), clustered=False)
QUARANTINE = Table("quarantine")
MART = Table("sales_mart", partition_by=("sales_day",))


class MartReconciliationError(RuntimeError):
    """Raised when the mart's order count does not match the current orders table."""


def current_table(entity: Entity) -> Table:
    return Table(f"current_{entity.name}")


def _get_current_rows(events: DataFrame, entity: Entity) -> DataFrame:
    active_df = get_latest_events(events.filter(col("entity") == entity.name)).filter(
        ~col("gone")
    )
    return cast_columns(active_df.select(*entity.business_columns))


def build_sales_mart(store: Store, records: DataFrame) -> DataFrame:
    """Overwrite the decoded events, the typed current tables and the mart, and return the mart.

    Records are parsed once. Nothing is published unless the mart's order count reconciles.
    """
    parsed_df = with_images(
        records, MART_ENTITIES, after=get_distinct_columns(MART_ENTITIES)
    ).select(
        *LOG_POSITION,
        *EVENT_KEY,
        "after.*",
        is_delete_event().alias("gone"),
        is_change_event().alias("accepted"),
        when(~is_change_event(), col("value")).alias("value"),
    )
    with store.transaction() as transaction:
        decoded_df = transaction.replace(DECODED, parsed_df)
        events = decoded_df.filter("accepted")
        rejected_df = decoded_df.filter("NOT accepted")
        outputs = {
            current_table(entity): _get_current_rows(events, entity)
            for entity in MART_ENTITIES
        }
        outputs[QUARANTINE] = rejected_df.select(*LOG_POSITION, "value")
        orders, products, customers, _ = transaction.replace_all(outputs)
        mart = transaction.replace(
            MART, by_day_category_city(orders, products, customers)
        )

        mart_count = mart.agg(sum_or_zero("orders")).first()[0]
        current_count = orders.count()
        if mart_count != current_count:
            raise MartReconciliationError(
                f"The mart holds {mart_count} orders, the current table {current_count}"
            )
    return mart
